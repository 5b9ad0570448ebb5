"""The monthly write jobs on a small lake: quality job, Gold loads, reruns and failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakegate.operators import versioning
from lakegate.plans import jobs
from lakegate.sources.lake import read_bronze

from . import fixture as FX

RUN = "2019-12-01T00:00:00"


def _lake(spark, tmp_path, rows=None):
    lake = jobs.LakeLayout(str(tmp_path / "lake"))
    FX.events(spark, rows).write.mode("overwrite").partitionBy("year", "month").parquet(lake.bronze)
    return lake, read_bronze(spark, lake.bronze)


def _load(spark, lake, bronze, store, months=("10", "11")):
    for m in months:
        jobs.bronze_to_silver_month(spark, bronze, lake, "2019", m, run_time=f"{RUN}-{m}")
        jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, "2019", m)


def test_quality_job_writes_three_outputs(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    log = jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "11", run_time=RUN, job_name="job-x")
    rows = log.collect()
    assert [r.failed_count for r in rows] == [2, 3, 1, 1, 1, 2]
    assert {(r.total_records, r.valid_records, r.quarantined_records) for r in rows} == {(10, 2, 8)}
    assert abs(rows[0].data_health_score - 20.0) < 1e-12
    silver = jobs.read_silver(spark, lake)
    assert {r.user_session for r in silver.collect()} == {"s09", "s10"}
    assert silver.columns == ["event_time", "event_type", "product_id", "category_code", "brand", "price",
                              "user_id", "user_session", "year", "month"]
    q = jobs.read_quarantine(spark, lake)
    assert {r.user_session for r in q.collect()} == set(FX.FAILED)
    assert jobs.read_dq_results(spark, lake).count() == 6


def test_rerun_replaces_month_and_appends_log(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    for m in ("10", "11"):
        jobs.bronze_to_silver_month(spark, bronze, lake, "2019", m, run_time=f"{RUN}-{m}")
    first = sorted(map(tuple, jobs.read_silver(spark, lake).collect()))
    jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "11", run_time=f"{RUN}-again")
    assert sorted(map(tuple, jobs.read_silver(spark, lake).collect())) == first
    assert jobs.read_quarantine(spark, lake).count() == 8
    assert jobs.read_dq_results(spark, lake).select("run_timestamp").distinct().count() == 3


def test_clean_rerun_clears_quarantine_month(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "11", run_time=RUN)
    clean = [r for r in FX.ROWS if r[7] not in FX.FAILED]
    lake2, bronze2 = jobs.LakeLayout(lake.root), None
    FX.events(spark, clean).write.mode("overwrite").partitionBy("year", "month").parquet(str(tmp_path / "b2"))
    bronze2 = read_bronze(spark, str(tmp_path / "b2"))
    log = jobs.bronze_to_silver_month(spark, bronze2, lake2, "2019", "11", run_time=f"{RUN}-2")
    assert log.first().data_health_score == 100.0
    assert jobs.read_quarantine(spark, lake).where("month = '11'").count() == 0
    assert jobs.read_dq_results(spark, lake).count() == 12


def test_empty_month_raises_and_writes_nothing(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    with pytest.raises(ValueError):
        jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "12", run_time=RUN)
    assert jobs.read_silver(spark, lake).count() == 0
    assert jobs.read_dq_results(spark, lake).count() == 0


def test_month_isolation(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    for m in ("10", "11", "10"):
        jobs.bronze_to_silver_month(spark, bronze, lake, "2019", m, run_time=f"{RUN}-{m}")
    by_month = {r.month: r["count"] for r in jobs.read_silver(spark, lake).groupBy("month").count().collect()}
    assert by_month == {"10": 8, "11": 2}


def test_gold_after_two_loads_and_time_travel(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    store = jobs.GoldStore(lake.gold)
    _load(spark, lake, bronze, store)
    assert FX.gold_rows(jobs.read_current(spark, store)) == FX.GOLD_AFTER_TWO_LOADS
    history, commits = jobs.read_history(spark, store), jobs.read_commits(spark, store)
    assert commits.count() == 2
    first = versioning.nth_commit(commits, 1)
    state1 = FX.gold_rows(versioning.snapshot_state(history, commits, first))
    assert state1 == {r for r in FX.GOLD_AFTER_TWO_LOADS if r[6] == "10"}
    assert "user_id" not in history.columns and "user_id" not in jobs.read_current(spark, store).columns
    for r in jobs.read_current(spark, store).collect():
        assert r.unique_users <= r.purchase_count


def test_gold_rerun_same_rows_one_more_commit(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    store = jobs.GoldStore(lake.gold)
    _load(spark, lake, bronze, store)
    jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, "2019", "11")
    assert FX.gold_rows(jobs.read_current(spark, store)) == FX.GOLD_AFTER_TWO_LOADS
    assert jobs.read_commits(spark, store).count() == 3


def test_late_purchase_updates_earlier_month_key_and_keeps_its_month(spark, tmp_path):
    late = ("2019-10-31 22:00:00 UTC", "purchase", 1, "phone", "acme", 7.0, 9, "s19", "2019", "11")
    lake, bronze = _lake(spark, tmp_path, FX.ROWS + [late])
    store = jobs.GoldStore(lake.gold)
    _load(spark, lake, bronze, store)
    rows = {(r[0], r[1]): r for r in FX.gold_rows(jobs.read_current(spark, store))}
    assert rows[("2019-10-31", "phone")] == ("2019-10-31", "phone", 7.0, 1, 1, "2019", "10")


def test_unreadable_purchase_date_stops_gold_load(spark, tmp_path):
    # A deliberately corrupted event time, made up for this test.
    bad = [("garbage",) + r[1:] if r[7] == "s09" else r for r in FX.ROWS]
    lake, bronze = _lake(spark, tmp_path, bad)
    store = jobs.GoldStore(lake.gold)
    jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "11", run_time=RUN)
    assert jobs.read_silver(spark, lake).where("event_time = 'garbage'").count() == 1
    with pytest.raises(Exception, match="event_time"):
        jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, "2019", "11")
    assert jobs.read_commits(spark, store).count() == 0
    assert jobs.read_history(spark, store).count() == 0


def test_commit_times_increase_and_ids_are_random(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    store = jobs.GoldStore(lake.gold)
    _load(spark, lake, bronze, store)
    c = jobs.read_commits(spark, store).orderBy("committed_at").collect()
    assert c[0].committed_at < c[1].committed_at
    assert {r.operation for r in c} == {"overwrite"}
    assert c[0].snapshot_id != c[1].snapshot_id


def test_backfill_resumes_after_last_committed_month(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    store = jobs.GoldStore(lake.gold)
    jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "10", run_time=RUN)
    jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, "2019", "10")
    out = jobs.monthly_backfill(spark, bronze, lake, store)
    assert FX.gold_rows(out) == FX.GOLD_AFTER_TWO_LOADS
    assert jobs.read_commits(spark, store).count() == 2


def test_rebuild_refuses_a_non_empty_store(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    store = jobs.GoldStore(lake.gold)
    _load(spark, lake, bronze, store)
    with pytest.raises(ValueError):
        jobs.rebuild_gold(spark, jobs.read_silver(spark, lake), store)
    fresh = jobs.GoldStore(str(tmp_path / "gold2"))
    assert FX.gold_rows(jobs.rebuild_gold(spark, jobs.read_silver(spark, lake), fresh)) == FX.GOLD_AFTER_TWO_LOADS


def test_publish_refuses_user_level_columns(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "10", run_time=RUN)
    silver = jobs.read_silver(spark, lake)
    for col in ("user_id", "user_session", "price", "brand"):
        with pytest.raises(PermissionError):
            jobs.publish_month(spark, silver, str(tmp_path / f"pub-{col}"), "2019", "10",
                               columns=["event_date", "category_code", col])
    out = jobs.publish_month(spark, silver, str(tmp_path / "pub"), "2019", "10")
    assert out.columns == ["event_date", "category_code", "total_revenue", "purchase_count", "unique_users",
                           "year", "month"]
    assert out.count() == 3


def test_upsert_raises_on_duplicate_source_keys(spark):
    from lakegate.schemas import GOLD_SCHEMA

    d = dt.date(2019, 10, 1)
    src = spark.createDataFrame([(d, "a", 1.0, 1, 1, "2019", "10"), (d, "a", 2.0, 1, 1, "2019", "11")], GOLD_SCHEMA)
    tgt = spark.createDataFrame([], GOLD_SCHEMA)
    with pytest.raises(Exception, match="twice"):
        versioning.upsert(tgt, src).collect()


def test_month_read_prunes_partitions(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    df = jobs.bronze_month(spark, lake.bronze, "2019", "11")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in filters and "month" in filters
    assert df.count() == 10


def test_failed_month_write_leaves_the_old_month(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    jobs.bronze_to_silver_month(spark, bronze, lake, "2019", "10", run_time=RUN)
    silver = jobs.read_silver(spark, lake)
    out = str(tmp_path / "pub")
    assert jobs.publish_month(spark, silver, out, "2019", "10").count() == 3
    # Deliberately corrupted event times, made up for this test.
    broken = silver.withColumn("event_time", F.lit("garbage"))
    with pytest.raises(Exception, match="event_time"):
        jobs.publish_month(spark, broken, out, "2019", "10")
    assert spark.read.parquet(out).where("month = '10'").count() == 3


def test_next_load_catches_up_a_missed_refresh(spark, tmp_path):
    lake, bronze = _lake(spark, tmp_path)
    store = jobs.GoldStore(lake.gold)
    for m in ("10", "11"):
        jobs.bronze_to_silver_month(spark, bronze, lake, "2019", m, run_time=f"{RUN}-{m}")
    jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, "2019", "10")
    # A load whose refresh never ran: history and commit written, current table not updated.
    from lakegate.operators import revenue
    from lakegate.schemas import GOLD_COLUMNS

    nov = revenue.daily_revenue(jobs.read_silver(spark, lake).where("month = '11'")).select(*GOLD_COLUMNS)
    nov.write.parquet(f"{store.history}/snapshot_id=77")
    import datetime as _dt

    spark.createDataFrame([(77, _dt.datetime(2030, 1, 1), "overwrite", "2019", "11")], jobs.COMMIT_LOG_SCHEMA).write.mode(
        "append"
    ).parquet(store.commits)
    assert jobs.read_current(spark, store).where("month = '11'").count() == 0
    jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, "2019", "10")
    assert FX.gold_rows(jobs.read_current(spark, store)) == FX.GOLD_AFTER_TWO_LOADS


def test_one_pass_rebuild_writes_the_same_history_as_monthly_loads(spark, tmp_path):
    late = ("2019-10-31 22:00:00 UTC", "purchase", 1, "phone", "acme", 7.0, 9, "s19", "2019", "11")
    same = ("2019-10-01 12:00:00 UTC", "purchase", 4, "unknown", "acme", 0.0, 3, "s20", "2019", "12")
    lake, bronze = _lake(spark, tmp_path, FX.ROWS + [late, same])
    for m in ("10", "11", "12"):
        jobs.bronze_to_silver_month(spark, bronze, lake, "2019", m, run_time=f"{RUN}-{m}")
    silver = jobs.read_silver(spark, lake)
    a, b = jobs.GoldStore(str(tmp_path / "a")), jobs.GoldStore(str(tmp_path / "b"))
    assert FX.gold_rows(jobs.rebuild_gold(spark, silver, a)) == FX.gold_rows(jobs.rebuild_gold_by_loads(spark, silver, b))

    def snapshots(store):
        c = jobs.read_commits(spark, store)
        h = jobs.read_history(spark, store).join(versioning.ordered_commits(c), "snapshot_id")
        return sorted((r.seq, str(r.event_date), r.category_code, r.total_revenue, r.purchase_count, r.unique_users,
                       r.year, r.month) for r in h.collect())

    assert snapshots(a) == snapshots(b)
    assert jobs.read_commits(spark, a).count() == 3


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    from lakegate.schemas import EVENT_SCHEMA

    lake, bronze = _lake(spark, tmp_path)
    rows = bronze.unionByName(bronze)
    from lakegate.sinks.partitions import replace_month

    replace_month(rows.where("month = '10'").repartition(6), lake.silver, "2019", "10")
    replace_month(rows.where("month = '11'").repartition(6), lake.silver, "2019", "11")
    snapshot = sorted(map(repr, jobs.read_silver(spark, lake).collect()))
    out = jobs.compact_month(spark, lake.silver, EVENT_SCHEMA, "2019", "10", str(tmp_path / "staged")).first()
    assert out.rows == 16 and out.files_before > out.files_after >= 1
    assert sorted(map(repr, jobs.read_silver(spark, lake).collect())) == snapshot


def test_file_manifest_counts_rows_per_file(spark, tmp_path):
    from lakegate.sources.lake import file_manifest

    lake, bronze = _lake(spark, tmp_path)
    rows = [(r.month, r.rows) for r in file_manifest(bronze).collect()]
    assert {m for m, _ in rows} == {"10", "11"}
    assert sum(n for m, n in rows if m == "11") == 10

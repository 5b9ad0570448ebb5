"""No event is lost or changed on its way: odd CSV text, new columns, mixed loads, time zones, repeated loads."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakegate import schemas
from lakegate.__main__ import main
from lakegate.functions import csvline, eventtime
from lakegate.operators import quality, revenue, versioning
from lakegate.plans import jobs


def event(n: int, month: str = "03", **other):
    row = dict(event_time=f"2024-{month}-07 10:11:12 UTC", event_type="purchase", product_id=n, category_code="a", brand="b")
    row |= dict(price=0.1 * n, user_id=n, user_session="s", year="2024", month=month)
    return tuple((row | other).values())


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_SCHEMA)


@pytest.mark.parametrize(
    ("line", "fields"),
    [('24" wide,acme 5" x', 2), ('"' + 'a,""' * 50_000 + '",b', 2), ('"a,b","c",d', 3), ("a,,", 3), ('"x""y",""', 2)],
)
def test_field_count_of_odd_lines(spark, line, fields):
    assert spark.range(1).select(csvline.field_count(F.lit(line))).first()[0] == fields


def test_only_one_carriage_return_goes_and_times_end_at_their_end(spark):
    row = spark.range(1).select(csvline.strip_cr(F.lit("a\r\r")), eventtime.is_well_formed(F.lit("2024-03-07 10:11:12 UTC\n")))
    assert tuple(row.first()) == ("a\r", False)


def test_undeclared_columns_reach_quarantine(spark):
    bad = events(spark, [event(1, user_id=None)]).withColumn("coupon", F.lit("SPRING"))
    assert quality.quarantine_rows(bad, "t", "root", "job").first().coupon == "SPRING"


def test_backfill_keeps_malformed_csv_lines(spark, tmp_path, monkeypatch):
    """The second line is made up with one field too many."""
    monkeypatch.setattr("lakegate.__main__.build_session", lambda: spark)
    folder = tmp_path / "bronze/year=2024/month=03"
    folder.mkdir(parents=True)
    good = "2024-03-07 10:11:12 UTC,purchase,1,a,b,2.5,7,s"
    (folder / "f.csv").write_text(f"{schemas.CSV_HEADER}\n{good}\n{good},extra\n")
    main(["backfill", "--bronze", str(tmp_path / "bronze"), "--lake", str(tmp_path / "lake"), "--format", "csv"])
    lake = jobs.LakeLayout(str(tmp_path / "lake"))
    assert jobs.read_silver(spark, lake).count() == 1
    assert [(r.line_no, r.field_count) for r in spark.read.parquet(lake.malformed_lines).collect()] == [(3, 9)]
    only_bad = tmp_path / "bronze/year=2024/month=04"
    only_bad.mkdir()
    (only_bad / "g.csv").write_text(f"{schemas.CSV_HEADER}\n{good},extra\n")
    main(["backfill", "--bronze", str(tmp_path / "bronze"), "--lake", str(tmp_path / "lake"), "--format", "csv"])
    assert spark.read.parquet(lake.malformed_lines).count() == 2


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_states_as_of_a_commit_do_not_depend_on_time_zones(spark, zone):
    times = [(i, f"2024-03-0{i} 01:00:00", "overwrite") for i in (1, 2, 3)]
    commits = spark.createDataFrame(times, "snapshot_id long, at string, operation string")
    commits = commits.select("snapshot_id", F.col("at").cast("timestamp_ntz").alias("committed_at"), "operation")
    rows = [(i, dt.date(2024, 3, i), "a", 1.0, 1, 1, "2024", "03") for i in (1, 2, 3)]
    history = spark.createDataFrame(rows, schemas.GOLD_HISTORY_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [versioning.snapshot_state(history, commits, i).count() for i in (1, 2, 3)] == [1, 2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_revenue_does_not_depend_on_row_order(spark):
    prices = [0.1, 0.2, 0.3, 1e9, 0.7, 99999.99]
    sums = set()
    for order in (prices, prices[::-1], sorted(prices)):
        rows = [event(i, price=p) for i, p in enumerate(order)]
        sums.add(revenue.daily_revenue(events(spark, rows).coalesce(1)).first().total_revenue)
    assert sums == {1000100001.29}
    odd = revenue.daily_revenue(events(spark, [event(1, price=math.inf), event(2)])).first()
    assert odd.total_revenue == math.inf

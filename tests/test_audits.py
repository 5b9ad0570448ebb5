"""Bronze and outcome-log audits on small hand-made rows, including malformed values."""

from __future__ import annotations

from lakegate.operators import audits

from . import fixture as FX

# Made-up rows filed under 2024-03, with event times in every shape the audits must tell apart.
ROWS = [
    ("2024-03-01 10:00:00 UTC", "purchase", 1, "a", "b", 1.0, 1, "s1", "2024", "03"),
    ("2024-02-29 23:00:00 UTC", "view", 1, "a", "b", 1.0, 1, "s2", "2024", "03"),
    ("2024-04-01 00:00:00 UTC", "view", 1, "a", "b", 1.0, 1, "s3", "2024", "03"),
    ("2024-03-07T10:11:12 UTC", "purchase", 1, "a", "b", 1.0, 1, "s4", "2024", "03"),
    ("2024-3-7 10:11:12 UTC", "purchase", 1, "a", "b", 1.0, 1, "s5", "2024", "03"),
    ("garbage", "view", 1, "", None, None, None, "", "2024", "03"),
    ("", "Purchase", None, None, "", 1.0, 1, None, "2024", "03"),
    (None, None, 1, "a", "b", 1.0, 1, "s8", "2024", "03"),
    ("2024-02-30 10:00:00 UTC", "cart ", 1, "a", "b", 1.0, 1, "s9", "2024", "03"),
    ("2024-02-30 10:00:00 UTC", "cart ", 1, "a", "b", 1.0, 1, "s9", "2024", "03"),
]


def test_late_early_and_unreadable_months(spark):
    r = audits.late_events(FX.events(spark, ROWS)).first()
    assert (r.rows, r.late_rows, r.early_rows, r.unreadable_rows) == (10, 3, 1, 4)


def test_malformed_times_and_which_stop_a_gold_load(spark):
    got = {r.event_time: (r.rows, r.purchase_rows, r.breaks_gold)
           for r in audits.malformed_event_times(FX.events(spark, ROWS)).collect()}
    assert got == {
        "2024-03-07T10:11:12 UTC": (1, 1, False),
        "2024-3-7 10:11:12 UTC": (1, 1, True),
        "garbage": (1, 0, True),
        "": (1, 0, True),
        "2024-02-30 10:00:00 UTC": (2, 0, True),
    }


def test_null_and_empty_profile(spark):
    got = {r.column_name: (r.rows, r.nulls, r.empty_strings) for r in audits.null_profile(FX.events(spark, ROWS)).collect()}
    assert got["event_time"] == (10, 1, 1)
    assert got["brand"] == (10, 1, 1)
    assert got["price"] == (10, 1, None)
    assert got["user_session"] == (10, 1, 1)
    assert list(got) == ["event_time", "event_type", "product_id", "category_code", "brand", "price", "user_id",
                         "user_session"]


def test_invalid_types_and_duplicates(spark):
    df = FX.events(spark, ROWS)
    bad = {(r.event_type, r.rows) for r in audits.invalid_event_types(df).collect()}
    assert bad == {("Purchase", 1), (None, 1), ("cart ", 2)}
    dups = audits.duplicate_rows(df.unionByName(df.where("user_session IS NULL"))).collect()
    assert {(r.user_session, r.copies) for r in dups} == {("s9", 2), (None, 2)}


def test_partition_counts(spark):
    assert {(r.month, r.rows) for r in audits.partition_counts(FX.events(spark)).collect()} == {("10", 8), ("11", 10)}


def _log(spark, rows):
    from lakegate.schemas import DQ_RESULTS_SCHEMA

    full = [
        (rule, "Failed" if failed else "Passed", 10, failed, 1 - failed / 10, None, y, m, ts, 10, valid, 10 - valid,
         valid * 10.0, y, m)
        for (y, m, ts, rule, failed, valid) in rows
    ]
    return spark.createDataFrame(full, DQ_RESULTS_SCHEMA)


def test_latest_runs_and_failure_trend(spark):
    log = _log(
        spark,
        [
            ("2024", "01", "2024-02-01T00:00:00", "r1", 2, 8),
            ("2024", "01", "2024-02-01T00:00:00", "r2", 0, 8),
            ("2024", "01", "2024-02-05T00:00:00", "r1", 1, 9),
            ("2024", "01", "2024-02-05T00:00:00", "r2", 0, 9),
            ("2024", "01", "2024-02-05T00:00:00", "r3", 3, 9),
            ("2024", "02", "2024-03-01T00:00:00", "r1", 0, 10),
        ],
    )
    latest = {r.month: r for r in audits.latest_runs(log).collect()}
    assert (latest["01"].runs, latest["01"].run_timestamp, latest["01"].valid_records, latest["01"].failed_rules) == (
        2, "2024-02-05T00:00:00", 9, 2)
    assert (latest["02"].runs, latest["02"].failed_rules) == (1, 0)
    trend = {(r.month, r.rule): (r.failed_count, r.previous_failed, r.change)
             for r in audits.rule_failure_trend(log).collect()}
    assert trend == {
        ("01", "r1"): (1, 2, -1),
        ("01", "r2"): (0, 0, 0),
        ("01", "r3"): (3, None, None),
        ("02", "r1"): (0, None, None),
    }

"""Plan shape: no Python in any report, filters and column pruning reach the scans, top-k is partial."""

from __future__ import annotations

import inspect

import pytest

from lakegate.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    (name, fn)
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "lake_dir"]
]


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_no_python_evaluation(spark, sf0001, name, fn):
    plan = _plan(fn(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_month_filter_and_rules_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.silver_clean(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    for pushed in ("EqualTo(year,2024)", "EqualTo(month,03)", "IsNotNull(user_id)", "GreaterThanOrEqual(price,0.0)",
                   "In(event_type, [cart,purchase,remove_from_cart,view])"):
        assert pushed in scan, scan


def test_only_needed_columns_are_read(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.bronze_quality_profile(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    read = scan.split("ReadSchema: struct<")[1]
    assert "user_id" in read and "price" in read and "user_session" not in read and "brand" not in read


def test_per_day_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.gold_top_categories_per_day(spark, sf0001).select("*"))
    df = reports.gold_top_categories_per_day(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan
    assert "WindowGroupLimit" in text


def test_global_top_k_avoids_a_full_sort(spark, sf0001):
    df = reports.gold_top_k(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in final


def test_distinct_buyers_first_shuffle_includes_the_buyer(spark, sf0001):
    plan = _plan(reports.gold_daily_revenue(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("user_id" in line for line in exchanges), exchanges
    assert any("user_id" not in line and "event_date" in line for line in exchanges), exchanges


def test_counts_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.dq_reconcile(spark, sf0001))
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.rindex("partial_count")


@pytest.mark.parametrize("report", [reports.monthly_scorecard, reports.health_score_drift])
def test_monthly_reports_scan_each_table_once(spark, sf0001, report):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    scans = [line for line in _plan(report(spark, sf0001)).splitlines() if "FileScan" in line]
    for table in ("silver_events", "quarantine_events"):
        assert sum(table in line for line in scans) == 1

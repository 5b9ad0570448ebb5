"""Each report query agrees with the SQL statement kept beside it, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lakegate.plans import reports

from .conftest import duck, rows_equal

PAIRS = [
    (name, getattr(reports, name), getattr(reports, f"{name.upper()}_SQL"))
    for name in [
        "partition_scan",
        "bronze_partition_counts",
        "bronze_quality_profile",
        "bronze_duplicate_rows",
        "invalid_event_types",
        "late_event_report",
        "event_time_format_audit",
        "dq_rule_outcomes",
        "silver_clean",
        "quarantine_enrich",
        "dq_reconcile",
        "valid_purchase_revenue_by_month",
        "quarantine_inspect",
        "quarantine_recheck",
        "quarantine_reason_summary",
        "monthly_unique_buyers",
        "dq_latest_runs",
        "dq_rule_failure_trend",
        "gold_daily_revenue",
        "gold_upsert",
        "gold_upsert_changes",
        "gold_key_month_mismatch",
        "gold_snapshots",
        "gold_as_of",
        "gold_time_travel",
        "gold_history_counts",
        "gold_invariant_check",
        "gold_verify",
        "gold_top_k",
        "gold_top_categories_per_day",
        "gold_silver_reconcile",
        "monthly_scorecard",
        "health_score_drift",
        "gold_snapshot_diff",
        "column_null_profile",
        "quarantine_run_summary",
        "silver_recheck",
        "dq_row_outcomes",
        "dq_run_compare",
        "category_funnel",
        "buyer_retention",
    ]
]


@pytest.mark.parametrize("lake", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, request, lake, name, query, sql):
    lake_dir = request.getfixturevalue(lake)
    got = query(spark, lake_dir)
    want = duck(lake_dir).execute(sql)
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols, (got.columns, want_cols)
    ok, why = rows_equal(got.collect(), want.fetchall())
    assert ok, why

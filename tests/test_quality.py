"""Rule evaluation, the pass/fail split, quarantine text, counts and the raw profile."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.functions.rules import RULE_LABELS, SHOP_RULES, at_least, is_complete, one_of
from lakegate.operators import quality

from . import fixture as FX


def test_labels_are_the_shop_rules():
    assert RULE_LABELS == (FX.R1, FX.R2, FX.R3, FX.R4, FX.R5, FX.R6)
    assert is_complete("x").label == 'IsComplete "x"'
    assert at_least("p", 0).label == 'ColumnValues "p" >= 0'
    assert one_of("t", ["a", "b"]).label == 'ColumnValues "t" in ["a", "b"]'


def test_row_outcomes_list_every_rule_once(spark):
    out = {r.user_session: r for r in quality.row_outcomes(FX.events(spark)).collect()}
    for session, row in out.items():
        assert sorted(row.rules_passed + row.rules_failed) == sorted(RULE_LABELS)
        assert row.rules_skipped == []
        assert row.rules_failed == FX.FAILED.get(session, [])
        assert row.result == ("Failed" if session in FX.FAILED else "Passed")


def test_empty_string_is_a_value_and_case_counts(spark):
    rows = [
        ("", "purchase", 1, None, None, 1.0, 1, "e1", "2019", "10"),
        ("2019-10-01 00:00:00 UTC", "Purchase", 1, None, None, 0.0, 1, "e2", "2019", "10"),
        ("2019-10-01 00:00:00 UTC", "cart ", 1, None, None, 1.0, 1, "e3", "2019", "10"),
        ("2019-10-01 00:00:00 UTC", "", 1, None, None, 1.0, 1, "e4", "2019", "10"),
    ]
    out = {r.user_session: r.rules_failed for r in quality.row_outcomes(FX.events(spark, rows)).collect()}
    assert out == {"e1": [], "e2": [FX.R6], "e3": [FX.R6], "e4": [FX.R6]}


def test_split_is_disjoint_and_complete(spark):
    df = FX.events(spark)
    passed, failed = quality.split(df)
    p = {r.user_session for r in passed.collect()}
    f = {r.user_session for r in failed.collect()}
    assert p.isdisjoint(f)
    assert p | f == {r[7] for r in FX.ROWS}
    assert f == set(FX.FAILED)


def test_quarantine_rows_carry_reasons_and_lineage(spark):
    q = quality.quarantine_rows(FX.events(spark), "2019-12-01T00:00:00", "lake://b/events/", "job-x")
    rows = {r.user_session: r for r in q.collect()}
    assert set(rows) == set(FX.FAILED)
    assert rows["s13"].dq_failed_rules == f"[{FX.R1}, {FX.R2}]"
    assert rows["s16"].dq_failed_rules == f"[{FX.R4}, {FX.R6}]"
    assert rows["s11"].dq_source_path == "lake://b/events/year=2019/month=11/"
    assert rows["s11"].DataQualityEvaluationResult == "Failed"
    assert rows["s11"].dq_job_run_id == "job-x"
    assert q.columns[-2:] == ["year", "month"]


def test_rule_outcomes_per_month(spark):
    out = quality.rule_outcomes(FX.events(spark), ["month"]).where("month = '11'").orderBy("position").collect()
    assert [r.rule for r in out] == list(RULE_LABELS)
    assert [r.failed_count for r in out] == [2, 3, 1, 1, 1, 2]
    assert all(r.evaluated_count == 10 for r in out)
    assert out[0].outcome == "Failed" and out[0].failure_reason
    assert abs(out[0].pass_ratio - 0.8) < 1e-12
    october = quality.rule_outcomes(FX.events(spark), ["month"]).where("month = '10'").collect()
    assert all(r.outcome == "Passed" and r.failure_reason is None for r in october)


def test_reconcile_and_health(spark):
    out = {r.month: r for r in quality.reconcile(FX.events(spark)).collect()}
    assert (out["10"].total, out["10"].passed, out["10"].failed, out["10"].health_score) == (8, 8, 0, 100.0)
    assert (out["11"].total, out["11"].passed, out["11"].failed) == (10, 2, 8)
    assert abs(out["11"].health_score - 20.0) < 1e-12
    assert out["11"].reconciles


def test_raw_profile_empty_input_gives_null_counts(spark):
    df = FX.events(spark)
    r = quality.raw_profile(df.where("month = '11'")).first()
    assert (r.total, r.null_user_id, r.negative_price) == (10, 2, 2)
    e = quality.raw_profile(df.where("month = '12'")).first()
    assert (e.total, e.null_user_id, e.negative_price) == (0, None, None)


def test_recheck_flags_stored_text_that_disagrees(spark):
    q = quality.quarantine_rows(FX.events(spark), "t", "r", "j")
    # Stored rule lists deliberately cut short, made up for this test.
    tampered = q.withColumn("dq_failed_rules", q.dq_failed_rules.substr(1, 3))
    assert quality.recheck_quarantine(q).count() == 0
    assert quality.recheck_quarantine(tampered).count() == 8


def test_reason_and_run_counts(spark):
    q = quality.quarantine_rows(FX.events(spark), "t", "r", "j")
    reasons = {(r.rule, r.rows) for r in quality.reason_counts(q).collect()}
    assert reasons == {(FX.R1, 2), (FX.R2, 3), (FX.R3, 1), (FX.R4, 1), (FX.R5, 1), (FX.R6, 2)}
    runs = quality.run_counts(q).collect()
    assert len(runs) == 1 and runs[0].rows == 8 and runs[0].multi_rule_rows == 2


def test_unknown_rule_column_raises(spark):
    import pytest

    with pytest.raises(ValueError):
        quality.row_outcomes(FX.events(spark).drop("price"))


_opt_text = st.one_of(st.none(), st.sampled_from(["", "view", "cart", "purchase", "remove_from_cart", "Purchase", " cart"]))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.just("2019-10-01 00:00:00 UTC"), st.just("garbage")),
            _opt_text,
            st.one_of(st.none(), st.integers(0, 5)),
            st.one_of(st.none(), st.floats(-2, 2, allow_nan=False)),
            st.one_of(st.none(), st.integers(0, 5)),
        ),
        max_size=30,
    )
)
def test_property_split_matches_python_rules(spark, cases):
    rows = [(t, et, p, None, None, pr, u, f"s{i}", "2019", "10") for i, (t, et, p, pr, u) in enumerate(cases)]
    df = FX.events(spark, rows)
    passed, failed = quality.split(df)
    p = {r.user_session for r in passed.collect()}
    f = {r.user_session for r in failed.collect()}

    def ok(r):
        return (
            r[6] is not None and r[5] is not None and r[5] >= 0 and r[0] is not None and r[1] is not None
            and r[2] is not None and r[1] in ("view", "cart", "purchase", "remove_from_cart")
        )

    assert p == {r[7] for r in rows if ok(r)}
    assert f == {r[7] for r in rows if not ok(r)}
    assert len(SHOP_RULES) == 6


def test_raw_profile_cross_checks_the_rule_counts(spark, sf001):
    from pyspark.sql import functions as F

    from lakegate.sources.lake import read_month, read_table

    for month in ("03", "04", "05"):
        rows = read_month(read_table(spark, sf001, "raw_events"), "2024", month)
        profile = quality.raw_profile(rows).first()
        counts = quality.rule_counts(rows).first()
        null_prices = rows.where(F.col("price").isNull()).count()
        assert profile.total == counts["total"]
        assert profile.null_user_id == counts["failed_0"]
        assert profile.negative_price + null_prices == counts["failed_1"]

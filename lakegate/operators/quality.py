"""Quality rules applied to event frames.

Every operator here is one projection or one aggregate over the input, with
the rules as JVM Column expressions.  Counting all six rules, the total and
the valid rows takes a single pass with map-side partial aggregation, so a
month of any size reduces to a handful of numbers before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate import schemas
from lakegate.functions import rules as R
from lakegate.functions.rules import SHOP_RULES, Rule
from lakegate.sources.lake import quoted


def row_outcomes(events: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Each row with the labels it passed and failed, an empty skip list and its verdict."""
    R.check_columns(events.columns, rules)
    return events.select(
        "*",
        R.passed_labels(rules).alias("rules_passed"),
        R.failed_labels(rules).alias("rules_failed"),
        F.array().cast("array<string>").alias("rules_skipped"),
        F.when(R.all_pass(rules), F.lit("Passed")).otherwise(F.lit("Failed")).alias("result"),
    )


def passed_rows(events: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Rows passing every rule, unchanged: the Silver rows of a Bronze frame."""
    R.check_columns(events.columns, rules)
    return events.where(R.all_pass(rules))


def failed_rows(events: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    R.check_columns(events.columns, rules)
    return events.where(R.any_fail(rules))


def split(events: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> tuple[DataFrame, DataFrame]:
    """Disjoint passed and failed frames that together hold every input row."""
    return passed_rows(events, rules), failed_rows(events, rules)


def quarantine_rows(
    events: DataFrame,
    run_time: str,
    source_root: str,
    job_name: str,
    rules: Sequence[Rule] = SHOP_RULES,
) -> DataFrame:
    """Failing rows with their failed-rule text, run time, source folder and run label.

    Columns beyond the declared ones are kept; one named like a verdict column is
    called ``bronze_<name>`` here.  The source folder is the Bronze partition the row came from
    (``<root>/year=YYYY/month=MM/``), taken from the row's own folder columns.
    """
    root = source_root.rstrip("/")
    verdicts = {c.lower() for c in schemas.QUARANTINE_EXTRA_COLUMNS}
    undeclared = [
        F.col(quoted(c)).alias(f"bronze_{c}" if c.lower() in verdicts else c)
        for c in events.columns
        if c not in schemas.EVENT_COLUMNS
    ]
    return failed_rows(events, rules).select(
        *schemas.EVENT_DATA_COLUMNS,
        *undeclared,
        F.lit("Failed").alias("DataQualityEvaluationResult"),
        R.failed_text(rules).alias("dq_failed_rules"),
        F.lit(run_time).alias("dq_timestamp"),
        F.concat(F.lit(f"{root}/year="), F.col("year"), F.lit("/month="), F.col("month"), F.lit("/")).alias(
            "dq_source_path"
        ),
        F.lit(job_name).alias("dq_job_run_id"),
        "year",
        "month",
    )


def rule_count_columns(rules: Sequence[Rule] = SHOP_RULES) -> list[Column]:
    """Aggregate columns ``total``, ``valid`` and ``failed_<i>`` for each rule."""
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(R.all_pass(rules)).alias("valid")]
    return aggs + [F.count_if(r.fails()).alias(f"failed_{i}") for i, r in enumerate(rules)]


def rule_counts(events: DataFrame, by: Sequence[str] = (), rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """One aggregate: ``total``, ``valid`` and ``failed_<i>`` per rule, per group of ``by``."""
    R.check_columns(events.columns, rules)
    return events.groupBy(*by).agg(*rule_count_columns(rules))


def failure_reason(failed: Column, evaluated: Column) -> Column:
    """Free-text reason for a failed rule; null when it passed."""
    return F.when(
        failed > 0,
        F.concat(failed.cast("string"), F.lit(" of "), evaluated.cast("string"), F.lit(" rows did not satisfy the rule")),
    )


def _per_rule(counts: DataFrame, by: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Unpivot ``rule_counts`` into one row per group and rule, in rule order."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(r.label).alias("rule"),
                F.col(f"failed_{i}").alias("failed_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(*by, "total", "valid", F.inline(rows))


def rule_outcomes(events: DataFrame, by: Sequence[str] = (), rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Per rule (and group): rows evaluated and failed, pass ratio, outcome and a reason.

    Also carries ``total_records`` and ``valid_records`` of the group, which
    the outcome log stamps on every rule row.
    """
    per = _per_rule(rule_counts(events, by, rules), by, rules)
    evaluated = F.col("total")
    failed = F.col("failed_count")
    return per.select(
        *by,
        "position",
        "rule",
        F.when(failed > 0, F.lit("Failed")).otherwise(F.lit("Passed")).alias("outcome"),
        evaluated.alias("evaluated_count"),
        failed,
        (F.lit(1.0) - F.try_divide(failed, evaluated)).alias("pass_ratio"),
        failure_reason(failed, evaluated).alias("failure_reason"),
        evaluated.alias("total_records"),
        F.col("valid").alias("valid_records"),
    )


def failed_counts(events: DataFrame, by: Sequence[str], rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Failed rows per group and rule, zero counts included (a recheck of Silver)."""
    per = _per_rule(rule_counts(events, by, rules), by, rules)
    return per.select(*by, "rule", "failed_count")


def reconcile(events: DataFrame, by: Sequence[str] = ("year", "month"), rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Total, passed and failed rows per group, whether they add up, and the health score."""
    R.check_columns(events.columns, rules)
    counted = events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(R.all_pass(rules)).alias("passed"),
        F.count_if(R.any_fail(rules)).alias("failed"),
    )
    return counted.select(
        *by,
        "total",
        "passed",
        "failed",
        ((F.col("passed") + F.col("failed")) == F.col("total")).alias("reconciles"),
        (F.try_divide(F.col("passed"), F.col("total")) * F.lit(100.0)).alias("health_score"),
    )


def raw_profile(events: DataFrame) -> DataFrame:
    """Row count, null user ids and negative prices, written without the rule engine.

    Conditional sums (not ``count_if``) so an empty input yields null counts; a
    null price is not negative.
    """
    return events.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("user_id").isNull(), 1).otherwise(0)).cast("bigint").alias("null_user_id"),
        F.sum(F.when(F.col("price") < 0, 1).otherwise(0)).cast("bigint").alias("negative_price"),
    )


def recheck_quarantine(quarantine: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Quarantined rows whose stored failed-rule text differs from re-running the rules."""
    recomputed = R.failed_text(rules)
    return quarantine.select(
        "year", "month", "user_session", "dq_failed_rules", recomputed.alias("recomputed")
    ).where(~F.col("dq_failed_rules").eqNullSafe(F.col("recomputed")))


def reason_counts(quarantine: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Quarantined rows per month and rule named in their failed-rule text (one aggregate)."""
    text = F.col("dq_failed_rules")
    counts = quarantine.groupBy("year", "month").agg(
        *[F.count_if(F.instr(text, r.label) > 0).alias(f"n_{i}") for i, r in enumerate(rules)]
    )
    rows = F.array(*[F.struct(F.lit(r.label).alias("rule"), F.col(f"n_{i}").alias("rows")) for i, r in enumerate(rules)])
    return counts.select("year", "month", F.inline(rows)).where(F.col("rows") > 0)


def run_counts(quarantine: DataFrame, rules: Sequence[Rule] = SHOP_RULES) -> DataFrame:
    """Quarantined rows per run and source folder, and those naming two or more rules."""
    text = F.col("dq_failed_rules")
    named = sum((F.when(F.instr(text, r.label) > 0, 1).otherwise(0) for r in rules), F.lit(0))
    keys = ["year", "month", "dq_source_path", "dq_job_run_id", "dq_timestamp"]
    return quarantine.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(named >= 2).alias("multi_rule_rows"),
    )

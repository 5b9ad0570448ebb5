"""Audits of Bronze, the outcome log, and the health of Silver and Quarantine.

All are single aggregates (or an aggregate and a join of per-month
aggregates) keyed on small groups; per-month results are reduced before any
join, so joins only ever see one row per month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions import eventtime as ET
from lakegate.functions.rules import EVENT_TYPES
from lakegate.schemas import EVENT_COLUMNS, EVENT_DATA_COLUMNS

MONTH = ["year", "month"]
NUMERIC_EVENT_COLUMNS = ("product_id", "price", "user_id")


def partition_counts(events: DataFrame) -> DataFrame:
    """Rows per (year, month) folder."""
    return events.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(events: DataFrame) -> DataFrame:
    """Groups of exactly equal rows (nulls equal) with more than one member.

    A hash aggregate on all columns: copies collapse map-side, so even a row
    repeated across a third of the input costs one partial count per task.
    """
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def invalid_event_types(events: DataFrame) -> DataFrame:
    """Event types outside the allowed four (null included), with counts per folder."""
    allowed = F.coalesce(F.col("event_type").isin(list(EVENT_TYPES)), F.lit(False))
    return events.where(~allowed).groupBy(*MONTH, "event_type").agg(F.count(F.lit(1)).alias("rows"))


def late_events(events: DataFrame) -> DataFrame:
    """Rows whose event month is before, after, or unreadable against their folder month."""
    em = ET.event_month("event_time")
    fm = ET.folder_month()
    return events.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(em < fm).alias("late_rows"),
        F.count_if(em > fm).alias("early_rows"),
        F.count_if(em.isNull()).alias("unreadable_rows"),
    )


def malformed_event_times(events: DataFrame) -> DataFrame:
    """Present but malformed event_time values per folder, and whether each would stop a Gold load."""
    t = F.col("event_time")
    bad = t.isNotNull() & ~F.coalesce(ET.is_well_formed(t), F.lit(False))
    return (
        events.where(bad)
        .groupBy(*MONTH, "event_time")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("event_type") == F.lit("purchase")).alias("purchase_rows"),
        )
        .select(*MONTH, "event_time", "rows", "purchase_rows", ET.try_event_date(t).isNull().alias("breaks_gold"))
    )


def null_profile(events: DataFrame) -> DataFrame:
    """Per folder and event column: rows, nulls and empty strings (null for numeric columns)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in EVENT_DATA_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c not in NUMERIC_EVENT_COLUMNS:
            aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"e_{c}"))
    wide = events.groupBy(*MONTH).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("nulls"),
                (F.lit(None).cast("bigint") if c in NUMERIC_EVENT_COLUMNS else F.col(f"e_{c}")).alias("empty_strings"),
            )
            for c in EVENT_DATA_COLUMNS
        ]
    )
    return wide.select(*MONTH, "rows", F.inline(rows)).select(*MONTH, "column_name", "rows", "nulls", "empty_strings")


def latest_runs(log: DataFrame) -> DataFrame:
    """Per month of the outcome log: number of runs and the latest run's totals and score.

    A run is the rows sharing (year, month, run_timestamp); ISO text order is time order.
    """
    runs = log.groupBy(*MONTH, "run_timestamp").agg(
        F.any_value("total_records").alias("total_records"),
        F.any_value("valid_records").alias("valid_records"),
        F.any_value("quarantined_records").alias("quarantined_records"),
        F.any_value("data_health_score").alias("data_health_score"),
        F.count_if(F.col("outcome") == F.lit("Failed")).alias("failed_rules"),
    )
    cols = ["total_records", "valid_records", "quarantined_records", "data_health_score", "failed_rules"]
    latest = runs.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.struct("run_timestamp", *cols), "run_timestamp").alias("r"),
    )
    return latest.select(
        *MONTH, "runs", "r.run_timestamp", *[F.col(f"r.{c}").alias(c) for c in cols]
    ).withColumn("failed_rules", F.col("failed_rules").cast("bigint"))


def rule_failure_trend(log: DataFrame) -> DataFrame:
    """Per month and rule of the latest run: failures, and the change since the run before."""
    runs = log.select(*MONTH, "run_timestamp").distinct()
    w = Window.partitionBy(*MONTH).orderBy(F.col("run_timestamp").desc())
    ranked = runs.select(*MONTH, "run_timestamp", F.row_number().over(w).alias("n")).where(F.col("n") <= 2)
    rows = log.join(ranked, [*MONTH, "run_timestamp"], "inner")
    latest = rows.where(F.col("n") == 1).select(*MONTH, "rule", "failed_count", "pass_ratio")
    prev = (
        rows.where(F.col("n") == 2)
        .groupBy(*MONTH, "rule")
        .agg(F.any_value("failed_count").alias("previous_failed"))
    )
    return latest.join(prev, [*MONTH, "rule"], "left").select(
        *MONTH,
        "rule",
        "failed_count",
        "pass_ratio",
        "previous_failed",
        (F.col("failed_count") - F.col("previous_failed")).alias("change"),
    )


def rounded_score(valid, total):
    """``valid * 100 / total`` rounded half up to six places, in exact decimal arithmetic."""
    exact = F.try_divide(valid.cast("decimal(38,0)") * F.lit(100), total.cast("decimal(38,0)"))
    return F.round(exact, 6).cast("double")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Monthly frames (at most one row per month each) as one, with a row for each month that any of them has.

    A union and one small aggregate: joins on a list of all months would scan
    the tables behind the frames once more to find that list.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.groupBy(*MONTH).agg(*[F.max(c).alias(c) for c in rows.columns if c not in MONTH])


def health_drift(log: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Latest logged run score beside the score from today's Silver and Quarantine counts."""
    logged = latest_runs(log).select(*MONTH, F.col("data_health_score").alias("logged_score"))
    valid = silver.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("v"))
    bad = quarantine.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("q"))
    j = side_by_side(logged, valid, bad)
    live = F.when(
        F.col("v").isNotNull(), rounded_score(F.col("v"), F.col("v") + F.coalesce(F.col("q"), F.lit(0)))
    )
    return j.select(*MONTH, "logged_score", live.alias("live_score")).withColumn(
        "difference", F.col("live_score") - F.col("logged_score")
    )


def gold_silver_revenue(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold's stored monthly revenue beside purchase revenue recomputed from Silver."""
    g = gold.groupBy(*MONTH).agg(F.sum("total_revenue").alias("gold_revenue"))
    s = (
        silver.where(F.col("event_type") == F.lit("purchase"))
        .groupBy(*MONTH)
        .agg(F.sum("price").alias("silver_revenue"))
    )
    return g.join(s, MONTH, "full").select(
        *MONTH, "gold_revenue", "silver_revenue", (F.col("gold_revenue") - F.col("silver_revenue")).alias("difference")
    )


def scorecard(silver: DataFrame, quarantine: DataFrame, gold: DataFrame) -> DataFrame:
    """Health, Gold purchase revenue and all-events revenue per month, with the purchase share."""
    s = silver.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("v"), F.sum("price").alias("all_events"))
    q = quarantine.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("q"))
    g = gold.groupBy(*MONTH).agg(F.sum("total_revenue").alias("monthly_revenue"))
    j = side_by_side(s, q, g)
    health = F.when(F.col("v").isNotNull(), rounded_score(F.col("v"), F.col("v") + F.coalesce(F.col("q"), F.lit(0))))
    share = F.when(F.col("all_events") != F.lit(0.0), F.col("monthly_revenue") / F.col("all_events"))
    return j.select(
        *MONTH,
        health.alias("data_health_score"),
        "monthly_revenue",
        F.col("all_events").alias("monthly_revenue_all_events"),
        share.alias("purchase_share"),
    )


def run_compare(log: DataFrame, year: str, month: str) -> DataFrame:
    """For one month of the outcome log: each rule in its latest run beside the run before it.

    Runs are the month's distinct ``run_timestamp`` values in text (time)
    order.  Rules match by label; a rule missing from one run has nulls on
    that side.  ``outcome_changed`` is true when the two outcomes differ.
    """
    rows = log.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    w = Window.orderBy(F.col("run_timestamp").desc())
    ranked = rows.select("run_timestamp").distinct().select("run_timestamp", F.row_number().over(w).alias("n"))
    two = rows.join(ranked.where(F.col("n") <= 2), "run_timestamp")
    side = {
        n: two.where(F.col("n") == n).select(
            "rule",
            F.col("run_timestamp").alias(f"{label}_run"),
            F.col("failed_count").alias(f"{label}_failed"),
            F.col("outcome").alias(f"{label}_outcome"),
            F.col("data_health_score").alias(f"{label}_score"),
        )
        for n, label in ((1, "latest"), (2, "previous"))
    }
    j = side[1].join(side[2], "rule", "full")
    return j.select(
        F.lit(year).alias("year"),
        F.lit(month).alias("month"),
        "rule",
        "previous_run",
        "latest_run",
        "previous_failed",
        "latest_failed",
        (F.col("latest_failed") - F.col("previous_failed")).alias("change"),
        "previous_outcome",
        "latest_outcome",
        (~F.col("latest_outcome").eqNullSafe(F.col("previous_outcome"))).alias("outcome_changed"),
        "previous_score",
        "latest_score",
    )

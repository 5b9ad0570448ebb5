"""Corrections to stored events: erasing users, and taking rows back from Quarantine.

Both write only the months that change, through a journal: a stopped run loses and
doubles no row, and the next run finishes it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate import schemas
from lakegate.functions import rules as R
from lakegate.functions.rules import EVENT_TYPES, SHOP_RULES, Rule, one_of
from lakegate.plans.jobs import LakeLayout, read_quarantine, read_silver
from lakegate.sinks.journal import Journal
from lakegate.sinks.month_loads import start_load
from lakegate.sources.lake import quoted, read_bronze, read_month

ERASURE_SCHEMA = "layer string, year string, month string, rows_before bigint, rows_erased bigint, rows_left bigint"


def erase_users(spark: SparkSession, lake: LakeLayout, users: DataFrame) -> DataFrame:
    """Erase the events of ``users(user_id)`` from Bronze, Silver and Quarantine.

    Returns one row per layer and month that held rows: rows before, erased and left.
    Ids may be many, repeated or unknown; rows without a user stay.  Months without such
    a user keep their files.  Streams over Bronze must have caught up before: rewritten
    Bronze files are noted as read, so that no stream takes their rows in again.
    """
    journal = Journal(spark, f"{lake.root.rstrip('/')}/_journal")
    journal.finish()
    ids = users.where("user_id is not null").select("user_id").distinct().withColumn("erased", F.lit(True))
    layers = {
        "bronze": (lake.bronze, read_bronze(spark, lake.bronze)),
        "silver": (lake.silver, read_silver(spark, lake)),
        "quarantine": (lake.quarantine, read_quarantine(spark, lake)),
    }
    report, rewritten = [], []
    for layer, (root, events) in layers.items():
        marked = events.select("year", "month", "user_id").join(ids, "user_id", "left")
        counts = marked.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.count("erased").alias("erased")).collect()
        report += [(layer, r.year, r.month, r.n, r.erased, r.n - r.erased) for r in counts]
        hit = [(r.year, r.month) for r in counts if r.erased]
        in_hit = F.concat_ws("-", "year", "month").isin([f"{y}-{m}" for y, m in hit])
        kept = events.where(in_hit).join(ids, "user_id", "left_anti").select(*map(quoted, events.columns))
        journal.replace_months(kept, root, hit, lake.silver if layer == "bronze" else None)
        if layer == "bronze":
            rewritten = hit
    for year, month in rewritten:  # streams keep away until the months are settled again
        start_load(read_month(layers["bronze"][1], year, month), lake.silver, year, month)
    journal.carry_out()
    return spark.createDataFrame(report, ERASURE_SCHEMA)


def rules_allowing(event_types: Sequence[str]) -> tuple[Rule, ...]:
    """The shop's rules with more event types allowed, in the order given."""
    return (*SHOP_RULES[:-1], one_of("event_type", [*EVENT_TYPES, *event_types]))


def replay_quarantine(spark: SparkSession, lake: LakeLayout, rules: Sequence[Rule]) -> DataFrame:
    """Check all quarantined rows by other rules: those that now pass move to Silver.

    The others stay, with the rules that they still break.  Rows are judged by their
    values, not by the stored reasons.  Returns every row with its ``destination``.
    A second run finds nothing to move.
    """
    journal = Journal(spark, f"{lake.root.rstrip('/')}/_journal")
    journal.finish()
    held = read_quarantine(spark, lake)
    reasons = R.failed_text(rules)
    passes = R.all_pass(rules)
    changed = passes | ~F.col("dq_failed_rules").eqNullSafe(reasons)
    months = [tuple(r) for r in held.where(changed).select("year", "month").distinct().collect()]
    in_months = F.concat_ws("-", "year", "month").isin([f"{y}-{m}" for y, m in months])
    events = [c for c in held.columns if c not in schemas.QUARANTINE_EXTRA_COLUMNS]
    moved = journal.add(held.where(passes).select(*map(quoted, events)), lake.silver)
    journal.replace_months(held.where(in_months & ~passes).withColumn("dq_failed_rules", reasons), lake.quarantine, months)
    journal.carry_out()
    columns = [*schemas.EVENT_COLUMNS, "destination", "dq_failed_rules"]
    left = read_quarantine(spark, lake).withColumn("destination", F.lit("quarantine"))
    moved = moved.withColumns({"destination": F.lit("silver"), "dq_failed_rules": F.lit(None).cast("string")})
    return moved.select(*columns).unionByName(left.select(*columns))

"""Purchase revenue roll-ups.

Daily revenue is the Gold grain: purchases per (event date, category), with
summed price, purchase rows and exact distinct buyers.  The distinct count is
planned by Spark as a two-level aggregate whose first shuffle is keyed on the
buyer as well, so a hot day or category is spread across tasks and collapsed
map-side before it reaches one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.eventtime import date_text, event_date

PURCHASE = "purchase"
UNKNOWN_CATEGORY = "unknown"


def purchases(events: DataFrame) -> DataFrame:
    """Rows whose event type is exactly ``purchase``."""
    return events.where(F.col("event_type") == F.lit(PURCHASE))


def category_key():
    """The category text, with a missing category merged into ``unknown``."""
    return F.coalesce(F.col("category_code"), F.lit(UNKNOWN_CATEGORY))


def repeatable_sum(price: str) -> Column:
    """Sum of doubles that does not depend on the order of the rows.

    Prices are added as decimals.  Where a price has no exact decimal of ten
    places (NaN, infinite, far too large or too fine), the group keeps the sum
    of doubles.
    """
    exact = F.col(price).try_cast("decimal(28,10)")
    inexact = F.count_if(F.col(price).isNotNull() & ~exact.cast("double").eqNullSafe(F.col(price)))
    return F.when(inexact == 0, F.sum(exact).cast("double")).otherwise(F.sum(price))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases rolled up per (event_date, category_code, year, month).

    ``event_date`` is the first ten characters of ``event_time`` as a date; a
    purchase whose date cannot be read makes the query raise.
    """
    rows = purchases(events).select(
        event_date("event_time").alias("event_date"),
        category_key().alias("category_code"),
        "price",
        "user_id",
        "year",
        "month",
    )
    return rows.groupBy("event_date", "category_code", "year", "month").agg(
        repeatable_sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_users"),
    ).select("event_date", "category_code", "total_revenue", "purchase_count", "unique_users", "year", "month")


def revenue_over_folders(events: DataFrame) -> DataFrame:
    """Daily revenue per (event_date, category_code) over all folders together, filed under the earliest."""
    rows = purchases(events).select(
        event_date("event_time").alias("event_date"),
        category_key().alias("category_code"),
        "price",
        "user_id",
        F.struct("year", "month").alias("folder"),
    )
    return rows.groupBy("event_date", "category_code").agg(
        repeatable_sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min("folder").alias("folder"),
    ).select("event_date", "category_code", "total_revenue", "purchase_count", "unique_users", "folder.year", "folder.month")


def monthly_audit(gold: DataFrame) -> DataFrame:
    """Gold's measures summed per stored (year, month); buyers are summed daily counts."""
    return gold.groupBy("year", "month").agg(
        F.sum("total_revenue").alias("monthly_revenue"),
        F.sum("purchase_count").cast("bigint").alias("total_purchases"),
        F.sum("unique_users").cast("bigint").alias("total_unique_users"),
    )


def unique_buyers(events: DataFrame) -> DataFrame:
    """True distinct buyers per month beside the summed daily, per-category distinct counts.

    One de-duplication of (month, day, category, buyer) feeds both figures:
    its row count per month is the summed daily figure and its distinct
    buyers are the true one.
    """
    keyed = purchases(events).select(
        "year", "month", date_text("event_time").alias("day"), category_key().alias("category"), "user_id"
    )
    day_buyers = keyed.where(F.col("user_id").isNotNull()).distinct()
    return day_buyers.groupBy("year", "month").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("summed_daily_buyers"),
    )


def approx_daily_buyers(events: DataFrame, precision: int = 14) -> DataFrame:
    """Purchases per day and category with a sketched estimate of distinct buyers.

    The sketch counts small groups exactly and is merged map-side, so the
    aggregate needs one shuffle of sketches instead of one per distinct buyer.
    """
    rows = purchases(events).select(
        event_date("event_time").alias("event_date"), category_key().alias("category_code"), "user_id"
    )
    return rows.groupBy("event_date", "category_code").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)), F.lit(1)).cast("bigint").alias("approx_unique_users"),
    )


def approx_monthly_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, estimated distinct users and estimated distinct buyers per (year, month)."""
    buyer = F.when(F.col("event_type") == F.lit(PURCHASE), F.col("user_id"))
    return events.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
        F.approx_count_distinct(buyer, rsd).cast("bigint").alias("approx_buyers"),
    )


def category_funnel(events: DataFrame) -> DataFrame:
    """Per month and category, sessions that viewed, and how many of them put in a cart and bought.

    Each session is first reduced to one row per folder and category, so a
    very long session or a popular category is spread over all tasks.
    """
    did = [F.max(F.col("event_type") == kind).alias(kind) for kind in ("view", "cart", PURCHASE)]
    sessions = (
        events.where("user_session is not null")
        .groupBy("year", "month", category_key().alias("category_code"), "user_session")
        .agg(*did)
        .where("view")
    )
    counts = sessions.groupBy("year", "month", "category_code").agg(
        F.count(F.lit(1)).alias("viewed_sessions"),
        F.count_if("cart").alias("carted_sessions"),
        F.count_if(PURCHASE).alias("bought_sessions"),
    )
    return counts.withColumn("bought_share", F.col("bought_sessions") / F.col("viewed_sessions"))


def buyer_retention(events: DataFrame) -> DataFrame:
    """Per first month of buying and per later month with purchases: new buyers and those of them who bought again.

    Buyers are reduced to one row per month in which they bought before their first
    month is found.  Only the counts, one row per month, meet each other afterwards.
    """
    months = purchases(events).select("user_id", "year", "month").distinct()
    bought = months.groupBy("user_id").agg(F.sort_array(F.collect_set(F.struct("year", "month"))).alias("months"))
    pairs = bought.select(F.col("months")[0].alias("first"), F.explode("months").alias("active"))
    counted = pairs.groupBy("first", "active").agg(F.count(F.lit(1)).alias("active_buyers"))
    active = counted.select("active").distinct()
    new = counted.where("first = active").select("first", F.col("active_buyers").alias("new_buyers"))
    rows = new.join(active, F.col("active") >= F.col("first")).join(counted, ["first", "active"], "left")
    rows = rows.fillna(0, ["active_buyers"])
    return rows.select(
        F.col("first.year").alias("first_year"),
        F.col("first.month").alias("first_month"),
        "active.year",
        "active.month",
        "new_buyers",
        "active_buyers",
        (F.col("active_buyers") / F.col("new_buyers")).alias("retention"),
    )

"""Gold's daily revenue maintained continuously from arriving Silver events.

Each micro-batch:

1. rolls its purchases up per (event_date, category): revenue, rows and the
   distinct (key, buyer) pairs it holds;
2. keeps only pairs never seen before, by an anti join against the pairs
   table restricted to the batch's dates (the pairs table is partitioned by
   date, so only those folders are read);
3. adds revenue, rows and new buyers to the keys' previous values and writes
   the changed keys as a new Gold version under the batch's id.

The versions table is read like Gold history: per key, the row of the
latest batch.  A replayed batch overwrites its own pairs and version, so a
restart never counts anything twice, and distinct buyers are exact over the
whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.eventtime import try_event_date
from lakegate.operators.revenue import category_key, purchases
from lakegate.schemas import GOLD_COLUMNS, GOLD_KEY, GOLD_MEASURES, GOLD_SCHEMA
from lakegate.streaming.common import batch_folder, run_available

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("category_code", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)
VERSION_SCHEMA = T.StructType(GOLD_SCHEMA.fields + [T.StructField("batch", T.LongType(), True)])


def _read_pairs(spark: SparkSession, root: str) -> DataFrame:
    full = T.StructType(PAIR_SCHEMA.fields + [T.StructField("batch", T.LongType(), True)])
    try:
        return spark.read.schema(full).option("basePath", root).parquet(root)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], full)


def _read_versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(VERSION_SCHEMA).option("basePath", root).parquet(root)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)


def _write_dates(df: DataFrame, path: str) -> None:
    """Write one folder per date.  A date's rows are gathered first, so that it gets few files:
    every later batch has to list them all."""
    gathered = df.hint("rebalance", F.col("event_date"))
    gathered.write.mode("overwrite").partitionBy("event_date").parquet(path)


def latest_versions(versions: DataFrame) -> DataFrame:
    values = [c for c in GOLD_COLUMNS if c not in GOLD_KEY]
    latest = versions.groupBy(*GOLD_KEY).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*GOLD_KEY, *[F.col(f"v.{c}").alias(c) for c in values])


def daily_revenue_stream(spark: SparkSession, silver: DataFrame, out_root: str, checkpoint: str) -> None:
    """Maintain daily revenue per (event_date, category) from a stream of Silver events."""
    pairs_root = f"{out_root}/pairs"
    versions_root = f"{out_root}/versions"
    rows = purchases(silver).select(
        try_event_date("event_time").alias("event_date"),
        category_key().alias("category_code"),
        "price",
        "user_id",
        "year",
        "month",
    ).where(F.col("event_date").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            dates = [r[0] for r in batch.select("event_date").distinct().collect()]
            if not dates:
                return
            agg = batch.groupBy(*GOLD_KEY).agg(
                F.sum("price").alias("revenue"),
                F.count(F.lit(1)).alias("rows"),
                F.min(F.struct("year", "month")).alias("folder"),
            )
            seen = _read_pairs(spark, pairs_root).where(
                F.col("event_date").isin(dates) & (F.col("batch") < F.lit(batch_id))
            )
            new_pairs = (
                batch.select(*GOLD_KEY, "user_id").where(F.col("user_id").isNotNull()).distinct()
                .join(seen.select(*GOLD_KEY, "user_id"), [*GOLD_KEY, "user_id"], "left_anti")
            )
            _write_dates(new_pairs.select("category_code", "user_id", "event_date"), batch_folder(pairs_root, batch_id))
            written = spark.read.schema(PAIR_SCHEMA).parquet(batch_folder(pairs_root, batch_id))
            new_users = written.groupBy(*GOLD_KEY).agg(F.count(F.lit(1)).alias("new_users"))
            before = latest_versions(
                _read_versions(spark, versions_root).where(
                    F.col("event_date").isin(dates) & (F.col("batch") < F.lit(batch_id))
                )
            )
            merged = agg.join(new_users, GOLD_KEY, "left").join(before, GOLD_KEY, "left")
            out = merged.select(
                *GOLD_KEY,
                (F.coalesce(F.col("total_revenue"), F.lit(0.0)) + F.col("revenue")).alias("total_revenue"),
                (F.coalesce(F.col("purchase_count"), F.lit(0)) + F.col("rows")).cast("bigint").alias("purchase_count"),
                (F.coalesce(F.col("unique_users"), F.lit(0)) + F.coalesce(F.col("new_users"), F.lit(0)))
                .cast("bigint")
                .alias("unique_users"),
                F.least(F.when(F.col("year").isNotNull(), F.struct("year", "month")), F.col("folder")).alias("folder"),
            ).select(*GOLD_KEY, *GOLD_MEASURES, F.col("folder.year").alias("year"), F.col("folder.month").alias("month"))
            _write_dates(out, batch_folder(versions_root, batch_id))
        finally:
            batch.unpersist()

    q = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)


def read_daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """Current daily revenue: per key, the row of the latest batch that changed it."""
    return latest_versions(_read_versions(spark, f"{out_root}/versions")).select(*GOLD_COLUMNS)

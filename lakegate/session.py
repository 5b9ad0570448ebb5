"""Session settings and shared working folders.

Jobs that write intermediate tables or streaming checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from
the session, so every executor sees them and they survive a lost executor.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "lakegate", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, text partition values)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized to the bytes a job reads and the cores it runs on.

    Shuffles start with enough partitions for each to hold about
    ``target_partition_bytes`` of input (at least three per core) and adaptive
    execution coalesces the small ones and splits skewed ones; scans read
    splits of the same size.  Pass the result to ``build_session`` or
    ``spark-submit --conf``.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's own tables."""
    return f"{checkpoint_root(spark)}/lakegate-{label}-{uuid.uuid4().hex[:12]}"


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A handful of rows of text and whole numbers, made without starting Python workers."""
    names = [c.split()[0] for c in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))

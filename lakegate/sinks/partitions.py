"""Writing one (year, month) partition of a Hive-style Parquet table.

Replacing a month uses dynamic partition overwrite: the new files are written
to a staging folder and swapped in for the month's old files only when the
whole job commits, so a failed or interrupted job leaves the month as it was,
and every other month is never touched.  Dynamic overwrite only replaces
partitions that receive rows, so when the written month turns out empty
(counted during the write) its folder is then replaced by an empty file with
the table's schema, which leaves the month with no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakegate.sources.columns import note_columns


OPEN_MONTHS = 32


@contextmanager
def months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """In this block, a task that writes several months keeps one file open for each.

    Otherwise Spark first sorts all rows of a task by month, and so holds them in memory.
    A task that meets more than ``OPEN_MONTHS`` months sorts only what is left by then.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, OPEN_MONTHS)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def partition_path(root: str, year: str, month: str) -> str:
    return f"{root.rstrip('/')}/year={year}/month={month}"


def replace_month(
    df: DataFrame,
    root: str,
    year: str,
    month: str,
    compact: bool = False,
    rows_per_file: int | None = None,
) -> int:
    """Replace one month's partition of the table at ``root`` with ``df``; return the rows written.

    ``df`` holds that month's rows (its ``year`` and ``month`` columns are set
    to the month).  With ``compact``, rows pass through a rebalance that
    adaptive execution sizes to its advisory partition size, so a small month
    becomes a few files and a large one still writes in parallel.  Columns that
    the table has not had before are noted first, so that readers find them.
    """
    data = df.withColumns({"year": F.lit(year), "month": F.lit(month)})
    note_columns(df.sparkSession, root, data.schema)
    if compact:
        data = data.hint("rebalance")
    obs = Observation(f"rows_{year}_{month}")
    counted = data.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    with months_side_by_side(df.sparkSession):
        writer.parquet(root)
    rows = int(obs.get["rows"])
    if rows == 0:
        empty = df.sparkSession.createDataFrame([], df.drop("year", "month").schema)
        empty.write.mode("overwrite").parquet(partition_path(root, year, month))
    return rows


def append_month(df: DataFrame, root: str, year: str, month: str) -> None:
    """Append rows under one month's folder, never touching earlier files."""
    df.drop("year", "month").write.mode("append").parquet(partition_path(root, year, month))


def write_month_part(df: DataFrame, root: str, name: str) -> None:
    """Add rows to the months of a ``year=/month=`` table without touching those that are there.

    Each month gets a folder of the given name, so writing the same part again
    overwrites its own rows only.  The folder is no partition level: a month may
    hold such folders beside plain files, and replacing the month replaces both.
    """
    note_columns(df.sparkSession, root, df.schema)
    for year, month in [tuple(r) for r in df.select("year", "month").distinct().collect()]:
        rows = df.where((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
        rows.write.mode("overwrite").parquet(f"{partition_path(root, year, month)}/{name}")

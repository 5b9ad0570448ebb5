"""Reading the lake's tables.

A *lake folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Layered stores written by the jobs use
Hive-style ``year=YYYY/month=MM`` folders; reading one month filters on those
partition columns so the scan lists and opens only that month's folder.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate import schemas
from lakegate.functions.csvline import BRONZE_FILE_READ_OPTIONS, folder_part
from lakegate.sources.columns import grown_schema, with_others

TABLE_COLUMNS = {
    "raw_events": schemas.EVENT_COLUMNS,
    "silver_events": schemas.EVENT_COLUMNS,
    "quarantine_events": schemas.QUARANTINE_COLUMNS,
    "dq_results": schemas.DQ_RESULTS_COLUMNS,
    "gold_history": schemas.GOLD_HISTORY_SCHEMA.fieldNames(),
    "gold_commits": schemas.GOLD_COMMITS_SCHEMA.fieldNames(),
    "raw_csv_lines": ["file_path", "line_no", "line"],
}


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """One table of a lake folder: columns in their declared order, then any others."""
    df = spark.read.parquet(table_path(lake_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols, *(c for c in df.columns if c not in cols)) if cols else df


def month_filter(year: str, month: str) -> Column:
    """Exact-text match on the folder columns; pushes down as a partition or row-group filter."""
    return (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))


def read_month(df: DataFrame, year: str, month: str) -> DataFrame:
    return df.where(month_filter(year, month))


def read_partitioned(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Hive-partitioned store with a declared schema; partition columns stay text.

    Of a Parquet store, the columns that its loads have added follow the declared ones.
    """
    if fmt == "parquet":
        schema = grown_schema(spark, root, schema)
    reader = spark.read.schema(schema).format(fmt).option("basePath", root)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(root).select(*map(quoted, schema.fieldNames()))


def quoted(name: str) -> str:
    """A column name for ``select``, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def _other_columns(spark: SparkSession, root: str, path: str) -> list[T.StructField]:
    """Every column in the Parquet files under ``path``, from their footers."""
    try:
        return spark.read.option("basePath", root).option("mergeSchema", "true").parquet(path).schema.fields
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return []


def _folder_value(path: str, key: str) -> str | None:
    found = re.search(rf"(?:^|/){key}=([^/]+)/", path)
    return found and found[1]


def read_event_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Events of single Parquet files under ``year=/month=`` folders, undeclared columns included.

    Takes the files' addresses as ``_metadata.file_path`` gives them.  Each month's files are
    read with their folder as a constant, so a filter on one month opens no other files.
    """
    months: dict[tuple[str | None, ...], list[str]] = {}
    for file in files:
        months.setdefault(tuple(_folder_value(file, c) for c in schemas.PARTITION_COLUMNS), []).append(file)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (_folder_events(spark, part, folder) for folder, part in months.items()),
    )


def _folder_events(spark: SparkSession, files: list[str], folder: tuple[str | None, ...]) -> DataFrame:
    df = spark.read.option("mergeSchema", "true").parquet(*map(unquote, files))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.EVENT_DATA_SCHEMA if f.name not in df.columns}
    values = zip(schemas.PARTITION_COLUMNS, folder, strict=True)
    folders = {c: F.lit(value).cast("string") for c, value in values if c not in df.columns}
    others = [quoted(c) for c in df.columns if c not in schemas.EVENT_COLUMNS]
    return df.withColumns(missing | folders).select(*schemas.EVENT_COLUMNS, *others)


def read_bronze(
    spark: SparkSession, root: str, fmt: str = "parquet", year: str | None = None, month: str | None = None
) -> DataFrame:
    """Bronze events from a ``year=/month=`` tree of Parquet or headered (gzip) CSV files.

    The schema is declared, never inferred, so ``event_time`` stays text and
    ``month`` keeps its leading zero.  With a year and month, only that
    folder is read.  Columns of Parquet files beyond the declared ones follow
    them; finding those reads the footer of each file, so name the month where
    only one is needed.
    """
    schema, options = schemas.EVENT_SCHEMA, {}
    if fmt == "csv":
        options = {"header": "true", **BRONZE_FILE_READ_OPTIONS}
    else:
        path = root if year is None else f"{root.rstrip('/')}/year={year}/month={month}"
        schema = with_others(schema, _other_columns(spark, root, path))
    df = read_partitioned(spark, root, schema, fmt, options)
    return df if year is None else read_month(df, year, month)


def folder_months(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The ``year=/month=`` folders under ``root`` that hold files of any kind, oldest first; no file is opened."""
    files = spark.read.format("binaryFile").option("basePath", root).option("recursiveFileLookup", "true").load(root)
    path = F.col("path")
    months = files.select(folder_part(path, "year").alias("year"), folder_part(path, "month").alias("month")).distinct()
    return sorted(tuple(r) for r in months.where("year is not null and month is not null").collect())


def file_manifest(events: DataFrame) -> DataFrame:
    """Per (year, month) folder and file (by name) of a Bronze frame: rows and bytes on storage.

    One scan that reads no event columns (each file's rows are counted from
    its file metadata column), grouped per file, so the result is one row per
    file however large the files are.
    """
    meta = events.select(
        "year", "month", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes")
    )
    return meta.groupBy("year", "month", "file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes")
    )

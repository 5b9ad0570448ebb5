"""The columns that a table has gathered beyond its declared ones.

Shops add columns over time.  Each load first notes the columns that its rows
bring, in a small append-only list inside the table's folder; files of earlier
months stay as they are.  Readers ask for all noted columns at once, and a file
without one of them gives nulls.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakegate.session import few_rows

LIST_SCHEMA = "noted_at long, position int, name string, type string"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet folder, or no rows when nothing has been written there yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _list_path(root: str) -> str:
    return f"{root.rstrip('/')}/_columns"


def noted_columns(spark: SparkSession, root: str) -> list[T.StructField]:
    """All columns that loads have noted for the table at ``root``, oldest first."""
    fields: dict[str, T.StructField] = {}
    for row in sorted(read_if_present(spark, _list_path(root), LIST_SCHEMA).collect()):
        data_type = T._parse_datatype_json_value(json.loads(row.type))
        fields.setdefault(row.name.lower(), T.StructField(row.name, data_type, True))
    return list(fields.values())


def grown_schema(spark: SparkSession, root: str, declared: T.StructType) -> T.StructType:
    """The declared columns in their order, then the others that the table has gathered."""
    return with_others(declared, noted_columns(spark, root))


def with_others(declared: T.StructType, found: list[T.StructField]) -> T.StructType:
    names = {f.name.lower() for f in declared}
    return T.StructType(declared.fields + [f for f in found if f.name.lower() not in names])


def note_columns(spark: SparkSession, root: str, written: T.StructType) -> None:
    """Note the columns of rows about to be written; raise when one has another type than before."""
    known = {f.name.lower(): f.dataType for f in noted_columns(spark, root)}
    for field in written:
        if known.get(field.name.lower(), field.dataType) != field.dataType:
            had = known[field.name.lower()].simpleString()
            raise ValueError(f"column {field.name} of {root} is {had}, not {field.dataType.simpleString()}")
    new = [f for f in written if f.name.lower() not in known]
    if new:
        now = time.time_ns()
        rows = [(now, i, f.name, f.dataType.json()) for i, f in enumerate(new)]
        few_rows(spark, rows, LIST_SCHEMA).write.mode("append").parquet(_list_path(root))

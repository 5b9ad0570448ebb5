"""Writing several months at once keeps a file open per month, without sorting the rows first."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F
from lakegate.sinks.partitions import OPEN_MONTHS, replace_month

from . import fixture as FX

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _events_noting_open_files(spark):
    open_files = F.udf(lambda: TaskContext.get().getLocalProperty(SETTING) or "sorted")
    return FX.events(spark).withColumn("brand", open_files())


def test_a_replaced_month_is_not_sorted(spark, tmp_path):
    before = spark.conf.get(SETTING)
    replace_month(_events_noting_open_files(spark).where("month = '10'"), str(tmp_path), "2019", "10")
    written = spark.read.parquet(str(tmp_path / "year=2019"))
    assert {r.brand for r in written.select("brand").collect()} == {str(OPEN_MONTHS)}
    assert spark.conf.get(SETTING) == before

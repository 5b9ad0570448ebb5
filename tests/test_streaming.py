"""Streams over a small landing folder: results equal the batch answer, and restarts add nothing."""

from __future__ import annotations

from lakegate.operators import quality

from . import fixture as FX


def _landing(spark, tmp_path):
    root = str(tmp_path / "bronze")
    FX.events(spark).write.partitionBy("year", "month").option("maxRecordsPerFile", 3).parquet(root)
    return root


def _names(folder, start):
    return [p.name for p in folder.glob(f"{start}*")]


def test_a_month_of_a_batch_opens_only_its_own_files(spark, tmp_path):
    from lakegate.sources.lake import read_event_files

    _landing(spark, tmp_path)
    files = [f"file://{p}" for p in (tmp_path / "bronze").rglob("*.parquet")]
    month = read_event_files(spark, files).where("month = '10'")
    assert month.count() == FX.events(spark).where("month = '10'").count()
    assert {f.split("month=")[1][:2] for f in month.inputFiles()} == {"10"}

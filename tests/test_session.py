"""Session helpers: sizing settings and the shared working folder."""

from __future__ import annotations

from lakegate.session import checkpoint_root, scale_conf, work_dir


def test_scale_conf_grows_with_input():
    small = scale_conf(10 << 20, 8)
    big = scale_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))

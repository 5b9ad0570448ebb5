"""Reading tables, storing intermediate results, and word hashing shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.session import work_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
BATCH_ROWS = 1000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; rows without an id are left out by every operator."""
    return documents.where("doc_id is not null").select("doc_id", "text")


def new_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the shared checkpoint folder; a local session without one gets its own."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakegate-"))
    return work_dir(spark, label)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run in this block hand rows to Python at most ``BATCH_ROWS`` at a time.

    Whole texts and their shingle sets are large, and both Spark and Python hold each batch in full.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, min(int(previous), BATCH_ROWS) if int(previous) > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    Later steps start from the files, so a lost executor costs a reread, not a
    recomputation of everything before.
    """
    path = new_folder(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHashes(dict):
    """Word to 64-bit hash, the same in every process; forgets all words past ``limit``."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode())
        return value

    def array(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what is made of them stays small too."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.iloc[first : first + rows]


def with_ids(documents: DataFrame, ids: DataFrame, how: str = "left_semi", small: int = 1_000_000) -> DataFrame:
    """Join documents with a table of one row per ``doc_id``.

    Up to ``small`` ids are counted and broadcast, so texts are not shuffled;
    more of them take a shuffle join.
    """
    ids = stored(ids, "ids")
    joined = documents.join(F.broadcast(ids) if ids.count() <= small else ids, "doc_id", how)
    return joined.select(documents.columns) if how in ("left_semi", "left_anti") else joined

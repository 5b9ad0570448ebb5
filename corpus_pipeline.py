"""From raw documents to packed training sequences, one stage after the other.

Each stage gets the documents that the one before it kept and decides over all
of them.  Its result is written as Parquet and read again, so a failed run can
be continued from the last finished stage, and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.llm.common import read, stored, with_ids
from lakegate.llm.decontamination import find_leaks
from lakegate.llm.exact_dedup import exact_duplicates
from lakegate.llm.near_duplicates import near_duplicates
from lakegate.llm.packing import pack, token_pieces
from lakegate.llm.quality import resample


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return with_ids(docs, dropped.select("doc_id").distinct(), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality resampling, aimed at those labelled as good, does not draw."""
    return without(docs, resample(docs, read(spark, sf_dir, "labels").where("quality = 1")).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the largest id, and one row of it."""
    found = stored(exact_duplicates(docs), "exact")
    kept = without(docs, found.where("not kept"))
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated).union(with_ids(kept, repeated).dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and place every piece in a training sequence."""
    return pack(stored(token_pieces(docs), "pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

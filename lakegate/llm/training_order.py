"""Token sequences written to disk in the order in which training reads them.

Texts are tokenized and joined into fixed-length sequences.  A keyed
permutation gives every sequence its own slot in the training order, and each
shard file holds a range of slots as records of one size.  A training run reads
the files front to back, and resumes at any slot by seeking to its record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import MIX, mixed, new_folder, read, slices, stored, texts
from lakegate.llm.tokens import TokenEncoder, default_vocabulary

#: Records end in one more 16-bit zero, the shard writer's separator.
RECORD_END = "\0\0"


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` puts each index.

    A Feistel network permutes the smallest power of four that covers ``size``;
    results past the end are sent through again until they fall inside.
    """
    half = np.uint64(max(1, (size - 1).bit_length() + 1 >> 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            secret = np.uint64((key * (2 * r + 1) + r) % 2**64)
            left, right = right, left ^ (mixed(right * MIX + secret) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _lengths(vocabulary: str):
    """Place and length of each document in its partition's token stream."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, at, part = TokenEncoder(vocabulary, marks=False), 0, TaskContext.get().partitionId()
        for batch in slices(batches):
            sizes = np.array(encoder.lengths([t or "" for t in batch["text"]]), np.int64) + 1
            ends = at + np.cumsum(sizes)
            at = int(ends[-1]) if len(ends) else at
            yield pd.DataFrame({"part": part, "doc_id": batch["doc_id"], "start": ends - sizes, "length": sizes})

    return measure


def _records(vocabulary: str, length: int, end_id: int, firsts: dict[int, int], counts: dict[int, int], total: int, key: int):
    """A partition's token stream cut into sequences, each with its slot; the last one is filled with ``end_id``."""
    end = np.uint16(end_id).astype("<u2").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        encoder, rest, made = TokenEncoder(vocabulary, marks=False), b"", 0

        def numbered(stream: bytes) -> pd.DataFrame:
            n = len(stream) // (2 * length)
            slots = permuted(firsts[part] + made + np.arange(n), total, key)
            return pd.DataFrame({"slot": slots, "record": [stream[2 * length * i : 2 * length * (i + 1)] for i in range(n)]})

        for batch in batches:
            for first in range(0, len(batch), 1000):
                part_texts = [t or "" for t in batch["text"][first : first + 1000]]
                stream = rest + b"".join(np.frombuffer(i, "<u4").astype("<u2").tobytes() + end for i in encoder.encode(part_texts))
                whole = len(stream) // (2 * length) * 2 * length
                rest = stream[whole:]
                if whole:
                    out = numbered(stream[:whole])
                    made += len(out)
                    yield out
        if rest:
            yield numbered(rest + end * (length - len(rest) // 2))
            made += 1
        if made != counts.get(part, 0):
            raise RuntimeError("the documents changed while they were being written; store them as a table first")

    return cut


def write_training_order(
    documents: DataFrame,
    folder: str,
    key: int,
    length: int = 1024,
    shard_sequences: int = 16_384,
    end_id: int = 50_256,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write shards to ``folder`` and return where each document's tokens are.

    File ``part-<shard>`` holds slots from ``shard * shard_sequences`` on; a
    record is ``length`` little-endian 16-bit ids and one zero.  Every document
    ends with ``end_id``, also an empty or null one; the same mark written in a text stays text.  Per row and sequence it
    reaches: ``doc_id, piece, slot, offset, length, shard, byte_offset``.

    ``documents`` must come straight from files: it is read twice, to count and
    to write, and rows have to come in the same partitions.
    """
    vocabulary = vocabulary or default_vocabulary()
    spark, rows = documents.sparkSession, texts(documents)
    extents = stored(rows.mapInPandas(_lengths(vocabulary), "part int, doc_id long, start long, length long"), "extents")
    ends = extents.groupBy("part").agg(F.max(F.col("start") + F.col("length")).alias("n")).orderBy("part").collect()
    counts = {r.part: -(-r.n // length) for r in ends}
    total = sum(counts.values())
    firsts = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist(), strict=False))
    if total:
        shards = -(-total // shard_sequences)
        records = rows.mapInPandas(
            _records(vocabulary, length, end_id, firsts, counts, total, key), "slot long, record binary"
        )
        (
            records.repartitionById(shards, (F.col("slot") / shard_sequences).cast("int"))
            .sortWithinPartitions("slot")
            .select(F.col("record").cast("string").alias("value"))
            .write.option("lineSep", RECORD_END)
            .option("compression", "none")
            .text(folder)
        )
    first = spark.createDataFrame(list(firsts.items()) or [(0, 0)], "part int, first long")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    def place(c: str) -> Column:
        return F.floor(F.col(c) / length)

    pieces = (
        extents.withColumn("last", F.col("start") + F.col("length") - 1)
        .select("*", F.posexplode(F.sequence(place("start"), place("last"))).alias("piece", "sequence"))
        .withColumn("begin", F.greatest("start", F.col("sequence") * length))
        .withColumn("stop", F.least(F.col("last") + 1, (F.col("sequence") + 1) * length))
        .join(first, "part")
        .withColumn("slot", slot(F.col("first") + F.col("sequence")))
    )
    return pieces.select(
        "doc_id",
        "piece",
        "slot",
        (F.col("begin") % length).cast("int").alias("offset"),
        (F.col("stop") - F.col("begin")).cast("int").alias("length"),
        F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard"),
        (F.col("slot") % shard_sequences * (2 * length + len(RECORD_END)) + F.col("begin") % length * 2).alias("byte_offset"),
    )


def read_shard(spark: SparkSession, folder: str, shard: int, length: int = 1024) -> np.ndarray:
    """One shard's sequences in training order, a row each."""
    data = spark.read.format("binaryFile").load(f"{folder}/part-{shard:05d}-*").select("content").first()[0]
    return np.frombuffer(data, "<u2").reshape(-1, length + 1)[:, :length]


def training_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in training order and return where each one is."""
    return write_training_order(read(spark, tables_dir, "documents"), new_folder(spark, "training-order"), key=20_240_607)

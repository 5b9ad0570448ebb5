"""Finding benchmark passages in training documents despite changed words.

Spaced seeds hash a window of words but skip some positions, so a window still
matches when only skipped words differ.  Seeds of documents are joined with
those of the benchmark, and around each hit the two texts are compared word by
word.  Items too short for that are looked up whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import MIX, WordHashes, mixed, read, stored, texts, with_ids

#: Words with a 1 are hashed, those with a 0 may differ.  Any stretch with 12 equal words, and four in five equal, has a hit.
SEEDS = ("1111011", "1010100111", "11000010111")
SLOTS = 1 << 22
_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def seed_hashes(hashes: np.ndarray, seed: str) -> np.ndarray:
    """The hash of a seed at every word position with a whole window."""
    count = max(0, len(hashes) - len(seed) + 1)
    total = np.full(count, int(seed, 2), np.uint64)
    for i, used in enumerate(seed):
        if used == "1":
            total = total * MIX + hashes[i : i + count]
    return mixed(total)


def _item_seeds(least: int):
    """Rows ``id, position, seed, whole`` of benchmark items; ``whole`` is the length of an item under ``least`` words, else 0."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                found = hashes.array(words(text))
                whole = len(found) if len(found) < least else 0
                for seed in ["1" * whole] if whole else SEEDS if len(found) else ():
                    rows += [(key, at, value, whole) for at, value in enumerate(seed_hashes(found, seed).view(np.int64).tolist())]
            if rows:
                yield pd.DataFrame(rows, columns=["id", "position", "seed", "whole"])

    return cut


def _document_seeds(slots: np.ndarray, lengths: list[int]):
    """Rows ``id, position, seed`` of hashes whose slot is taken; windows as long as short items count once per text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            keys, positions, seeds = [], [], []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                found = hashes.array(words(text))
                for seed in [*SEEDS, *("1" * n for n in lengths)]:
                    values = seed_hashes(found, seed)
                    at = np.flatnonzero(slots[values & np.uint64(SLOTS - 1)])
                    if "0" not in seed:
                        at = at[np.unique(values[at], return_index=True)[1]]
                    keys.append(np.full(len(at), key))
                    positions.append(at)
                    seeds.append(values[at].view(np.int64))
            if sum(map(len, keys)):
                columns = {"id": keys, "position": positions, "seed": seeds}
                yield pd.DataFrame({name: np.concatenate(parts) for name, parts in columns.items()})

    return cut


def longest_overlap(a: np.ndarray, b: np.ndarray, shift: int, agreement: float) -> tuple[int, int, int]:
    """The stretch of ``b`` laid on ``a`` at ``shift`` with most equal words and at least that share of them.

    Returns start and end in ``a`` and the number of equal words.
    """
    first, last = max(0, shift), min(len(a), shift + len(b))
    same = a[first:last] == b[first - shift : last - shift]
    best = (first, first, 0)
    ends = np.flatnonzero(same)
    if not len(ends):
        return best
    # A stretch from i to j qualifies when its gain (1 - agreement for an equal word, -agreement for another) isn't negative.
    gain = np.concatenate([[0.0], np.cumsum(same - agreement)])
    equal = np.concatenate([[0], np.cumsum(same)])
    lowest = np.minimum.accumulate(gain[:-1])
    for end in ends[::-1] + 1:
        if equal[end] <= best[2]:
            break
        start = int(np.searchsorted(-lowest[:end], -gain[end] - 1e-9))
        if start < end and equal[end] - equal[start] > best[2]:
            best = (first + start, first + int(end), int(equal[end] - equal[start]))
    return best


def _compare(agreement: float, least: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            last: tuple[object, np.ndarray] = (None, np.zeros(0))
            for doc_id, text, item_id, item, shifts in batch.itertuples(index=False, name=None):
                if last[0] is not text:
                    last = (text, hashes.array(words(text)))
                passage = hashes.array(words(item))
                start, end, equal = max((longest_overlap(last[1], passage, int(s), agreement) for s in shifts), key=lambda x: x[2])
                if equal >= min(least, len(passage)):
                    rows.append((doc_id, item_id, start, end, equal, equal / len(passage)))
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "end_word", "equal_words", "item_share"])

    return check


def find_leaks(documents: DataFrame, benchmark: DataFrame, agreement: float = 0.8, least: int = 12) -> DataFrame:
    """One row per document and benchmark item that overlap: where, and how much of the item.

    They overlap when some aligned stretch has ``least`` equal words, and at
    least ``agreement`` of its words are equal; an item of fewer words has to
    occur whole.  All overlaps are found for the default values and above.
    Words are compared in lower case and without punctuation.  Texts without
    words match nothing; equal benchmark items are each reported; repeated rows
    of a document are reported once.
    """
    items = benchmark.where("item_id is not null").groupBy("item_id").agg(F.max("text").alias("item"))
    kind = "id long, position int, seed long"
    named = items.select(F.col("item_id").alias("id"), F.col("item").alias("text"))
    wanted = stored(named.mapInPandas(_item_seeds(least), f"{kind}, whole int"), "seeds")
    lengths = [r[0] for r in wanted.where("whole > 0").select("whole").distinct().collect()]
    slots = np.zeros(SLOTS, bool)  # a fixed size, whatever the benchmark's
    slots[[r[0] for r in wanted.select(F.col("seed").bitwiseAND(SLOTS - 1)).distinct().collect()]] = True
    hits = texts(documents).withColumnRenamed("doc_id", "id").mapInPandas(_document_seeds(slots, lengths), kind)
    shifts = (
        hits.join(wanted.select(F.col("id").alias("item_id"), F.col("position").alias("at"), "seed"), "seed")
        .groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(F.collect_set(F.col("position") - F.col("at")).alias("shifts"))
    )
    shifts = stored(shifts, "hits")
    found = with_ids(texts(documents), shifts.select("doc_id").distinct()).dropDuplicates(["doc_id"])
    pairs = found.join(shifts, "doc_id").join(items, "item_id").select("doc_id", "text", "item_id", "item", "shifts")
    return pairs.mapInPandas(
        _compare(agreement, least),
        "doc_id long, item_id long, start_word int, end_word int, equal_words int, item_share double",
    )


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))

"""Packing documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; everything else stays whole.  Groups
of pieces are packed apart from each other by best-fit decreasing, and a lower
bound from dual-feasible functions tells whether a group could need fewer
sequences.  Groups that could give the pieces of their unfilled sequences back;
those are dealt into new groups and packed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read, slices, stored, texts
from lakegate.llm.tokens import TokenEncoder, default_vocabulary

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    documents: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``; only a first piece is shorter.

    A null text counts as empty: it becomes one piece holding only the end token.
    """
    vocabulary = vocabulary or default_vocabulary()
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(vocabulary)
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode([t or "" for t in batch["text"]]), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, crc32(memoryview(ids)[4 * a : 4 * b]))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(documents).mapInPandas(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need, the best over a family of dual-feasible functions.

    Function k counts a length over capacity - k as a whole bin, one under k as
    nothing and any other as itself; no feasible bin sums to more than one bin.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    items = np.concatenate([[0], np.cumsum(count)])
    volume = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    k = np.arange(capacity // 2 + 1)
    large = items[-1] - items[capacity - k + 1]
    middle = volume[capacity - k + 1] - volume[k]
    return int((large + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first into the fullest bin with room; also each bin's free space."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has r tokens free
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = room - length
        if free[b]:
            with_room[free[b]].append(b)
            rooms |= 1 << free[b]
    return bins, offsets, np.array(free, np.int64)


def _placer(columns: list[str], capacity: int, round_no: int, last: bool):
    def place(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        proven = len(free) <= fewest_bins(lengths, capacity)
        first = round_no << 58 | int(key[0]) << 20
        return group[columns].assign(sequence_id=first + bins, offset=offsets, final=last | proven | (free[bins] == 0))

    return place


def pack(pieces: DataFrame, capacity: int = 1024, group_rows: int = 20_000, max_rounds: int = 4) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; all columns of ``pieces`` stay.

    ``pieces`` needs ``doc_id, piece, length`` with lengths from 1 to
    ``capacity``.  A group whose sequence count meets its lower bound is final,
    as are full sequences; other pieces are exchanged between groups until one
    group is left or ``max_rounds`` have passed.  An empty table stays empty.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    columns = pieces.columns
    todo, done = pieces, []
    for round_no in range(max_rounds):
        groups = -(-todo.count() // group_rows)
        if round_no and not groups:
            break
        last = groups <= 1 or round_no == max_rounds - 1

        order = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_no)), F.lit(max(1, groups)))
        packed = stored(
            todo.groupBy(order.alias("group")).applyInPandas(
                _placer(columns, capacity, round_no, last), f"{schema}, sequence_id long, offset long, final boolean"
            ),
            "packed",
        )
        done.append(packed.where("final").drop("final"))
        if last:
            break
        todo = packed.where("not final").select(columns)
    return reduce(DataFrame.unionAll, done)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in 1024-token sequences."""
    return pack(stored(token_pieces(read(spark, tables_dir, "documents")), "pieces"))

"""The tree of shared conversation beginnings, from sorted conversations.

Each conversation becomes a string of fixed-width turn codes.  In sorted order,
the conversations that share a beginning stand side by side, and the number of
turns that neighbours share tells where each run starts and ends.  Every
beginning finds its run by itself: a binary search to the left and to the right
over a sparse table of range minima.  Sorted blocks are worked on apart; only
beginnings that reach over a block's edge are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.common import partitions, stored

CODE = 20  # bytes of a turn's code: 16 of a hash of role and text, 4 for the text's length
ID_RANGE = 4096  # neighbouring conversation ids whose text is joined before it is sent on
NO_MEMBERS = sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, open boolean, node binary, parent binary"
)


class RangeMinimum:
    """Minimum of any range of ``values``, from tables of ranges whose widths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 1 << len(self.levels) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum over ``first..last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The end (excluded) of the longest range from ``start`` on whose values are all ``>= least``."""
        place = start.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            fits = place < len(level)
            fits[fits] = level[place[fits]] >= least[fits]
            place[fits] += 1 << k
        return place

    def reach_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place of the longest range up to ``start`` (excluded) whose values are all ``>= least``."""
        place = start.copy()
        for k in reversed(range(len(self.levels))):
            before = place - (1 << k)
            fits = before >= 0
            fits[fits] = self.levels[k][before[fits]] >= least[fits]
            place[fits] = before[fits]
        return place


def shared_turns(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each sequence but the first, how many first turns it shares with the one before."""
    sizes = np.diff(offsets)
    compared = np.minimum(sizes[:-1], sizes[1:])
    starts = np.cumsum(compared) - compared
    step = np.arange(compared.sum()) - np.repeat(starts, compared)
    differs = (codes[np.repeat(offsets[:-2], compared) + step] != codes[np.repeat(offsets[1:-1], compared) + step]).any(axis=1)
    shared = compared.copy()
    pair = np.repeat(np.arange(len(compared)), compared)[differs]
    np.minimum.at(shared, pair, step[differs])
    return shared


def _beginning_keys(sequence: bytes, depth: int) -> list[bytes]:
    """A key for each beginning of up to ``depth`` turns, the empty one first."""
    running, keys = sha256(), [sha256().digest()]
    for at in range(0, depth * CODE, CODE):
        running.update(sequence[at : at + CODE])
        keys.append(running.copy().digest())
    return keys


def _block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """Every beginning in one sorted block; the row without members is the last sequence of the block before."""
    block = block.sort_values("sequence", ignore_index=True)
    before = int(block["n_convs"].iloc[0] == 0)
    raw = b"".join(block["sequence"])
    codes = np.frombuffer(raw, np.uint8).reshape(-1, CODE)
    offsets = np.concatenate(([0], np.cumsum(block["sequence"].map(len).to_numpy(np.int64) // CODE)))
    shared = np.concatenate(([-1], shared_turns(codes.view("u4"), offsets)))[before:]
    members = block.iloc[before:]
    offsets, count = offsets[before:], len(members)
    turns = np.diff(offsets)

    chars = codes.view(">u4")[:, -1].astype(np.int64)
    passed = np.concatenate(([0], np.cumsum(chars)))

    def chars_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return passed[offsets[row] + np.maximum(depth, 0)] - passed[offsets[row]]

    # One candidate for each turn that a row doesn't share with its neighbour in this block, and the root.
    inner = shared.copy()
    inner[0] = -1
    size = turns - inner
    row = np.repeat(np.arange(count), size)
    node_at = np.cumsum(size) - size
    depth = np.arange(size.sum()) - np.repeat(node_at, size) + np.repeat(inner, size) + 1
    runs = RangeMinimum(inner[1:])
    first = runs.reach_left(row, depth)
    last = runs.reach_right(row, depth)

    everyone = members["n_convs"].to_numpy(np.int64)
    total = np.concatenate(([0], np.cumsum(everyone)))
    all_chars = chars_to(np.arange(count), turns)
    said = np.concatenate(([0], np.cumsum(everyone * all_chars)))
    new_chars = np.concatenate(([0], np.cumsum(all_chars - chars_to(np.arange(count), shared))))
    longer = np.zeros(count, np.int64)  # 1 where the sequence before is a beginning of this one
    longer[1:] = shared[1:] == turns[:-1]
    if before:
        longer[0] = shared[0] == len(block["sequence"].iloc[0]) // CODE
    longer_to = np.concatenate(([0], np.cumsum(longer)))
    continued = shared[first] >= depth  # also held by the block before

    n_convs = total[last + 1] - total[first]
    n_leaves = last + 1 - first - (longer_to[last + 1] - longer_to[first + 1]) - continued * longer[first]
    saved = said[last + 1] - said[first] - n_convs * chars_to(first, depth - 1)
    saved -= new_chars[last + 1] - new_chars[first + 1]
    saved -= all_chars[first] - chars_to(first, np.maximum(depth - 1, shared[first]))

    parent_row = runs.reach_left(row, depth - 1)
    parent = np.where(depth > 0, node_at[parent_row] + depth - 2 - inner[parent_row], 0)
    n_children = np.bincount(parent[(depth > 0) & ~continued], minlength=len(depth))
    smallest = RangeMinimum(members["conv_id"].to_numpy(np.int64)).between(first, last)
    ends = np.where(depth == turns[first], members["ends_sha256"].to_numpy()[first], None)

    # Runs at an edge may go on in the next block, so they are named by keys, for their children too.
    at_end = last == count - 1
    is_open = continued | at_end
    of_first = _beginning_keys(members["sequence"].iloc[0], int(max(shared[0], 0)))
    of_last = _beginning_keys(members["sequence"].iloc[-1], int(turns[-1]))
    keys: list[bytes | None] = [None] * len(depth)
    for i in np.flatnonzero(is_open):
        keys[i] = (of_last if at_end[i] else of_first)[depth[i]]
    return pd.DataFrame(
        {
            "conv_id": smallest,
            "depth": depth,
            "parent_conv_id": pd.Series(smallest[parent], dtype="Int64").mask(depth == 0),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved_tokens": saved,
            "ends_sha256": ends,
            "open": is_open,
            "node": keys,
            "parent": [keys[p] if d else None for p, d in zip(parent, depth, strict=True)],
        }
    )


def _member_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sequence from its runs of conversation ids, which arrive in order."""
    current, ids, least, count = None, sha256(), 0, 0
    for batch in batches:
        done = []
        for sequence, text, smallest, n in zip(batch["sequence"], batch["ids"], batch["conv_id"], batch["n_convs"], strict=True):
            if sequence == current:
                ids.update(b"," + text.encode())
                count += n
                continue
            if current is not None:
                done.append((current, least, count, ids.hexdigest()))
            current, ids, least, count = sequence, sha256(text.encode()), smallest, n
        yield pd.DataFrame(done, columns=["sequence", "conv_id", "n_convs", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, least, count, ids.hexdigest())], columns=["sequence", "conv_id", "n_convs", "ends_sha256"])


def _sequences(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turn codes with its conversations: smallest id, number, and hash of all ids."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    identity = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    code = F.concat(identity, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("said"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("said")), lambda s: s["code"])
    conversations = (
        rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("sequence"))
    )
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    runs = conversations.groupBy("sequence", F.shiftright("conv_id", ID_RANGE.bit_length() - 1).alias("id_range")).agg(
        F.array_join(ids, ",").alias("ids"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    return (
        runs.repartition("sequence")
        .sortWithinPartitions("sequence", "id_range")
        .mapInPandas(_member_hashes, "sequence binary, conv_id long, n_convs long, ends_sha256 string")
    )


def prefix_tree(turns: DataFrame, conv_ids: DataFrame | None = None, block_rows: int = 100_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A beginning is the sequence of a conversation's first ``depth`` turns; the
    empty one is the root.  ``conv_id`` is the smallest conversation that starts
    with it and ``parent_conv_id`` that of the beginning one turn shorter.
    ``n_convs`` counts the conversations that start with it, ``n_children`` the
    beginnings one turn longer and ``n_leaves`` those below it that nothing
    continues.  ``saved_tokens`` adds up, over it and all below, the characters of
    the last text for each conversation but one.  ``ends_sha256`` hashes the ids of
    the conversations that end here.

    Turns are taken in order of ``turn``, null first; turns of equal number in the
    order of a hash of their content, repeated rows one after the other.  A null
    role or text counts as empty.  ``conv_ids`` may add conversations without any
    turn, which belong to the root alone.  Without conversations there is no row.
    Texts are never gathered: a conversation travels as 20 bytes a turn.
    """
    spark = turns.sparkSession
    sequences = stored(_sequences(turns, conv_ids), "sequences")
    n_blocks = max(partitions(spark), -(-sequences.count() // block_rows))
    blocks = stored(sequences.repartitionByRange(n_blocks, "sequence").withColumn("block", F.spark_partition_id()), "sorted")
    following = F.lead("block").over(Window.orderBy("block"))
    last = blocks.groupBy("block").agg(F.max("sequence").alias("sequence")).select("sequence", following.alias("block"))
    last = last.where("block is not null").withColumn("n_convs", F.lit(0).cast("long"))
    nodes = stored(
        blocks.unionByName(last, allowMissingColumns=True).groupBy("block").applyInPandas(_block_nodes, NODE), "beginnings"
    )

    whole = nodes.where("open").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in SUMS],
        F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent").alias("parent"),
    )
    whole = stored(whole, "joined-beginnings")
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("joined_parent"))
    if whole.count() <= 500_000:  # 40 bytes a row
        parents = F.broadcast(parents)
    return (
        nodes.where("not open")
        .unionByName(whole, allowMissingColumns=True)
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("joined_parent", "parent_conv_id").alias("parent_conv_id"),
            *SUMS,
            F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
        )
    )

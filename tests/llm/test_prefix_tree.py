"""The tree of shared conversation beginnings against a dictionary of all beginnings, on made-up chats."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from lakegate.llm.prefix_tree import RangeMinimum, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, parent string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = (0, 0) if children[node] else (1, 0)
        for child in children[node]:
            more, said = below(child)
            leaves, saved = leaves + more, saved + said
        return leaves, saved + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)

    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children[node]), *below(node), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_rows", [3, 40, 100_000])
def test_tree_equals_brute_force(spark, block_rows):
    """Few distinct turns, so that beginnings repeat and reach over many blocks; a third of all chats are equal."""
    rng = random.Random(block_rows)
    said = [("user", "a"), ("assistant", "é" * 7), ("user", ""), (None, None), ("", "usera"), ("system", "日本 𝄞")]
    chats = {c: [rng.choice(said) for _ in range(rng.randint(1, 6))] for c in rng.sample(range(-50, 10**6), 150)}
    chats |= {10**15 + c: [said[0], said[1]] for c in range(70)}
    chats[7] = [said[0]] * 300
    rows = [(c, None if i == 0 else i, *turn, 0, "x") for c, turns in chats.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    silent = [(c,) for c in (1, 10**12, 7)]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(silent, "conv_id long"), block_rows)
    clean = {c: [(r or "", t or "") for r, t in turns] for c, turns in chats.items()} | {1: [], 10**12: []}
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(clean | {7: clean[7]})


def test_empty_and_turnless_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).count() == 0
    (root,) = prefix_tree(none, spark.createDataFrame([(4,), (3,), (4,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, sha256(b"3,4").hexdigest())


def test_repeated_rows_stand_one_after_the_other(spark):
    rows = [(1, 2, "user", "b", 0, ""), (1, 1, "user", "a", 0, ""), (1, 1, "user", "a", 0, ""), (None, 1, "user", "a", 0, "")]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in tree) == [(0, 1), (1, 1), (2, 1), (3, 1)]


def test_reaches_and_minima_equal_a_scan():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 17, 64):
        values = rng.integers(-1, 5, size)
        table = RangeMinimum(values)
        start, least = rng.integers(0, size + 1, 50), rng.integers(-1, 6, 50)
        for s, d, right, left in zip(start, least, table.reach_right(start, least), table.reach_left(start, least), strict=True):
            assert right == next((i for i in range(s, size) if values[i] < d), size)
            assert left == next((i + 1 for i in range(s - 1, -1, -1) if values[i] < d), 0)
        if size:
            a, b = np.sort(rng.integers(0, size, (2, 50)), axis=0)
            assert table.between(a, b).tolist() == [values[i : j + 1].min() for i, j in zip(a, b, strict=True)]

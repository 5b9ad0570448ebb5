"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Shingles are ordered from rare to common, and two similar
documents must share one of the first few (their prefixes).  Documents with the
same set are one, and sets of one size with the same prefix form a group that
is joined as a whole.  Candidates are first compared with a few hubs for each
shared shingle; after that only pairs whose ends are not yet connected are left
to compare, so a large group of copies never meets itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import MIX, WordHashes, mixed, partitions, read, slices, stored, texts, with_ids
from lakegate.llm.components import connected
from lakegate.llm.quality import kth_largest

LOW = np.uint64(0xFFFFFFFF)
_FLUSH = 1_000_000


class _Words(WordHashes):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` successive words, ascending; of all words if there are fewer, of none if none.

    Words are split at ASCII white space, and A-Z are lower-cased.
    """
    words = hashes.array((text or "").encode().lower().split())
    if not len(words):
        return words
    taken = min(width, len(words))
    total = np.full(len(words) - taken + 1, taken, np.uint64)
    for i in range(taken):
        total = total * MIX + words[i : len(words) - taken + 1 + i]
    return np.unique(mixed(total))


def prefix_length(size: int, percent: int) -> int:
    """How many of the first shingles of a set must hold one of any similar set."""
    return size + (-percent * size // 100) + 1


def _shingle_counts(width: int, buckets: int):
    """Shingles of a partition by bucket, as sorted 32-bit remainders: those seen once, and others with their count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, size = _Words(), [], 0

        def parcels() -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(values >> np.uint64(32), [-(-(b << 32) // buckets) for b in range(1, buckets)])
            rows = []
            for bucket, (v, c) in enumerate(zip(np.split(values & LOW, cuts), np.split(counts, cuts), strict=True)):
                if len(v):
                    rows.append((bucket, v[c == 1].astype("<u4").tobytes(), v[c > 1].astype("<u4").tobytes(), c[c > 1].astype("<u4").tobytes()))
            return pd.DataFrame(rows, columns=["bucket", "once", "more", "times"])

        for batch in batches:
            for text in batch["text"]:
                held.append(shingles(text, hashes, width))
                size += len(held[-1])
                if size > _FLUSH:
                    yield parcels()
                    held, size = [], 0
        if size:
            yield parcels()

    return count


def _repeated(key: tuple[int], parcels: pd.DataFrame) -> pd.DataFrame:
    """The shingles of a bucket that occur in more than one document."""
    once = np.frombuffer(b"".join(parcels["once"]), "<u4")
    more = np.frombuffer(b"".join(parcels["more"]), "<u4")
    times = np.frombuffer(b"".join(parcels["times"]), "<u4")
    values, counts = np.unique(once, return_counts=True)
    values, place = np.unique(np.concatenate([values, more]), return_inverse=True)
    total = np.bincount(place, np.concatenate([counts, times]), len(values)).astype(np.int64)
    keep = total > 1
    return pd.DataFrame({"shingle": int(key[0]) << 32 | values[keep].astype(np.int64), "documents": total[keep]})


class _Order:
    """Shingle keys of a set from rare to common: common ones come last, by count, all others by hash."""

    def __init__(self, common: np.ndarray, buckets: int):
        self.sorter = np.argsort(common)
        self.common, self.buckets = common[self.sorter], np.uint64(buckets)

    def first(self, found: np.ndarray, count: int) -> np.ndarray:
        keys = ((found >> np.uint64(32)) * self.buckets >> np.uint64(32) << np.uint64(32) | found & LOW).astype(np.int64)
        if not len(self.common):
            return keys[:count]
        at = np.minimum(np.searchsorted(self.common, keys), len(self.common) - 1)
        is_common = self.common[at] == keys
        rare = keys[~is_common]
        if len(rare) >= count:
            return rare[:count]
        return np.concatenate([rare, keys[is_common][np.argsort(-self.sorter[at[is_common]], kind="stable")]])[:count]


def _describe(width: int, percent: int, order: _Order):
    """Per document the size of its set, a fingerprint of the set, and one of its prefix and size."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Words()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text, hashes, width)
                prefix = order.first(found, prefix_length(len(found), percent))
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), xxhash.xxh3_128_digest(prefix.tobytes() + bytes(str(len(found)), "ascii"))))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "set_id", "prefix_id"])

    return describe


def _prefixes(width: int, percent: int, order: _Order):
    """The prefix of each document's set, with the place of every shingle in it."""

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Words()
        for batch in slices(batches):
            sets = [shingles(text, hashes, width) for text in batch["text"]]
            keys = [order.first(s, prefix_length(len(s), percent)) if len(s) else np.zeros(0, np.int64) for s in sets]
            counts = [len(k) for k in keys]
            if sum(counts):
                yield pd.DataFrame(
                    {
                        "shingle": np.concatenate(keys),
                        "leader": np.repeat(batch["doc_id"].to_numpy(), counts),
                        "place": np.concatenate([np.arange(n) for n in counts]),
                        "size": np.repeat([len(s) for s in sets], counts),
                        "members": np.repeat(batch["members"].to_numpy(), counts),
                    }
                )

    return post


def _telling_shingles(postings: DataFrame) -> DataFrame:
    """Of shingles posted by exactly the same leaders, the one that comes first in all of them.

    A shingle of one leader tells only about its own group.  The group's first
    shingle is kept if there are members that were not compared with each other.
    """
    first = F.min(F.struct("leader", "place", "members")).alias("first")
    posters = [F.bit_xor(F.xxhash64("leader", F.lit(seed))).alias(f"posters_{seed}") for seed in (1, 2)]
    lists = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), first, *posters)
    lists = lists.where("n > 1 or first.place = 0 and first.members > 2")
    same = lists.groupBy("n", "first.leader", "posters_1", "posters_2")
    return same.agg(F.min(F.struct("first.place", "shingle")).alias("one")).select("one.shingle")


def _reach(percent: int) -> Column:
    """Size of the largest set that can be similar to one whose first common shingle is at ``place``."""
    return F.expr(f"(size - place) * {100 + percent} div {percent} - size").alias("reach")


def _size_band(size: str) -> Column:
    """Number of the band of sizes, each 4 % wide, that a size is in."""
    return F.floor(F.log(F.col(size)) / F.log(F.lit(1.04)))


def _still_apart(entries: DataFrame) -> DataFrame:
    """Pairs ``a, b`` from ``entries(shingle, component, id, size, reach)`` that may be similar but are not connected.

    The smaller set of a pair is looked up in each band of sizes that it can
    reach, and whole components are compared before their members.
    """
    part = ["shingle", "band", "component"]
    bands = F.explode(F.sequence(_size_band("size"), _size_band("reach"))).alias("band")
    smaller = entries.where("reach >= size").select("*", bands)
    larger = entries.select("*", _size_band("size").alias("band"))
    bounds = [F.min("size").alias("least"), F.max("reach").alias("furthest")]
    parts_a = smaller.groupBy(part).agg(*bounds).toDF("shingle", "band", "component_a", "least_a", "furthest_a")
    parts_b = larger.groupBy(part).agg(*bounds).toDF("shingle", "band", "component_b", "least_b", "furthest_b")
    apart = parts_a.join(parts_b, ["shingle", "band"]).where(
        "component_a != component_b and least_a <= furthest_b and least_b <= furthest_a"
    )
    side_a = smaller.toDF("shingle", "component_a", "a", "size_a", "reach_a", "band")
    side_b = larger.toDF("shingle", "component_b", "b", "size_b", "reach_b", "band")
    return (
        apart.join(side_a, ["shingle", "band", "component_a"])
        .where("size_a <= furthest_b and least_b <= reach_a")
        .join(side_b, ["shingle", "band", "component_b"])
        .where("size_a <= size_b and size_b <= reach_a and size_a <= reach_b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _sets(width: int):
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Words()
        for batch in slices(batches):
            yield pd.DataFrame({"id": batch["doc_id"], "found": [shingles(t, hashes, width).tobytes() for t in batch["text"]]})

    return collect


def _similar(percent: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["found_a"], batch["found_b"], strict=True):
                both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return check


def verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of documents whose shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = with_ids(documents, ids).mapInPandas(_sets(width), "id long, found binary")
    left = sets.select(F.col("id").alias("a"), F.col("found").alias("found_a"))
    right = sets.select(F.col("id").alias("b"), F.col("found").alias("found_b"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(_similar(percent), "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75, most_common: int = 200_000) -> DataFrame:
    """Per row ``doc_id, n_shingles, component_id``.

    Two documents are linked when 100 * shared >= ``percent`` * all of their
    distinct shingles; ``component_id`` is the smallest id reachable by links.
    Null, empty and blank texts have no shingles and no links.  Repeated rows of a document get the same component.

    Up to ``most_common`` shingles are sent to all tasks to order the sets.  That
    bounds the list, not the result: any order finds the same links.
    """
    documents = texts(documents)
    buckets = 4 * partitions(documents.sparkSession)
    counted = documents.select("text").mapInPandas(
        _shingle_counts(width, buckets), "bucket int, once binary, more binary, times binary"
    )
    repeated = stored(counted.groupBy("bucket").applyInPandas(_repeated, "shingle long, documents long"), "repeated")
    often = repeated.where("documents >= 10")
    if often.count() > most_common:
        often = often.where(F.col("documents") > kth_largest(often, "documents", most_common))
    top = often.toPandas().sort_values(["documents", "shingle"], ascending=[False, True])
    order = _Order(top["shingle"].to_numpy(np.int64), buckets)

    kind = "doc_id long, size long, set_id binary, prefix_id binary"
    described = stored(documents.mapInPandas(_describe(width, percent, order), kind), "described")
    first = described.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("prefix_id").alias("prefix_id"))
    sets = stored(first, "sets")
    leaders = sets.groupBy("prefix_id").agg(F.min("id").alias("leader"), F.first("size").alias("size"))
    members = stored(sets.join(leaders.select("prefix_id", "leader"), "prefix_id").select("leader", "id", "size"), "members")

    groups = members.groupBy(F.col("leader").alias("doc_id")).agg(F.count(F.lit(1)).alias("members"))
    posted = with_ids(documents, groups, "inner").dropDuplicates(["doc_id"])
    posted = posted.mapInPandas(_prefixes(width, percent, order), "shingle long, leader long, place int, size int, members long")
    postings = stored(posted.join(repeated.select("shingle"), "shingle", "left_semi"), "posted")
    postings = stored(postings.join(_telling_shingles(postings), "shingle", "left_semi"), "postings")

    postings = postings.select("shingle", "leader", "size", _reach(percent))
    posting = F.struct("leader", "size", "reach")
    hubs = postings.groupBy("shingle").agg(
        F.min(posting).alias("first"), F.max(posting).alias("last"), F.min_by(posting, F.xxhash64("leader")).alias("any")
    )
    met = postings.join(hubs.where("first != last"), "shingle")
    met = met.select("leader", "size", "reach", F.explode(F.array("first", "last", "any")).alias("hub"))
    near = met.where("leader != hub.leader and size <= hub.reach and hub.size <= reach")
    near = near.select(F.least("leader", "hub.leader").alias("a"), F.greatest("leader", "hub.leader").alias("b"))
    near = stored(near.union(members.where("leader != id").select("leader", "id")).distinct(), "near")
    links = stored(verified(near, documents, width, percent), "verified")
    found = stored(connected(links), "components")

    entries = postings.join(members.select("leader", "id"), "leader").join(found, "id", "left")
    component = F.coalesce("component", "id").alias("component")
    entries = stored(entries.select("shingle", component, "id", "size", "reach"), "entries")
    rest = _still_apart(entries).join(near, ["a", "b"], "left_anti")
    more = stored(verified(stored(rest, "rest"), documents, width, percent), "verified")
    if not more.isEmpty():
        found = stored(connected(links.union(more)), "components")

    names = sets.join(found, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return described.join(names, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicates(read(spark, tables_dir, "documents"))

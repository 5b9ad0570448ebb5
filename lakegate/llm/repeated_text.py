"""Removing passages that occur more than once anywhere in the corpus.

Every byte inside a string of ``WINDOW`` bytes that also starts elsewhere is
removed.  Such strings share their anchor, the byte gram in them with the
smallest hash, so only surroundings of grams that occur twice are compared.
Surroundings that are equal as a whole are settled by counting.  The others are
grouped by gram, and each group sorts its suffixes by bucket-pointer
refinement until equal strings of ``WINDOW`` bytes are left in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import mixed, read, stored, texts, with_ids

WINDOW = 200
GRAM = 64
#: Bytes before an anchor that a window holding it can reach.
REACH = WINDOW - GRAM
SPANS = "doc_id long, start int, stop int"
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_STEP = mixed(np.arange(1001, 1007, dtype=np.uint64)) | np.uint64(1)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` successive values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    return best(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window of ``data``; ties all count."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, size = _BYTE[np.frombuffer(data, np.uint8)], 1
    for step in _STEP:
        grams = grams[:-size] * step + grams[size:]
        size *= 2
    grams = mixed(grams)
    smallest = _sliding(np.minimum, grams, REACH + 1)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, smallest, edge]), REACH + 1) == grams)
    return at, grams[at]


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each anchor with a hash of its surroundings, all that a window holding it can cover."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            ids, places, grams, around = [], [], [], []
            part = batch[first : first + 1000]
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                data = (text or "").encode()
                at, found = anchors(data)
                if len(at):
                    ids.append(np.full(len(at), doc_id))
                    places.append(at)
                    grams.append(found.view(np.int64))
                    around += [xxhash.xxh3_64_intdigest(data[max(0, i - REACH) : i + WINDOW], min(i, REACH)) for i in at.tolist()]
            if ids:
                columns = {"gram": grams, "doc_id": ids, "place": places}
                out = pd.DataFrame({name: np.concatenate(parts) for name, parts in columns.items()})
                yield out.assign(around=np.array(around, np.uint64).view(np.int64))


def _cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            rows = []
            for doc_id, text, found in batch[["doc_id", "text", "found"]][first : first + 200].itertuples(index=False, name=None):
                data = text.encode()
                rows += [(f["gram"], doc_id, max(0, f["place"] - REACH), data[max(0, f["place"] - REACH) : f["place"] + WINDOW]) for f in found]
            yield pd.DataFrame(rows, columns=["gram", "doc_id", "begin", "data"])


def refined_buckets(text: np.ndarray, room: np.ndarray, depth: int) -> np.ndarray:
    """A bucket pointer for each suffix of ``text``; suffixes share it when their first ``depth`` bytes are equal.

    ``room`` is how far each suffix may reach; pointers of those with less than
    ``depth`` mean nothing, and they leave the sorts as soon as they are too short.

    The first buckets hold suffixes with the same 8 bytes.  Each refinement
    sorts the suffixes of every larger bucket by the pointer of the suffix that
    starts where the known prefix ends, which doubles what is known.  Suffixes
    alone in their bucket are done, and their pointers serve all later sorts.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.zeros(len(text), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(text)]
    pointer = np.zeros(len(text) + depth, np.int64)
    live, known = np.flatnonzero(room >= 8), 8
    keys, base = keys[live], np.zeros(len(live), np.int64)
    while True:
        order = np.argsort(keys)
        live, keys, base = live[order], keys[order], base[order]
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        heads = np.flatnonzero(fresh)
        parents = np.flatnonzero(np.concatenate([[True], base[1:] != base[:-1]]))
        head = heads[np.cumsum(fresh) - 1]
        parent = parents[np.searchsorted(parents, head, side="right") - 1]
        pointer[live] = base + head - parent + (1 if known == 8 else 0)
        if known == depth:
            return pointer[: len(text)]
        shared = np.diff(np.append(heads, len(live)))[np.cumsum(fresh) - 1] > 1
        further = min(known, depth - known)
        live = live[shared]
        live = live[room[live] >= known + further]
        if not len(live):
            return pointer[: len(text)]
        base = pointer[live]
        keys = base << 32 | pointer[live + further]
        known += further


def _compare_group(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
    """Spans of windows that start at two or more places among the surroundings of a group."""
    sizes = group["data"].map(len).to_numpy()
    text = np.frombuffer(b"".join(group["data"]), np.uint8)
    row = np.repeat(np.arange(len(group), dtype=np.int32), sizes)
    inside = np.arange(len(text), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    room = np.repeat(sizes.astype(np.int32), sizes) - inside
    starts = np.flatnonzero(room >= WINDOW)
    bucket = refined_buckets(text, room, WINDOW)[starts]
    document = group["doc_id"].to_numpy()[row[starts]]
    place = group["begin"].to_numpy()[row[starts]] + inside[starts]
    order = np.lexsort((place, document, bucket))
    bucket, document, place, owner = bucket[order], document[order], place[order], starts[order]
    head = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    last = np.append(head[1:], len(bucket)) - 1
    several = (document[head] != document[last]) | (place[head] != place[last])
    again = np.sort(owner[np.repeat(several, last - head + 1)])
    if not len(again):
        return pd.DataFrame({"doc_id": [], "start": [], "stop": []}).astype("int64")
    breaks = np.flatnonzero((np.diff(again) > 1) | (np.diff(row[again]) > 0))
    first, end = again[np.append(0, breaks + 1)], again[np.append(breaks, len(again) - 1)]
    begin = group["begin"].to_numpy()
    return pd.DataFrame(
        {
            "doc_id": group["doc_id"].to_numpy()[row[first]],
            "start": begin[row[first]] + inside[first],
            "stop": begin[row[end]] + inside[end] + WINDOW,
        }
    )


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of some surroundings with a 128-bit hash."""
    for batch in batches:
        for first in range(0, len(batch), 200):
            rows = [
                (xxhash.xxh3_128_digest(data[i : i + WINDOW]), doc_id, begin + i)
                for doc_id, begin, data in batch[["doc_id", "begin", "data"]][first : first + 200].itertuples(index=False, name=None)
                for i in range(len(data) - WINDOW + 1)
            ]
            yield pd.DataFrame(rows, columns=["window", "doc_id", "start"])


def repeated_spans(documents: DataFrame, group_rows: int = 2_000, most_in_group: int = 8_000) -> DataFrame:
    """Byte spans ``doc_id, start, stop`` that together cover every repeated window; they may overlap.

    A gram with more than ``most_in_group`` different surroundings would be too
    much for one task; the windows around it are counted by hash instead.
    """
    kind = "gram long, doc_id long, place int, around long"
    found = documents.mapInPandas(_find_anchors, kind)
    twice = found.groupBy("gram").count().where("count > 1").select("gram")
    found = stored(found.join(twice, "gram", "left_semi"), "anchors")
    around = found.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("one"))
    around = stored(around, "surroundings")
    whole = found.join(around.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi").select(
        "doc_id", F.greatest(F.col("place") - REACH, F.lit(0)).alias("start"), (F.col("place") + WINDOW).alias("stop")
    )
    kinds = around.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unlike = around.join(kinds, "gram").select("one.doc_id", F.struct("gram", "one.place").alias("found"))
    cut = with_ids(documents, unlike.groupBy("doc_id").agg(F.collect_list("found").alias("found")), "inner")
    data = stored(cut.mapInPandas(_cut_surroundings, "gram long, doc_id long, begin int, data binary"), "compared")
    many = kinds.where(F.col("kinds") > most_in_group).select("gram")
    groups = F.pmod(F.xxhash64("gram"), F.lit(-(-data.count() // group_rows) or 1))
    compared = data.join(many, "gram", "left_anti").groupBy(groups.alias("group")).applyInPandas(_compare_group, SPANS)
    windows = data.join(many, "gram", "left_semi").mapInPandas(_windows, "window binary, doc_id long, start int")
    place = F.struct("doc_id", "start")
    again = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("window")
    counted = windows.join(again, "window", "left_semi").select("doc_id", "start", (F.col("start") + WINDOW).alias("stop"))
    return whole.union(compared).union(counted)


def merged(starts: np.ndarray, stops: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans as maximal runs, cut at ``size``."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(zip(starts.tolist(), np.minimum(stops, size).tolist(), strict=True)):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], stop)
        else:
            runs.append((start, stop))
    return runs


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in batch[["doc_id", "text", "spans"]].itertuples(index=False, name=None):
            data = (text or "").encode()
            ends = np.frombuffer(spans, "<i4").reshape(2, -1) if spans is not None else np.zeros((2, 0), np.int32)
            runs = merged(*ends, len(data))
            kept = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)], strict=True))
            rows.append((doc_id, len(data), len(data) - len(kept), len(runs), sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _pack_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A document's spans as runs: all starts, then all stops."""
    for batch in batches:
        packed = []
        for spans in batch["spans"]:
            ends = np.array([(s["start"], s["stop"]) for s in spans], np.int64)
            packed.append(np.array(merged(ends[:, 0], ends[:, 1], 2**31 - 1), "<i4").T.tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": packed})


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text``.

    Texts are UTF-8 bytes, null ones are empty, and matches never cross
    documents.  Both the first and later copies of a passage go.  A character
    cut in half shows as a replacement mark in ``kept_text`` only.  ``doc_id``
    must be unique.
    """
    documents = texts(documents)
    spans = repeated_spans(documents.where(F.octet_length("text") >= WINDOW))
    runs = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    packed = runs.mapInPandas(_pack_spans, "doc_id long, spans binary")
    kind = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return with_ids(documents, packed, "left").mapInPandas(_remove, kind)


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text, with a digest of the rest."""
    return remove_repeated_text(read(spark, tables_dir, "documents")).drop("kept_text")

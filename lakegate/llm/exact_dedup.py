"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Each input partition sorts its fingerprints, splits them by range among owners
and sends them Golomb-Rice coded.  An owner answers every sender with a bitmap
of the fingerprints that others sent too.  Only the texts behind marked
fingerprints are shuffled, to be compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import partitions, read, stored, texts, with_ids

FINGERPRINT_BITS = 48
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARCEL = "sender long, owner int, bits int, quotients binary, remainders binary, doc_ids array<long>, digests array<binary>, positions binary"


def encode_sorted(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of distinct ascending values: remainder width, unary quotients, remainders."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    bits = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1) if len(values) else 0
    ends = np.cumsum((gaps >> np.uint64(bits)) + np.uint64(1)).astype(np.int64)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    places = np.arange(bits, dtype=np.uint64)
    remainders = (gaps[:, None] >> places & np.uint64(1)).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def decode_sorted(bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    if bits:
        flat = np.unpackbits(np.frombuffer(remainders, np.uint8))[: len(ends) * bits].reshape(-1, bits)
        gaps += (flat.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _sender(owners: int, rows: int):
    """One parcel for each owner of every ``rows`` documents of a partition."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def parcels(number: int, doc_ids: list, digests: list[bytes]) -> pd.DataFrame:
        prints = np.array([int.from_bytes(d[: FINGERPRINT_BITS // 8]) for d in digests], np.uint64)
        order = np.argsort(prints, kind="stable")
        bounds = np.searchsorted(prints[order], np.arange(1, owners, dtype=np.uint64) * np.uint64(width))
        out = []
        for owner, mine in enumerate(np.split(order, bounds)):
            if len(mine):
                distinct, place = np.unique(prints[mine] - np.uint64(owner * width), return_inverse=True)
                code = encode_sorted(distinct)
                ids, shas = [doc_ids[i] for i in mine], [digests[i] for i in mine]
                out.append((number, owner, *code, ids, shas, place.astype("<u4").tobytes()))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PARCEL.split(", ")])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24
        ids: list = []
        digests: list[bytes] = []
        for batch in batches:
            ids += batch["doc_id"].tolist()
            digests += [sha256((t or "").encode().lower()).digest() for t in batch["text"]]
            if len(ids) >= rows:
                yield parcels(number, ids, digests)
                number, ids, digests = number + 1, [], []
        if ids:
            yield parcels(number, ids, digests)

    return send


def _answer(key: tuple[int], sent: pd.DataFrame) -> pd.DataFrame:
    """For each parcel to one owner, a bit for every fingerprint that another parcel holds as well."""
    lists = [decode_sorted(*p) for p in zip(sent["bits"], sent["quotients"], sent["remainders"], strict=True)]
    values, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pd.DataFrame({"sender": sent["sender"], "owner": sent["owner"], "shared": [np.packbits(s).tobytes() for s in shared]})


def _open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of answered parcels; suspect when the fingerprint is shared or repeats in the parcel."""
    for batch in batches:
        for ids, digests, positions, shared in zip(
            batch["doc_ids"], batch["digests"], batch["positions"], batch["shared"], strict=True
        ):
            place = np.frombuffer(positions, "<u4")
            suspect = (np.unpackbits(np.frombuffer(shared, np.uint8))[place] > 0) | (np.bincount(place)[place] > 1)
            yield pd.DataFrame(
                {"doc_id": ids, "text_sha256": [d.hex() for d in digests], "suspect": suspect}
            )


def exact_duplicates(documents: DataFrame, owners: int | None = None, parcel_rows: int = 200_000) -> DataFrame:
    """Per row ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are, after lower-casing A-Z; a null text
    counts as empty.  The largest ``doc_id`` of equal texts stays.  Repeated
    rows count in ``group_size`` and share their document's fate.
    """
    documents = texts(documents)
    owners = owners or partitions(documents.sparkSession)
    parcels = stored(documents.mapInPandas(_sender(owners, parcel_rows), PARCEL), "parcels")
    answers = (
        parcels.select("sender", "owner", "bits", "quotients", "remainders")
        .groupBy("owner")
        .applyInPandas(_answer, "sender long, owner int, shared binary")
    )
    opened = parcels.select("sender", "owner", "doc_ids", "digests", "positions").join(answers, ["sender", "owner"])
    rows = stored(opened.mapInPandas(_open, "doc_id long, text_sha256 string, suspect boolean"), "fingerprinted")
    suspects = with_ids(documents, rows.where("suspect").select("doc_id").distinct())
    groups = (
        suspects.groupBy(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER).alias("text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal document that stays."""
    return exact_duplicates(read(spark, tables_dir, "documents"))

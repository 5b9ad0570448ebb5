"""Choosing documents that resemble a target set, by importance resampling.

Two generative models, one of the target documents and one of all documents,
give every hashed word and word pair a probability.  A document's weight is the
ratio of its probabilities under the two.  Adding Gumbel noise to the log
weights and taking the k largest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import MIX, WordHashes, mixed, read, stored, texts, with_ids

FEATURES = 1 << 15
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def _features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashed words, marks and neighbouring pairs of a text."""
    single = hashes.array(_TOKEN.findall(text or ""))
    pairs = mixed(single[:-1] * MIX + single[1:])
    return (np.concatenate([single, pairs]) % np.uint64(FEATURES)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    target, raw = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text, is_target in zip(batch["text"], batch["target"], strict=True):
            found = np.bincount(_features(text, hashes), minlength=FEATURES)
            raw += found
            if is_target:
                target += found
    seen = np.flatnonzero(raw)
    yield pd.DataFrame({"feature": seen, "in_target": target[seen], "in_raw": raw[seen]})


def fit_log_ratios(documents: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log probability ratio, target to raw, of each hashed feature, from all documents.

    Only one row per feature (at most ``FEATURES``) reaches the driver.
    """
    marked = with_ids(
        texts(documents), target_ids.select("doc_id").distinct().withColumn("target", F.lit(True)), "left"
    )
    counts = marked.select("text", F.coalesce("target", F.lit(False)).alias("target")).mapInPandas(
        _count, "feature int, in_target long, in_raw long"
    )
    totals = counts.groupBy("feature").agg(F.sum("in_target").alias("t"), F.sum("in_raw").alias("r")).toPandas()
    target, raw = np.ones(FEATURES), np.ones(FEATURES)
    target[totals["feature"]] += totals["t"]
    raw[totals["feature"]] += totals["r"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def weigh(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Per document ``doc_id, n_features, log_weight``; an empty text has weight 1."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [_features(text, hashes) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_features": [len(f) for f in found],
                    "log_weight": [float(log_ratios[f].sum()) for f in found],
                }
            )

    return texts(documents).mapInPandas(score, "doc_id long, n_features long, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, from repeated 4096-bin histograms of the range that holds it."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        bins = df.where(F.col(column).between(low, high)).groupBy(F.width_bucket(column, F.lit(low), F.lit(high), F.lit(4096)))
        for _, low, high, count in sorted(bins.agg(F.min(column), F.max(column), F.count(column)).collect(), reverse=True):
            if count >= k:
                break
            k -= count
        if count == k:
            return low
    return low


def resample(documents: DataFrame, target_ids: DataFrame, target_share: float = 0.998, seed: int = 17) -> DataFrame:
    """Per row ``doc_id, n_features, log_weight, kept``.

    As many documents are drawn as have a weight that ``target_share`` of the
    target documents reach.  The noise depends on ``seed`` and ``doc_id`` only,
    so a rerun draws the same ones, and repeated rows share a fate.  Null texts
    count as empty.  Without target documents everything is kept.
    """
    target_ids = target_ids.select("doc_id").distinct()
    log_ratios = fit_log_ratios(documents, target_ids)
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / float(1 << 52)
    weights = stored(
        weigh(documents, log_ratios).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights"
    )
    cut = weights.join(target_ids, "doc_id", "left_semi").agg(
        F.percentile_approx("log_weight", 1 - target_share, 100_000)
    ).first()[0]
    k = 0 if cut is None else weights.where(F.col("log_weight") >= cut).count()
    kept = F.col("key") >= kth_largest(weights, "key", k) if k else F.lit(True)
    return weights.select("doc_id", "n_features", "log_weight", kept.alias("kept"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards those labelled as good, and whether it is drawn."""
    good = read(spark, tables_dir, "labels").where("quality = 1")
    return resample(read(spark, tables_dir, "documents"), good)

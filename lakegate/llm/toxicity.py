"""Toxic documents and the sentences that make them so, learned from document labels only.

A document is a bag of sentences and is toxic when at least one sentence is:
its probability is the noisy-or of theirs.  Training that model on document
labels teaches the sentence scores, which then point at the sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read, texts, with_ids

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
STEMS = (3, 4, 5, 6)


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which related forms share."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class SentenceModel:
    """Log odds of a sentence: ``bias`` and the weights of its words' features; ``leak``: toxic for no sentence."""

    weights: dict[str, float]
    bias: float
    leak: float


class _WordWeights(dict):
    def __init__(self, features: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.features, self.limit = features, limit

    def __missing__(self, word: str) -> float:
        if len(self) > self.limit:
            self.clear()
        value = self[word] = sum(self.features.get(f, 0.0) for f in word_features(word))
        return value


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a word, a part at a time."""
    found: tuple[Counter, Counter] = Counter(), Counter()

    def part() -> pd.DataFrame:
        words = list(found[0].keys() | found[1].keys())
        return pd.DataFrame({"word": words, "clean": [found[0][w] for w in words], "toxic": [found[1][w] for w in words]})

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            found[toxic].update(set(_WORD.findall((text or "").lower())))
        if len(found[0]) + len(found[1]) > 500_000:
            yield part()
            found = Counter(), Counter()
    if found[0] or found[1]:
        yield part()


def telling_features(labelled: DataFrame, most: int) -> list[str]:
    """Up to ``most`` features that occur more in toxic documents than chance explains, over all labelled rows."""
    words = labelled.mapInPandas(_count_words, "word string, clean long, toxic long")
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    counts = (
        words.groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select(F.explode(F.array("word", *stems)).alias("feature"), "clean", "toxic")
        .where("feature is not null")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    n_clean, n_toxic = labelled.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    if not n_clean or not n_toxic:
        return []

    def half(c: str) -> Column:
        return F.col(c) + 0.5

    surprise = (F.log(half("toxic") / n_toxic) - F.log(half("clean") / n_clean)) / F.sqrt(1 / half("toxic") + 1 / half("clean"))
    best = counts.withColumn("z", surprise).where("z > 3").orderBy(F.desc("z"), "feature").limit(most)
    return [r.feature for r in best.select("feature").collect()]


def _bags(features: list[str]):
    """Per document its label, sentence count, and the sentence and feature of each word part that tells, as 32-bit numbers."""
    number = {f: i for i, f in enumerate(features)}

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                sentences = _SENTENCE.findall((text or "").lower())
                pairs = [
                    (s, number[f])
                    for s, sentence in enumerate(sentences)
                    for word in _WORD.findall(sentence)
                    for f in word_features(word)
                    if f in number
                ]
                rows.append((toxic, len(sentences), np.array(pairs, "<i4").reshape(-1, 2).T.tobytes()))
            yield pd.DataFrame(rows, columns=["toxic", "sentences", "pairs"])

    return bag


def train(bags: pd.DataFrame, features: list[str], steps: int = 400, decay: float = 1e-4) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent (Adam) on the noisy-or likelihood."""
    toxic = bags["toxic"].to_numpy(float)
    pairs = [np.frombuffer(p, "<i4").reshape(2, -1) for p in bags["pairs"]]
    feature = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in pairs)])
    # Pairs come in order of document and sentence, so each change starts a new sentence.
    starts = [np.diff(p[0], prepend=-1) > 0 for p in pairs]
    row = np.cumsum(np.concatenate([np.zeros(0, bool), *starts])) - 1
    document = np.repeat(np.arange(len(bags)), [int(s.sum()) for s in starts])
    del pairs, starts
    plain = bags["sentences"].to_numpy(float) - np.bincount(document, minlength=len(bags))
    theta = np.concatenate([np.full(len(features), 0.5), [-7.0, -4.0]])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, bias, leak = theta[:-2], theta[-2], theta[-1]
        odds = np.clip(bias + np.bincount(row, w[feature], len(document)), -50, 50)
        hazard = np.logaddexp(0, leak) + plain * np.logaddexp(0, bias) + np.bincount(document, np.logaddexp(0, odds), len(bags))
        pull = (1 - toxic - toxic / np.expm1(np.clip(hazard, 1e-9, 50))) / len(bags)
        chance = 1 / (1 + np.exp(-odds))
        through = pull[document] * chance
        slope = np.concatenate(
            [
                np.bincount(feature, through[row], len(features)) + decay * w,
                [through.sum() + (pull * plain).sum() / (1 + np.exp(-bias)), pull.sum() / (1 + np.exp(-leak))],
            ]
        )
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights = dict(zip(features, theta[:-2].tolist(), strict=True))
    return SentenceModel(weights, float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def fit(documents: DataFrame, labels: DataFrame, most_features: int = 5_000, most_documents: int = 20_000) -> SentenceModel:
    """Learn from documents with a non-null ``toxic`` label (0 or 1).

    Features are chosen over all of them.  The weights are fitted on a sample
    of about ``most_documents``, chosen by a hash of ``doc_id``, of which the
    driver gets only the chosen features.  Without both labels every score is 0.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = with_ids(texts(documents), labels, "inner")
    features = telling_features(labelled.select("text", "toxic"), most_features)
    if not features:
        return SentenceModel({}, -50.0, 0.0)
    share = min(1.0, most_documents / labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    bags = sample.select("text", "toxic").mapInPandas(
        _bags(features), "toxic int, sentences int, pairs binary"
    )
    return train(bags.toPandas(), features)


def score(documents: DataFrame, model: SentenceModel, sentence_cut: float = 0.2) -> DataFrame:
    """Per row ``doc_id, score, sentences``: the sentences that reach ``sentence_cut``, as text spans with their score.

    ``start`` and ``end`` count characters of the text.  Null and empty texts
    have no sentence and score what remains without one.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = _WordWeights(model.weights).__getitem__
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                found = [(m.span(), sum(map(weight, _WORD.findall(m[0].lower())))) for m in _SENTENCE.finditer(text or "")]
                chance = 1 / (1 + np.exp(-np.clip(model.bias + np.array([w for _, w in found]), -50, 50)))
                scores.append(float(1 - (1 - model.leak) * np.exp(np.log1p(-np.minimum(chance, 1 - 1e-12)).sum())))
                spans.append([(*found[i][0], float(chance[i])) for i in np.flatnonzero(chance >= sentence_cut)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "sentences": spans})

    kind = "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>"
    return texts(documents).mapInPandas(judge, kind)


def in_fold(buckets: int, bucket: int) -> Column:
    """Whether a document belongs to one of ``buckets`` fixed parts of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == bucket


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and offending sentences; a quarter of the labels is held out from learning."""
    documents = read(spark, tables_dir, "documents")
    model = fit(documents, read(spark, tables_dir, "labels").where(~in_fold(4, 2)))
    return score(documents, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences"
    )

"""Language identification by known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.common import read, stored, texts
from lakegate.llm.toxicity import in_fold

_WORD = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """Lower-cased runs of letters; other numbers, such as fractions and Roman numerals, are no letters."""
    words = _WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return [w for w in ("".join(filter(str.isalpha, w)) for w in words) if w]


LONGEST = 4


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``word_scores`` or ``gram_scores`` for each known word or n-gram."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its edges marked."""
    word = f" {word} "
    return [word[i : i + n] for i in range(len(word) - n + 1)]


def _parts(found: dict[str, Counter]) -> pd.DataFrame:
    rows = [(lang, item, n) for lang, counts in found.items() for item, n in counts.items()]
    return pd.DataFrame(rows, columns=["lang", "item", "n"])


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            found.setdefault(lang, Counter()).update(letter_words(text))
        if sum(map(len, found.values())) > 500_000:
            yield _parts(found)
            found = {}
    if found:
        yield _parts(found)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[str, Counter] = {}
    for batch in batches:
        for lang, word, n in zip(batch["lang"], batch["item"], batch["n"], strict=True):
            counts = found.setdefault(lang, Counter())
            for size in range(1, LONGEST + 1):
                for gram in grams(word, size):
                    counts[gram] += n
        if sum(map(len, found.values())) > 500_000:
            yield _parts(found)
            found = {}
    if found:
        yield _parts(found)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """About ``most`` items of each language: the most frequent ones, of those that occur twice or more.

    Each language is ranked on its own, so a large one can't displace the words of a
    small one.  Ranks come from the number of items on each level of frequency, not
    from a sort; on the last level that has room, hashes choose the items.
    """
    ranked = counts.where("n > 1").withColumn("level", F.floor(16 * F.log2("n")))
    levels = ranked.groupBy("lang", "level").agg(F.count(F.lit(1)).alias("items"))
    above = Window.partitionBy("lang").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    room = most - F.coalesce(F.sum("items").over(above), F.lit(0))
    shares = levels.select("lang", "level", (room / F.col("items")).alias("share")).where("share > 0")
    place = F.pmod(F.xxhash64("item"), F.lit(1_000_000)) / 1_000_000
    return ranked.join(shares, ["lang", "level"]).where(place < F.col("share")).select("item").distinct()


def _log_frequencies(counts: DataFrame, languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The items that are frequent in some language, with their smoothed log frequencies in all of them."""
    names = [f"n{i}" for i in range(len(languages))]  # a language may be called anything
    all_items = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    table = (
        counts.join(_most_frequent(counts, most // len(languages)), "item", "left_semi")
        .groupBy("item")
        .pivot("lang", languages)
        .agg(F.sum("n"))
        .toDF("item", *names)
        .na.fill(0)
        .toPandas()
    )
    seen = table[names].to_numpy(float).reshape(-1, len(languages)) + 0.5
    total = np.array([all_items.get(lang, 0) for lang in languages]) + 0.5 * max(len(table), 1)
    return list(table["item"]), np.log(seen / total).astype(np.float32)


def fit(documents: DataFrame, most_words: int = 100_000, most_grams: int = 100_000) -> LanguageModel:
    """Count words and n-grams by language over all rows with text and a language.

    The model's size is fixed: every language has an equal share of ``most_words`` and
    ``most_grams``, which go to its own most frequent ones.
    """
    usable = documents.where("text is not null and lang is not null").select("lang", "text")
    kind = "lang string, item string, n long"

    def summed(parts: DataFrame, label: str) -> DataFrame:
        return stored(parts.groupBy("lang", "item").agg(F.sum("n").alias("n")), label)

    words = summed(usable.mapInPandas(_count_words, kind), "words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [], np.zeros((0, 0)), [], np.zeros((0, 0)))
    by_word = _log_frequencies(words, languages, most_words)
    by_gram = _log_frequencies(summed(words.mapInPandas(_count_grams, kind), "grams"), languages, most_grams)
    return LanguageModel(languages, *by_word, *by_gram)


class _WordScores(dict):
    """Word to a row of ``table``; unseen words are scored by the longest n-grams that are known."""

    def __init__(self, model: LanguageModel, spare: int = 200_000):
        super().__init__(zip(model.words, range(len(model.words)), strict=True))
        self.model, self.known = model, len(model.words)
        self.grams = dict(zip(model.grams, model.gram_scores, strict=True))
        self.table = np.concatenate([model.word_scores, np.zeros((spare, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        for size in range(LONGEST, 0, -1):
            if known := [self.grams[g] for g in grams(word, size) if g in self.grams]:
                self.table[row] = np.mean(known, axis=0)
                break
        else:
            self.table[row] = 0
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Summed log frequencies, a block of words at a time; drops unseen words when the table is full."""
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), 50_000):
            block = words[i : i + 50_000]
            if len(self) + len(block) > len(self.table):
                for word in list(self)[self.known :]:
                    del self[word]
            total += self.table[np.fromiter(map(self.__getitem__, block), np.int64, len(block))].sum(axis=0, dtype=float)
        return total


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row ``doc_id, lang_pred, score``; score is the language's share of the likelihood.

    Text that is null or has no letter is ``und`` with score 0, and so is every
    text when the model knows no language.  Ties go to the first language in
    alphabetical order.
    """

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _WordScores(model) if model.languages else None
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = letter_words(text or "")
                if not words or scores is None:
                    found.append(("und", 0.0))
                    continue
                total = scores.total(words)
                best = int(total.argmax())
                found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return texts(documents).mapInPandas(guess, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from learning."""
    documents = read(spark, tables_dir, "documents")
    found = identify(documents, fit(documents.where(~in_fold(5, 0))))
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score")

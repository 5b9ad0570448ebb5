"""The text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from lakegate.llm import (
    decontamination,
    exact_dedup,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_text,
    token_counts,
    toxicity,
    training_order,
)
from lakegate.llm.common import new_folder, stored
from lakegate.llm.components import connected
from lakegate.llm.tokens import TokenEncoder, default_vocabulary

SCHEMA = "doc_id long, text string, lang string, kept string, offset int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["ra", "to", "mi", "len", "sor", "vi", "ta", "gu"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd and empty texts, clashing column names."""
    base, passage = prose(1, 120), " ".join(prose(2, 70))
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base), None, "", " \n\t", "one two", "One TWO", "É é", "é é"]
    for i in range(12):
        changed = list(base)
        changed[7 * i + 3] = f"w{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(prose(10 + i, 40)) + ".\n" + passage + " " + " ".join(prose(50 + i, 30)) for i in range(6)]
    texts += ["ab " * 300, "日本語 " * 90, "x" * 3000, " ".join(prose(99, 4000)), passage, "a  b \n\n c ", "<|endoftext|> y"]
    return [(100 + i, t, None if i % 5 == 0 else "xx", "no", i) for i, t in enumerate(texts)] + [(None, "no id", "xx", "no", 0)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(rows) -> dict[int, str]:
    return {r[0]: r[1] or "" for r in rows if r[0] is not None}


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("marks", [True, False])
def test_token_ids_equal_the_tokenizers_library(texts, marks):
    reference = Tokenizer.from_file(default_vocabulary())
    reference.encode_special_tokens = not marks
    samples = [*texts.values(), "a \n \n b", "don't  stop'll 12ab\t q", " x", "\n b", "a <|endoftext|> y", "<|endoftext|><|endoftext|> "]
    encoder = TokenEncoder(default_vocabulary(), max_chunks=3, marks=marks)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(samples)] == [
        e.ids for e in reference.encode_batch(samples, add_special_tokens=False)
    ]
    assert encoder.lengths(samples) == [len(ids) // 4 for ids in encoder.encode(samples)]


def test_token_counts_equal_a_unigram_tokenizer(spark, documents, texts):
    pieces = token_counts.load_pieces(token_counts.default_vocabulary())
    reference = Tokenizer(models.Unigram([("<unk>", -100.0), *pieces.items()], 0, False))
    got = {r.doc_id: r for r in token_counts.count_tokens(documents).collect()}
    for doc_id, text in texts.items():
        if text.isascii():
            assert got[doc_id].n_tokens == sum(len(reference.encode("▁" + w).ids) for w in text.split())
        assert got[doc_id].n_words == len(text.split())
    assert token_counts.count_tokens(empty(spark)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_bound_and_best_fit_enclose_the_fewest_bins(lengths):
    def fewest(rest: tuple[int, ...], room: tuple[int, ...]) -> int:
        if not rest:
            return len(room)
        options = [fewest(rest[1:], (*room[:i], r - rest[0], *room[i + 1 :])) for i, r in enumerate(room) if r >= rest[0]]
        return min([*options, fewest(rest[1:], (*room, 12 - rest[0]))])

    sizes = np.array(lengths)
    bins, offsets, free = packing.best_fit_decreasing(sizes, 12)
    assert packing.fewest_bins(sizes, 12) <= fewest(tuple(sorted(lengths, reverse=True)), ()) <= len(free)
    assert (np.bincount(bins, sizes) + free == 12).all()
    assert all(offsets[i] == sum(s for j, s in enumerate(sizes) if bins[j] == bins[i] and offsets[j] < offsets[i]) for i in range(len(sizes)))


def test_packed_sequences_are_gapless_and_hold_every_token(spark, documents, texts):
    packed = packing.pack(packing.token_pieces(documents), group_rows=10, max_rounds=3).toPandas()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 1024
    ids = dict(zip(texts, TokenEncoder(default_vocabulary()).encode(list(texts.values())), strict=True))
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        tokens = ids.pop(doc_id) + b"\2\0\0\0"
        assert pieces["length"].sum() * 4 == len(tokens) and (pieces["length"][1:] == 1024).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == crc32(tokens[4 * p.start : 4 * (p.start + p.length)])
    assert not ids
    assert packing.pack(packing.token_pieces(empty(spark))).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(0, 2**48 - 1), min_size=1))
def test_fingerprint_code_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    assert (exact_dedup.decode_sorted(*exact_dedup.encode_sorted(values)) == values).all()


def test_exact_duplicates_equal_a_plain_grouping(spark, documents, texts):
    got = exact_dedup.exact_duplicates(documents.union(documents.where("doc_id = 106")), owners=3, parcel_rows=5).collect()
    norm = {i: bytes(t, "utf-8").lower() for i, t in texts.items()}
    groups = Counter([*norm.values(), norm[106]])
    assert len(got) == len(texts) + 1
    for r in got:
        keep = max(i for i, t in norm.items() if t == norm[r.doc_id])
        want = (keep, groups[norm[r.doc_id]], keep == r.doc_id, sha256(norm[r.doc_id]).hexdigest())
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == want
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_storing_hands_few_rows_at_once_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)]})

    got = [r.rows for r in stored(spark.range(0, 5000, 1, 1).mapInPandas(sizes, "rows long"), "sizes").collect()]
    assert sum(got) == 5000 and max(got) <= 1000


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (40, 45), (7, 7)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 45: 40, 50: 40}


def test_near_duplicates_in_one_group_are_compared_with_each_other(spark):
    """The middle text of three is similar to both others, which are not similar; any of them may have the smallest id."""
    rows, want = [], {}
    for n in range(120):
        middle, first = prose(1000 + n, 11), 3 * n
        triple = [middle, ["other", *middle[1:]], [*middle[:-1], "other"]]
        for i, place in enumerate(list(permutations(range(3)))[n % 6]):
            rows.append((first + i, " ".join(triple[place])))
            want[first + i] = first
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want


@pytest.mark.parametrize("common", [200_000, 0])
def test_near_duplicates_equal_all_pairs(spark, documents, texts, common):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents, most_common=common).collect()}
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    reach[a] = min(reach[a], reach[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), reach[i]) for i in sets}
    if common:
        assert near_duplicates.near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeated_text_equals_counting_all_windows(spark, documents, texts, most, monkeypatch):
    if most == 1:  # every group is too large to compare in one task
        original = repeated_text.repeated_spans
        monkeypatch.setattr(repeated_text, "repeated_spans", lambda d: original(d, most_in_group=1))
    data = {i: t.encode() for i, t in texts.items()}
    windows = Counter(d[p : p + 200] for d in data.values() for p in range(len(d) - 199))
    got = repeated_text.remove_repeated_text(documents).collect()
    assert len(got) == len(data)
    for r in got:
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if windows[d[p : p + 200]] > 1:
                gone[p : p + 200] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(d), gone.sum(), runs, sha256(kept).hexdigest())


def test_repeated_text_of_an_empty_table(spark):
    assert repeated_text.remove_repeated_text(empty(spark)).count() == 0


def test_leaks_are_found_despite_changed_words(spark):
    item, clean = prose(5, 30), prose(6, 200)
    changed = [w if i % 7 != 3 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(clean[:90] + item + clean[90:])), (2, " ".join(clean[:50] + changed).upper()), (3, " ".join(clean)), (4, None), (5, " ".join(item[:9]))]
    items = spark.createDataFrame([(7, " ".join(item) + "."), (8, None), (9, "short one")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents, items).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert (got[1, 7].start_word, got[1, 7].end_word, got[1, 7].item_share) == (90, 120, 1.0)
    assert decontamination.find_leaks(documents.limit(0), items).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    text = [*prose(8, 40), "once", *prose(9, 19)]
    items = [(1, " ".join(text[20:28])), (2, " ".join([*text[20:27], "other"])), (3, text[40]), (4, " ".join(text[30:41])), (5, "...")]
    documents = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[20:27]))], "doc_id long, text string")
    got = decontamination.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.item_share) for r in got} == {(1, 1, 1.0), (1, 3, 1.0), (1, 4, 1.0)}


def test_seeds_hit_every_stretch_that_is_to_be_found():
    """Of stretches without a hit, by their last words, the best surplus of equal words over four times the changed ones.

    A stretch of more than 60 words has a half that is found by itself, so lengths up to 60 settle all.
    """
    seeds = [int(seed, 2) for seed in decontamination.SEEDS]
    keep = (1 << max(map(len, decontamination.SEEDS)) - 1) - 1
    missed = {(0, 0): 0}
    for _ in range(60):
        longer = {}
        for (last, equal), surplus in missed.items():
            for same in (0, 1):
                now = last << 1 | same
                if not any(now & seed == seed for seed in seeds):
                    key = now & keep, min(12, equal + same)
                    longer[key] = max(longer.get(key, -999), surplus + (1 if same else -4))
        missed = longer
        assert not any(equal == 12 and surplus >= 0 for (_, equal), surplus in missed.items())


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_hits_every_slot_once(size):
    slots = training_order.permuted(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    assert size < 10 or (slots != training_order.permuted(np.arange(size), size, key=4)).any()


def test_training_order_reads_back_every_document(spark, documents, texts):
    folder = new_folder(spark, "order")
    places = training_order.write_training_order(documents, folder, key=9, length=64, shard_sequences=50).toPandas()
    records = np.concatenate([training_order.read_shard(spark, folder, s, 64) for s in range(places["shard"].max() + 1)])
    assert set(places["slot"]) == set(range(len(records)))
    ids = dict(zip(texts, TokenEncoder(default_vocabulary(), marks=False).encode(list(texts.values())), strict=True))
    for doc_id, pieces in places.sort_values("piece").groupby("doc_id"):
        got = np.concatenate([records[p.slot, p.offset : p.offset + p.length] for p in pieces.itertuples()])
        assert got.tolist() == [*np.frombuffer(ids.pop(doc_id), "<u4"), 50_256]
    assert not ids
    assert training_order.write_training_order(empty(spark), new_folder(spark, "order"), key=9).count() == 0


def labelled(spark, tables):
    return [spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels")]


def test_language_of_held_out_documents(spark, sf001, documents):
    known, _ = labelled(spark, sf001)
    truth = {r.doc_id: r.lang for r in known.collect()}
    got = [r for r in language.language_report(spark, sf001).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in got]) > 0.97
    odd = {r.doc_id: r for r in language.identify(documents, language.fit(known)).collect()}
    assert odd[103].lang_pred == odd[105].lang_pred == "und" and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.identify(documents, language.fit(known.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, sf001, documents):
    known, labels = labelled(spark, sf001)
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    got = [r for r in toxicity.toxicity_report(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    toxic, clean = ([r.score for r in got if truth[r.doc_id] == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.8
    assert all(0 <= r.score <= 1 for r in toxicity.score(documents, toxicity.fit(known, labels)).collect())
    assert {r.score for r in toxicity.score(documents, toxicity.fit(known, labels.limit(0))).collect()} <= {0.0} | {
        r.score for r in toxicity.score(documents, toxicity.SentenceModel({}, -50.0, 0.0)).collect()
    }


def test_offending_sentence_is_located(spark):
    """Made-up insults: only the document is labelled, the sentence has to be found."""
    rows = [(i, ". ".join(" ".join(prose(9 * i + s, 8)) for s in range(4)) + (". you total blork. bye" if i % 3 == 0 else "")) for i in range(90)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect():
        found = [rows[r.doc_id][1][s.start : s.end] for s in r.sentences]
        assert found == ([" you total blork"] if r.doc_id % 3 == 0 else [])


def test_resampling_keeps_good_documents(spark, sf001, documents):
    known, labels = labelled(spark, sf001)
    truth = {r.doc_id: r.quality for r in labels.collect()}
    kept = {r.doc_id: r.kept for r in quality.resample(known, labels.where("quality = 1")).collect()}
    good, bad = ([kept[i] for i, q in truth.items() if q == x] for x in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.15
    assert all(r.kept for r in quality.resample(documents, labels.limit(0)).collect())
    assert quality.resample(empty(spark), labels).count() == 0


@pytest.mark.parametrize("k", [1, 2, 5, 6, 9, 10])
def test_kth_largest(spark, k):
    values = [3.5, -1e9, 3.5, 3.5, 0.0, 1e-9, 8.0, 2.0, 2.0, 1e12]
    assert quality.kth_largest(spark.createDataFrame([(v,) for v in values], "v double"), "v", k) == sorted(values)[-k]


def test_numbers_are_no_letters_and_languages_may_have_any_name(spark):
    rows = [(i, " ".join(prose(i % 2, 50)), ("item", "a`b")[i % 2]) for i in range(20)]
    rows += [(90, "½ ²", "item"), (91, "Ⅷ ① 12 _", None), (92, rows[0][1] + " ½", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(documents, language.fit(documents)).collect()}
    assert (found[0], found[1], found[90], found[91], found[92]) == ("item", "a`b", "und", "und", "item")


def test_a_small_language_keeps_its_words_beside_a_large_one(spark):
    # Made-up languages over the same letters, so that only whole words tell them apart; one has 500 times the text.
    words = ["".join(w) for w in itertools.product("abcd", repeat=4)]
    large, small = words[::2], words[1::2]
    rows = [(i, "large", " ".join(large)) for i in range(1000)] + [(i, "small", " ".join(small)) for i in range(1000, 1002)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(documents, most_words=100, most_grams=100)
    counts = [sum(w in side for w in model.words) for side in (set(large), set(small))]
    assert all(20 <= n <= 80 for n in counts)
    whole = language.fit(documents, most_words=1000)
    asked = spark.createDataFrame([(1, " ".join(large[:9])), (2, " ".join(small[:9]))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, whole).collect()} == {1: "large", 2: "small"}

"""License wording against a brute-force phrase search and a regular expression, on made-up texts."""

from __future__ import annotations

import random
import re

from lakegate.llm.licenses import WORDINGS, Wording, find_licenses
from tests.conftest import data_root

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, matches string, n_words string"


def found(spark, texts, wordings=None):
    rows = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in find_licenses(rows.repartition(3), wordings).collect()}


def test_names_equal_a_brute_force_search(spark):
    names = [w for w in WORDINGS if w.kind == "name"]
    rng = random.Random(4)
    pieces = ["MIT", "License", "apache", "cc", "by", "gnu", "General", "public", "LICENSE,", "é", "license\n", "cc-by", "x"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " .,; ", "MİT license", "mit license", "mit license " * 5000, "gnu general public license" + " w" * 40_000]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        phrases = {w.label: w.template.split() for w in names}
        places = sorted((at, label) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p)] == p)
        assert got[i].n_words == len(words)
        assert sorted((m.start, m.label) for m in got[i].matches if m.kind == "name") == places
        assert 0 <= got[i].score <= 1 and (got[i].score > 0) == bool(got[i].matches)


def test_marked_regions_equal_a_regular_expression(spark):
    """The same template as a pattern over spaced words: optional regions nest, and a free region has a limit."""
    wording = Wording("x", "notice", "a [b [c] d] {2} e [f]")
    pattern = re.compile(r"a (b (c )?d )?(\w+ ){0,2}?e (f )?")
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdef", k=9)) for _ in range(400)]
    got = found(spark, texts, [wording])
    for i, text in enumerate(texts):
        starts = [text[:at].count(" ") for at in range(0, len(text), 2) if pattern.match(text + " ", at)]
        assert [m.start for m in got[i].matches] == starts


def test_notices_and_terms_need_every_required_word(spark):
    terms = next(w.template for w in WORDINGS if w.label == "isc").upper().replace(" COPYRIGHT ", " copyright,\n ")
    texts = [
        "So: Licensed under the Apache License, Version 2.0.",
        "Licensed under the old Apache License, Version 2.0.",
        "This tool, named X, is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or later.",
        terms,
        terms.replace("FEE", "CHARGE"),
    ]
    got = found(spark, texts)
    assert [sorted({m.label for m in got[i].matches}) for i in range(5)] == [
        ["apache", "apache-2.0"], ["apache"], ["gpl", "gpl-3.0"], ["isc"], [],
    ]
    assert got[3].score == 1.0


def test_empty_table_and_repeated_rows(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "mit license", "", "")] * 3 + [(None, "mit license", "", "")], SCHEMA)
    assert [(r.doc_id, len(r.matches)) for r in find_licenses(rows).collect()] == [(1, 1)] * 3


def test_every_notice_of_the_test_documents_is_found(spark):
    documents = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    noticed = documents.where("text rlike '(Licensed|licensed|Released) under'").select("doc_id")
    matched = find_licenses(documents).where("exists(matches, m -> m.kind = 'notice')").select("doc_id")
    assert noticed.exceptAll(matched).count() == 0 and matched.exceptAll(noticed).count() == 0

"""License wording found by automata compiled from marked-up templates.

A template is plain wording with two kinds of marked regions: ``[...]`` may be
missing, and ``{8}`` stands for up to eight words of the author's own, such as a
copyright holder.  All templates are compiled into one automaton over words.  A
place matches when every word outside the marked regions stands there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read, texts


class Wording(NamedTuple):
    label: str
    kind: str  #: ``name`` for a license's bare name, ``notice`` for a sentence that applies it, ``text`` for its terms
    template: str


#: Names, notices and terms of common licenses, without punctuation.
WORDINGS = [
    Wording("gpl", "name", "gnu general public license"),
    Wording("apache", "name", "apache license"),
    Wording("cc-by", "name", "cc by"),
    Wording("mit", "name", "mit license"),
    Wording("apache-2.0", "notice", "licensed under [the terms of] the apache license [version] 2 0"),
    Wording("mit", "notice", "released under [the terms of] the mit license"),
    Wording("gpl-2.0", "notice", "licensed under [the terms of] the gnu general public license [version] 2"),
    Wording("gpl-3.0", "notice", "licensed under [the terms of] the gnu general public license [version] 3"),
    Wording("cc-by-4.0", "notice", "licensed under [a] [the] cc by 4 0"),
    Wording("cc-by-sa-4.0", "notice", "licensed under [a] [the] cc by sa 4 0"),
    Wording("cc-by-nc-4.0", "notice", "licensed under [a] [the] cc by nc 4 0"),
    Wording("cc-by-4.0", "notice", "licensed under a creative commons attribution 4 0 international license"),
    Wording(
        "gpl-3.0",
        "notice",
        "this {6} is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation [either] version 3 [of the license]",
    ),
    Wording(
        "mpl-2.0",
        "notice",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at http [s] [www] mozilla org mpl 2 0",
    ),
    Wording(
        "mit",
        "text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
        "of the software [the software is provided as is without warranty of any kind]",
    ),
    Wording(
        "isc",
        "text",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Wording(
        "bsd-2-clause",
        "text",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met [1] redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice "
        "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
        "distribution this software is provided by",
    ),
    Wording(
        "bsd-3-clause",
        "text",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met [1] redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice "
        "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
        "distribution [3] neither the name of {12} nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
]

MATCHES = "matches array<struct<label string, kind string, start long, length long>>"

_MARKUP = re.compile(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+")
_WORD = re.compile(rb"[^ ]+")
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
_PLAIN = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


class WordingAutomaton:
    """One automaton for many templates.

    Each place in a template is a state: its word (None: any word) and the
    states that may follow it, over optional regions too.
    """

    def __init__(self, wordings: list[Wording]):
        self.words: list[bytes | None] = []
        self.follow: list[list[int]] = []
        self.accepts: dict[int, Wording] = {}
        self.first: dict[bytes, list[int]] = {}
        for wording in wordings:
            self._add(wording)
        self.starts = re.compile(rb"(?<![^ ])(?:" + b"|".join(map(re.escape, self.first)) + rb")(?![^ ])")

    def _add(self, wording: Wording) -> None:
        base, words, opened = len(self.words), [], []
        after_region: dict[int, list[int]] = {}
        for part in _MARKUP.findall(wording.template):
            if part == "[":
                opened.append(len(words))
            elif part == "]":
                after_region.setdefault(opened.pop(), []).append(len(words))
            elif part[0] == "{":
                end = len(words) + int(part[1:-1])
                after_region.update({i: [end] for i in range(len(words), end)})
                words += [None] * int(part[1:-1])
            else:
                words.append(part.encode())
        if opened or not words or words[0] is None or 0 in after_region:
            raise ValueError(f"a template must start with a required word and close its regions: {wording.template}")
        for place in range(len(words)):
            reached, todo = set(), [place + 1]
            while todo:
                state = todo.pop()
                if state not in reached:
                    reached.add(state)
                    todo += after_region.get(state, [])
            if len(words) in reached:
                self.accepts[base + place] = wording
            self.follow.append([base + s for s in sorted(reached) if s < len(words)])
        self.words += words
        self.first.setdefault(words[0], []).append(base)

    def match(self, text: bytes, start: int) -> dict[Wording, int]:
        """Wordings that begin at byte ``start`` of a plain text, each with its greatest length in words."""
        found: dict[Wording, int] = {}
        allowed: set[int] | list[int] = self.first[_WORD.match(text, start)[0]]
        for length, word in enumerate(_WORD.finditer(text, start), 1):
            here = [s for s in allowed if self.words[s] is None or self.words[s] == word[0]]
            found.update({self.accepts[s]: length for s in here if s in self.accepts})
            allowed = {after for s in here for after in self.follow[s]}
            if not allowed:
                break
        return found

    def scan(self, text: str | None) -> tuple[int, float, list[dict]]:
        """Number of words, the share of them that belongs to license wording, and every match in order."""
        plain = (text or "").encode().translate(_PLAIN)
        filled = np.frombuffer(plain, np.uint8) != 32
        begins = np.flatnonzero(filled & ~np.concatenate(([False], filled[:-1])))
        matches, covered, end = [], 0, 0
        for hit in self.starts.finditer(plain):
            start = int(np.searchsorted(begins, hit.start()))
            found = self.match(plain, hit.start())
            for wording, length in found.items():
                matches.append({"label": wording.label, "kind": wording.kind, "start": start, "length": length})
            reach = start + max(found.values(), default=0)
            covered += max(0, reach - max(start, end))
            end = max(end, reach)
        return len(begins), covered / max(1, len(begins)), matches


def find_licenses(documents: DataFrame, wordings: list[Wording] | None = None) -> DataFrame:
    """Per row ``doc_id, n_words, score, matches``.

    Words are runs of digits, letters and all non-ASCII characters, with A-Z in
    lower case.  ``matches`` lists every place of every wording: its label and
    kind, its first word (from 0) and its length.  ``score`` is the share of words
    that belong to a match.  Null and empty texts have no words, no matches and
    score 0.  Repeated rows are scanned one by one; rows without an id are left out.
    """
    chosen = WORDINGS if wordings is None else wordings

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = WordingAutomaton(chosen)
        for batch in batches:
            scanned = pd.DataFrame([automaton.scan(t) for t in batch["text"]], columns=["n_words", "score", "matches"])
            yield scanned.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_words", "score", "matches"]]

    return texts(documents).mapInPandas(scan, f"doc_id long, n_words long, score double, {MATCHES}")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licenses that it names and those whose notice or terms it holds."""
    names = F.filter("matches", lambda m: m["kind"] == "name")
    starts = F.transform(names, lambda m: m["start"])

    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return find_licenses(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(names).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        "score",
    )

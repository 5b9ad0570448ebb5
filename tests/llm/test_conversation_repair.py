"""Conversation repair against a search over all edits, on made-up chats."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from lakegate.llm.conversation_repair import repair_edits, repair_summaries

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place string"
VALID = re.compile(r"(s?(ua)+)?")


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for i, (role, text) in enumerate(turns):
        spoken = re.findall(r"[^\x20\x09-\x0D]", text)
        if not spoken:
            out.append("blank")
        elif (role, text) in turns[:i]:
            out.append("duplicate")
        else:
            out.append(None if spoken[-1] in ".!?" else "truncated")
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and role initials of the best edits, by trying all of them up to three insertions in a row."""
    fault = faults(turns)

    @cache
    def rest(i: int, made: str, inserted: int) -> tuple[int, str, str] | None:
        # Only the last initial, and whether there is one, matter for what may follow.
        options = []
        if i == len(turns) and VALID.fullmatch(made):
            options.append((0, "", ""))

        def go(cost: int, letter: str, initial: str, at: int, inserts: int) -> None:
            longer = made + initial
            if initial and not any(VALID.fullmatch(longer + end) for end in ("", "a", "ua")):
                return
            short = longer if len(longer) < 3 else longer[-2:] if longer[-2:] != "su" else "u"
            after = rest(at, "u" if short == "au" else short, inserts)
            if after is not None:
                options.append((cost + after[0], letter + after[1], initial + after[2]))

        if inserted < 3:
            go(2, "I", "u", i, inserted + 1)
            go(2, "I", "a", i, inserted + 1)
        if i < len(turns):
            go(3, "D", "", i + 1, 0)
            if fault[i] in (None, "truncated"):
                extra = fault[i] == "truncated"
                if turns[i][0][:1]:
                    go(extra, "K", turns[i][0][0], i + 1, 0)
                go(2 + extra, "R", "u", i + 1, 0)
                go(2 + extra, "R", "a", i + 1, 0)
        return min(options, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first(spark):
    rng = random.Random(3)
    texts = ["a.", "b!", "c", " \n", "", "d?  ", "e é", "f.", "g.", "h."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    chats = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(600)}
    rows = [(c, i, *turn, "", "") for c, turns in chats.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_summaries(spark.createDataFrame(rows, SCHEMA)).collect()}
    for c, turns in chats.items():
        cost, audit, initials = cheapest(turns)
        assert (got[c].cost, got[c].audit) == (cost, audit), turns
        assert VALID.fullmatch(initials)
        left, repaired = iter(turns), []
        made = iter(initials)
        for letter in audit:
            role, text = next(left) if letter != "I" else ("", "")
            if letter != "D":
                name = {"u": "user", "a": "assistant", "s": "system"}[next(made)]
                repaired.append(f"{role if letter == 'K' else name}:{text}")
        assert got[c].repaired_sha256 == sha256("\n".join(repaired).encode()).hexdigest()
        pairs = [x[0][:1] + y[0][:1] for x, y in zip(turns, turns[1:])]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert [got[c].blank, got[c].duplicate, got[c].truncated] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversation_keeps_every_good_turn(spark):
    """A chat that fills many batches; a hundred deleted turns in front must not hold the others back."""
    turns = [(5, i, "user", " ") for i in range(100)] + [(5, 100 + i, ("user", "assistant")[i % 2], f"{i}.") for i in range(30_000)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    edits = repair_edits(rows)
    assert {(r.edit, r["count"]) for r in edits.groupBy("edit").count().collect()} == {("D", 100), ("K", 30_000)}
    (summary,) = repair_summaries(rows).collect()
    assert (summary.cost, summary.gaps, summary.blank, summary.duplicate) == (300, 0, 100, 0)


def test_odd_rows_and_conversations_without_turns(spark):
    rows = [
        (1, None, None, None), (1, 4, "user", "a."), (1, 4, "user", "a."), (1, 9, "assistant", "b."), (None, 1, "user", "x."),
        (2, None, "user", "q."),
    ]
    frame = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_summaries(frame, ids).collect()}
    assert (got[1].audit, got[1].gaps, got[1].blank, got[1].duplicate, got[1].cost) == ("DKDK", 4, 1, 1, 6)
    assert (got[2].audit, got[2].gaps, got[2].cost) == ("KI", 0, 2)
    assert tuple(got[3]) == (3, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert len(got) == 3
    assert repair_summaries(spark.createDataFrame([], SCHEMA)).count() == 0

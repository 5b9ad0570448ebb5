"""Repair of broken conversations by a generalised LR parser that may edit its input.

A conversation should read: perhaps a system turn, then user and assistant by
turns.  The parser follows every cheap way of keeping, deleting, re-labelling or
inserting turns at once.  Ways that lead to the same stack are merged and the
cheapest stays.  Turns are passed on as soon as all ways left agree about them, so
that a task holds a few turns at a time, however long the conversation.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\v\f\r"

#: The grammar of role initials: P is a dialogue that waits for an answer, D one that is complete.
RULES = [("P", "u"), ("P", "su"), ("P", "Du"), ("D", "Pa")]
COMPLETE = ("", "D")
#: No stack is worth following when it costs this much more than another: five is enough to get from any stack to
#: what another one still accepts (insert an answer, delete a system turn).
HOPELESS = 6


def _shift(stack: str, initial: str) -> str | None:
    """The stack after one more role, reduced by the grammar; none when no conversation goes on like this."""
    grown = stack + initial
    for whole, parts in RULES:
        if grown == parts:
            return whole
    return grown if initial and any(parts.startswith(grown) for _, parts in RULES) else None


STACKS = ("", "s", "P", "D")
SHIFTS = {stack: {i: after for i in "sua" if (after := _shift(stack, i)) is not None} for stack in STACKS}
#: Every stack goes on with either a user or an assistant turn, so a re-labelled or inserted turn has one possible role.
NEW_TURN = {stack: next(i for i in ROLES if i in SHIFTS[stack]) for stack in STACKS}

Tops = dict[str, tuple[int, str]]


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def _with_insertions(tops: Tops) -> Tops:
    """All stacks that inserted turns lead to as well, cheapest way first."""
    done: Tops = {}
    todo = dict(tops)
    while todo:
        stack = min(todo, key=todo.__getitem__)
        cost, audit = done[stack] = todo.pop(stack)
        after = SHIFTS[stack][NEW_TURN[stack]]
        way = (cost + COST[INSERT], audit + INSERT)
        if after not in done and (after not in todo or way < todo[after]):
            todo[after] = way
    return done


def _advance(tops: Tops, turn: Turn) -> Tops:
    """Every way on over one turn; equal stacks are merged by least cost, then first audit in ASCII order."""
    merged: Tops = {}

    def follow(stack: str, cost: int, audit: str) -> None:
        if stack not in merged or (cost, audit) < merged[stack]:
            merged[stack] = (cost, audit)

    kept = TRUNCATED_COST if turn.fault == "truncated" else 0
    for stack, (cost, audit) in tops.items():
        follow(stack, cost + COST[DELETE], audit + DELETE)
        if turn.fault in ("blank", "duplicate"):
            continue
        if turn.role[:1] in SHIFTS[stack]:
            follow(SHIFTS[stack][turn.role[:1]], cost + kept + COST[KEEP], audit + KEEP)
        follow(SHIFTS[stack][NEW_TURN[stack]], cost + kept + COST[REROLE], audit + REROLE)
    reached = _with_insertions(merged)
    limit = min(cost for cost, _ in reached.values()) + HOPELESS
    return {stack: way for stack, way in reached.items() if way[0] < limit}


class Repair:
    """Edits of one conversation, fed turn by turn in order."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.tops = _with_insertions({"": (0, "")})
        self.waiting: deque[Turn] = deque()
        self.seen: set[bytes] = set()
        self.stack = ""
        self.place = 0

    def add(self, turn: int | None, role: str, text: str) -> list[tuple]:
        """The edits that are certain once this turn is known."""
        key = sha256(f"{len(role)}:{role}{text}".encode()).digest()[:16]
        spoken = text.rstrip(BLANKS)
        if not spoken:
            fault = "blank"
        elif key in self.seen:
            fault = "duplicate"
        else:
            fault = None if spoken[-1] in ".!?" else "truncated"
        self.seen.add(key)
        self.waiting.append(Turn(turn, role, text, fault))
        self.tops = _advance(self.tops, self.waiting[-1])
        agreed = os.path.commonprefix([audit for _, audit in self.tops.values()])
        self.tops = {stack: (cost, audit[len(agreed) :]) for stack, (cost, audit) in self.tops.items()}
        return self._edits(agreed)

    def finish(self) -> list[tuple]:
        return self._edits(min(self.tops[stack] for stack in COMPLETE if stack in self.tops)[1])

    def _edits(self, audit: str) -> list[tuple]:
        rows = []
        for edit in audit:
            old = Turn(None, None, "", None) if edit == INSERT else self.waiting.popleft()
            role = None
            if edit != DELETE:
                initial = old.role[:1] if edit == KEEP else NEW_TURN[self.stack]
                role = old.role if edit == KEEP else ROLES[initial]
                self.stack = SHIFTS[self.stack][initial]
            rows.append((self.conv_id, self.place, edit, old.turn, old.role, role, old.text, old.fault))
            self.place += 1
        return rows


EDITS = "conv_id long, place long, edit string, turn long, old_role string, role string, text string, fault string"


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    return frame.astype({"turn": "Int64"}) if "turn" in frame else frame


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        out: list[tuple] = []
        turns = batch["turn"].astype(object).where(batch["turn"].notna(), None)
        for conv_id, turn, role, text in zip(batch["conv_id"], turns, batch["role"], batch["text"], strict=True):
            if current is None or conv_id != current.conv_id:
                out += current.finish() if current else []
                current = Repair(conv_id)
            out += current.add(turn, role, text)
        yield _frame(out, EDITS)
    if current:
        yield _frame(current.finish(), EDITS)


def repair_edits(conversations: DataFrame) -> DataFrame:
    """One row per edit of every conversation in ``conversations(conv_id, turn, role, text)``, in order of ``place``.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, with
    empty text).  The repaired conversation is made of all rows but the deleted
    ones, which keep their text and have no ``role``.  ``fault`` is the first that
    applies: blank, duplicate (role and text stood in an earlier turn), truncated
    (no closing ``.``, ``!`` or ``?``).  Blank and duplicate turns are always deleted.

    The edits are the cheapest; of equally cheap ones, those whose letters come
    first in ASCII order.  Turns are taken in order of ``turn`` (null first), then
    role and text; repeated rows are duplicates.  A null role or text counts as
    empty.  Rows without a ``conv_id`` are left out.  A conversation is read by one
    task from sorted files; per earlier turn the task remembers 16 bytes.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(_repair, EDITS)
    )


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


class Summary:
    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first_turn = self.last_turn = self.old_role = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.repaired = sha256()
        self.separator = ""

    def add(self, edit: str, turn: int | None, old_role: str | None, role: str | None, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != INSERT:
            if self.old_role is not None:
                self.illegal += self.old_role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.old_role = old_role
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
            if fault:
                self.faults[fault] += 1
        if edit != DELETE:
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
            self.repaired.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()
        )


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        out = []
        batch = batch.astype(object).where(batch.notna(), None)
        for conv_id, *edit in zip(*(batch[c] for c in ("conv_id", "edit", "turn", "old_role", "role", "text", "fault")), strict=True):
            if current is None or conv_id != current.conv_id:
                out += [current.row()] if current else []
                current = Summary(conv_id)
            current.add(*edit)
        yield _frame(out, SUMMARY)
    if current:
        yield _frame([current.row()], SUMMARY)


def repair_summaries(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cost and letters of its edits, and a hash of the repaired turns.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``illegal`` counts neighbouring turns whose roles can't follow each other.
    ``conv_ids`` may name conversations without any turn left: they need no edit.
    """
    summaries = repair_edits(conversations).mapInPandas(_summarise, SUMMARY)
    if conv_ids is None:
        return summaries
    return (
        conv_ids.where("conv_id is not null").select("conv_id").distinct().join(summaries, "conv_id", "left")
        .fillna(0).fillna("", ["audit"]).fillna(sha256(b"").hexdigest(), ["repaired_sha256"])
    )

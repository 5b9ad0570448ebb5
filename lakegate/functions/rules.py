"""Declarative row-level quality rules.

A rule is a label plus a boolean Column.  Its Column never yields null: a null
value fails a value rule (a null price is not ``>= 0``, a null event type is
not an allowed value), so every row lands in exactly one of the passed and
failed lists.  Rules stay JVM expressions, so an evaluation is one projection
inside whole-stage codegen and filters built from them push down into scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One quality rule: the label stored in outcome logs and a predicate builder."""

    label: str
    column: str
    kind: str
    bound: float | None = None
    values: tuple[str, ...] = ()

    def passes(self) -> Column:
        """Boolean Column, true when the row passes; never null."""
        c = F.col(self.column)
        if self.kind == "complete":
            return c.isNotNull()
        # ``x IS NOT NULL AND p(x)`` is false, never null, for a null x, and both
        # parts push down into Parquet scans as filters.
        if self.kind == "at_least":
            return c.isNotNull() & (c >= F.lit(self.bound))
        if self.kind == "one_of":
            return c.isNotNull() & c.isin(list(self.values))
        raise ValueError(f"unknown rule kind {self.kind!r}")

    def fails(self) -> Column:
        return ~self.passes()


def _number_text(n: float) -> str:
    return str(int(n)) if float(n).is_integer() else repr(n)


def is_complete(column: str) -> Rule:
    """The column holds a value (an empty string counts as a value)."""
    return Rule(f'IsComplete "{column}"', column, "complete")


def at_least(column: str, bound: float) -> Rule:
    """The column is ``>= bound``; null fails, zero passes a bound of zero."""
    return Rule(f'ColumnValues "{column}" >= {_number_text(bound)}', column, "at_least", bound=bound)


def one_of(column: str, values: Sequence[str]) -> Rule:
    """The column equals one of the values exactly: case and blanks count, null fails."""
    listed = ", ".join(f'"{v}"' for v in values)
    return Rule(f'ColumnValues "{column}" in [{listed}]', column, "one_of", values=tuple(values))


# The four event types the shop sends.
EVENT_TYPES = ("view", "cart", "purchase", "remove_from_cart")

# The shop's six rules, in evaluation order.
SHOP_RULES: tuple[Rule, ...] = (
    is_complete("user_id"),
    at_least("price", 0),
    is_complete("event_time"),
    is_complete("event_type"),
    is_complete("product_id"),
    one_of("event_type", EVENT_TYPES),
)

RULE_LABELS: tuple[str, ...] = tuple(r.label for r in SHOP_RULES)


def check_columns(columns: Sequence[str], rules: Sequence[Rule]) -> None:
    """Raise when a rule names a column the frame lacks."""
    missing = sorted({r.column for r in rules} - set(columns))
    if missing:
        raise ValueError(f"rules refer to missing columns: {missing}")


def all_pass(rules: Sequence[Rule] = SHOP_RULES) -> Column:
    """True when the row passes every rule."""
    out = F.lit(True)
    for r in rules:
        out = out & r.passes()
    return out


def any_fail(rules: Sequence[Rule] = SHOP_RULES) -> Column:
    return ~all_pass(rules)


def passed_labels(rules: Sequence[Rule] = SHOP_RULES) -> Column:
    """Labels of the rules the row passes, in rule order."""
    return F.array_compact(F.array(*[F.when(r.passes(), F.lit(r.label)) for r in rules]))


def failed_labels(rules: Sequence[Rule] = SHOP_RULES) -> Column:
    """Labels of the rules the row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.label)) for r in rules]))


def labels_text(labels: Column) -> Column:
    """Render a label list as ``[a, b]``, the way the quarantine stores it."""
    return F.concat(F.lit("["), F.array_join(labels, ", "), F.lit("]"))


def failed_text(rules: Sequence[Rule] = SHOP_RULES) -> Column:
    return labels_text(failed_labels(rules))

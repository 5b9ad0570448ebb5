"""Reading the shop's ``event_time`` text.

The shop sends ``yyyy-MM-dd HH:mm:ss UTC``; Bronze keeps whatever arrived.  The
Gold grain is the first ten characters read as a date with no time-zone shift.
A purchase whose date cannot be read must stop a Gold load, so ``event_date``
raises inside the task rather than quietly yielding null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
MONTH_PATTERN = r"^\d{4}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(event_time: Column | str = "event_time") -> Column:
    return F.substring(_col(event_time), 1, 10)


def try_event_date(event_time: Column | str = "event_time") -> Column:
    """The date of the first ten characters, or null when they are not a real yyyy-MM-dd date."""
    d = date_text(event_time)
    return F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))


def event_date(event_time: Column | str = "event_time") -> Column:
    """The date of the first ten characters; raises when they are not a real date."""
    raw = F.coalesce(_col(event_time), F.lit("<null>"))
    failure = F.raise_error(F.concat(F.lit("event_time has no readable date: "), raw)).cast("date")
    return F.coalesce(try_event_date(event_time), failure)


def is_well_formed(event_time: Column | str = "event_time") -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss UTC`` naming a real date and time; null for null input."""
    t = _col(event_time)
    stamp = F.try_to_timestamp(F.substring(t, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    return t.rlike(WELL_FORMED_PATTERN) & stamp.isNotNull()


def event_month(event_time: Column | str = "event_time") -> Column:
    """``yyyy-MM`` from the first seven characters, or null when they do not look like one."""
    m = F.substring(_col(event_time), 1, 7)
    return F.when(m.rlike(MONTH_PATTERN), m)


def folder_month(year: Column | str = "year", month: Column | str = "month") -> Column:
    return F.concat(_col(year), F.lit("-"), _col(month))

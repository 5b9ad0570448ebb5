"""Gold's stored parts: incremental refresh, expiry, replacement and late repairs, with runs that stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest

from lakegate import schemas
from lakegate.plans import jobs
from tests.test_lossless import event, events


def day(n: int, revenue: float, category: str = "a", month: str = "03") -> tuple:
    return (dt.date(2024, 3, n), category, revenue, 2, 1, "2024", month)


def source(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.GOLD_SCHEMA)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*schemas.GOLD_COLUMNS).collect()))


def test_late_purchases_count_wherever_they_are_filed(spark, tmp_path):
    """Product 2 was bought in March but filed in April; February has no folder of its own."""
    late = event(2, "04", event_time="2024-03-07 09:00:00 UTC")
    lost = event(4, "03", event_time="2024-02-28 09:00:00 UTC")
    found = []
    for name, place in (("a", "04"), ("b", "03")):
        silver = events(spark, [event(1), event(3, "04"), late[:-1] + (place,), lost])
        store = jobs.GoldStore(str(tmp_path / name))
        for month in ("03", "04"):
            jobs.silver_to_gold_month(spark, silver, store, "2024", month)
        repaired = rows_of(jobs.repair_late_purchases(spark, silver, store))
        again = jobs.repair_late_purchases(spark, silver, store)
        assert rows_of(again) == repaired
        assert jobs.read_history(spark, store).where("event_date = '2024-02-28'").count() == 1
        found.append(repaired)
    assert found[0] == found[1]
    (mended,) = [r for r in found[0] if r[0] == dt.date(2024, 3, 7)]
    assert mended == (dt.date(2024, 3, 7), "a", 0.3, 2, 2, "2024", "03")

"""Erasing users and replaying Quarantine, with runs that stop halfway and start again, over made-up events."""

from __future__ import annotations

import pytest

from lakegate.plans import corrections, jobs
from lakegate.sinks import journal
from lakegate.sources.lake import read_bronze
from tests.test_lossless import event, events


@pytest.fixture
def lake(spark, tmp_path):
    lake = jobs.LakeLayout(str(tmp_path))
    rows = [event(1), event(2), event(2), event(3, user_id=None), event(4, event_type="refund"), event(5, "04"), event(6, "04", price=-1.0)]
    events(spark, rows).write.partitionBy("year", "month").parquet(lake.bronze)
    for month in ("03", "04"):
        jobs.bronze_to_silver_month(spark, read_bronze(spark, lake.bronze, year="2024", month=month), lake, "2024", month)
    return lake


def products(df) -> list[int]:
    return sorted(r.product_id for r in df.select("product_id").collect())


def stop_once(monkeypatch, name: str) -> None:
    """Let the first call of a journal step work and the second one fail."""
    step, calls = getattr(journal, name), []

    def stops(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return step(*args, **options)

    monkeypatch.setattr(journal, name, stops)


def test_replay_moves_each_row_once(spark, lake, monkeypatch):
    rules = corrections.rules_allowing(["refund"])
    monkeypatch.setattr(journal, "replace_month", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        corrections.replay_quarantine(spark, lake, rules)
    monkeypatch.undo()
    left = corrections.replay_quarantine(spark, lake, rules)
    assert {(r.product_id, r.destination) for r in left.collect()} == {(3, "quarantine"), (6, "quarantine")}
    assert products(jobs.read_silver(spark, lake)) == [1, 2, 2, 4, 5]
    assert products(jobs.read_quarantine(spark, lake)) == [3, 6]

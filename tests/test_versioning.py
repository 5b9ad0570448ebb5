"""Versioned Gold reads and the keyed upsert, against plain-Python models."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.operators import versioning
from lakegate.schemas import GOLD_COMMITS_SCHEMA, GOLD_HISTORY_SCHEMA, GOLD_SCHEMA

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
T0 = dt.datetime(2024, 2, 1)


def _history(spark, rows):
    return spark.createDataFrame(rows, GOLD_HISTORY_SCHEMA)


def _commits(spark, rows):
    return spark.createDataFrame(rows, GOLD_COMMITS_SCHEMA)


@pytest.fixture()
def store(spark):
    # Ids deliberately out of time order; snapshot 5 never committed.
    history = _history(
        spark,
        [
            (30, D1, "a", 1.0, 1, 1, "2024", "01"),
            (30, D2, "a", 2.0, 2, 1, "2024", "01"),
            (10, D1, "a", 5.0, 3, 2, "2024", "01"),
            (10, D3, "b", 7.0, 1, 1, "2024", "02"),
            (5, D1, "a", 99.0, 9, 9, "2024", "01"),
            (5, D3, "zz", 1.0, 1, 1, "2024", "02"),
        ],
    )
    commits = _commits(spark, [(30, T0, "overwrite"), (10, T0 + dt.timedelta(days=1), "overwrite")])
    return history, commits


def test_current_state_ignores_uncommitted_and_orders_by_time(spark, store):
    history, commits = store
    got = {(r.event_date, r.category_code): r.total_revenue for r in versioning.current_state(history, commits).collect()}
    assert got == {(D1, "a"): 5.0, (D2, "a"): 2.0, (D3, "b"): 7.0}


def test_as_of_and_unknown_snapshot(spark, store):
    history, commits = store
    first = {(r.event_date, r.category_code): r.total_revenue for r in versioning.snapshot_state(history, commits, 30).collect()}
    assert first == {(D1, "a"): 1.0, (D2, "a"): 2.0}
    with pytest.raises(ValueError):
        versioning.snapshot_state(history, commits, 5)
    assert versioning.nth_commit(commits, 1) == 30 and versioning.nth_commit(commits, 2) == 10


def test_diff_and_history_counts(spark, store):
    history, commits = store
    diff = {(r.event_date, r.category_code): (r.change, r.revenue_before, r.revenue_after)
            for r in versioning.diff_states(history, commits, 30, 10).collect()}
    assert diff == {(D1, "a"): ("updated", 1.0, 5.0), (D3, "b"): ("inserted", None, 7.0)}
    counts = {(r.snapshot_id, r.month): r.rows for r in versioning.history_counts(history, commits).collect()}
    assert counts == {(30, "01"): 2, (10, "01"): 2, (10, "02"): 1}


def test_invariants(spark):
    gold = spark.createDataFrame(
        [(D1, "a", -1.0, 0, 2, "2024", "01"), (D2, None, 1.0, 1, 1, "2024", "01"), (D3, "ok", 1.0, 2, 1, "2024", "01")],
        GOLD_SCHEMA,
    )
    got = {(r.event_date, r.violation) for r in versioning.invariant_violations(gold).collect()}
    assert got == {(D1, "users_exceed_purchases"), (D1, "no_purchases"), (D1, "negative_revenue"), (D2, "null_category")}


_row = st.tuples(st.sampled_from([D1, D2, D3]), st.sampled_from(["a", "b", "unknown"]), st.sampled_from([0.0, 1.5, 2.0]),
                 st.integers(1, 3), st.integers(1, 3), st.sampled_from([("2024", "01"), ("2024", "02")]))


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append((r[0], r[1], r[2], r[3], r[4], r[5][0], r[5][1]))
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(_row, max_size=8), st.lists(_row, max_size=8))
def test_property_upsert_matches_python_model(spark, target_rows, source_rows):
    t, s = _unique(target_rows), _unique(source_rows)
    model = {(r[0], r[1]): r for r in t}
    changes = {"inserted": 0, "updated": 0, "unchanged": 0}
    for r in s:
        k = (r[0], r[1])
        if k not in model:
            model[k] = r
            changes["inserted"] += 1
        else:
            old = model[k]
            changes["updated" if old[2:5] != r[2:5] else "unchanged"] += 1
            model[k] = (r[0], r[1], r[2], r[3], r[4], old[5], old[6])
    target, source = spark.createDataFrame(t, GOLD_SCHEMA), spark.createDataFrame(s, GOLD_SCHEMA)
    got = {tuple(r) for r in versioning.upsert(target, source).collect()}
    assert got == set(model.values())
    c = versioning.upsert_changes(target, source).first()
    assert (c.inserted, c.updated, c.unchanged) == (changes["inserted"], changes["updated"], changes["unchanged"])
    assert c.untouched == len({(r[0], r[1]) for r in t} - {(r[0], r[1]) for r in s})


def test_reports_raise_for_snapshots_that_never_committed(spark, sf0001):
    from lakegate.plans import reports

    uncommitted = (
        spark.read.parquet(f"{sf0001}/gold_history.parquet").select("snapshot_id").distinct()
        .join(spark.read.parquet(f"{sf0001}/gold_commits.parquet"), "snapshot_id", "left_anti").first()[0]
    )
    for query in (reports.gold_as_of, reports.gold_time_travel):
        with pytest.raises(ValueError):
            query(spark, sf0001, uncommitted)
    with pytest.raises(ValueError):
        reports.gold_snapshot_diff(spark, sf0001, uncommitted, None)


_version = st.tuples(
    st.sampled_from([D1, D2, D3]), st.sampled_from(["a", "b"]), st.integers(0, 4), st.sampled_from(["01", "02"])
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_version, max_size=14), st.permutations([11, 22, 33, 44, 55]), st.integers(1, 5))
def test_property_history_counts_match_every_state(spark, versions, ids, committed):
    # Snapshot ids are random labels; commit order comes from the times, and the last ids never commit.
    times = {sid: T0 + dt.timedelta(hours=i) for i, sid in enumerate(ids[:committed])}
    rows, seen = [], set()
    for date, cat, snap, month in versions:
        sid = ids[snap]
        if (date, cat, sid) in seen:
            continue
        seen.add((date, cat, sid))
        rows.append((sid, date, cat, 1.0, 1, 1, "2024", month))
    history = _history(spark, rows)
    commits = _commits(spark, [(sid, t, "overwrite") for sid, t in times.items()])
    want = {}
    for sid, t in times.items():
        state = {}
        for r in sorted((r for r in rows if r[0] in times and times[r[0]] <= t), key=lambda r: times[r[0]]):
            state[(r[1], r[2])] = r[7]
        for month in state.values():
            want[(sid, month)] = want.get((sid, month), 0) + 1
    got = {(r.snapshot_id, r.month): r.rows for r in versioning.history_counts(history, commits).collect()}
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(_version, max_size=14), st.permutations([11, 22, 33, 44, 55]), st.integers(0, 4), st.integers(0, 4))
def test_property_diff_matches_brute_force(spark, versions, ids, i, j):
    older, newer = ids[min(i, j)], ids[max(i, j)]
    times = {sid: T0 + dt.timedelta(hours=k) for k, sid in enumerate(ids)}
    rows, seen = [], set()
    for date, cat, snap, month in versions:
        sid = ids[snap]
        if (date, cat, sid) not in seen:
            seen.add((date, cat, sid))
            rows.append((sid, date, cat, float(snap), snap + 1, 1, "2024", month))
    history = _history(spark, rows)
    commits = _commits(spark, [(sid, t, "overwrite") for sid, t in times.items()])

    def state(limit):
        out = {}
        for r in sorted((r for r in rows if times[r[0]] <= limit), key=lambda r: times[r[0]]):
            out[(r[1], r[2])] = r[3:6]
        return out

    before, after = state(times[older]), state(times[newer])
    want = {}
    for k, v in after.items():
        if k not in before:
            want[k] = ("inserted", None, v[0])
        elif before[k] != v:
            want[k] = ("updated", before[k][0], v[0])
    got = {(r.event_date, r.category_code): (r.change, r.revenue_before, r.revenue_after)
           for r in versioning.diff_states(history, commits, older, newer).collect()}
    assert got == want

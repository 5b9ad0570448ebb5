"""Versioned Gold on plain Parquet: history rows, a commit log, and reads of any state.

Each load appends the Gold rows it inserted or changed under a new snapshot
id, then appends a commit row.  A load never deletes, so the state after any
commit is, per key, the row of the latest snapshot committed at or before it.
Snapshot ids are random; only ``committed_at`` orders loads, and history rows
of a snapshot without a commit row are ignored.

States are computed with a keyed ``max_by`` aggregate (partial aggregation,
no sort) over history joined to the commit log.  The commit log has one row
per load, so Spark's size-checked broadcast threshold plans that join without
shuffling history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.schemas import GOLD_COLUMNS, GOLD_KEY, GOLD_MEASURES

VALUE_COLUMNS = [c for c in GOLD_COLUMNS if c not in GOLD_KEY]


def committed_history(history: DataFrame, commits: DataFrame) -> DataFrame:
    """History rows of committed snapshots, each with its ``committed_at``."""
    position = F.dense_rank().over(Window.orderBy("committed_at")).alias("position")
    log = commits.select("snapshot_id", "committed_at", position)
    return history.join(log, "snapshot_id", "inner")


def ordered_commits(commits: DataFrame) -> DataFrame:
    """Commits with ``seq`` = 1-based position by ``committed_at`` (ties by id)."""
    w = Window.orderBy(F.col("committed_at").asc(), F.col("snapshot_id").asc())
    return commits.select(
        F.row_number().over(w).cast("bigint").alias("seq"),
        "snapshot_id",
        F.col("committed_at").cast("timestamp").alias("committed_at"),
        "operation",
    )


def commit_log(commits: DataFrame) -> list[tuple[int, int]]:
    """(snapshot_id, position) of every commit, oldest first; equal commit times share a position.

    Positions rather than times leave Spark, because a time would change with
    the time zones of the session and of Python.

    The commit log holds one row per load, so it is read once to the driver
    to resolve snapshot ids and positions.
    """
    position = F.dense_rank().over(Window.orderBy("committed_at")).alias("position")
    rows = commits.select("snapshot_id", position).orderBy("position", "snapshot_id").collect()
    return [(r[0], r[1]) for r in rows]


def nth_commit(commits: DataFrame, n: int) -> int:
    """Snapshot id of the n-th commit by time (1-based)."""
    log = commit_log(commits)
    if len(log) < n:
        raise ValueError(f"the commit log has only {len(log)} commits, not {n}")
    return log[n - 1][0]


def commit_position(commits: DataFrame, snapshot_id: int) -> int:
    """Place of a snapshot in the commit log; raises when the snapshot never committed."""
    return resolve_commit(commit_log(commits), snapshot_id, 1)[1]


def resolve_commit(log: list[tuple[int, int]], snapshot_id: int | None, n: int) -> tuple[int, int]:
    """The given snapshot, or the n-th commit by time when none is given; raises when it never committed."""
    if snapshot_id is None:
        if len(log) < n:
            raise ValueError(f"the commit log has only {len(log)} commits, not {n}")
        return log[n - 1]
    for sid, position in log:
        if sid == snapshot_id:
            return sid, position
    raise ValueError(f"snapshot {snapshot_id} is not in the commit log")


def latest_per_key(rows: DataFrame, order: Column | str = "committed_at") -> DataFrame:
    """Per Gold key, the values of the row with the greatest ``order``."""
    latest = F.max_by(F.struct(*VALUE_COLUMNS), order).alias("v")
    return rows.groupBy(*GOLD_KEY).agg(latest).select(*GOLD_KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def state_as_of(history: DataFrame, commits: DataFrame, as_of: int | None = None) -> DataFrame:
    """Gold as it stood after the commit at position ``as_of`` (the latest commit when None)."""
    rows = committed_history(history, commits)
    if as_of is not None:
        rows = rows.where(F.col("position") <= as_of)
    return latest_per_key(rows)


def current_state(history: DataFrame, commits: DataFrame) -> DataFrame:
    """Current Gold: per key, the row of the latest committed snapshot."""
    return state_as_of(history, commits)


def snapshot_state(history: DataFrame, commits: DataFrame, snapshot_id: int) -> DataFrame:
    """Gold as it stood after a given committed snapshot."""
    return state_as_of(history, commits, commit_position(commits, snapshot_id))


def two_states(history: DataFrame, commits: DataFrame, older: int, newer: int) -> DataFrame:
    """Per key, the row as of ``older`` (``b``, null when absent) and as of ``newer`` (``a``).

    Both states come out of one aggregate over the history up to ``newer``:
    ``max_by`` skips rows whose ordering value is null, which excludes the
    later rows from the older state.
    """
    rows = committed_history(history, commits).where(F.col("position") <= newer)
    older_order = F.when(F.col("position") <= older, F.col("committed_at"))
    value = F.struct(*VALUE_COLUMNS)
    return rows.groupBy(*GOLD_KEY).agg(
        F.max_by(value, "committed_at").alias("a"),
        F.max_by(value, older_order).alias("b"),
    )


def diff_states(
    history: DataFrame,
    commits: DataFrame,
    older_id: int,
    newer_id: int,
    positions: tuple[int, int] | None = None,
) -> DataFrame:
    """Keys inserted or updated between two committed snapshots, with before and after measures."""
    older, newer = positions or (commit_position(commits, older_id), commit_position(commits, newer_id))
    if older > newer:
        raise ValueError(f"snapshot {older_id} committed after {newer_id}")
    both = two_states(history, commits, older, newer)
    changed = F.lit(False)
    for m in GOLD_MEASURES:
        changed = changed | ~F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}"))
    return both.where(F.col("b").isNull() | changed).select(
        *GOLD_KEY,
        F.when(F.col("b").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        F.col("b.total_revenue").alias("revenue_before"),
        F.col("a.total_revenue").alias("revenue_after"),
        F.col("b.purchase_count").alias("count_before"),
        F.col("a.purchase_count").alias("count_after"),
        F.col("b.unique_users").alias("users_before"),
        F.col("a.unique_users").alias("users_after"),
    )


def history_counts(history: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows per (year, month) of the Gold state after every commit.

    Instead of materialising every state, each history row adds one key to its
    (year, month) at its own commit and removes it at the key's next commit;
    a running sum of those changes per (year, month), over commits in time
    order, is the row count of each state.  Work grows with history plus
    commits times months, not with commits times Gold.
    """
    seq = ordered_commits(commits)
    n_commits = seq.count()
    rows = history.join(seq.select("snapshot_id", "seq"), "snapshot_id", "inner")
    w = Window.partitionBy(*GOLD_KEY).orderBy("seq")
    versions = rows.select("year", "month", "seq", F.lead("seq").over(w).alias("next_seq"))
    changes = versions.select("year", "month", "seq", F.lit(1).alias("d")).unionByName(
        versions.where(F.col("next_seq").isNotNull()).select(
            "year", "month", F.col("next_seq").alias("seq"), F.lit(-1).alias("d")
        )
    )
    deltas = changes.groupBy("year", "month", "seq").agg(F.sum("d").alias("d"))
    grid = deltas.groupBy("year", "month").agg(F.min("seq").alias("first")).select(
        "year", "month", F.explode(F.sequence(F.col("first"), F.lit(n_commits).cast("bigint"))).alias("seq")
    )
    running = Window.partitionBy("year", "month").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        grid.join(deltas, ["year", "month", "seq"], "left")
        .select("year", "month", "seq", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).alias("rows"))
        .where(F.col("rows") > 0)
    )
    return counted.join(seq.select("seq", "snapshot_id", "committed_at"), "seq").select(
        "snapshot_id", "committed_at", "year", "month", F.col("rows").cast("bigint").alias("rows")
    )


def _source_without_duplicates(source: DataFrame) -> DataFrame:
    """The upsert source, failing the job when a key occurs twice.

    The check is a filter over the per-key counts, so it runs as part of the
    upsert itself and cannot be pruned away.
    """
    counted = source.groupBy(*GOLD_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*VALUE_COLUMNS)).alias("v")
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in GOLD_KEY])
    guard = F.when(
        F.col("_n") > 1, F.raise_error(F.concat(F.lit("upsert source holds a key twice: "), key_text))
    ).otherwise(F.lit(True))
    return counted.where(guard).select(*GOLD_KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def merge_plan(target: DataFrame, source: DataFrame) -> DataFrame:
    """Full outer match of target and source on the Gold key, tagging each result row.

    ``action`` is ``inserted`` (source only), ``updated`` (matched, a measure
    differs), ``unchanged`` (matched, all measures equal) or ``untouched``
    (target only).  Matched rows take the source's measures and keep the
    target's year and month; measures compare exactly.
    """
    t = target.select(*GOLD_KEY, *[F.col(c).alias(f"t_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_t"))
    s = _source_without_duplicates(source).select(
        *GOLD_KEY, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_s")
    )
    j = t.join(s, GOLD_KEY, "full")
    in_t = F.coalesce(F.col("_t"), F.lit(False))
    in_s = F.coalesce(F.col("_s"), F.lit(False))
    differs = F.lit(False)
    for m in GOLD_MEASURES:
        differs = differs | ~F.col(f"t_{m}").eqNullSafe(F.col(f"s_{m}"))
    action = (
        F.when(in_s & ~in_t, F.lit("inserted"))
        .when(in_s & in_t & differs, F.lit("updated"))
        .when(in_s & in_t, F.lit("unchanged"))
        .otherwise(F.lit("untouched"))
    )
    cols = []
    for c in VALUE_COLUMNS:
        if c in GOLD_MEASURES:
            cols.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return j.select(*GOLD_KEY, *cols, action.alias("action"))


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Keyed upsert: matched keys take new measures and keep their year and month,
    new keys are inserted whole, target keys missing from the source stay; nothing is deleted."""
    return merge_plan(target, source).select(*GOLD_COLUMNS)


def upsert_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """One row counting the keys an upsert would insert, update, leave unchanged or not touch."""
    plan = merge_plan(target, source)
    return plan.agg(
        *[F.count_if(F.col("action") == F.lit(a)).alias(a) for a in ("inserted", "updated", "unchanged", "untouched")]
    )


def key_month_mismatch(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source keys that would update a Gold row filed under another (year, month)."""
    t = target.select(*GOLD_KEY, F.col("year").alias("gold_year"), F.col("month").alias("gold_month"))
    s = source.select(*GOLD_KEY, F.col("year").alias("source_year"), F.col("month").alias("source_month")).distinct()
    j = t.join(s, GOLD_KEY, "inner")
    return j.where(
        ~(F.col("gold_year").eqNullSafe(F.col("source_year")) & F.col("gold_month").eqNullSafe(F.col("source_month")))
    ).select(*GOLD_KEY, "gold_year", "gold_month", "source_year", "source_month")


def invariant_violations(gold: DataFrame) -> DataFrame:
    """One row per Gold row and broken invariant."""
    checks: Sequence[tuple[str, Column]] = (
        ("users_exceed_purchases", F.col("unique_users") > F.col("purchase_count")),
        ("no_purchases", F.col("purchase_count") < 1),
        ("no_users", F.col("unique_users") < 1),
        ("negative_revenue", F.col("total_revenue") < 0),
        ("null_category", F.col("category_code").isNull()),
    )
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]))
    return gold.select(*GOLD_KEY, F.explode(broken).alias("violation"))


def top_per_day(gold: DataFrame, k: int = 10) -> DataFrame:
    """Per event_date, the k rows of highest revenue (ties by category code).

    Spark plans the ``rank <= k`` filter as a partial per-task group limit
    before the shuffle, so a crowded day sends at most k rows per task.
    """
    w = Window.partitionBy("event_date").orderBy(F.col("total_revenue").desc(), F.col("category_code").asc())
    ranked = gold.select(
        "event_date",
        F.row_number().over(w).alias("rank"),
        "category_code",
        "total_revenue",
        "purchase_count",
    )
    return ranked.where(F.col("rank") <= k)


def top_k(gold: DataFrame, k: int = 10) -> DataFrame:
    """The first k Gold rows by date, then revenue descending, then category code."""
    order = [F.col("event_date").asc(), F.col("total_revenue").desc(), F.col("category_code").asc()]
    top = gold.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *GOLD_COLUMNS)


def compare_states(live: DataFrame, candidate: DataFrame) -> DataFrame:
    """Keys where two Gold states disagree: only in one of them, or with different values.

    ``status`` is ``only_live``, ``only_candidate`` or ``differs`` (any measure,
    year or month differs, compared exactly).  Both sides are keyed
    aggregates' outputs, so the full outer join meets one row per key per side.
    """
    a = live.select(*GOLD_KEY, *[F.col(c).alias(f"live_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_a"))
    b = candidate.select(*GOLD_KEY, *[F.col(c).alias(f"candidate_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_b"))
    j = a.join(b, GOLD_KEY, "full")
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | ~F.col(f"live_{c}").eqNullSafe(F.col(f"candidate_{c}"))
    status = (
        F.when(F.col("_b").isNull(), F.lit("only_live"))
        .when(F.col("_a").isNull(), F.lit("only_candidate"))
        .when(differs, F.lit("differs"))
    )
    return j.select(
        *GOLD_KEY,
        status.alias("status"),
        "live_total_revenue",
        "candidate_total_revenue",
        "live_purchase_count",
        "candidate_purchase_count",
        "live_unique_users",
        "candidate_unique_users",
        "live_year",
        "candidate_year",
        "live_month",
        "candidate_month",
    ).where(F.col("status").isNotNull())

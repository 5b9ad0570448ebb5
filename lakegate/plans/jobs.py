"""The lake's write jobs.

* ``bronze_to_silver_month``: check one Bronze month against the rules and
  replace its Silver and Quarantine partitions, then append the run's rule
  outcomes to the log.
* ``silver_to_gold_month``: roll one Silver month up to daily revenue and
  upsert it into versioned Gold as a new committed snapshot.
* ``monthly_backfill``: run both for every Bronze month not yet in Gold.
* ``rebuild_gold``: rebuild Gold's whole history from Silver in one pass.
* ``publish_month``: publish daily revenue through a column allow-list.
* ``compact_month``: rewrite one month of a table into fewer files.

A lake is a root folder with one sub-folder per table (``LakeLayout``).  Every
job reads only the month it loads; writes replace whole month partitions, so
a rerun gives the same rows.  The quality job observes its rule counts while
it writes Silver, so the month is scanned once per output.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel

from lakegate import schemas
from lakegate.functions.csvline import folder_part
from lakegate.functions.rules import SHOP_RULES, Rule
from lakegate.operators import quality, revenue, versioning
from lakegate.plans.gold_store import (
    COMMIT_LOG_SCHEMA,
    GoldStore,
    live,
    new_part,
    next_commit_time,
    read_commits,
    read_current,
    read_history,
    refresh_current,
    switch,
    upsert_load,
)
from lakegate.sinks.month_loads import finish_load, start_load
from lakegate.sinks.partitions import append_month, partition_path, replace_month
from lakegate.sources import catalog
from lakegate.sources.columns import exists
from lakegate.sources.csv_files import read_raw_bronze
from lakegate.sources.lake import folder_months, read_bronze, read_month, read_partitioned

QUARANTINE_ROWS_PER_FILE = 1_000_000

@dataclass(frozen=True)
class LakeLayout:
    """Folders of one lake under a root: Bronze, Silver, Quarantine, the outcome log and Gold."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def malformed_lines(self) -> str:
        return self._p("malformed_lines")

    @property
    def dq_results(self) -> str:
        return self._p("dq_results")

    @property
    def gold(self) -> str:
        return self._p("gold")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The month table at ``path``, or an empty frame when nothing has been written there yet."""
    return read_partitioned(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)


def read_silver(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return _read_or_empty(spark, lake.silver, schemas.EVENT_SCHEMA)


def read_quarantine(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return _read_or_empty(spark, lake.quarantine, schemas.QUARANTINE_SCHEMA)


def read_dq_results(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return _read_or_empty(spark, lake.dq_results, schemas.DQ_RESULTS_SCHEMA)


# ---------------------------------------------------------------- Bronze -> Silver


def utc_now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()


def _log_rows(
    spark: SparkSession, counts, year: str, month: str, run_time: str, rules: Sequence[Rule]
) -> DataFrame:
    total, valid = int(counts["total"]), int(counts["valid"])
    score = (valid / total) * 100 if total else 0.0
    rows = []
    for i, r in enumerate(rules):
        failed = int(counts[f"failed_{i}"])
        rows.append(
            (
                r.label,
                "Failed" if failed > 0 else "Passed",
                total,
                failed,
                1.0 - failed / total if total else None,
                f"{failed} of {total} rows did not satisfy the rule" if failed > 0 else None,
                year,
                month,
                run_time,
                total,
                valid,
                total - valid,
                score,
                year,
                month,
            )
        )
    return spark.createDataFrame(rows, schemas.DQ_RESULTS_SCHEMA)


def bronze_to_silver_month(
    spark: SparkSession,
    bronze: DataFrame,
    lake: LakeLayout,
    year: str,
    month: str,
    run_time: str | None = None,
    job_name: str = "events-bronze-to-silver",
    source_root: str | None = None,
    rules: Sequence[Rule] = SHOP_RULES,
    persist_month: bool = False,
    streamed: bool = True,
) -> DataFrame:
    """Run the monthly quality job for one Bronze folder and return the run's log rows.

    With ``persist_month`` (worth it for gzip CSV Bronze, whose parsing is the
    cost), the month is kept on executors' disks between the two writes, so it
    is read and parsed once; a lost executor's blocks are recomputed from the
    files.  With ``streamed``, the Bronze files read are noted, so that streams
    into the same lake don't add their rows again; turn it off for CSV, which
    no stream reads and which would be unpacked once more for it.

    Raises before writing when the folder has no rows (a one-row probe).
    Silver's month is replaced by the passing rows (all columns), with the
    per-rule counts observed in the same scan; Quarantine's month by the
    failing rows with reasons, or emptied when none failed.  The month is thus
    read twice in all.  The written row counts must add up to the month's
    total, else the job raises before the log is appended; the log append
    comes last and marks a finished run.
    """
    run_time = run_time or utc_now_iso()
    source_root = source_root or lake.bronze
    rows = read_month(bronze, year, month)
    if rows.limit(1).count() == 0:
        raise ValueError(f"no Bronze rows for year={year} month={month}")
    load = start_load(rows, lake.silver, year, month) if streamed else None
    if persist_month:
        rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        log = _check_month(spark, rows, lake, year, month, run_time, job_name, source_root, rules)
    finally:
        if persist_month:
            rows.unpersist()
    if load is not None:
        finish_load(spark, lake.silver, year, month, load)
    return log


def _check_month(
    spark: SparkSession,
    rows: DataFrame,
    lake: LakeLayout,
    year: str,
    month: str,
    run_time: str,
    job_name: str,
    source_root: str,
    rules: Sequence[Rule],
) -> DataFrame:
    # The rule counts are observed while Silver is written: the observation sits
    # below the pass filter, so it sees every row of the month in the same scan.
    obs = Observation(f"rules_{year}_{month}")
    observed = rows.observe(obs, *quality.rule_count_columns(rules))
    silver_written = replace_month(quality.passed_rows(observed, rules), lake.silver, year, month)
    counts = obs.get
    total, valid = int(counts["total"]), int(counts["valid"])
    bad = quality.quarantine_rows(rows, run_time, source_root, job_name, rules)
    quarantined_written = replace_month(
        bad, lake.quarantine, year, month, compact=True, rows_per_file=QUARANTINE_ROWS_PER_FILE
    )
    if silver_written + quarantined_written != total or silver_written != valid:
        raise RuntimeError(
            f"rows do not reconcile for {year}-{month}: {silver_written} valid + "
            f"{quarantined_written} quarantined != {total}"
        )
    log = _log_rows(spark, counts, year, month, run_time, rules)
    append_month(log, lake.dq_results, year, month)
    return log


def keep_malformed_lines(malformed: DataFrame, lake: LakeLayout, months: Sequence[tuple[str, str]]) -> int:
    """Replace the given months' unreadable CSV lines, with their file and line number; returns lines written."""
    path = F.col("file_path")
    lines = malformed.withColumns({"year": folder_part(path, "year"), "month": folder_part(path, "month")})
    return sum(replace_month(read_month(lines, y, m), lake.malformed_lines, y, m) for y, m in months)


def append_rule_outcomes(
    spark: SparkSession,
    month_rows: DataFrame,
    log_root: str,
    year: str,
    month: str,
    run_time: str,
    rules: Sequence[Rule] = SHOP_RULES,
) -> None:
    """Append one run's rule outcomes for a month to the log, under the month's folder."""
    counts = quality.rule_counts(month_rows, rules=rules).first()
    if counts is None or int(counts["total"]) == 0:
        raise ValueError(f"no rows to evaluate for year={year} month={month}")
    append_month(_log_rows(spark, counts, year, month, run_time, rules), log_root, year, month)


def replace_silver_month(
    spark: SparkSession, bronze: DataFrame, silver_root: str, year: str, month: str, rules: Sequence[Rule] = SHOP_RULES
) -> int:
    """Replace one Silver month with the Bronze folder's passing rows; returns rows written."""
    return replace_month(quality.passed_rows(read_month(bronze, year, month), rules), silver_root, year, month)


def replace_quarantine_month(
    spark: SparkSession,
    bronze: DataFrame,
    quarantine_root: str,
    year: str,
    month: str,
    run_time: str,
    source_root: str,
    job_name: str,
    rules: Sequence[Rule] = SHOP_RULES,
) -> int:
    """Replace one Quarantine month with the folder's failing rows; empty when none failed."""
    rows = read_month(bronze, year, month)
    bad = quality.quarantine_rows(rows, run_time, source_root, job_name, rules)
    return replace_month(bad, quarantine_root, year, month, compact=True, rows_per_file=QUARANTINE_ROWS_PER_FILE)


# ---------------------------------------------------------------- Silver -> Gold

# Columns Gold may publish: the key, the three measures and the folder.
GOLD_ALLOW_LIST = tuple(schemas.GOLD_COLUMNS)


def check_allow_list(columns: Sequence[str], allowed: Sequence[str] = GOLD_ALLOW_LIST) -> None:
    """Raise when any requested column is outside the allow-list (e.g. a user-level field)."""
    extra = [c for c in columns if c not in allowed]
    if extra:
        raise PermissionError(f"columns outside Gold's allow-list: {extra}")


def silver_to_gold_month(
    spark: SparkSession,
    silver: DataFrame,
    store: GoldStore,
    year: str,
    month: str,
    commit_time: dt.datetime | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Upsert one Silver month's daily revenue into Gold as a new committed snapshot.

    Raises on an unreadable date before anything is written.  Returns the current table.
    """
    source = revenue.daily_revenue(read_month(silver, year, month))
    check_allow_list(source.columns)
    return upsert_load(spark, store, source, commit_time, snapshot_id, (year, month))


def repair_late_purchases(spark: SparkSession, silver: DataFrame, store: GoldStore) -> DataFrame:
    """Correct Gold days whose purchases lie in several Silver folders, in one new snapshot.

    A monthly load counts one folder, so a late purchase filed under another month
    overwrites its day.  Here each day and category is summed over all folders.  Days
    whose own month has no folder are left alone, since most of their purchases are
    missing.  Only rows that change are written; a second run writes none.
    """
    source = revenue.revenue_over_folders(silver)
    months = silver.select(F.concat_ws("-", "year", "month").alias("own_month")).distinct()
    own_month = F.date_format("event_date", "yyyy-MM")
    complete = source.join(F.broadcast(months), own_month == F.col("own_month"), "left_semi")
    return upsert_load(spark, store, complete)


def register_gold(spark: SparkSession, store: GoldStore, table: str) -> None:
    """Keep catalog table ``table`` over the store's current Gold, with a comment on each column.

    Call it after each load: the first call creates the table, later ones
    register new months and leave comments alone.  After a switch to a rebuilt store
    the table is moved there.  Raises when a table of that name lies elsewhere.
    """
    root = re.sub("^file:/+", "/", store.root.rstrip("/"))
    store = live(spark, store)
    if spark.catalog.tableExists(table):
        found = re.sub("^file:/+", "/", catalog.location(spark, table))
        if found.startswith(f"{root}/") and found != re.sub("^file:/+", "/", store.current):
            spark.sql(f"DROP TABLE {table}")
    if not spark.catalog.tableExists(table):
        catalog.create_table(spark, table, schemas.GOLD_SCHEMA, store.current, comments=schemas.GOLD_COLUMN_COMMENTS)
    found = catalog.location(spark, table)
    if re.sub("^file:/+", "/", found) != re.sub("^file:/+", "/", store.current.rstrip("/")):
        raise ValueError(f"table {table} lies at {found}, not at {store.current}")
    catalog.extend_table(spark, table, schemas.GOLD_SCHEMA)


def seed_gold(spark: SparkSession, history: DataFrame, commits: DataFrame, store: GoldStore) -> None:
    """Start a Gold store from existing history and commit rows (e.g. a copy of another store)."""
    history.select(*schemas.GOLD_COLUMNS, "snapshot_id").write.mode("errorifexists").partitionBy("snapshot_id").parquet(
        store.history
    )
    commits.select(
        "snapshot_id",
        F.col("committed_at").cast("timestamp").alias("committed_at"),
        "operation",
        F.lit(None).cast("string").alias("source_year"),
        F.lit(None).cast("string").alias("source_month"),
    ).write.mode("errorifexists").parquet(store.commits)
    refresh_current(spark, store, full=True)


def rebuild_current(spark: SparkSession, history: DataFrame, commits: DataFrame, current_root: str) -> DataFrame:
    """Replace a current-Gold table with the state rebuilt from committed history."""
    state = versioning.current_state(history, commits).select(*schemas.GOLD_COLUMNS)
    state.write.mode("overwrite").partitionBy("year", "month").parquet(current_root)
    return read_partitioned(spark, current_root, schemas.GOLD_SCHEMA)


def months_of(df: DataFrame) -> list[tuple[str, str]]:
    """Distinct (year, month) folders, oldest first (one row per month reaches the driver)."""
    return [(r.year, r.month) for r in df.select("year", "month").distinct().orderBy("year", "month").collect()]


def replace_gold(spark: SparkSession, silver: DataFrame, store: GoldStore) -> DataFrame:
    """Rebuild Gold from every Silver month and put it in place of what the store holds, in one switch.

    Until the switch, readers see the old history and state; a failed or stopped run
    changes nothing for them.
    """
    part = new_part(store)
    rebuild_gold(spark, silver, GoldStore(store.root, part, part))
    switch(spark, store, part, part)
    return read_current(spark, store)


def rebuild_gold(spark: SparkSession, silver: DataFrame, store: GoldStore) -> DataFrame:
    """Rebuild Gold from every Silver month, oldest first, into an empty store.

    The result is what loading the months one by one would give, with one
    committed snapshot per month, but it is computed in one pass: the daily
    revenue of all months comes from one aggregate over Silver, and per Gold
    key a window over its months (one row per month, so never large) finds
    the months where the key is new or its measures change.  Those rows are
    that month's snapshot; a changed key keeps the year and month of its first
    row.  Raises when the store already holds commits, so an old history is
    never extended; ``replace_gold`` puts a rebuilt store in its place.
    """
    store = live(spark, store)
    if read_commits(spark, store).limit(1).count() > 0:
        raise ValueError(f"Gold store {store.root} is not empty")
    months = months_of(silver)
    if not months:
        return read_current(spark, store)
    start = next_commit_time(read_commits(spark, store), None)
    plan = [
        (y, m, secrets.randbits(63), start + dt.timedelta(milliseconds=i), "overwrite", y, m)
        for i, (y, m) in enumerate(months)
    ]
    loads = spark.createDataFrame(
        plan,
        "l_year string, l_month string, snapshot_id bigint, committed_at timestamp, operation string, "
        "source_year string, source_month string",
    )
    daily = revenue.daily_revenue(silver)
    by_key = Window.partitionBy(*schemas.GOLD_KEY).orderBy("year", "month")
    ordered = daily.select(
        *schemas.GOLD_COLUMNS,
        F.first("year").over(by_key).alias("first_year"),
        F.first("month").over(by_key).alias("first_month"),
        *[F.lag(c).over(by_key).alias(f"prev_{c}") for c in schemas.GOLD_MEASURES],
        F.lag("year").over(by_key).alias("prev_year"),
    )
    changed = F.col("prev_year").isNull()
    for c in schemas.GOLD_MEASURES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    rows = ordered.where(changed).join(
        loads.select("l_year", "l_month", "snapshot_id"),
        (F.col("year") == F.col("l_year")) & (F.col("month") == F.col("l_month")),
    )
    check_allow_list(schemas.GOLD_COLUMNS)
    rows.select(
        *schemas.GOLD_KEY,
        *schemas.GOLD_MEASURES,
        F.col("first_year").alias("year"),
        F.col("first_month").alias("month"),
        "snapshot_id",
    ).write.mode("errorifexists").partitionBy("snapshot_id").parquet(store.history)
    loads.select(*COMMIT_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(store.commits)
    refresh_current(spark, store, full=True)
    return read_current(spark, store)


def rebuild_gold_by_loads(spark: SparkSession, silver: DataFrame, store: GoldStore) -> DataFrame:
    """Rebuild Gold by running the monthly Gold load for each Silver month in turn."""
    if read_commits(spark, store).limit(1).count() > 0:
        raise ValueError(f"Gold store {store.root} is not empty")
    for year, month in months_of(silver):
        silver_to_gold_month(spark, silver, store, year, month)
    return read_current(spark, store)


def load_raw_month(
    spark: SparkSession, bronze_root: str, lake: LakeLayout, year: str, month: str, job_name: str = "events-bronze-to-silver"
) -> DataFrame | None:
    """Run the quality job on one folder of raw CSV uploads, keeping its malformed lines.

    Only that folder is read.  Returns the run's log rows, or nothing when every line is malformed.
    """
    raw = read_raw_bronze(spark, partition_path(bronze_root, year, month))
    keep_malformed_lines(raw.malformed, lake, [(year, month)])
    if raw.events.isEmpty():
        return None
    return bronze_to_silver_month(
        spark, raw.events, lake, year, month, job_name=job_name, source_root=bronze_root, persist_month=True, streamed=False
    )


def raw_backfill(spark: SparkSession, bronze_root: str, lake: LakeLayout, store: GoldStore) -> DataFrame:
    """Load every folder of raw CSV uploads that Gold has not taken in yet, oldest first."""
    for year, month in folder_months(spark, bronze_root):
        if (year, month) not in loaded_months(spark, store) and load_raw_month(spark, bronze_root, lake, year, month):
            silver_to_gold_month(spark, read_silver(spark, lake), store, year, month)
    return read_current(spark, store)


def loaded_months(spark: SparkSession, store: GoldStore) -> set[tuple[str, str]]:
    """Silver months that have a Gold commit."""
    named = read_commits(spark, store).where("source_year is not null").select("source_year", "source_month")
    return {tuple(r) for r in named.distinct().collect()}


def monthly_backfill(
    spark: SparkSession,
    bronze: DataFrame,
    lake: LakeLayout,
    store: GoldStore,
    job_name: str = "events-bronze-to-silver",
    source_root: str | None = None,
) -> DataFrame:
    """Load every Bronze month in order through the quality job and the Gold load.

    A month that already has a Gold commit is skipped, so a stopped backfill
    resumes at the first month without one.  Returns Gold's final state.
    """
    loaded = loaded_months(spark, store)
    for year, month in months_of(bronze):
        if (year, month) in loaded:
            continue
        bronze_to_silver_month(spark, bronze, lake, year, month, job_name=job_name, source_root=source_root)
        silver_to_gold_month(spark, read_silver(spark, lake), store, year, month)
    return read_current(spark, store)


def month_totals(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Per month found in Silver or Quarantine: rows in each, and the price of all Silver events."""
    silver = read_silver(spark, lake).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("valid_records"), revenue.repeatable_sum("price").alias("monthly_revenue_all_events")
    )
    bad = read_quarantine(spark, lake).groupBy("year", "month").agg(F.count(F.lit(1)).alias("quarantined_records"))
    counted = silver.join(bad, ["year", "month"], "full").fillna(0, ["valid_records", "quarantined_records"])
    return counted.select("year", "month", "valid_records", "quarantined_records", "monthly_revenue_all_events")


def publish_month(
    spark: SparkSession,
    silver: DataFrame,
    publish_root: str,
    year: str,
    month: str,
    columns: Sequence[str] = GOLD_ALLOW_LIST,
) -> DataFrame:
    """Publish one month's daily revenue with only allow-listed columns.

    Asking for any other column (``user_id``, ``user_session``, ``price``,
    ``brand``, ...) raises before anything is written.
    """
    check_allow_list(columns)
    daily = revenue.daily_revenue(read_month(silver, year, month)).select(*columns)
    replace_month(daily, publish_root, year, month)
    return read_month(read_partitioned(spark, publish_root, schemas.GOLD_SCHEMA), year, month).select(*columns)


def bronze_month(spark: SparkSession, bronze_root: str, year: str, month: str, fmt: str = "parquet") -> DataFrame:
    """One Bronze folder read by its partition path only."""
    return read_bronze(spark, bronze_root, fmt, year, month)


def month_file_count(spark: SparkSession, root: str, year: str, month: str) -> int:
    """Parquet files in one month's folder, from a listing (file contents are not read)."""
    files = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(partition_path(root, year, month))
    )
    return files.select("path").count()


def compact_month(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    year: str,
    month: str,
    staging_root: str,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Rewrite one month of a ``year=/month=`` table into fewer, adaptively sized files.

    The month is first copied to ``staging_root`` (a shared folder), which
    cuts the lineage, so the replace reads the copy rather than the files it
    overwrites.  The rows are unchanged; the replace is the failure-safe month
    overwrite.  Returns one row: year, month, rows, files before and after.
    """
    before_files = month_file_count(spark, root, year, month)
    month_rows = read_month(read_partitioned(spark, root, schema), year, month)
    month_rows.write.mode("errorifexists").parquet(staging_root)
    copy = spark.read.schema(month_rows.schema).parquet(staging_root)
    rows = replace_month(copy, root, year, month, compact=True, rows_per_file=rows_per_file)
    after_files = month_file_count(spark, root, year, month)
    return spark.createDataFrame(
        [(year, month, rows, before_files, after_files)],
        "year string, month string, rows bigint, files_before bigint, files_after bigint",
    )

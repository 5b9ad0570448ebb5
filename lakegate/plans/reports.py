"""Report queries over a lake folder.

Each function takes a session and a lake folder (one ``<table>.parquet`` per
table) plus optional parameters, and returns a lazy DataFrame.  Where a plain
SQL statement states the same result, it sits beside the query as a
``*_SQL`` constant over tables registered under their own names; the tests
run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import audits, quality, revenue, versioning
from lakegate.sources.lake import read_month, read_table

# ---------------------------------------------------------------- shared SQL

# Current Gold in SQL: per key, the history row of the latest committed snapshot.
CURRENT_GOLD_SQL = """
current_gold AS (
  SELECT event_date, category_code, total_revenue, purchase_count, unique_users, year, month
  FROM (
    SELECT h.*, row_number() OVER (
      PARTITION BY h.event_date, h.category_code ORDER BY c.committed_at DESC) AS rn
    FROM gold_history h JOIN gold_commits c ON h.snapshot_id = c.snapshot_id
  ) t WHERE rn = 1
)"""

# The six rules as SQL predicates, and the row-level verdict.
RULES_PASS_SQL = """(user_id IS NOT NULL AND coalesce(price >= 0, false) AND event_time IS NOT NULL
  AND event_type IS NOT NULL AND product_id IS NOT NULL
  AND coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false))"""

FAILED_TEXT_SQL = """'[' || array_to_string(list_filter([
    CASE WHEN user_id IS NULL THEN 'IsComplete "user_id"' END,
    CASE WHEN NOT coalesce(price >= 0, false) THEN 'ColumnValues "price" >= 0' END,
    CASE WHEN event_time IS NULL THEN 'IsComplete "event_time"' END,
    CASE WHEN event_type IS NULL THEN 'IsComplete "event_type"' END,
    CASE WHEN product_id IS NULL THEN 'IsComplete "product_id"' END,
    CASE WHEN NOT coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)
         THEN 'ColumnValues "event_type" in ["view", "cart", "purchase", "remove_from_cart"]' END
  ], lambda x: x IS NOT NULL), ', ') || ']'"""

RULE_LABELS_SQL = """(VALUES
  (1, 'IsComplete "user_id"'), (2, 'ColumnValues "price" >= 0'), (3, 'IsComplete "event_time"'),
  (4, 'IsComplete "event_type"'), (5, 'IsComplete "product_id"'),
  (6, 'ColumnValues "event_type" in ["view", "cart", "purchase", "remove_from_cart"]')) AS r(position, rule)"""


def _current_gold(spark: SparkSession, lake_dir: str) -> DataFrame:
    return versioning.current_state(read_table(spark, lake_dir, "gold_history"), read_table(spark, lake_dir, "gold_commits"))


# ---------------------------------------------------------------- Bronze


def partition_scan(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "04") -> DataFrame:
    """Every Bronze row filed under one folder, unchanged; the folder filter reaches the scan."""
    return read_month(read_table(spark, lake_dir, "raw_events"), year, month)


PARTITION_SCAN_SQL = "SELECT * FROM raw_events WHERE year = '2024' AND month = '04'"


def bronze_sample(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "03", n: int = 10) -> DataFrame:
    """A few actual rows of one Bronze folder; the limit stops the scan early."""
    return read_month(read_table(spark, lake_dir, "raw_events"), year, month).limit(n)


def bronze_partition_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows per Bronze (year, month) folder."""
    return audits.partition_counts(read_table(spark, lake_dir, "raw_events"))


BRONZE_PARTITION_COUNTS_SQL = "SELECT year, month, count(*) AS rows FROM raw_events GROUP BY year, month"


def bronze_quality_profile(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "03") -> DataFrame:
    """Row count, missing user ids and negative prices of one folder, without the rule engine."""
    return quality.raw_profile(read_month(read_table(spark, lake_dir, "raw_events"), year, month))


BRONZE_QUALITY_PROFILE_SQL = """
SELECT count(*) AS total,
       sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_user_id,
       sum(CASE WHEN price < 0 THEN 1 ELSE 0 END)::BIGINT AS negative_price
FROM raw_events WHERE year = '2024' AND month = '03'"""


def bronze_duplicate_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exactly repeated Bronze rows and their number of copies."""
    return audits.duplicate_rows(read_table(spark, lake_dir, "raw_events"))


BRONZE_DUPLICATE_ROWS_SQL = """
SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session, year, month,
       count(*) AS copies
FROM raw_events GROUP BY ALL HAVING count(*) > 1"""


def invalid_event_types(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event types outside the allowed four, per folder."""
    return audits.invalid_event_types(read_table(spark, lake_dir, "raw_events"))


INVALID_EVENT_TYPES_SQL = """
SELECT year, month, event_type, count(*) AS rows FROM raw_events
WHERE NOT coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)
GROUP BY ALL"""


def late_event_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows dated before or after their folder's month, and rows with no readable month."""
    return audits.late_events(read_table(spark, lake_dir, "raw_events"))


LATE_EVENT_REPORT_SQL = """
WITH e AS (
  SELECT year, month, year || '-' || month AS fm,
         CASE WHEN regexp_full_match(substr(event_time, 1, 7), '\\d{4}-\\d{2}') THEN substr(event_time, 1, 7) END AS em
  FROM raw_events)
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE em < fm) AS late_rows,
       count(*) FILTER (WHERE em > fm) AS early_rows,
       count(*) FILTER (WHERE em IS NULL) AS unreadable_rows
FROM e GROUP BY year, month"""


def event_time_format_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Malformed event_time values per folder, and whether each would stop the Gold load."""
    return audits.malformed_event_times(read_table(spark, lake_dir, "raw_events"))


EVENT_TIME_FORMAT_AUDIT_SQL = """
SELECT year, month, event_time, count(*) AS rows,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_rows,
       (NOT regexp_full_match(substr(event_time, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
        OR try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') IS NULL) AS breaks_gold
FROM raw_events
WHERE event_time IS NOT NULL AND NOT coalesce(
  regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
  AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
GROUP BY ALL"""


def column_null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Nulls and empty strings per Bronze folder and event column."""
    return audits.null_profile(read_table(spark, lake_dir, "raw_events"))


# ---------------------------------------------------------------- quality rules over Bronze


def dq_row_outcomes(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "03") -> DataFrame:
    """Every row of a Bronze folder with the rules it passed and failed and its verdict."""
    return quality.row_outcomes(read_month(read_table(spark, lake_dir, "raw_events"), year, month))


def dq_rule_outcomes(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "05") -> DataFrame:
    """Per rule for one Bronze folder: rows evaluated and failed, pass ratio, outcome, reason."""
    out = quality.rule_outcomes(read_month(read_table(spark, lake_dir, "raw_events"), year, month))
    return out.select("rule", "outcome", "evaluated_count", "failed_count", "pass_ratio", "failure_reason")


DQ_RULE_OUTCOMES_SQL = f"""
WITH e AS (SELECT * FROM raw_events WHERE year = '2024' AND month = '05'),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE user_id IS NULL) AS f1,
    count(*) FILTER (WHERE NOT coalesce(price >= 0, false)) AS f2,
    count(*) FILTER (WHERE event_time IS NULL) AS f3,
    count(*) FILTER (WHERE event_type IS NULL) AS f4,
    count(*) FILTER (WHERE product_id IS NULL) AS f5,
    count(*) FILTER (WHERE NOT coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)) AS f6
  FROM e),
p AS (
  SELECT r.rule, c.n, CASE r.position WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4
                                        WHEN 5 THEN f5 ELSE f6 END AS f
  FROM c, {RULE_LABELS_SQL})
SELECT rule, CASE WHEN f > 0 THEN 'Failed' ELSE 'Passed' END AS outcome, n AS evaluated_count, f AS failed_count,
       1 - f / n AS pass_ratio,
       CASE WHEN f > 0 THEN f::VARCHAR || ' of ' || n::VARCHAR || ' rows did not satisfy the rule' END AS failure_reason
FROM p"""


def silver_clean(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "03") -> DataFrame:
    """Rows of a Bronze folder passing every rule, unchanged."""
    return quality.passed_rows(read_month(read_table(spark, lake_dir, "raw_events"), year, month))


SILVER_CLEAN_SQL = f"SELECT * FROM raw_events WHERE year = '2024' AND month = '03' AND {RULES_PASS_SQL}"

DEFAULT_RUN_TIME = "2024-06-01T00:00:00.000000"
DEFAULT_BRONZE_ROOT = "lake://shop-lake-dev/bronze/events"
DEFAULT_JOB_NAME = "events-bronze-to-silver"


def quarantine_enrich(
    spark: SparkSession,
    lake_dir: str,
    year: str = "2024",
    month: str = "04",
    run_time: str = DEFAULT_RUN_TIME,
    bronze_root: str = DEFAULT_BRONZE_ROOT,
    job_name: str = DEFAULT_JOB_NAME,
) -> DataFrame:
    """A Bronze folder's failing rows with failed rules, run time, source folder and run label."""
    month_rows = read_month(read_table(spark, lake_dir, "raw_events"), year, month)
    return quality.quarantine_rows(month_rows, run_time, bronze_root, job_name)


QUARANTINE_ENRICH_SQL = f"""
SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session,
       'Failed' AS DataQualityEvaluationResult,
       {FAILED_TEXT_SQL} AS dq_failed_rules,
       '{DEFAULT_RUN_TIME}' AS dq_timestamp,
       '{DEFAULT_BRONZE_ROOT}/year=' || year || '/month=' || month || '/' AS dq_source_path,
       '{DEFAULT_JOB_NAME}' AS dq_job_run_id, year, month
FROM raw_events WHERE year = '2024' AND month = '04' AND NOT {RULES_PASS_SQL}"""


def dq_reconcile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per Bronze folder: total, passed, failed, whether they add up, and the health score."""
    return quality.reconcile(read_table(spark, lake_dir, "raw_events"))


DQ_RECONCILE_SQL = f"""
SELECT year, month, count(*) AS total,
       count(*) FILTER (WHERE {RULES_PASS_SQL}) AS passed,
       count(*) FILTER (WHERE NOT {RULES_PASS_SQL}) AS failed,
       true AS reconciles,
       count(*) FILTER (WHERE {RULES_PASS_SQL}) / count(*) * 100 AS health_score
FROM raw_events GROUP BY year, month"""


def valid_purchase_revenue_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Purchase revenue, purchases and summed daily buyers per Bronze folder, valid events only.

    Only the five columns the rules and the roll-up need are read; the rule
    filter runs in the scan stage and the daily roll-up reduces each month to
    one row per day and category before the monthly sum.
    """
    valid = quality.passed_rows(read_table(spark, lake_dir, "raw_events"))
    return revenue.monthly_audit(revenue.daily_revenue(valid))


VALID_PURCHASE_REVENUE_BY_MONTH_SQL = f"""
WITH d AS (
  SELECT year, month, CAST(substr(event_time, 1, 10) AS DATE) AS event_date,
         coalesce(category_code, 'unknown') AS category_code,
         sum(price) AS rev, count(*) AS n, count(DISTINCT user_id) AS u
  FROM raw_events WHERE {RULES_PASS_SQL} AND event_type = 'purchase'
  GROUP BY ALL)
SELECT year, month, sum(rev) AS monthly_revenue, sum(n)::BIGINT AS total_purchases,
       sum(u)::BIGINT AS total_unique_users
FROM d GROUP BY year, month"""

# ---------------------------------------------------------------- Silver and Quarantine


def silver_recheck(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Failed rows per Silver folder and rule after re-running the rules; all should be zero."""
    return quality.failed_counts(read_table(spark, lake_dir, "silver_events"), ["year", "month"])


def quarantine_inspect(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined rows with the rules they broke and their lineage."""
    q = read_table(spark, lake_dir, "quarantine_events")
    return q.select("user_session", "event_type", "price", "user_id", "dq_failed_rules", "dq_timestamp", "dq_source_path")


QUARANTINE_INSPECT_SQL = """
SELECT user_session, event_type, price, user_id, dq_failed_rules, dq_timestamp, dq_source_path
FROM quarantine_events"""


def quarantine_recheck(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined rows whose stored failed-rule text disagrees with the rules."""
    return quality.recheck_quarantine(read_table(spark, lake_dir, "quarantine_events"))


QUARANTINE_RECHECK_SQL = f"""
SELECT year, month, user_session, dq_failed_rules, recomputed FROM (
  SELECT *, {FAILED_TEXT_SQL} AS recomputed FROM quarantine_events)
WHERE dq_failed_rules IS DISTINCT FROM recomputed"""


def quarantine_reason_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined rows per month and failed rule."""
    return quality.reason_counts(read_table(spark, lake_dir, "quarantine_events"))


QUARANTINE_REASON_SUMMARY_SQL = f"""
SELECT q.year, q.month, r.rule, count(*) AS rows
FROM quarantine_events q JOIN {RULE_LABELS_SQL} ON strpos(q.dq_failed_rules, r.rule) > 0
GROUP BY ALL"""


def quarantine_run_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined rows per run and source folder, and how many broke two or more rules."""
    return quality.run_counts(read_table(spark, lake_dir, "quarantine_events"))


def monthly_unique_buyers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """True distinct buyers per Silver month beside the summed daily, per-category figure."""
    return revenue.unique_buyers(read_table(spark, lake_dir, "silver_events"))


MONTHLY_UNIQUE_BUYERS_SQL = """
WITH p AS (SELECT * FROM silver_events WHERE event_type = 'purchase'),
d AS (SELECT year, month, count(DISTINCT user_id) AS u FROM p
      GROUP BY year, month, substr(event_time, 1, 10), coalesce(category_code, 'unknown'))
SELECT m.year, m.month, m.buyers, d2.s AS summed_daily_buyers
FROM (SELECT year, month, count(DISTINCT user_id) AS buyers FROM p GROUP BY ALL) m
JOIN (SELECT year, month, sum(u)::BIGINT AS s FROM d GROUP BY ALL) d2 USING (year, month)"""


def buyer_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Of the buyers who first bought in a month, how many bought in it and in each later month with purchases.

    Purchases of Silver and the valid ones of Bronze count, by the folder they are filed under.
    """
    bronze = quality.passed_rows(read_table(spark, lake_dir, "raw_events"))
    events = [df.select("event_type", "user_id", "year", "month") for df in (read_table(spark, lake_dir, "silver_events"), bronze)]
    return revenue.buyer_retention(events[0].unionByName(events[1]))


BUYER_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, year, month
           FROM (SELECT user_id, year, month, event_type FROM silver_events
                 UNION ALL SELECT user_id, year, month, event_type FROM raw_events WHERE {RULES_PASS_SQL})
           WHERE event_type = 'purchase'),
f AS (SELECT user_id, min(row(year, month)) AS first FROM p GROUP BY user_id),
c AS (SELECT first, count(*) AS new_buyers FROM f GROUP BY first),
m AS (SELECT DISTINCT year, month FROM p),
a AS (SELECT first, year, month, count(*) AS n FROM p JOIN f USING (user_id) GROUP BY ALL)
SELECT c.first[1] AS first_year, c.first[2] AS first_month, m.year, m.month, c.new_buyers,
       coalesce(a.n, 0) AS active_buyers, coalesce(a.n, 0) / c.new_buyers AS retention
FROM c JOIN m ON row(m.year, m.month) >= c.first
LEFT JOIN a ON a.first = c.first AND a.year = m.year AND a.month = m.month"""


def category_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many browsing sessions of each month and category go on to a cart and to a purchase."""
    return revenue.category_funnel(read_table(spark, lake_dir, "silver_events"))


CATEGORY_FUNNEL_SQL = """
WITH s AS (
  SELECT year, month, coalesce(category_code, 'unknown') AS category_code, user_session,
         bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM silver_events WHERE user_session IS NOT NULL GROUP BY ALL)
SELECT year, month, category_code, count(*) AS viewed_sessions, count(*) FILTER (c) AS carted_sessions,
       count(*) FILTER (p) AS bought_sessions, count(*) FILTER (p) / count(*) AS bought_share
FROM s WHERE v GROUP BY year, month, category_code"""


def approx_daily_unique_buyers(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "02") -> DataFrame:
    """Purchases per day and category of one Silver month, with estimated distinct buyers."""
    return revenue.approx_daily_buyers(read_month(read_table(spark, lake_dir, "silver_events"), year, month))


def approx_monthly_unique_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows, estimated distinct users and estimated distinct buyers per Silver month."""
    return revenue.approx_monthly_users(read_table(spark, lake_dir, "silver_events"))


def health_score_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest logged run score per month beside today's Silver and Quarantine score."""
    return audits.health_drift(
        read_table(spark, lake_dir, "dq_results"),
        read_table(spark, lake_dir, "silver_events"),
        read_table(spark, lake_dir, "quarantine_events"),
    )


# ---------------------------------------------------------------- outcome log


def dq_latest_runs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per month of the outcome log: number of runs and the latest run's totals."""
    return audits.latest_runs(read_table(spark, lake_dir, "dq_results"))


DQ_LATEST_RUNS_SQL = """
WITH runs AS (
  SELECT year, month, run_timestamp, any_value(total_records) AS total_records,
         any_value(valid_records) AS valid_records, any_value(quarantined_records) AS quarantined_records,
         any_value(data_health_score) AS data_health_score,
         count(*) FILTER (WHERE outcome = 'Failed') AS failed_rules
  FROM dq_results GROUP BY year, month, run_timestamp)
SELECT year, month, count(*) OVER (PARTITION BY year, month) AS runs, run_timestamp, total_records,
       valid_records, quarantined_records, data_health_score, failed_rules
FROM runs QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY run_timestamp DESC) = 1"""


def dq_rule_failure_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Failures per rule in each month's latest run, and the change from the run before."""
    return audits.rule_failure_trend(read_table(spark, lake_dir, "dq_results"))


DQ_RULE_FAILURE_TREND_SQL = """
WITH r AS (SELECT year, month, run_timestamp,
                  row_number() OVER (PARTITION BY year, month ORDER BY run_timestamp DESC) AS n
           FROM (SELECT DISTINCT year, month, run_timestamp FROM dq_results)),
l AS (SELECT d.*, r.n FROM dq_results d JOIN r USING (year, month, run_timestamp) WHERE r.n <= 2)
SELECT a.year, a.month, a.rule, a.failed_count, a.pass_ratio, b.failed_count AS previous_failed,
       a.failed_count - b.failed_count AS change
FROM l a LEFT JOIN l b ON a.year = b.year AND a.month = b.month AND a.rule = b.rule AND b.n = 2
WHERE a.n = 1"""

# ---------------------------------------------------------------- Gold


def gold_daily_revenue(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "01") -> DataFrame:
    """One Silver month's purchases rolled up per day and category."""
    return revenue.daily_revenue(read_month(read_table(spark, lake_dir, "silver_events"), year, month))


GOLD_DAILY_REVENUE_SQL = """
SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_date, coalesce(category_code, 'unknown') AS category_code,
       sum(price) AS total_revenue, count(*) AS purchase_count, count(DISTINCT user_id) AS unique_users, year, month
FROM silver_events WHERE year = '2024' AND month = '01' AND event_type = 'purchase'
GROUP BY 1, 2, year, month"""


def _month_source(spark: SparkSession, lake_dir: str, year: str, month: str) -> DataFrame:
    return gold_daily_revenue(spark, lake_dir, year, month)


def gold_upsert(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "01") -> DataFrame:
    """Current Gold after upserting one Silver month's daily revenue (no write)."""
    return versioning.upsert(_current_gold(spark, lake_dir), _month_source(spark, lake_dir, year, month))


GOLD_UPSERT_SQL = f"""
WITH {CURRENT_GOLD_SQL},
s AS (
  SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_date, coalesce(category_code, 'unknown') AS category_code,
         sum(price) AS total_revenue, count(*) AS purchase_count, count(DISTINCT user_id) AS unique_users, year, month
  FROM silver_events WHERE year = '2024' AND month = '01' AND event_type = 'purchase' GROUP BY 1, 2, year, month)
SELECT coalesce(t.event_date, s.event_date) AS event_date, coalesce(t.category_code, s.category_code) AS category_code,
       CASE WHEN s.event_date IS NOT NULL THEN s.total_revenue ELSE t.total_revenue END AS total_revenue,
       CASE WHEN s.event_date IS NOT NULL THEN s.purchase_count ELSE t.purchase_count END AS purchase_count,
       CASE WHEN s.event_date IS NOT NULL THEN s.unique_users ELSE t.unique_users END AS unique_users,
       CASE WHEN t.event_date IS NOT NULL THEN t.year ELSE s.year END AS year,
       CASE WHEN t.event_date IS NOT NULL THEN t.month ELSE s.month END AS month
FROM current_gold t FULL JOIN s ON t.event_date = s.event_date AND t.category_code = s.category_code"""


def gold_upsert_changes(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "02") -> DataFrame:
    """Keys one monthly upsert would insert, update, leave unchanged and not touch."""
    return versioning.upsert_changes(_current_gold(spark, lake_dir), _month_source(spark, lake_dir, year, month))


GOLD_UPSERT_CHANGES_SQL = f"""
WITH {CURRENT_GOLD_SQL},
s AS (
  SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_date, coalesce(category_code, 'unknown') AS category_code,
         sum(price) AS total_revenue, count(*) AS purchase_count, count(DISTINCT user_id) AS unique_users
  FROM silver_events WHERE year = '2024' AND month = '02' AND event_type = 'purchase' GROUP BY 1, 2),
j AS (SELECT t.event_date AS te, s.event_date AS se,
             (t.total_revenue IS DISTINCT FROM s.total_revenue OR t.purchase_count IS DISTINCT FROM s.purchase_count
              OR t.unique_users IS DISTINCT FROM s.unique_users) AS differs
      FROM current_gold t FULL JOIN s ON t.event_date = s.event_date AND t.category_code = s.category_code)
SELECT count(*) FILTER (WHERE te IS NULL) AS inserted,
       count(*) FILTER (WHERE te IS NOT NULL AND se IS NOT NULL AND differs) AS updated,
       count(*) FILTER (WHERE te IS NOT NULL AND se IS NOT NULL AND NOT differs) AS unchanged,
       count(*) FILTER (WHERE se IS NULL) AS untouched
FROM j"""


def gold_key_month_mismatch(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "02") -> DataFrame:
    """Source keys of a month's load that would update Gold rows filed under another month."""
    return versioning.key_month_mismatch(_current_gold(spark, lake_dir), _month_source(spark, lake_dir, year, month))


GOLD_KEY_MONTH_MISMATCH_SQL = f"""
WITH {CURRENT_GOLD_SQL},
s AS (SELECT DISTINCT CAST(substr(event_time, 1, 10) AS DATE) AS event_date,
             coalesce(category_code, 'unknown') AS category_code, year, month
      FROM silver_events WHERE year = '2024' AND month = '02' AND event_type = 'purchase')
SELECT t.event_date, t.category_code, t.year AS gold_year, t.month AS gold_month,
       s.year AS source_year, s.month AS source_month
FROM current_gold t JOIN s ON t.event_date = s.event_date AND t.category_code = s.category_code
WHERE t.year <> s.year OR t.month <> s.month"""


def gold_snapshots(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Committed loads, oldest first, with their 1-based position."""
    return versioning.ordered_commits(read_table(spark, lake_dir, "gold_commits"))


GOLD_SNAPSHOTS_SQL = """
SELECT row_number() OVER (ORDER BY committed_at, snapshot_id) AS seq, snapshot_id, committed_at, operation
FROM gold_commits"""


def gold_as_of(spark: SparkSession, lake_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """The whole Gold table as it stood after a committed load (default: the fourth)."""
    history, commits = read_table(spark, lake_dir, "gold_history"), read_table(spark, lake_dir, "gold_commits")
    _, at = versioning.resolve_commit(versioning.commit_log(commits), snapshot_id, 4)
    return versioning.state_as_of(history, commits, at)


AS_OF_SQL_TEMPLATE = """
WITH c AS (SELECT *, row_number() OVER (ORDER BY committed_at, snapshot_id) AS seq FROM gold_commits),
h AS (SELECT h.*, c.committed_at FROM gold_history h JOIN c USING (snapshot_id)
      WHERE c.committed_at <= (SELECT committed_at FROM c WHERE seq = {n})),
s AS (SELECT event_date, category_code, total_revenue, purchase_count, unique_users, year, month FROM h
      QUALIFY row_number() OVER (PARTITION BY event_date, category_code ORDER BY committed_at DESC) = 1)"""

GOLD_AS_OF_SQL = AS_OF_SQL_TEMPLATE.format(n=4) + "\nSELECT * FROM s"


def gold_time_travel(spark: SparkSession, lake_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Gold rows per month value as Gold stood after an earlier load (default: the second)."""
    history, commits = read_table(spark, lake_dir, "gold_history"), read_table(spark, lake_dir, "gold_commits")
    _, at = versioning.resolve_commit(versioning.commit_log(commits), snapshot_id, 2)
    return versioning.state_as_of(history, commits, at).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


GOLD_TIME_TRAVEL_SQL = AS_OF_SQL_TEMPLATE.format(n=2) + "\nSELECT month, count(*) AS rows FROM s GROUP BY month"


def gold_snapshot_diff(
    spark: SparkSession, lake_dir: str, older_id: int | None = None, newer_id: int | None = None
) -> DataFrame:
    """Gold keys inserted or updated between two committed loads (default: the third and fifth)."""
    history, commits = read_table(spark, lake_dir, "gold_history"), read_table(spark, lake_dir, "gold_commits")
    log = versioning.commit_log(commits)
    (older, older_at), (newer, newer_at) = versioning.resolve_commit(log, older_id, 3), versioning.resolve_commit(log, newer_id, 5)
    return versioning.diff_states(history, commits, older, newer, (older_at, newer_at))


def gold_history_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows per (year, month) of the Gold state after every committed load."""
    return versioning.history_counts(read_table(spark, lake_dir, "gold_history"), read_table(spark, lake_dir, "gold_commits"))


GOLD_HISTORY_COUNTS_SQL = """
WITH h AS (SELECT h.*, c.committed_at AS cat FROM gold_history h JOIN gold_commits c USING (snapshot_id)),
st AS (
  SELECT c.snapshot_id, c.committed_at, x.year, x.month
  FROM gold_commits c JOIN h x ON x.cat <= c.committed_at
  QUALIFY row_number() OVER (PARTITION BY c.snapshot_id, x.event_date, x.category_code ORDER BY x.cat DESC) = 1)
SELECT snapshot_id, committed_at, year, month, count(*) AS rows FROM st GROUP BY ALL"""


def gold_invariant_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current Gold rows that break Gold's invariants, one row per broken invariant."""
    return versioning.invariant_violations(_current_gold(spark, lake_dir))


GOLD_INVARIANT_CHECK_SQL = f"""
WITH {CURRENT_GOLD_SQL}
SELECT event_date, category_code, v AS violation FROM (
  SELECT event_date, category_code, unnest([
    CASE WHEN unique_users > purchase_count THEN 'users_exceed_purchases' END,
    CASE WHEN purchase_count < 1 THEN 'no_purchases' END,
    CASE WHEN unique_users < 1 THEN 'no_users' END,
    CASE WHEN total_revenue < 0 THEN 'negative_revenue' END,
    CASE WHEN category_code IS NULL THEN 'null_category' END]) AS v
  FROM current_gold) WHERE v IS NOT NULL"""


def gold_verify(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current Gold rows and revenue rounded to cents per month value, ordered by month."""
    g = _current_gold(spark, lake_dir)
    return (
        g.groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"), F.round(F.sum("total_revenue"), 2).alias("revenue"))
        .orderBy("month")
    )


GOLD_VERIFY_SQL = f"""
WITH {CURRENT_GOLD_SQL}
SELECT month, count(*) AS rows, round(sum(total_revenue), 2) AS revenue FROM current_gold GROUP BY month ORDER BY month"""


def gold_top_k(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """The first k current Gold rows by date, then highest revenue."""
    return versioning.top_k(_current_gold(spark, lake_dir), k)


GOLD_TOP_K_SQL = f"""
WITH {CURRENT_GOLD_SQL}
SELECT row_number() OVER (ORDER BY event_date, total_revenue DESC, category_code) AS rank, *
FROM current_gold ORDER BY event_date, total_revenue DESC, category_code LIMIT 10"""


def gold_top_categories_per_day(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """Per day of current Gold, the k categories with the highest revenue."""
    return versioning.top_per_day(_current_gold(spark, lake_dir), k)


GOLD_TOP_CATEGORIES_PER_DAY_SQL = f"""
WITH {CURRENT_GOLD_SQL}
SELECT event_date, rank, category_code, total_revenue, purchase_count FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY total_revenue DESC, category_code) AS rank
  FROM current_gold) WHERE rank <= 10"""


def gold_silver_reconcile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold's monthly revenue beside purchase revenue recomputed from Silver."""
    return audits.gold_silver_revenue(_current_gold(spark, lake_dir), read_table(spark, lake_dir, "silver_events"))


GOLD_SILVER_RECONCILE_SQL = f"""
WITH {CURRENT_GOLD_SQL},
g AS (SELECT year, month, sum(total_revenue) AS gold_revenue FROM current_gold GROUP BY ALL),
s AS (SELECT year, month, sum(price) AS silver_revenue FROM silver_events WHERE event_type = 'purchase' GROUP BY ALL)
SELECT coalesce(g.year, s.year) AS year, coalesce(g.month, s.month) AS month, gold_revenue, silver_revenue,
       gold_revenue - silver_revenue AS difference
FROM g FULL JOIN s ON g.year = s.year AND g.month = s.month"""


def monthly_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Health, Gold purchase revenue and all-events revenue per month."""
    return audits.scorecard(
        read_table(spark, lake_dir, "silver_events"),
        read_table(spark, lake_dir, "quarantine_events"),
        _current_gold(spark, lake_dir),
    )


MONTHLY_SCORECARD_SQL = f"""
WITH {CURRENT_GOLD_SQL},
s AS (SELECT year, month, count(*) AS v, sum(price) AS all_events FROM silver_events GROUP BY ALL),
q AS (SELECT year, month, count(*) AS q FROM quarantine_events GROUP BY ALL),
g AS (SELECT year, month, sum(total_revenue) AS monthly_revenue FROM current_gold GROUP BY ALL),
k AS (SELECT year, month FROM s UNION SELECT year, month FROM q UNION SELECT year, month FROM g)
SELECT k.year, k.month,
       CASE WHEN s.v IS NOT NULL THEN round(s.v::DECIMAL(38, 0) * 100 / (s.v + coalesce(q.q, 0)), 6)::DOUBLE END
         AS data_health_score,
       g.monthly_revenue, s.all_events AS monthly_revenue_all_events,
       CASE WHEN s.all_events <> 0 THEN g.monthly_revenue / s.all_events END AS purchase_share
FROM k LEFT JOIN s USING (year, month) LEFT JOIN q USING (year, month) LEFT JOIN g USING (year, month)"""

HEALTH_SCORE_DRIFT_SQL = """
WITH l AS (SELECT year, month, data_health_score AS logged_score FROM dq_results
           QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY run_timestamp DESC) = 1),
s AS (SELECT year, month, count(*) AS v FROM silver_events GROUP BY ALL),
q AS (SELECT year, month, count(*) AS q FROM quarantine_events GROUP BY ALL),
k AS (SELECT year, month FROM l UNION SELECT year, month FROM s UNION SELECT year, month FROM q),
j AS (SELECT k.year, k.month, l.logged_score,
             CASE WHEN s.v IS NOT NULL THEN round(s.v::DECIMAL(38, 0) * 100 / (s.v + coalesce(q.q, 0)), 6)::DOUBLE END
               AS live_score
      FROM k LEFT JOIN l USING (year, month) LEFT JOIN s USING (year, month) LEFT JOIN q USING (year, month))
SELECT year, month, logged_score, live_score, live_score - logged_score AS difference FROM j"""

GOLD_SNAPSHOT_DIFF_SQL = """
WITH c AS (SELECT *, row_number() OVER (ORDER BY committed_at, snapshot_id) AS seq FROM gold_commits),
h AS (SELECT h.*, c.committed_at FROM gold_history h JOIN c USING (snapshot_id)),
a AS (SELECT * FROM h WHERE committed_at <= (SELECT committed_at FROM c WHERE seq = 5)
      QUALIFY row_number() OVER (PARTITION BY event_date, category_code ORDER BY committed_at DESC) = 1),
b AS (SELECT * FROM h WHERE committed_at <= (SELECT committed_at FROM c WHERE seq = 3)
      QUALIFY row_number() OVER (PARTITION BY event_date, category_code ORDER BY committed_at DESC) = 1)
SELECT a.event_date, a.category_code, CASE WHEN b.event_date IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       b.total_revenue AS revenue_before, a.total_revenue AS revenue_after,
       b.purchase_count AS count_before, a.purchase_count AS count_after,
       b.unique_users AS users_before, a.unique_users AS users_after
FROM a LEFT JOIN b ON a.event_date = b.event_date AND a.category_code = b.category_code
WHERE b.event_date IS NULL OR a.total_revenue IS DISTINCT FROM b.total_revenue
   OR a.purchase_count IS DISTINCT FROM b.purchase_count OR a.unique_users IS DISTINCT FROM b.unique_users"""

_NULL_PROFILE_PARTS = [
    ("event_time", True), ("event_type", True), ("product_id", False), ("category_code", True),
    ("brand", True), ("price", False), ("user_id", False), ("user_session", True),
]

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT year, month, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = '')" if text else "CAST(NULL AS BIGINT)")
    + " AS empty_strings FROM raw_events GROUP BY year, month"
    for c, text in _NULL_PROFILE_PARTS
)

QUARANTINE_RUN_SUMMARY_SQL = f"""
SELECT year, month, dq_source_path, dq_job_run_id, dq_timestamp, count(*) AS rows,
       count(*) FILTER (WHERE (SELECT count(*) FROM {RULE_LABELS_SQL} WHERE strpos(dq_failed_rules, r.rule) > 0) >= 2)
         AS multi_rule_rows
FROM quarantine_events GROUP BY ALL"""

SILVER_RECHECK_SQL = f"""
WITH c AS (
  SELECT year, month,
    count(*) FILTER (WHERE user_id IS NULL) AS f1,
    count(*) FILTER (WHERE NOT coalesce(price >= 0, false)) AS f2,
    count(*) FILTER (WHERE event_time IS NULL) AS f3,
    count(*) FILTER (WHERE event_type IS NULL) AS f4,
    count(*) FILTER (WHERE product_id IS NULL) AS f5,
    count(*) FILTER (WHERE NOT coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)) AS f6
  FROM silver_events GROUP BY year, month)
SELECT c.year, c.month, r.rule,
       CASE r.position WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 WHEN 5 THEN f5 ELSE f6 END
         AS failed_count
FROM c, {RULE_LABELS_SQL}"""

DQ_ROW_OUTCOMES_SQL = f"""
SELECT *,
  list_filter([
    CASE WHEN user_id IS NOT NULL THEN 'IsComplete "user_id"' END,
    CASE WHEN coalesce(price >= 0, false) THEN 'ColumnValues "price" >= 0' END,
    CASE WHEN event_time IS NOT NULL THEN 'IsComplete "event_time"' END,
    CASE WHEN event_type IS NOT NULL THEN 'IsComplete "event_type"' END,
    CASE WHEN product_id IS NOT NULL THEN 'IsComplete "product_id"' END,
    CASE WHEN coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)
         THEN 'ColumnValues "event_type" in ["view", "cart", "purchase", "remove_from_cart"]' END
  ], lambda x: x IS NOT NULL) AS rules_passed,
  list_filter([
    CASE WHEN user_id IS NULL THEN 'IsComplete "user_id"' END,
    CASE WHEN NOT coalesce(price >= 0, false) THEN 'ColumnValues "price" >= 0' END,
    CASE WHEN event_time IS NULL THEN 'IsComplete "event_time"' END,
    CASE WHEN event_type IS NULL THEN 'IsComplete "event_type"' END,
    CASE WHEN product_id IS NULL THEN 'IsComplete "product_id"' END,
    CASE WHEN NOT coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)
         THEN 'ColumnValues "event_type" in ["view", "cart", "purchase", "remove_from_cart"]' END
  ], lambda x: x IS NOT NULL) AS rules_failed,
  []::VARCHAR[] AS rules_skipped,
  CASE WHEN {RULES_PASS_SQL} THEN 'Passed' ELSE 'Failed' END AS result
FROM raw_events WHERE year = '2024' AND month = '03'"""


def dq_run_compare(spark: SparkSession, lake_dir: str, year: str = "2024", month: str = "02") -> DataFrame:
    """A month's latest quality run beside the run before it, rule by rule."""
    return audits.run_compare(read_table(spark, lake_dir, "dq_results"), year, month)


DQ_RUN_COMPARE_SQL = """
WITH m AS (SELECT * FROM dq_results WHERE year = '2024' AND month = '02'),
r AS (SELECT run_timestamp, row_number() OVER (ORDER BY run_timestamp DESC) AS n FROM (SELECT DISTINCT run_timestamp FROM m)),
a AS (SELECT m.* FROM m JOIN r USING (run_timestamp) WHERE r.n = 1),
b AS (SELECT m.* FROM m JOIN r USING (run_timestamp) WHERE r.n = 2)
SELECT '2024' AS year, '02' AS month, coalesce(a.rule, b.rule) AS rule,
       b.run_timestamp AS previous_run, a.run_timestamp AS latest_run,
       b.failed_count AS previous_failed, a.failed_count AS latest_failed, a.failed_count - b.failed_count AS change,
       b.outcome AS previous_outcome, a.outcome AS latest_outcome,
       a.outcome IS DISTINCT FROM b.outcome AS outcome_changed,
       b.data_health_score AS previous_score, a.data_health_score AS latest_score
FROM a FULL JOIN b ON a.rule = b.rule"""

"""Schemas of the lake's tables.

Bronze and Silver share the event columns; Quarantine adds the verdict and
lineage columns; the outcome log holds one row per rule per run; Gold is the
daily revenue per category, with a history table and a commit log that make
earlier states readable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event columns as the shop sends them, then the Bronze folder they were filed under.
EVENT_FIELDS = [
    ("event_time", T.StringType()),
    ("event_type", T.StringType()),
    ("product_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DoubleType()),
    ("user_id", T.LongType()),
    ("user_session", T.StringType()),
]
PARTITION_COLUMNS = ["year", "month"]

EVENT_DATA_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_COLUMNS = EVENT_DATA_COLUMNS + PARTITION_COLUMNS

# The header line of a Bronze CSV file.
CSV_HEADER = ",".join(EVENT_DATA_COLUMNS)

EVENT_DATA_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_SCHEMA = T.StructType(
    EVENT_DATA_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

QUARANTINE_EXTRA_COLUMNS = [
    "DataQualityEvaluationResult",
    "dq_failed_rules",
    "dq_timestamp",
    "dq_source_path",
    "dq_job_run_id",
]
QUARANTINE_COLUMNS = EVENT_DATA_COLUMNS + QUARANTINE_EXTRA_COLUMNS + PARTITION_COLUMNS
QUARANTINE_SCHEMA = T.StructType(
    EVENT_DATA_SCHEMA.fields
    + [T.StructField(c, T.StringType(), True) for c in QUARANTINE_EXTRA_COLUMNS]
    + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

RULE_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("evaluated_count", T.LongType(), True),
        T.StructField("failed_count", T.LongType(), True),
        T.StructField("pass_ratio", T.DoubleType(), True),
        T.StructField("failure_reason", T.StringType(), True),
    ]
)
DQ_RESULTS_SCHEMA = T.StructType(
    RULE_OUTCOME_SCHEMA.fields
    + [
        T.StructField("run_year", T.StringType(), True),
        T.StructField("run_month", T.StringType(), True),
        T.StructField("run_timestamp", T.StringType(), True),
        T.StructField("total_records", T.LongType(), True),
        T.StructField("valid_records", T.LongType(), True),
        T.StructField("quarantined_records", T.LongType(), True),
        T.StructField("data_health_score", T.DoubleType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
    ]
)
DQ_RESULTS_COLUMNS = DQ_RESULTS_SCHEMA.fieldNames()

GOLD_KEY = ["event_date", "category_code"]
GOLD_MEASURES = ["total_revenue", "purchase_count", "unique_users"]
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("purchase_count", T.LongType(), True),
        T.StructField("unique_users", T.LongType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()
GOLD_HISTORY_SCHEMA = T.StructType([T.StructField("snapshot_id", T.LongType(), True)] + GOLD_SCHEMA.fields)
GOLD_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("operation", T.StringType(), True),
    ]
)

# Comments of Gold's data dictionary, one per non-partition column.
GOLD_COLUMN_COMMENTS = {
    "event_date": "Day of the purchase, from the first ten characters of event_time, no time-zone shift",
    "category_code": "Product category path; 'unknown' where the shop sent none",
    "total_revenue": "Sum of purchase prices for the day and category",
    "purchase_count": "Number of purchase events, repeated events counted each time",
    "unique_users": "Distinct buyers for the day and category; user ids never leave Silver",
}

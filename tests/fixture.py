"""A small made-up shop feed: a clean October, and a November with injected bad rows.

Rows s11-s18 each break one or two rules; the rest cover a zero price, a repeat
buyer, a month boundary and a missing category beside a literal ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.schemas import EVENT_SCHEMA

# event_time, event_type, product_id, category_code, brand, price, user_id, user_session, year, month
ROWS = [
    ("2019-10-01 08:00:00 UTC", "view", 1, "phone", "acme", 100.0, 1, "s01", "2019", "10"),
    ("2019-10-01 08:05:00 UTC", "cart", 1, "phone", "acme", 100.0, 1, "s02", "2019", "10"),
    ("2019-10-01 08:10:00 UTC", "purchase", 1, "phone", "acme", 100.0, 1, "s03", "2019", "10"),
    ("2019-10-01 09:00:00 UTC", "purchase", 2, "phone", None, 50.5, 1, "s04", "2019", "10"),
    ("2019-10-01 10:00:00 UTC", "purchase", 3, None, None, 20.25, 2, "s05", "2019", "10"),
    ("2019-10-01 11:00:00 UTC", "purchase", 4, "unknown", "acme", 0.0, 3, "s06", "2019", "10"),
    ("2019-10-31 12:00:00 UTC", "remove_from_cart", 2, "phone", None, 50.5, 2, "s07", "2019", "10"),
    ("2019-10-31 23:59:59 UTC", "purchase", 1, "phone", "acme", 100.0, 1, "s08", "2019", "10"),
    ("2019-11-01 00:00:00 UTC", "purchase", 1, "phone", "acme", 90.0, 2, "s09", "2019", "11"),
    ("2019-11-02 07:00:00 UTC", "view", 3, None, None, 20.25, 3, "s10", "2019", "11"),
    ("2019-11-03 07:00:00 UTC", "purchase", 1, "phone", "acme", -5.0, 4, "s11", "2019", "11"),
    ("2019-11-03 07:01:00 UTC", "purchase", 1, "phone", "acme", 10.0, None, "s12", "2019", "11"),
    ("2019-11-03 07:02:00 UTC", "purchase", 1, "phone", "acme", -1.0, None, "s13", "2019", "11"),
    ("2019-11-03 07:03:00 UTC", "refund", 1, "phone", "acme", 10.0, 4, "s14", "2019", "11"),
    (None, "purchase", 1, "phone", "acme", 10.0, 4, "s15", "2019", "11"),
    ("2019-11-03 07:05:00 UTC", None, 1, "phone", "acme", 10.0, 4, "s16", "2019", "11"),
    ("2019-11-03 07:06:00 UTC", "purchase", None, "phone", "acme", 10.0, 4, "s17", "2019", "11"),
    ("2019-11-03 07:07:00 UTC", "purchase", 1, "phone", "acme", None, 4, "s18", "2019", "11"),
]

R1 = 'IsComplete "user_id"'
R2 = 'ColumnValues "price" >= 0'
R3 = 'IsComplete "event_time"'
R4 = 'IsComplete "event_type"'
R5 = 'IsComplete "product_id"'
R6 = 'ColumnValues "event_type" in ["view", "cart", "purchase", "remove_from_cart"]'

FAILED = {
    "s11": [R2],
    "s12": [R1],
    "s13": [R1, R2],
    "s14": [R6],
    "s15": [R3],
    "s16": [R4, R6],
    "s17": [R5],
    "s18": [R2],
}

# Gold after loading October then November: (event_date, category, revenue, purchases, buyers, year, month).
GOLD_AFTER_TWO_LOADS = {
    ("2019-10-01", "phone", 150.5, 2, 1, "2019", "10"),
    ("2019-10-01", "unknown", 20.25, 2, 2, "2019", "10"),
    ("2019-10-31", "phone", 100.0, 1, 1, "2019", "10"),
    ("2019-11-01", "phone", 90.0, 1, 1, "2019", "11"),
}


def events(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else ROWS, EVENT_SCHEMA)


def gold_rows(df: DataFrame) -> set:
    return {
        (str(r.event_date), r.category_code, r.total_revenue, r.purchase_count, r.unique_users, r.year, r.month)
        for r in df.collect()
    }

"""Column functions for raw CSV text lines.

Bronze files are comma separated with double-quote quoting (a doubled quote is
one quote inside a quoted field).  Counting fields and splitting them stays in
JVM expressions (a regex and ``from_csv``), so a file of lines is parsed in
parallel without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegate.schemas import CSV_HEADER, EVENT_DATA_COLUMNS

# A field wrapped in double quotes, with the comma before it; quotes inside are doubled.
# The possessive runs keep long fields off the regex engine's stack.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'

# A decimal number as shops send it; Java's own forms such as "12d" are not numbers here.
PLAIN_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# Options that read the shop's CSV dialect exactly: quotes escaped by doubling,
# text kept as sent (no trimming), an unquoted empty field is null.
CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Reading whole Bronze files: an unquoted empty field is null while a quoted empty
# field ("") stays an empty string, so files written by the lake's own CSV writer
# read back exactly.  Spark turns any value equal to ``nullValue`` into null, so
# it is set to a control character that event text never holds.
# Text may hold line breaks inside quotes; the pieces are gzip, so no file is split anyway.
BRONZE_FILE_READ_OPTIONS = {**CSV_READ_OPTIONS, "nullValue": "\u001f", "multiLine": "true"}

TEXT_FIELDS_DDL = ", ".join(f"`{c}` string" for c in EVENT_DATA_COLUMNS)


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def is_header(line: Column) -> Column:
    return line == F.lit(CSV_HEADER)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def text_fields(line: Column) -> Column:
    """Struct of the eight event fields as text, quotes resolved, empty fields null."""
    return F.from_csv(line, TEXT_FIELDS_DDL, CSV_READ_OPTIONS)


def folder_part(path: Column, key: str) -> Column:
    """Value of a ``key=value`` folder in a Hive-style path, e.g. ``month=03`` -> ``03``."""
    value = F.regexp_extract(path, rf"(?:^|/){key}=([^/]+)/", 1)
    return F.when(value != F.lit(""), value)

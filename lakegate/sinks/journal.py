"""Changes to several months or tables that a stopped run can take up again.

Each change is first written out in full beside the tables.  Then one journal row
set makes all changes of the run due, they are carried out, and a last row closes
the run.  Carrying a change out twice gives the same table, so a run that stopped
after its rows were due is simply finished by the next one; a run that stopped
earlier has changed nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.session import few_rows
from lakegate.sinks.month_loads import finish_load, start_load
from lakegate.sinks.partitions import partition_path, replace_month, write_month_part
from lakegate.sources.columns import read_if_present

JOURNAL_SCHEMA = "run string, step int, action string, root string, year string, month string, copy string, noted_in string"
REPLACE, ADD, DONE = "replace", "add", "done"


@dataclass
class Journal:
    """The journal in one folder and the changes gathered for one run."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self.run = uuid.uuid4().hex[:12]
        self.changes: list[tuple] = []

    @property
    def _rows(self) -> str:
        return f"{self.folder.rstrip('/')}/runs"

    def _copy(self, rows: DataFrame) -> str:
        copy = f"{self.folder.rstrip('/')}/{self.run}-{len(self.changes)}"
        rows.write.partitionBy("year", "month").parquet(copy)
        # Folders hold a month's rows only if it has any; the schema must last without them.
        rows.limit(0).write.mode("append").parquet(copy)
        return copy

    def replace_months(self, rows: DataFrame, root: str, months: list[tuple[str, str]], noted_in: str | None = None) -> None:
        """Let ``rows`` be all that the given months of a table hold.

        For Bronze, ``noted_in`` is the Silver table that has its rows already: the new
        files are noted there, so that streams leave them out.
        """
        if months:
            copy = self._copy(rows)
            self.changes += [(REPLACE, root, year, month, copy, noted_in) for year, month in months]

    def add(self, rows: DataFrame, root: str) -> DataFrame:
        """Add rows to the months of a table; returns them as they are kept in the journal."""
        copy = self._copy(rows)
        self.changes.append((ADD, root, None, None, copy, None))
        return self.spark.read.schema(rows.schema).parquet(copy)

    def carry_out(self) -> None:
        if self.changes:
            due = [(self.run, i, *change) for i, change in enumerate(self.changes)]
            few_rows(self.spark, due, JOURNAL_SCHEMA).write.mode("append").parquet(self._rows)
            self.finish()

    def finish(self) -> None:
        """Carry out every change that is due, those of earlier, stopped runs first."""
        rows = sorted(read_if_present(self.spark, self._rows, JOURNAL_SCHEMA).collect(), key=lambda r: (r.run, r.step))
        closed = {r.run for r in rows if r.action == DONE}
        due = {r.run for r in rows if r.run not in closed}
        for run in sorted(due, key=self.run.__eq__):
            for change in (r for r in rows if r.run == run):
                copy = self.spark.read.option("mergeSchema", "true").parquet(change.copy)
                copy = copy.withColumns({c: F.col(c).cast("string") for c in ("year", "month")})
                if change.action == ADD:
                    write_month_part(copy, change.root, f"journal-{run}")
                else:
                    mine = copy.where((F.col("year") == change.year) & (F.col("month") == change.month))
                    replace_month(mine, change.root, change.year, change.month)
                if change.noted_in:
                    written = self.spark.read.parquet(partition_path(change.root, change.year, change.month))
                    load = start_load(written, change.noted_in, change.year, change.month)
                    finish_load(self.spark, change.noted_in, change.year, change.month, load)
            few_rows(self.spark, [(run, -1, DONE, None, None, None, None, None)], JOURNAL_SCHEMA).write.mode("append").parquet(self._rows)

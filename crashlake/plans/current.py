"""The current crash table: the latest version of each crash report.

Re-reports share a crash_record_id and arrive later; the current version is
the line with the latest ingested_at (ties: larger row_id).  Each merge writes
only what its batch changes, beside the ids of the lines it applied; changes are
merged by key when the table is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators.upsert import fresh_lines, latest_versions, merge_changes
from crashlake.session import output_dir, written
from crashlake.sources.fs import current_parts, set_current
from crashlake.sources.tables import MAX_PARTS, read_table

CURRENT_COLUMNS = ["row_id", "ingested_at", "crash_date", "most_severe_injury", "num_units"]
VERSIONS = {"key": "crash_record_id", "order": ["ingested_at", "row_id"], "keep": CURRENT_COLUMNS}


class CurrentCrashes:
    """A current-crash table stored as Parquet folders under ``root``, one for each batch; reopening continues it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, name: str, parts: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.root}/{p}/{name}" for p in parts]) if parts else None

    def apply(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of crash lines and return the new current table."""
        parts = current_parts(self.spark, self.root)
        ledger = self._stored("ledger", parts)
        fresh = written(fresh_lines(ledger, batch.select("crash_record_id", *CURRENT_COLUMNS), "row_id"), "fresh-lines")
        changes, applied = latest_versions(fresh, **VERSIONS), fresh.select("row_id")
        if len(parts) >= MAX_PARTS:  # everything becomes one part again
            changes = merge_changes(self._stored("changes", parts).unionByName(changes), **VERSIONS)
            applied, parts = ledger.unionByName(applied), []
        part = f"v-{uuid.uuid4().hex[:12]}"
        changes.write.parquet(f"{self.root}/{part}/changes")
        applied.write.parquet(f"{self.root}/{part}/ledger")
        set_current(self.spark, self.root, *parts, part)
        return self.current()

    def current(self) -> DataFrame:
        return merge_changes(self._stored("changes", current_parts(self.spark, self.root)), **VERSIONS)


def run_upsert_current_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    table = CurrentCrashes(spark, output_dir(spark, "current-crashes"))
    return table.apply(read_table(spark, base_dir, "crash_reports"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

UPSERT_CURRENT_CRASHES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crash_record_id ORDER BY ingested_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY crash_record_id) AS n_lines
  FROM crash_reports
)
SELECT crash_record_id, row_id, ingested_at, crash_date, most_severe_injury, num_units, n_lines FROM ranked WHERE rn = 1
"""

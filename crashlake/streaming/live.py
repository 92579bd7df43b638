"""The live view: the latest N good messages and frequency panels over them.

Spark has no count windows and cannot sort a raw stream, so each micro-batch
merges its good rows into the previous window (at most N rows) and keeps the N
largest offsets.  Every version is written under its batch id, so a retried
batch rewrites the same version and a restart continues from the last
committed one; state never exceeds N rows, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.schemas import LIVE_PANELS
from crashlake.sources.fs import committed_versions, remove

WINDOW_SIZE = 500
PREVIEW_SIZE = 100


def latest_by_offset(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the largest msg_offset (distributed top-k)."""
    return df.orderBy(F.col("msg_offset").desc()).limit(n)


def panels(window: DataFrame, panel_cols=LIVE_PANELS) -> DataFrame:
    """(panel, value, n) for every present panel column and non-null value in the window."""
    present = [c for c in panel_cols if c in window.columns]
    if not present:
        return window.sparkSession.createDataFrame([], "panel string, value string, n bigint")
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in present)
    long = window.selectExpr(f"stack({len(present)}, {pairs}) as (panel, value)").where(F.col("value").isNotNull())
    return long.groupBy("panel", "value").agg(F.count(F.lit(1)).alias("n"))


def message_count(window: DataFrame) -> DataFrame:
    return window.agg(F.count(F.lit(1)).cast("bigint").alias("message_count"))


class LiveWindow:
    """Versioned window state under ``root``; call ``update`` from foreachBatch."""

    def __init__(self, spark: SparkSession, root: str, size: int = WINDOW_SIZE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size = size
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def current(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in committed_versions(self.spark, self.root) if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self._path(versions[-1]))

    def update(self, good: DataFrame, batch_id: int) -> None:
        previous = self.current(before=batch_id)
        merged = good if previous is None else previous.unionByName(good)
        latest_by_offset(merged, self.size).coalesce(1).write.mode("overwrite").parquet(self._path(batch_id))
        self._written.append(batch_id)
        # Keep the two newest versions written in this run; older ones are superseded.
        while len(self._written) > 2:
            remove(self.spark, self._path(self._written.pop(0)))

    def window(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            from crashlake.schemas import MESSAGE_FIELDS

            fields = ", ".join(f"{n} {t.simpleString()}" for n, t in MESSAGE_FIELDS)
            return self.spark.createDataFrame([], f"msg_offset bigint, broker_ts timestamp_ntz, {fields}")
        return cur

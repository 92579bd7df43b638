"""Reading the source tables of one data set folder, and keeping result tables in versions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlake.sources.fs import current_parts, set_current

# A table that batches are added to is written as one part again when it has so many.
MAX_PARTS = 32


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table's path for a stream: as a plain path a stream takes a folder only, as a pattern a single file too."""
    return f"{base_dir.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def save_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root``, make it current and return it as stored."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/{version}")
    set_current(df.sparkSession, root, version)
    return df.sparkSession.read.parquet(f"{root.rstrip('/')}/{version}")


def extend_table(df: DataFrame, root: str) -> DataFrame:
    """Add the rows of ``df`` to the table at ``root`` and return all of it.  Only the new rows are written, as a part."""
    spark, root, part = df.sparkSession, root.rstrip("/"), f"v-{uuid.uuid4().hex[:12]}"
    earlier = current_parts(spark, root)
    if len(earlier) >= MAX_PARTS:
        df, earlier = saved_table(spark, root).unionByName(df), []
    df.write.parquet(f"{root}/{part}")
    set_current(spark, root, *earlier, part)
    return saved_table(spark, root)


def saved_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table at ``root``, or None when nothing was saved there."""
    parts = current_parts(spark, root)
    return spark.read.parquet(*[f"{root.rstrip('/')}/{p}" for p in parts]) if parts else None

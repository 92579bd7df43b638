"""Intermediate tables that several jobs read, written once per session and state of a data set.

The merged accident rows feed the star schema, the topic and several reports.
Writing them once as Parquet in the shared folder (rather than caching in
executor memory) keeps them when an executor is lost and cuts the lineage.  Once a
source table changes, they are built again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlake.session import work_dir
from crashlake.sources.fs import folder_state

_WRITTEN: dict[tuple, str] = {}


def data_state(spark: SparkSession, base_dir: str) -> tuple:
    """Tells this session, the data set and the state of its tables from any other."""
    return spark.sparkContext.applicationId, base_dir.rstrip("/"), folder_state(spark, base_dir)


def shared_table(spark: SparkSession, base_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build ``name`` for ``base_dir`` once in this session while its tables stay as they are, write it, and read the written copy."""
    key = (data_state(spark, base_dir), name)
    path = _WRITTEN.get(key)
    if path is None:
        path = work_dir(spark, name)
        build().write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)

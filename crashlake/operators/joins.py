"""Joins whose broadcast side is proven small by its measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes above which a side is never broadcast; beyond it the join shuffles and
# AQE splits skewed partitions.
BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_within(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` (numbers and text) for broadcast when its rows fit in ``max_bytes``, else for a sort-merge join.

    For sides whose size Spark misjudges, such as exploded arrays; it knows the size of stored tables.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    row_bytes = F.lit(8 * len(df.columns) + 8)
    for name in texts:
        row_bytes = row_bytes + F.coalesce(F.octet_length(name), F.lit(0))
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df.hint("merge")

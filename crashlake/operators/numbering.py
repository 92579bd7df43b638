"""Dense sequence numbers and running totals without a single-partition window.

A global ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  Here rows are cut into ranges of the order key (range bounds come from
``percentile_approx``, a bounded list), each range is numbered in parallel, and
a per-range offset (one row per range) is added.  The order key must be unique
within each partition group; ranges are split on it, so a hot value cannot
overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_range_bucket"
_OFFSET = "_range_offset"


def _bucket_of(x: Column, bounds: Sequence) -> Column:
    """Number of bounds strictly below x, as a balanced CASE tree (log2 comparisons per row)."""

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x > F.lit(bounds[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(bounds))


def _range_bounds(df: DataFrame, order_col: str, buckets: int) -> list:
    if buckets <= 1:
        return []
    fractions = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(order_col, fractions, 10000).alias("q")).first()
    values = row["q"] if row is not None else None
    return sorted({v for v in (values or []) if v is not None})


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_total(
    df: DataFrame,
    order_col: str,
    out_col: str,
    weight_col: str | None = None,
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running sum of ``weight_col`` (1 per row when None) in ``order_col`` order.

    With ``inclusive`` the row's own weight is included (so unit weights give
    1..n); otherwise only earlier rows count.
    """
    pcols = list(partition_cols)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    bounds = _range_bounds(df, order_col, buckets or _default_buckets(df))
    ranged = df.withColumn(_BUCKET, _bucket_of(F.col(order_col), bounds))
    sizes = ranged.groupBy(*pcols, _BUCKET).agg(F.sum(weight).alias("_range_size"))
    before = Window.partitionBy(*pcols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *pcols, _BUCKET, F.coalesce(F.sum("_range_size").over(before), F.lit(0)).alias(_OFFSET)
    )
    # One row per (group, range): bounded by the bucket count times the group count.
    joined = ranged.join(F.broadcast(offsets), [*pcols, _BUCKET])
    upto = Window.partitionBy(*pcols, _BUCKET).orderBy(order_col)
    frame = upto.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    within = F.coalesce(F.sum(weight).over(frame), F.lit(0))
    return joined.withColumn(out_col, F.col(_OFFSET) + within).drop(_BUCKET, _OFFSET)


def dense_ids(
    df: DataFrame,
    order_col: str,
    out_col: str,
    start: int = 1,
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in ``order_col`` order (unique key), per partition group."""
    pcols = list(partition_cols)
    bounds = _range_bounds(df, order_col, buckets or _default_buckets(df))
    ranged = df.withColumn(_BUCKET, _bucket_of(F.col(order_col), bounds))
    sizes = ranged.groupBy(*pcols, _BUCKET).agg(F.count(F.lit(1)).alias("_range_size"))
    before = Window.partitionBy(*pcols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *pcols, _BUCKET, F.coalesce(F.sum("_range_size").over(before), F.lit(0)).alias(_OFFSET)
    )
    joined = ranged.join(F.broadcast(offsets), [*pcols, _BUCKET])
    rn = F.row_number().over(Window.partitionBy(*pcols, _BUCKET).orderBy(order_col))
    return joined.withColumn(out_col, (F.col(_OFFSET) + rn + F.lit(start - 1)).cast("bigint")).drop(
        _BUCKET, _OFFSET
    )

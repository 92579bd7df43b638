"""Profiling statistics computed in long form.

A profile frame is wide and sparse (one column per tag key ever seen).  The
statistics here never build that wide frame: text cells are exploded from the
tag map into (column_name, value) rows, so the cost grows with the number of
cells, not with rows times keys, and every statistic is one or two distributed
aggregations.  Exact quartiles use a distributed running total over distinct
values, so no column's values are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.numbering import running_total


def stack_columns(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(column_name, value) rows for the given columns, values cast to ``value_type``."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as {value_type})" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, value)")


def numeric_summary(long: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per column over non-null values.

    Quartiles interpolate linearly between order statistics at q*(count-1).
    """
    spark = long.sparkSession
    values = long.where(F.col("value").isNotNull())
    basic = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
    cum = running_total(counts, "value", "upto", weight_col="w", partition_cols=["column_name"])
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    pos = basic.select(
        "column_name",
        *[(F.lit(q) * (F.col("count") - 1)).alias(f"{k}_pos") for k, q in qs.items()],
    )
    cum = cum.join(F.broadcast(pos), "column_name")
    first = F.col("upto") - F.col("w")  # 0-based position of the first copy of this value

    def at(index: F.Column) -> F.Column:
        return F.max(F.when((first <= index) & (index < F.col("upto")), F.col("value")))

    picks = cum.groupBy("column_name").agg(
        *[at(F.floor(F.col(f"{k}_pos"))).alias(f"{k}_lo") for k in qs],
        *[at(F.ceil(F.col(f"{k}_pos"))).alias(f"{k}_hi") for k in qs],
        *[F.first(F.col(f"{k}_pos")).alias(f"{k}_pos") for k in qs],
    )
    quart = picks.select(
        "column_name",
        *[
            (
                F.col(f"{k}_lo")
                + (F.col(f"{k}_pos") - F.floor(F.col(f"{k}_pos"))) * (F.col(f"{k}_hi") - F.col(f"{k}_lo"))
            ).alias(k)
            for k in qs
        ],
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(basic, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def categorical_summary(long_text: DataFrame, columns: DataFrame) -> DataFrame:
    """count, unique, top (ties: smallest value), freq per text column over non-null values.

    ``columns`` lists every text column (column_name), so columns without values
    still get a row.
    """
    vc = long_text.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per = vc.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    out = columns.join(per, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        "top",
        "freq",
    )


def top_values(value_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (column_name, value, n) per column by n desc, value asc, null last.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each column sends at most k rows per task.
    """
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    ranked = value_counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("column_name", F.col("rank").cast("int"), "value", "n")


def histogram(values: DataFrame, col: str, lo: float, hi: float, bins: int = 10) -> DataFrame:
    """Equal-width bins from lo to hi (last bin closed); every bin appears, empty ones with 0."""
    spark = values.sparkSession
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.width_bucket(F.col(col), F.lit(lo), F.lit(hi), F.lit(bins)), F.lit(bins))
    counts = values.where(F.col(col).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present, in one aggregation.

    Uses Spark's merge-stable covariance and deviation aggregates (no raw sums
    of squares, which lose precision on coordinates); null when fewer than two
    rows or a constant column.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{j}"
            aggs += [
                F.covar_samp(xa, xb).alias(f"cov_{tag}"),
                F.stddev_samp(xa).alias(f"sa_{tag}"),
                F.stddev_samp(xb).alias(f"sb_{tag}"),
                F.count(xa).alias(f"n_{tag}"),
            ]
            pairs.append((i, j, a, b, tag))
    stats = df.agg(*aggs)
    exprs = []
    for i, j, a, b, tag in pairs:
        valid = (F.col(f"n_{tag}") >= 2) & (F.col(f"sa_{tag}") > 0) & (F.col(f"sb_{tag}") > 0)
        if i == j:
            corr = F.when(valid, F.lit(1.0))
        else:
            raw = F.try_divide(F.col(f"cov_{tag}"), F.col(f"sa_{tag}") * F.col(f"sb_{tag}"))
            corr = F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
        exprs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("corr")))
        if i != j:
            exprs.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), corr.alias("corr")))
    return stats.select(F.explode(F.array(*exprs)).alias("p")).select("p.*")

"""Column-level checks and projections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """Raised once with every required column that is absent."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Check names against the schema (no job runs); raise one error naming every missing column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def column_presence(spark: SparkSession, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column telling whether ``df`` has it (a schema-sized frame)."""
    present = set(df.columns)
    rows = [(c, c in present) for c in required]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep a fixed, ordered column list."""
    require_columns(df, cols)
    return df.select(*cols)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def zero_column_report(df: DataFrame, exclude: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """For each numeric column not excluded or kept: is every value exactly 0 (and there is a row)?

    A null or any other number keeps the column; text columns are never candidates.
    Computed in one aggregation pass.
    """
    skip = set(exclude) | set(keep)
    candidates = [c for c in numeric_columns(df) if c not in skip]
    spark = df.sparkSession
    if not candidates:
        return spark.createDataFrame([], "column_name string, dropped boolean")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.bool_and(F.col(c).eqNullSafe(F.lit(0))).alias(f"_z{i}") for i, c in enumerate(candidates)
    ]
    stats = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _z{i}" for i, c in enumerate(candidates))
    long = stats.selectExpr("_rows", f"stack({len(candidates)}, {stack}) as (column_name, all_zero)")
    return long.select(
        "column_name", ((F.col("_rows") > 0) & F.coalesce(F.col("all_zero"), F.lit(False))).alias("dropped")
    )


def drop_zero_columns(df: DataFrame, exclude: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """Drop numeric columns whose every value is 0, protecting ``keep`` and ``exclude``."""
    report = zero_column_report(df, exclude, keep).where("dropped").select("column_name").collect()
    return df.drop(*[r["column_name"] for r in report])

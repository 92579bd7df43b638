"""Counts and sketches over the whole crash table.

Every statistic is a partial aggregate: each task reduces its rows to one row
per group before the shuffle, so the hot street (a tenth of all rows) costs one
row per task, not a tenth of the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.functions.labels import normalize_label
from crashlake.operators.profile import stack_columns
from crashlake.schemas import LABEL_COLUMNS
from crashlake.sources.tables import read_table
from crashlake.plans.reference_sql import label_sql

QUARTILE_COLUMNS = ["num_units", "injuries_total", "posted_speed_limit", "latitude", "longitude"]
DISTINCT_COLUMNS = ["crash_record_id", "street_name", "weather_condition", "prim_contributory_cause", "report_narrative"]
# Relative standard deviation of the HyperLogLog++ distinct counts: two deviations
# (4%) stay inside a 5% error bound in 95% of runs.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def label_value_counts(crashes: DataFrame) -> DataFrame:
    """Rows per value of each label column (five normalised, two as stored), ranked within the column.

    The ranking window sees one row per distinct value of a column (a coded
    label set), never the crash rows themselves.
    """
    cols = {c: normalize_label(F.col(c)) for c in LABEL_COLUMNS}
    cols["lighting_condition"] = F.col("lighting_condition")
    cols["alignment"] = F.col("alignment")
    projected = crashes.select(*[e.alias(n) for n, e in cols.items()])
    long = stack_columns(projected, list(cols), "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def counts_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null value of ``key``, in key order; absent keys are not filled in."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).orderBy(key)


def approx_quartiles(crashes: DataFrame, cols=QUARTILE_COLUMNS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch quartiles (rank error below 1/accuracy) and exact non-null counts, one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            F.count(c).alias(f"n{i}"),
        ]
    stats = crashes.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        for j, q in enumerate([0.25, 0.5, 0.75]):
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(q).alias("q"),
                    F.get(F.col(f"q{i}"), j).alias("value"),
                    F.col(f"n{i}").cast("bigint").alias("count"),
                )
            )
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_distinct(crashes: DataFrame, cols=DISTINCT_COLUMNS, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ distinct counts per column plus the exact row count, one pass."""
    stats = crashes.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)]
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(cols)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r"), F.col("_rows").cast("bigint").alias("exact_rows")).select(
        "r.*", "exact_rows"
    )


def heavy_streets(crashes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Streets holding at least ``min_share`` of the non-null street values.

    Counts per street are exact partial aggregates (map-side combined, so a hot
    street is one row per task); the total is a scalar subquery, planned once.
    """
    streets = crashes.select("street_name").where(F.col("street_name").isNotNull())
    total = streets.select(F.count(F.lit(1))).scalar()
    counts = streets.groupBy("street_name").agg(F.count(F.lit(1)).alias("est_n"))
    return counts.where(F.col("est_n") >= F.lit(min_share) * total).select(
        "street_name", "est_n", (F.col("est_n") / total).alias("share")
    )


# ---------------------------------------------------------------- jobs over a data set folder


def run_label_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_value_counts(read_table(spark, base_dir, "crash_reports"))


def run_crashes_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_by_key(read_table(spark, base_dir, "crash_reports"), "crash_hour")


def run_crashes_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_by_key(read_table(spark, base_dir, "crash_reports"), "crash_day_of_week")


def run_approx_numeric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quartiles(read_table(spark, base_dir, "crash_reports"))


def run_approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct(read_table(spark, base_dir, "crash_reports"))


def run_approx_top_streets(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_streets(read_table(spark, base_dir, "crash_reports"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CRASHES_BY_HOUR_SQL = """
SELECT crash_hour, count(*) AS n FROM crash_reports WHERE crash_hour IS NOT NULL GROUP BY crash_hour
"""

CRASHES_BY_WEEKDAY_SQL = """
SELECT crash_day_of_week, count(*) AS n FROM crash_reports WHERE crash_day_of_week IS NOT NULL GROUP BY crash_day_of_week
"""

LABEL_VALUE_COUNTS_SQL = f"""
WITH long AS (
  SELECT 'weather_condition' AS column_name, {label_sql('weather_condition')} AS value FROM crash_reports
  UNION ALL SELECT 'traffic_control_device', {label_sql('traffic_control_device')} FROM crash_reports
  UNION ALL SELECT 'first_crash_type', {label_sql('first_crash_type')} FROM crash_reports
  UNION ALL SELECT 'prim_contributory_cause', {label_sql('prim_contributory_cause')} FROM crash_reports
  UNION ALL SELECT 'most_severe_injury', {label_sql('most_severe_injury')} FROM crash_reports
  UNION ALL SELECT 'lighting_condition', lighting_condition FROM crash_reports
  UNION ALL SELECT 'alignment', alignment FROM crash_reports
),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS INTEGER) AS rank
FROM counts
"""

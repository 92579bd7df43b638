"""Clean accidents joined with road features: the merged accident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.assign import road_list
from crashlake.plans.cleaning import clean_accidents
from crashlake.plans.roads import run_road_features_from_ways
from crashlake.plans.shared import shared_table
from crashlake.schemas import MERGED_COLUMNS, REQUIRED_CRASH_COLUMNS, ROAD_TAG_KEYS
from crashlake.session import output_dir
from crashlake.sources.tables import read_table, save_table
from crashlake.plans.reference_sql import label_sql

FEATURE_COLUMNS = [*ROAD_TAG_KEYS, "maxspeed_kmh", "lit_bin", "oneway_bin"]


def features_by_name(features: DataFrame) -> DataFrame:
    """One feature row per road name: the one with the lowest point_id."""
    named = features.where(F.col("road_name").isNotNull())
    best = named.groupBy("road_name").agg(F.min_by(F.struct(*FEATURE_COLUMNS), F.col("point_id")).alias("_f"))
    return best.select("road_name", "_f.*")


def merge_accidents_roads(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Left join on exact road_name; every clean row is kept, unmatched ones with null features.

    The feature side has at most one row per road name; roads are assigned evenly, so no name is hot.
    """
    by_name = features_by_name(features)
    joined = clean.join(by_name, "road_name", "left")
    return joined.select(*MERGED_COLUMNS)


def merge_audit(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Row counts around a plain left join on road_name (names not deduplicated) and the added columns.

    Both sides are first reduced to counts per road name, so repeated names
    multiply counts rather than rows.
    """
    clean_counts = clean.groupBy("road_name").agg(F.count(F.lit(1)).alias("c"))
    feature_counts = features.where(F.col("road_name").isNotNull()).groupBy("road_name").agg(
        F.count(F.lit(1)).alias("f")
    )
    added = sorted(c for c in features.columns if c not in set(clean.columns))
    joined = clean_counts.join(feature_counts, "road_name", "left")
    return joined.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.col("c") * F.coalesce(F.col("f"), F.lit(1))), F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum(F.when(F.col("f").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("rows_unmatched"),
    ).withColumn("added_columns", F.array(*[F.lit(c) for c in added]).cast("array<string>"))


def distinct_road_attributes(merged: DataFrame) -> DataFrame:
    """Distinct road attribute tuples (nulls equal) with their row count and first row_id."""
    return merged.groupBy("road_name", "highway", "surface", "maxspeed_kmh", "lit_bin", "oneway_bin").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row_id")
    )


def latest_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``order_col`` (a distributed top-k, not a full sort)."""
    return df.orderBy(F.col(order_col).desc()).limit(n)


def weather_counts_of_latest(merged: DataFrame, n: int = 500) -> DataFrame:
    window = latest_rows(merged.select("row_id", "weather_condition"), "row_id", n)
    return window.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- jobs over a data set folder


def clean_and_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of the merge.  Features are written once per session.

    Clean rows are not: the merge and its audit need few of their columns, and work out only these.
    """
    roads = shared_table(spark, base_dir, "road-list", lambda: road_list(read_table(spark, base_dir, "road_points")))
    features = shared_table(spark, base_dir, "features", lambda: run_road_features_from_ways(spark, base_dir))
    return clean_accidents(read_table(spark, base_dir, "crash_reports"), roads, roads.count()), features


def merged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged accident rows of a data set, written once per session and reused."""
    return shared_table(spark, base_dir, "merged", lambda: merge_accidents_roads(*clean_and_features(spark, base_dir)))


def run_merge_accidents_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged rows, kept as ``merged_accidents`` beside their ``merge_audit``."""
    run_merge_audit(spark, base_dir)
    return save_table(merged_rows(spark, base_dir), output_dir(spark, "merged_accidents"))


def run_merge_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return save_table(merge_audit(*clean_and_features(spark, base_dir)), output_dir(spark, "merge_audit"))


def run_distinct_road_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_road_attributes(merged_rows(spark, base_dir))


def run_latest_weather_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_counts_of_latest(merged_rows(spark, base_dir), 500)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_WEATHER_COUNTS_SQL = f"""
WITH latest AS (SELECT weather_condition FROM crash_reports ORDER BY row_id DESC LIMIT 500)
SELECT {label_sql('weather_condition')} AS weather_condition, count(*) AS n FROM latest GROUP BY 1
"""

"""From plain CSV files, a crash extract and a road list without row ids, to merged accident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators.assign import road_list
from crashlake.operators.columns import require_columns
from crashlake.plans.cleaning import clean_accidents
from crashlake.plans.merge import FEATURE_COLUMNS, features_by_name
from crashlake.plans.roads import road_features_from_ways
from crashlake.schemas import CRASH_COLUMN_TYPES, REQUIRED_CRASH_COLUMNS, ROAD_POINT_COLUMN_TYPES
from crashlake.session import checkpointed, output_dir
from crashlake.sources.csv_io import read_typed_csv
from crashlake.sources.tables import save_table


def merge_plain_csv(spark: SparkSession, crash_path: str, road_path: str, ways: DataFrame) -> DataFrame:
    """Accidents of the CSV files at ``crash_path`` with features of the roads listed at ``road_path``.

    ``row_id`` and ``point_id`` number the records of each input from 1, by file name and
    then position.  Every accident is kept, with all columns of its file but the crash
    date, which gives the date parts.  The rows are kept as ``merged_csv_accidents``.
    """
    crashes = read_typed_csv(spark, crash_path, CRASH_COLUMN_TYPES, number="row_id")
    require_columns(crashes, REQUIRED_CRASH_COLUMNS)
    points = read_typed_csv(spark, road_path, ROAD_POINT_COLUMN_TYPES, number="point_id")
    require_columns(points, ["road_name", "latitude", "longitude"])
    roads = checkpointed(road_list(points))
    clean = clean_accidents(crashes, roads, roads.count())
    features = features_by_name(road_features_from_ways(points, ways))
    merged = clean.join(features, "road_name", "left").select(*clean.columns, *FEATURE_COLUMNS)
    return save_table(merged, output_dir(spark, "merged_csv_accidents"))

"""Accidents on the listed roads: one run saves the list of best-described roads, later runs find and use it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.operators.assign import EmptyRoadListError, assign_roads
from crashlake.operators.joins import broadcast_within
from crashlake.plans.profile import load_frame, top_complete_roads
from crashlake.plans.roads import road_features_from_ways
from crashlake.session import output_dir
from crashlake.sources.tables import read_table, save_table, saved_table

FEATURES = ["way_id", "highway", "surface", "maxspeed_kmh", "lit_bin", "oneway_bin"]


def save_road_list(frame: DataFrame, root: str) -> DataFrame:
    """Keep the best-described roads of a profile frame in the output folder ``root``."""
    return save_table(top_complete_roads(frame).select("rank", "road_name", "latitude", "longitude"), f"{root}/road_list")


def accidents_on_listed_roads(spark: SparkSession, root: str, crashes: DataFrame, ways: DataFrame) -> DataFrame:
    """Give every accident a road from the list kept in ``root``, with its features; the rows are kept there too.

    A name that is listed twice counts once, at its best rank.
    """
    listed = saved_table(spark, f"{root}/road_list")
    if listed is None:
        raise EmptyRoadListError(f"no road list in {root}")
    named = listed.where(F.col("road_name") != "").groupBy("road_name").agg(
        F.min("rank").alias("rank"), F.min_by(F.struct("latitude", "longitude"), "rank").alias("place")
    )
    # The list is short by its making, so one task may number it.
    points = save_table(
        named.select(
            (F.row_number().over(Window.orderBy("rank")) - 1).cast("bigint").alias("point_id"), "road_name", "place.*"
        ),
        f"{root}/numbered_roads",
    )
    roads = points.select(F.col("point_id").alias("position"), "road_name")
    features = road_features_from_ways(points, ways).select("road_name", *FEATURES)
    assigned = assign_roads(crashes.select("row_id"), roads, points.count()).select("row_id", "road_name")
    merged = assigned.join(broadcast_within(features), "road_name", "left").select("row_id", "road_name", *FEATURES)
    return save_table(merged, f"{root}/accidents")


def run_listed_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    root = output_dir(spark, "listed_roads")
    save_road_list(load_frame(spark, base_dir), root)
    crashes, ways = (read_table(spark, base_dir, name) for name in ("crash_reports", "ways"))
    return accidents_on_listed_roads(spark, root, crashes, ways)

"""Whole roads, joined from the ways into which the map cuts them, and their crashes per kilometre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.geo import radius_pairs
from crashlake.operators.groups import linked_groups
from crashlake.operators.near_counts import near_counts
from crashlake.operators.upsert import latest_versions
from crashlake.plans.hazards import located, way_lengths
from crashlake.plans.roads import DEFAULT_RADIUS_M
from crashlake.plans.true_roads import road_key
from crashlake.session import checkpointed, output_dir
from crashlake.sources.tables import read_table, save_table


def roads_of_ways(ways: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(way_id, road_id) of every way: ways of one name are one road where a node of one lies near the other.

    A road's id is its lowest way_id; a way without a name is a road of its own.
    """
    once = ways.groupBy("way_id").agg(F.first(F.struct("nodes", F.try_element_at("tags", F.lit("name")).alias("name"))).alias("way"))
    named = checkpointed(once.select("way_id", "way.nodes", road_key(F.col("way.name")).alias("street")).where("street is not null"))
    nodes = named.select(F.col("way_id").alias("a"), "street", F.explode("nodes").alias("node")).select("a", "street", "node.lat", "node.lon")
    pairs = radius_pairs(nodes.distinct(), named, "a", radius_m, lat_col="lat", lon_col="lon", carry=("street",), same=("street",))
    links = pairs.select("a", F.col("way_id").alias("b"))
    groups = linked_groups(ways.select(F.col("way_id").alias("id")), links)
    return groups.select(F.col("id").alias("way_id"), F.col("group").alias("road_id"))


def crashes_by_road(lines: DataFrame, ways: DataFrame, roads: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Length, ways and crashes of every road in ``roads`` (see ``roads_of_ways``).

    A crash counts once for a road, by its latest line, however many of its ways are near.
    """
    current = latest_versions(lines, "crash_record_id", ["ingested_at", "row_id"], ["row_id", "ingested_at", "latitude", "longitude"])
    points = located(current).select("latitude", "longitude", F.lit(False).alias("flag"))
    near = near_counts(points, ways.select("way_id", "nodes").join(roads, "way_id"), radius_m, "road_id")
    crashes = near.select("road_id", F.col("points").alias("crashes"))
    sizes = way_lengths(ways).join(roads, "way_id").groupBy("road_id").agg(F.count("*").alias("n_ways"), F.sum("length_m").alias("length_m"))
    names = ways.groupBy(F.col("way_id").alias("road_id")).agg(F.first(F.try_element_at("tags", F.lit("name"))).alias("road_name"))
    n = F.coalesce("crashes", F.lit(0))
    rate = F.when(F.col("length_m") > 0, n * 1000 / F.col("length_m"))
    return sizes.join(names, "road_id").join(crashes, "road_id", "left").select(
        "road_id", "road_name", "n_ways", "length_m", n.alias("crashes"), rate.alias("crashes_per_km")
    )


def run_whole_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes per kilometre of every road; the ways of each are kept as ``roads_of_ways``."""
    ways = read_table(spark, base_dir, "ways")
    roads = save_table(roads_of_ways(ways), output_dir(spark, "roads_of_ways"))
    return crashes_by_road(read_table(spark, base_dir, "crash_reports"), ways, roads)

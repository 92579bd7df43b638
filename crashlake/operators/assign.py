"""The road list and the seeded, repeatable road assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.hashing import seeded_hash
from crashlake.operators.joins import broadcast_within
from crashlake.operators.numbering import dense_ids


class EmptyRoadListError(ValueError):
    """Raised when there is no road to assign."""


def road_list(points: DataFrame) -> DataFrame:
    """Distinct non-empty road names, exact as stored, numbered from 0 by lowest point_id.

    Columns: position, road_name, first_point_id, n_points.
    """
    names = (
        points.where(F.col("road_name").isNotNull() & (F.col("road_name") != ""))
        .groupBy("road_name")
        .agg(F.min("point_id").alias("first_point_id"), F.count(F.lit(1)).alias("n_points"))
    )
    numbered = dense_ids(names, "first_point_id", "position", start=0)
    return numbered.select("position", "road_name", "first_point_id", "n_points")


def assign_roads(
    rows: DataFrame,
    roads: DataFrame,
    n_roads: int,
    key: str = "row_id",
    seed: int = 42,
) -> DataFrame:
    """Add road_index (hash of '<seed>:<key>' mod n) and road_name from the numbered road list.

    The index depends only on the key, so the result is the same for any
    partitioning or row order.  A small road list is broadcast; otherwise the join
    shuffles on the index, which is uniform by construction, so no partition is hot.
    """
    if n_roads <= 0:
        raise EmptyRoadListError("the road list is empty: no road name to assign")
    lookup = roads.select(F.col("position").alias("road_index"), "road_name")
    indexed = rows.withColumn("road_index", F.pmod(seeded_hash(F.col(key), seed), F.lit(n_roads)))
    return indexed.join(broadcast_within(lookup), "road_index", "inner")

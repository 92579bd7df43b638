"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.session import checkpointed


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("high != low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, root) for all nodes but the roots.

    ``edges`` has two columns of nodes; nulls are ignored.  In turns, every node hands
    its smallest neighbour to its larger and then to its smaller neighbours, which
    flattens a component to a star in about log2 of its size turns.  Hot nodes are
    joined like any skewed key; nothing is gathered per component.
    """
    a, b = edges.columns
    links = _distinct_links(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).dropna())
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(links.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        to_larger = both.join(least, "u").where("v > u")
        links = _distinct_links(to_larger.select(F.col("v").alias("high"), F.col("least").alias("low")))
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        to_smaller = links.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), "least")
        links = checkpointed(_distinct_links(to_smaller.withColumnRenamed("least", "low")))

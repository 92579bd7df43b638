"""Groups of things that are linked to each other over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.session import checkpointed


def linked_groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, group) for every id, where group is the lowest id that its ``links`` (a, b) lead to, itself included.

    Each turn passes the lowest known group on over every link, also to the head of the
    neighbour's group, and then lets all follow their head.  So chains shrink by far more
    than a link a turn, and a long road takes a few turns only.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = checkpointed(both)
    groups = checkpointed(ids.select("id", F.col("id").alias("group")).distinct())
    while True:
        of = lambda end: groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
        offers = both.join(of("a"), "a").join(of("b"), "b").where("group_b < group_a")
        lowest = offers.select(F.explode(F.array("a", "group_a")).alias("id"), "group_b").groupBy("id").agg(F.min("group_b").alias("offer"))
        lowest = checkpointed(lowest)
        if lowest.isEmpty():
            return groups
        hooked = checkpointed(groups.join(lowest, "id", "left").select("id", F.least("group", "offer").alias("group")))
        heads = hooked.select(F.col("id").alias("group"), F.col("group").alias("head"))
        groups = checkpointed(hooked.join(heads, "group").select("id", F.col("head").alias("group")))

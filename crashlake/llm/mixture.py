"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over the training run.  The area under its
schedule is its share of all words.  A source's documents form a stream, in an order
drawn by hash and repeated when the target exceeds the source; a document is read at
the moment when the source's cumulative demand reaches its place in the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.session import checkpointed
from crashlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# The streams are cut into this many pieces each, which are summed in parallel.
PIECES = 4096
MAX_REPEATS = 3

# Points (moment from 0 to 1, weight), joined by straight lines.
Schedule = Sequence[tuple[float, float]]


def rising_and_falling(number: int) -> Schedule:
    """Mean weights 5, 2, 1 in turn: the heavy sources fade out, the light ones come in late."""
    return ([(0, 6), (1, 4)], [(0, 1), (1, 3)], [(0, 0.5), (1, 1.5)])[number % 3]


def area(schedule: Schedule) -> float:
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:]))


def fill_targets(sizes: Sequence[int], weights: Sequence[float], limit: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``limit`` times a source's size goes to the others."""
    targets = [0.0] * len(sizes)
    free = [i for i, (s, w) in enumerate(zip(sizes, weights)) if s > 0 and w > 0]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > limit * sizes[i]]
        for i in full or free:
            targets[i] = limit * float(sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return targets


def moment(share: Column, segments: Column) -> Column:
    """When a schedule has asked for ``share`` of its words.

    ``segments`` holds, for each straight part, the share asked for before it, its
    start, its weight there (over the whole area) and its slope.
    """
    part = F.element_at(F.filter(segments, lambda s: s["before"] <= share), -1)
    need = share - part["before"]
    root = F.sqrt(F.greatest(part["weight"] * part["weight"] + 2 * part["slope"] * need, F.lit(0.0)))
    return part["start"] + F.when(need > 0, 2 * need / (part["weight"] + root)).otherwise(0.0)


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    whole, before, out = area(schedule), 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 > t0 and w0 + w1 > 0:
            out.append((before, float(t0), w0 / whole, (w1 - w0) / (t1 - t0) / whole))
            before += (t1 - t0) * (w0 + w1) / 2 / whole
    return out


def mix_sources(
    docs: DataFrame, schedule_of: Callable[[int], Schedule] = rising_and_falling, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Plan the mix of ``docs`` (doc_id, text, source; any others), one row for each row.

    Returns ``row`` (the document's columns named in ``keep``, doc_id among them), ``size`` (its words; a null text has
    none), ``source_size``, ``target`` and ``taken``: the words read of the source, the
    target for it, and of this document.  ``moments`` lists when each reading begins.
    The last reading of a source ends with its target, inside a document where need be.
    ``schedule_of`` gives the schedule of the n-th source by code point, null last; the
    list of sources, one short row each, passes through the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*keep).alias("row"),
        F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), "doc_id").alias("draw"),
    ).withColumn("piece", F.pmod("draw", F.lit(PIECES)).cast("int"))
    pieces = checkpointed(rows.groupBy("source", "piece").agg(F.sum("size").alias("words")))
    totals = {r[0]: r[1] for r in pieces.groupBy("source").agg(F.sum("words")).collect()}
    names = sorted(n for n in totals if n is not None) + [None] * (None in totals)
    schedules = [schedule_of(i) for i in range(len(names))]
    targets = fill_targets([totals[n] for n in names], [area(s) for s in schedules])
    sources = F.broadcast(
        spark.createDataFrame(
            [(n, i, totals[n], t, _segments(s)) for i, (n, t, s) in enumerate(zip(names, targets, schedules))],
            "name string, number int, source_size long, target double,"
            " segments array<struct<before: double, start: double, weight: double, slope: double>>",
        )
    )
    before_piece = Window.partitionBy("number").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.join(sources.select("name", "number"), F.col("source").eqNullSafe(F.col("name"))).select(
        "number", "piece", F.coalesce(F.sum("words").over(before_piece), F.lit(0)).alias("piece_start")
    )
    in_piece = (
        Window.partitionBy("number", "piece")
        .orderBy("draw", "row.doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .join(starts, ["number", "piece"])
        .withColumn("start", F.col("piece_start") + F.coalesce(F.sum("size").over(in_piece), F.lit(0)))
    )
    wanted = F.round("target").cast("long")
    reading = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    offset = lambda n: n * F.col("source_size") + F.col("start")
    readings = F.when(F.col("size") > 0, F.filter(reading, lambda n: offset(n) < wanted)).otherwise(
        F.array().cast("array<int>")
    )
    words = lambda n: F.least(F.col("size"), wanted - offset(n))
    return placed.withColumn("readings", readings).select(
        "row",
        "size",
        "source_size",
        "target",
        F.aggregate("readings", F.lit(0).cast("long"), lambda sum_, n: sum_ + words(n)).alias("taken"),
        F.transform("readings", lambda n: moment(offset(n) / F.col("target"), F.col("segments"))).alias("moments"),
    )


def training_order(docs: DataFrame, schedule_of: Callable[[int], Schedule] = rising_and_falling) -> DataFrame:
    """The documents as they are read: whole rows of ``docs``, as often as the mix reads them, sorted by moment.

    A document whose reading the target cuts short is kept whole.
    """
    read = mix_sources(docs, schedule_of).select("row", F.explode("moments").alias("moment"))
    return read.orderBy("moment", "row.doc_id").select("row.*")


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, sorted by when it is first read; unread ones come last."""
    plan = mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    first = F.try_element_at("moments", F.lit(1)).alias("moment")
    return plan.select("row.doc_id", "size", "source_size", "target", "taken", first).orderBy(
        F.col("moment").asc_nulls_last(), "doc_id"
    )

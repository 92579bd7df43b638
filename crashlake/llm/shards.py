"""Cutting documents into shards of equal bytes by a histogram sort.

Documents are ordered by a key that keeps equal texts side by side.  The shard
boundaries come from exact byte counts: each pass sums the bytes of the key ranges
that may still hold a boundary and zooms into the range that does, until every
boundary is within the tolerance.  Only then are whole documents exchanged, once, and
written; where each of them lies is read from the files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.session import checkpointed, output_dir
from crashlake.sources.fs import set_current
from crashlake.sources.tables import read_table

KEY_BITS = 63
BITS_PER_PASS = 12
# Stored with every document beside its text.
HEADER_BYTES = 8


def sort_key() -> Column:
    """31 bits of the text's hash, then 32 bits of the id's: a large group of equal texts can be cut."""
    text_bits = F.shiftrightunsigned(F.xxhash64("text"), 33)
    return F.shiftleft(text_bits, 32).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFFFF)))


def reading_order(docs: DataFrame) -> Column:
    """A key that keeps the order in which ``docs``, a table just read from Parquet, was written.

    Spark numbers the files of a sorted table in order: 20 bits of that number, 11 of the
    file's number within its task and 32 of the row's place there.  Rows that no file
    holds have no such order; they get ``sort_key``.
    """
    try:
        stored = docs.metadataColumn("_metadata")
    except AnalysisException:
        return sort_key()
    number = lambda pattern: F.coalesce(
        F.regexp_extract(stored["file_name"], pattern, 1).try_cast("long"), F.lit(0).cast("long")
    )
    file = F.shiftleft(number(r"^part-(\d+)"), 11).bitwiseOR(number(r"-c(\d+)\."))
    return F.shiftleft(file, 32).bitwiseOR(stored["row_index"])


def stored_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + HEADER_BYTES


def find_boundaries(sized: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from frame ``sized`` (key, size).

    A boundary is final when the bytes below it miss their target by at most
    ``tolerance`` of one shard, or when a single key holds the target.  A pass
    brings at most (shards - 1) * 4096 sums to the driver, whatever the table's size.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    # Boundary number -> (start of the key range that holds it, bytes below that range).
    searching = {i: (0, 0) for i in range(1, shards)} if total else {}
    width = KEY_BITS
    while searching:
        shift = max(0, width - BITS_PER_PASS)
        ranges = sorted({start >> width for start, _ in searching.values()})
        sums = (
            sized.where(F.shiftright("key", width).isin(ranges) if width < KEY_BITS else F.lit(True))
            .groupBy(F.shiftright("key", shift).alias("part"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        parts: dict[int, list[tuple[int, int]]] = {}
        for part, size in sorted(sums):
            parts.setdefault(part >> (width - shift), []).append((part, size))
        still = {}
        for i, (start, below) in searching.items():
            target = total * i / shards
            for part, size in parts[start >> width]:
                if below + size >= target:
                    break
                below += size
            edges = [(abs(below - target), part << shift), (abs(below + size - target), (part + 1) << shift)]
            if shift == 0 or min(edges)[0] <= slack:
                found[i] = min(edges)[1]
            else:
                still[i] = (part << shift, below)
        searching, width = still, shift
    return [found.get(i, 0) for i in range(1, shards)]


def shard_of(key: Column, boundaries: list[int]) -> Column:
    return sum((F.when(key >= F.lit(b), 1).otherwise(0) for b in boundaries), F.lit(0)).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int = 24, key: Column | None = None) -> list[int]:
    """Write all columns of ``docs`` as Parquet folders ``shard=<n>`` in key order; returns the boundaries.

    ``key`` is a long of ``KEY_BITS`` bits, ``sort_key`` unless given.

    All columns of ``docs`` are under ``row``.  ``place`` rises in key order; it holds the
    writing task in its upper bits and the row's place there in the lower 33.
    """
    key = sort_key() if key is None else key
    sized = checkpointed(docs.select(key.alias("key"), stored_bytes().alias("size")))
    boundaries = find_boundaries(sized, shards)
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    placed = rows.withColumn("shard", shard_of(F.col("key"), boundaries))
    ordered = placed.repartitionByRange("shard", "key").sortWithinPartitions("shard", "key")
    numbered = ordered.select("shard", F.monotonically_increasing_id().alias("place"), "row")
    numbered.write.partitionBy("shard").parquet(path)
    return boundaries


def assign_shards(docs: DataFrame, shards: int = 24, key: Column | None = None) -> DataFrame:
    """Write ``docs`` (doc_id, text and any others) into shards; returns the shard and the place in it of every row.

    The shards become the current version of the table ``document_shards`` in the output
    folder.  Sizes are the text's UTF-8 bytes plus 8; a null text has no bytes.  Rows
    equal in id and text share a key and stay in one shard.  Slots number a shard's rows
    from 0 in key order, see ``write_shards``.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    root, version = output_dir(spark, "document_shards"), f"v-{uuid.uuid4().hex[:12]}"
    write_shards(docs, f"{root}/{version}", shards, key)
    set_current(spark, root, version)
    # An empty table leaves no file to take the columns from.
    columns = docs.select(F.lit(0).cast("long").alias("place"), F.struct("*").alias("row"), F.lit(0).alias("shard"))
    stored = spark.read.schema(columns.schema).parquet(f"{root}/{version}")
    placed = stored.select("shard", "place", F.shiftright("place", 33).alias("part"), "row.doc_id", "row.text")
    # One row per task and shard that meet: as many as there are tasks and shards together.
    runs = placed.groupBy("part", "shard").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "part", "shard", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset")
    )
    return placed.join(F.broadcast(offsets), ["part", "shard"]).select(
        "doc_id",
        stored_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        (F.col("place") + F.col("offset")).alias("slot"),
    )


def shard_digest(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Write ``docs`` into shards 0 to 23 of near equal bytes; returns where each lies, with the law they keep."""
    return assign_shards(docs, 24, key).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_digest(read_table(spark, data_dir, "documents"))

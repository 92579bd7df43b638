import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from crashlake.llm.shards import assign_shards, find_boundaries, reading_order, shard_digest, write_shards
from crashlake.session import OUTPUT_SETTING
from crashlake.sources.tables import saved_table


def test_shards_hold_near_equal_bytes_and_gapless_slots(make_docs):
    draw = random.Random(1)
    texts = ["é" * draw.randrange(300) for _ in range(900)] + ["the same text " * 8] * 500 + [None, "", "x" * 4000]
    rows = shard_digest(make_docs(texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        encoded = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(encoded) + 8, zlib.crc32(encoded))
        assert r.law == "bytes" and r.grown_shard is None
        shards[r.shard].append(r)
    assert set(shards) == set(range(24))
    fair = sum(r.size for r in rows) / 24
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - fair) <= 4100


def test_boundaries_split_known_keys(spark):
    sized = spark.range(1000).select((F.col("id") * 2**50).alias("key"), F.lit(10).cast("long").alias("size"))
    assert find_boundaries(sized, 4, tolerance=0) == [k * 250 * 2**50 for k in (1, 2, 3)]


def test_empty_table_and_repeated_rows(make_docs):
    assert assign_shards(make_docs([])).count() == 0
    rows = assign_shards(make_docs(["a", "a", None], ids=[7, 7, None]), shards=2).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_written_shards_hold_every_row_and_column(spark, make_docs, tmp_path):
    docs = make_docs([f"text {i}" for i in range(50)]).withColumn("shard", F.lit("own")).withColumn("key", F.lit(1))
    write_shards(docs, str(tmp_path / "out"), shards=5)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("shard").distinct().count() == 5
    assert sorted(back.select("row.*").collect()) == sorted(docs.collect())


def test_listed_shards_hold_the_whole_documents(spark, make_docs, tmp_path):
    docs = make_docs([f"text {i}" for i in range(300)] + ["same"] * 50 + [None])
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        listed = shard_digest(docs).collect()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    stored = saved_table(spark, str(tmp_path / "document_shards")).orderBy("shard", "place").collect()
    assert sorted(r.row.doc_id for r in stored) == list(range(351))
    assert {r.row.doc_id: r.row for r in stored} == {r.doc_id: r for r in docs.collect()}
    in_order = sorted(listed, key=lambda r: (r.shard, r.slot))
    assert [(r.shard, r.doc_id) for r in in_order] == [(r.shard, r.row.doc_id) for r in stored]


def test_shards_keep_the_order_of_a_sorted_table(spark, make_docs, tmp_path):
    draw = random.Random(3)
    docs = make_docs(["word " * draw.randrange(1, 400) for _ in range(2000)]).withColumn("_metadata", F.lit("own"))
    ordered = docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    ordered.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    rows = assign_shards(stored, 5, reading_order(stored)).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in rows] == list(range(2000)) and {r.shard for r in rows} == set(range(5))
    assert assign_shards(docs, 5, reading_order(docs)).count() == 2000  # held by no file

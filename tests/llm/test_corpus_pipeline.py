import random

from pyspark.sql import functions as F

import corpus_pipeline
from crashlake.llm.mixture import training_order
from crashlake.session import OUTPUT_SETTING
from crashlake.sources.tables import saved_table


def test_stages_keep_clean_documents(spark, make_docs, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeioubcdfg", k=draw.randrange(2, 8))) for _ in range(2000)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(60)]
    item = " ".join(draw.choices(words, k=30))
    texts += [texts[0].upper(), " ".join(draw.choices(words, k=100)) + " " + item, "short", None]
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = make_docs(texts)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        if name == "source mixture":
            order = [r.doc_id for r in training_order(docs).collect()]
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == make_docs([]).columns
        kept.append({r.doc_id for r in docs.collect()})
    assert len(kept[0]) >= 60 and not kept[0] & {62, 63}
    assert kept[1] == kept[0] - {60} and kept[2] == kept[1] - {61} and kept[3] == kept[2]
    spark.conf.set(OUTPUT_SETTING, str(tmp_path / "out"))
    try:
        shards = corpus_pipeline.run(spark, str(tmp_path)).orderBy("shard", "slot").collect()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    assert {r.doc_id for r in shards} == kept[3]
    stored = saved_table(spark, str(tmp_path / "out" / "document_shards")).orderBy("shard", "place").collect()
    assert [r.row.doc_id for r in stored] == [r.doc_id for r in shards] == order


def test_stages_take_empty_tables_and_clashing_columns(spark, make_docs, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_docs([]), str(tmp_path)).count() == 0
    clashing = make_docs([" ".join(f"w{i}" for i in range(80)), None, "", "w " * 100_000])
    for column in ("row", "key", "shard", "size", "leaks", "moment", "words"):
        clashing = clashing.withColumn(column, F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, clashing, str(tmp_path))
        assert rows.count() >= 1, name
        if name != "document shards":
            assert rows.columns == clashing.columns

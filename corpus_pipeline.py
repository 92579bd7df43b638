"""From raw documents to shards of training data, in five stages.

Every stage reads what the one before it wrote and passes on whole documents; the last
writes them into shards, to be read one after the other in the order that the mix set,
and lists where each document lies.  Empty tables, nulls, repeated rows and additional
columns pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.llm.decontamination import drop_leaked
from crashlake.llm.mixture import training_order
from crashlake.llm.perplexity import drop_low_quality
from crashlake.llm.shards import reading_order, shard_digest
from crashlake.llm.simhash import drop_near_duplicates
from crashlake.session import work_dir
from crashlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that word counts, repetition or perplexity mark as poor; a null text has no words, so it goes."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item of the benchmark, word edits allowed."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sort documents as training reads them; those that the mix leaves out go."""
    return training_order(docs)


def document_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents into 24 shards of near equal bytes, in the order of the table that ``docs`` reads."""
    return shard_digest(docs, reading_order(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixture", source_mixture),
    ("document shards", document_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

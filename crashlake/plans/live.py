"""Jobs over the accident topic: ingest, rejects, live panels, publishing and the streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.plans.cleaning import load_road_list
from crashlake.plans.incremental import IncrementalStar
from crashlake.plans.merge import merged_rows
from crashlake.plans.shared import data_state
from crashlake.plans.star import refresh_star
from crashlake.session import output_dir, work_dir
from crashlake.sources.tables import read_table, stream_path
from crashlake.streaming.clean_stream import start_clean_stream
from crashlake.streaming.ingest import MessageIngest, file_source
from crashlake.streaming.live import PREVIEW_SIZE, latest_by_offset, message_count, panels
from crashlake.streaming.messages import decode_messages, encode_messages, good_messages

_INGESTS: dict[tuple, MessageIngest] = {}


def publish(messages: DataFrame, target: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Send messages unkeyed with acks=all to Kafka, or land them as JSON lines under ``target``.

    Any failed send fails the write, and so the run.
    """
    if kafka_servers:
        if not topic:
            raise ValueError("publishing to Kafka needs a topic")
        (
            messages.select(F.col("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
    else:
        messages.select("value").write.mode("append").text(target)


def ingested(spark: SparkSession, base_dir: str) -> MessageIngest:
    """The topic of a data set ingested once per session and state of its tables (file source, available-now trigger)."""
    key = data_state(spark, base_dir)
    ing = _INGESTS.get(key)
    if ing is None:
        ing = MessageIngest(spark, output_dir(spark, "topic"))
        ing.run(file_source(spark, stream_path(base_dir, "crash_messages")))
        _INGESTS[key] = ing
    return ing


def run_ingest_message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingested(spark, base_dir).log()


def run_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingested(spark, base_dir).rejects()


def run_live_window_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels(ingested(spark, base_dir).window.window())


def run_live_message_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_count(ingested(spark, base_dir).window.window())


def run_live_preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_by_offset(ingested(spark, base_dir).window.window(), PREVIEW_SIZE)


def run_publish_accident_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = encode_messages(merged_rows(spark, base_dir), run_id=0)
    target = work_dir(spark, "topic-out")
    publish(messages, target)
    return messages


def run_stream_clean_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    roads, n = load_road_list(spark, base_dir)
    static = read_table(spark, base_dir, "crash_reports")
    # All files that are there make one batch, so they are cleaned side by side.
    source = spark.readStream.schema(static.schema).parquet(stream_path(base_dir, "crash_reports"))
    root = output_dir(spark, "clean-stream")
    query = start_clean_stream(spark, source, roads, n, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def run_stream_star_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded topic messages appended to a star seeded with the known labels, per micro-batch."""
    root = output_dir(spark, "stream-star")
    star = IncrementalStar(spark, f"{root}/star", read_table(spark, base_dir, "known_labels"))
    added: list[tuple[int, str, int]] = []

    def load(batch: DataFrame, batch_id: int) -> None:
        # Decode once and land the good rows; the star load then reads the landed copy.
        landed = f"{root}/good/batch={batch_id}"
        good_messages(decode_messages(batch)).write.mode("overwrite").parquet(landed)
        for table, n in star.apply(spark.read.parquet(landed), order_col="msg_offset").items():
            added.append((batch_id, table, n))

    source = file_source(spark, stream_path(base_dir, "crash_messages"))
    query = (
        source.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.createDataFrame(added, "batch_id bigint, table string, added bigint")


def run_accident_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and enrich, merge (written once), load and check the star, then publish every merged row."""
    merged = merged_rows(spark, base_dir)
    root = work_dir(spark, "etl")
    version_dir, report = refresh_star(spark, merged, f"{root}/star")
    messages = encode_messages(merged, run_id=0)
    publish(messages, f"{root}/topic")
    sent = spark.read.text(f"{root}/topic").count()
    merged_count = merged.count()
    facts = spark.read.parquet(f"{version_dir}/fact_accidents").count()
    rejects = spark.read.parquet(f"{version_dir}/fact_rejects").count()
    rows = [
        ("merged_rows", merged_count),
        ("facts_loaded", facts),
        ("facts_rejected", rejects),
        ("key_violations", sum(r["violations"] for r in report.collect())),
        ("messages_published", sent),
    ]
    return spark.createDataFrame(rows, "step string, rows bigint")

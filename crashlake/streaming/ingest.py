"""Reading the accident topic as a stream into a message log, a reject table and the live window.

The topic arrives either from Kafka (``kafka_source``) or as landed files
(``file_source``).  Each micro-batch is decoded once; good rows go to the log,
bad ones to the reject table, and the live window is advanced.  Writes go to
folders named by batch id and overwrite them, so a retried batch changes
nothing, and the checkpoint makes a restart resume where it stopped.  Any
write error fails the batch and the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.session import written
from crashlake.sources.fs import exists
from crashlake.streaming.live import LiveWindow
from crashlake.streaming.messages import decode_messages, good_messages, rejected_messages

MESSAGE_SOURCE_SCHEMA = "msg_offset bigint, topic_partition int, broker_ts timestamp_ntz, value binary"


def file_source(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed topic files in ``folder``, or one such file (Parquet: msg_offset, topic_partition, broker_ts, value) as a stream."""
    reader = spark.readStream.schema(MESSAGE_SOURCE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_source(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The live topic from the earliest offset (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
        "value",
    )


class MessageIngest:
    """Stream state and outputs under ``root``: log/, rejects/, window/ and checkpoint/."""

    def __init__(self, spark: SparkSession, root: str, window_size: int = 500):
        self.spark = spark
        self.root = root.rstrip("/")
        self.window = LiveWindow(spark, f"{self.root}/window", window_size)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        # Decoded once and stored; good rows, rejects and the window read the stored copy.
        decoded = written(decode_messages(batch), "decoded-messages")
        good_messages(decoded).write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        rejected_messages(decoded).write.mode("overwrite").parquet(f"{self.root}/rejects/batch={batch_id}")
        self.window.update(self.spark.read.parquet(f"{self.root}/log/batch={batch_id}"), batch_id)

    def run(self, source: DataFrame, available_now: bool = True, timeout_s: float | None = None):
        """Start (or resume) the ingest query; with ``available_now`` process what is there and stop."""
        writer = source.writeStream.foreachBatch(self._batch).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout_s)
        return query

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).drop("batch")

    def log(self) -> DataFrame:
        from crashlake.schemas import MESSAGE_FIELDS

        fields = ", ".join(f"{n} {t.simpleString()}" for n, t in MESSAGE_FIELDS)
        return self._read("log", f"msg_offset bigint, broker_ts timestamp_ntz, {fields}")

    def rejects(self) -> DataFrame:
        return self._read("rejects", "msg_offset bigint, value binary, reason string")

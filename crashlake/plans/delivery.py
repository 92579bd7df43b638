"""Did every accident reach the live topic?  The topic's message log against the crash table, per publishing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.plans.live import ingested
from crashlake.session import output_dir
from crashlake.sources.tables import read_table, save_table


def delivery_audit(log: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per run: its messages, and how many accidents they deliver, repeat, leave out or make up."""
    sent = log.groupBy("run_id", "row_id").agg(F.count(F.lit(1)).alias("n"))
    known = crashes.select("row_id", F.lit(True).alias("known"))
    has_row = F.col("row_id").isNotNull()
    return sent.join(known, "row_id", "left").groupBy("run_id").agg(
        F.sum("n").alias("messages"),
        F.count_if(F.col("known")).alias("delivered"),
        F.count_if(has_row & F.col("known").isNull()).alias("unmatched"),
        F.coalesce(F.sum(F.when(has_row, F.col("n") - 1)), F.lit(0)).alias("repeated"),
        (F.lit(crashes.count()) - F.count_if(F.col("known"))).alias("missing"),
    )


def undelivered(log: DataFrame, crashes: DataFrame) -> DataFrame:
    """(run_id, row_id) of every accident that a run should have sent and did not, for sending again."""
    runs = [r["run_id"] for r in log.select("run_id").distinct().collect()]  # a run sends the whole table: few runs
    expected = F.array(*[F.struct(F.lit(run).cast("bigint").alias("run_id")) for run in runs])
    sent = log.groupBy("row_id").agg(F.collect_set(F.struct("run_id")).alias("sent"))
    missing = F.array_except(expected, F.coalesce("sent", F.slice(expected, 1, 0)))
    return crashes.select("row_id").join(sent, "row_id", "left").select(F.explode(missing).alias("run"), "row_id").select(
        "run.run_id", "row_id"
    )


def run_topic_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    log, crashes = ingested(spark, base_dir).log(), read_table(spark, base_dir, "crash_reports")
    save_table(undelivered(log, crashes), output_dir(spark, "undelivered"))
    return delivery_audit(log, crashes)

"""Cleaning crash lines continuously as files land.

The road list is read once and joined to each micro-batch (stream-static), so
every line gets the same road, date parts and labels as the batch cleaning.
The Parquet file sink commits each batch exactly once through its metadata
log, and the checkpoint resumes after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators.columns import require_columns
from crashlake.plans.cleaning import clean_accidents
from crashlake.schemas import REQUIRED_CRASH_COLUMNS

CLEAN_STREAM_COLUMNS = [
    "row_id",
    "road_name",
    "weather_condition",
    "traffic_control_device",
    "first_crash_type",
    "prim_contributory_cause",
    "most_severe_injury",
    "crash_year",
    "crash_month_num",
    "crash_day",
    "crash_hour",
    "num_units",
]


def start_clean_stream(
    spark: SparkSession,
    source: DataFrame,
    roads: DataFrame,
    n_roads: int,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the cleaning stream; columns are checked before it starts."""
    require_columns(source, REQUIRED_CRASH_COLUMNS + ["row_id"])
    clean = clean_accidents(source, roads, n_roads).select(*CLEAN_STREAM_COLUMNS)
    writer = clean.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()

"""Checks every crash line before the batch run, and sets faulty lines aside with all their faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.dates import parse_crash_timestamp
from crashlake.functions.labels import MISSING_LABEL, normalize_label
from crashlake.operators.columns import require_columns
from crashlake.schemas import LABEL_COLUMNS, REQUIRED_CRASH_COLUMNS
from crashlake.session import output_dir, written
from crashlake.sources.tables import read_table, save_table


def first_lines(crashes: DataFrame) -> DataFrame:
    """row_id of the first of all lines that are equal in every other column, nulls being equal.

    Only checksums of the lines are exchanged, so long narratives stay where they are.
    """

    def text(field: T.StructField) -> Column:
        # 0.0 and -0.0 are equal.
        value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.col(field.name)
        return value.cast("string")

    content = F.to_json(F.array(*[text(f) for f in crashes.schema if f.name != "row_id"]))
    return crashes.groupBy(F.sha2(content, 256).alias("content")).agg(F.min("row_id").alias("row_id")).select("row_id")


def own_faults() -> Column:
    """Names of the faults that a line shows by itself; null where it lacks one."""
    at = parse_crash_timestamp(F.col("crash_date"))
    usable = {
        "crash_date": at.isNotNull(),
        "crash_hour": F.col("crash_hour").between(0, 23),
        "crash_day_of_week": F.col("crash_day_of_week").between(1, 7),
        "num_units": F.col("num_units") >= 1,
        **{c: normalize_label(F.col(c)) != MISSING_LABEL for c in LABEL_COLUMNS},
    }
    agrees = {
        "hour_differs": ~usable["crash_hour"] | (F.hour(at) == F.col("crash_hour")),
        "weekday_differs": ~usable["crash_day_of_week"] | (F.dayofweek(at) == F.col("crash_day_of_week")),
    }
    faults = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in usable.items()]
    # Nothing differs from a value that is missing.
    return F.array(*faults, *[F.when(~ok, F.lit(name)) for name, ok in agrees.items()])


def with_faults(crashes: DataFrame) -> DataFrame:
    """``crashes`` with ``faults``, the sorted names of each line's faults; none for a good line.

    A required column's name stands for an unusable value.  hour_differs and
    weekday_differs mean that the date tells otherwise, repeated_line that a line with a
    lower row_id is equal.
    """
    require_columns(crashes, ["row_id", *REQUIRED_CRASH_COLUMNS])
    first = first_lines(crashes).withColumn("_first", F.lit(True))
    repeated = F.array(F.when(F.col("_first").isNull(), F.lit("repeated_line")))
    faults = F.array_sort(F.array_compact(F.concat(own_faults(), repeated)))
    return crashes.join(first, "row_id", "left").select(*crashes.columns, faults.alias("faults"))


def fault_counts(faulty: DataFrame) -> DataFrame:
    return faulty.select(F.explode("faults").alias("fault")).groupBy("fault").agg(F.count("*").alias("lines"))


def run_validate_crash_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faulty lines; they are kept whole as ``faulty_crashes``, the others as ``valid_crashes``, totals as ``fault_counts``."""
    judged = written(with_faults(read_table(spark, base_dir, "crash_reports")), "judged-crashes")
    good = F.size("faults") == 0
    save_table(judged.where(good).drop("faults"), output_dir(spark, "valid_crashes"))
    faulty = save_table(judged.where(~good), output_dir(spark, "faulty_crashes"))
    save_table(fault_counts(faulty), output_dir(spark, "fault_counts"))
    return faulty.select("row_id", "faults")

"""Every version of each crash report, with the time span in which it was current.

The history keeps, under its folder, one compact entry per line ever applied: its order
and a digest of its content.  A batch merges its lines into those of the crashes it
touches, so late lines find their place and repeated ones change nothing.  Only a
batch's new entries are written; versions are worked out when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.session import output_dir
from crashlake.sources.tables import extend_table, read_table, saved_table

SHOWN_COLUMNS = ["most_severe_injury", "num_units"]


def line_entries(lines: DataFrame) -> DataFrame:
    """One entry per line: crash, order, the shown columns and a digest of all but row_id and ingested_at.

    Each value is hashed with its length, and null as a mark of its own, so that different lines don't meet.
    """
    content = [c for c in lines.columns if c not in ("row_id", "ingested_at")]
    cells = [F.col(c).cast("string") for c in sorted(content)]
    marked = [F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)) for v in cells]
    digest = F.unhex(F.sha2(F.concat(*marked), 256))
    return lines.select("crash_record_id", "row_id", "ingested_at", *SHOWN_COLUMNS, digest.alias("digest"))


def new_entries(entries: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The entries of those ``lines`` whose row_id is not among ``entries``, each once."""
    new = line_entries(lines).dropDuplicates(["row_id"])
    return new if entries is None else new.join(entries.select("row_id"), "row_id", "left_anti")


def versions(entries: DataFrame) -> DataFrame:
    """One row per crash and version; a line that repeats the content of the line before it starts none."""
    arrival = Window.partitionBy("crash_record_id").orderBy("ingested_at", "row_id")
    starts = entries.withColumn("_before", F.lag("digest").over(arrival)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("digest"))
    )
    return starts.select(
        "crash_record_id",
        F.row_number().over(arrival).alias("version"),
        "row_id",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(arrival).alias("valid_to"),
        *SHOWN_COLUMNS,
    )


def apply_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Extend the history kept at ``root`` by ``lines`` and return all versions."""
    return versions(extend_table(new_entries(saved_table(spark, root), lines), root))


def run_crash_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_lines(spark, output_dir(spark, "crash_history"), read_table(spark, base_dir, "crash_reports"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CRASH_VERSION_HISTORY_SQL = """
WITH content AS (
  SELECT row_id, to_json(c)::VARCHAR AS body FROM (SELECT * EXCLUDE (ingested_at) FROM crash_reports) c
),
lines AS (
  SELECT r.crash_record_id, r.row_id, r.ingested_at, r.most_severe_injury, r.num_units,
         regexp_replace(body, '^."row_id":[0-9]+,', '') AS body
  FROM crash_reports r JOIN content USING (row_id)
),
compared AS (
  SELECT *, lag(body) OVER (PARTITION BY crash_record_id ORDER BY ingested_at, row_id) AS before FROM lines
),
starts AS (SELECT * FROM compared WHERE before IS DISTINCT FROM body)
SELECT crash_record_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       row_id, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, most_severe_injury, num_units
FROM starts WINDOW w AS (PARTITION BY crash_record_id ORDER BY ingested_at, row_id)
"""

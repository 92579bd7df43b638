"""Adding new accidents to an existing star without touching loaded members.

New dimension members are found with null-safe anti joins against the loaded
members and numbered from the current maximum id upwards; facts are appended
only for row ids not already loaded, so re-applying a batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.functions.labels import MISSING_LABEL
from crashlake.operators.dimensions import (
    DIM_ROAD_NAMES,
    DIM_TIME_NAMES,
    fact_accidents,
    label_members,
    new_members,
    road_members,
    split_accepted,
    time_members,
)
from crashlake.operators.numbering import dense_ids
from crashlake.plans.cleaning import normalize_labels
from crashlake.plans.merge import merged_rows
from crashlake.schemas import LABEL_COLUMNS, LABEL_DIMENSIONS
from crashlake.session import output_dir, work_dir, written
from crashlake.sources.fs import exists
from crashlake.sources.tables import read_table


def _max_id(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def number_after(df: DataFrame, order_col: str, out_col: str, start_after: int, group_col: str | None = None) -> DataFrame:
    """Ids start_after+1, ... ordered by (group_col, order_col), without a single-partition window."""
    if group_col is None:
        return dense_ids(df, order_col, out_col, start=start_after + 1)
    within = dense_ids(df, order_col, "_within", start=1, partition_cols=[group_col])
    sizes = within.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group (the five dimension names).
    offsets = sizes.select(group_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return within.join(F.broadcast(offsets), group_col).select(
        *[c for c in df.columns],
        (F.lit(start_after) + F.col("_off") + F.col("_within")).cast("bigint").alias(out_col),
    )


def upsert_labels(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """All members (existing with their ids, then new ones) with is_new.

    New ids continue from the existing maximum, ordered by dimension name and
    then by the lowest row_id at which the label appears.  Labels compare
    exactly ('Clear' and 'CLEAR' differ).
    """
    fresh = written(new_members(candidates, existing, ["dimension", "label"]), "new-labels")
    numbered = number_after(fresh, "first_row_id", "label_id", _max_id(existing, "label_id"), group_col="dimension")
    old = existing.select("label_id", "dimension", "label", F.lit(False).alias("is_new"))
    return old.unionByName(numbered.select("label_id", "dimension", "label", F.lit(True).alias("is_new")))


def append_labels(members: DataFrame, out_dir: str) -> None:
    """Append (label_id, dimension, label) rows to the dimension tables under ``out_dir``, one folder per dimension."""
    rows = members.select("dimension", F.col("label_id").alias("id"), "label")
    rows.write.mode("append").partitionBy("dimension").parquet(out_dir)


class IncrementalStar:
    """A star kept as append-only Parquet tables under ``root``, grown batch by batch; reopening continues it."""

    SCHEMAS = {
        "labels": "id bigint, label string, dimension string",
        "dim_road": "id bigint, road_name string, highway_type string, surface string, maxspeed_kmh double, "
        "lit boolean, oneway boolean",
        "dim_time": "id bigint, year int, month int, day int, hour int, day_of_week int",
        "fact_accidents": "id_fact bigint, crash_date timestamp_ntz, num_units int, injury_severity_id bigint, "
        "weather_id bigint, traffic_control_id bigint, crash_type_id bigint, cause_id bigint, road_id bigint, "
        "time_id bigint, year int",
        "fact_rejects": "row_id bigint, reason string, crash_hour int, crash_year int, crash_month_num int, crash_day int",
    }
    PARTITIONS = {"labels": ["dimension"], "fact_accidents": ["year"]}

    def __init__(self, spark: SparkSession, root: str, known_labels: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if known_labels is not None and not exists(spark, f"{self.root}/labels/_SUCCESS"):
            self._append("labels", known_labels.select("dimension", F.col("label_id").alias("id"), "label"))

    def table(self, name: str) -> DataFrame:
        """A table of the star, empty before its first rows."""
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], self.SCHEMAS[name])
        return self.spark.read.schema(self.SCHEMAS[name]).parquet(path)

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy(*self.PARTITIONS.get(name, [])).parquet(f"{self.root}/{name}")

    def _unseen(self, batch: DataFrame, order_col: str) -> DataFrame:
        """The first row of each row_id that the star holds neither as a fact nor as a reject, stored."""
        span = batch.agg(F.min("row_id").alias("low"), F.max("row_id").alias("high")).first()
        inside = F.col("row_id").between(F.lit(span["low"]), F.lit(span["high"])) | F.col("row_id").isNull()
        # Only files whose ids overlap the batch are read, so old rows cost a new batch nothing.
        facts = self.table("fact_accidents").select(F.col("id_fact").alias("row_id")).where(inside)
        seen = facts.unionByName(self.table("fact_rejects").select("row_id").where(inside))
        firsts = batch.groupBy(F.col("row_id").alias("_id")).agg(F.min_by(F.struct("*"), F.col(order_col)).alias("_row"))
        fresh = firsts.select("_row.*")
        labels = {src: F.coalesce(F.col(src), F.lit(MISSING_LABEL)) for src, _ in LABEL_DIMENSIONS.values()}
        return written(
            fresh.join(seen, fresh["row_id"].eqNullSafe(seen["row_id"]), "left_anti").withColumns(labels), "star-batch"
        )

    def _grow(self, name: str, members: DataFrame, keys: list[str], group_col: str | None = None) -> int:
        """Add the members that a dimension lacks, numbered after its largest id; return how many."""
        loaded = self.table(name)
        fresh = written(new_members(members, loaded, keys), "new-members")
        added = fresh.count()
        if added:
            numbered = number_after(fresh, "first_row_id", "id", _max_id(loaded, "id"), group_col=group_col)
            self._append(name, numbered.drop("first_row_id"))
        return added

    def apply(self, batch: DataFrame, order_col: str = "row_id") -> dict[str, int]:
        """Append one batch of merged rows; return how many rows each table gained.

        Of several rows with one row_id the first by ``order_col`` counts, and a row_id that the
        star holds already adds nothing, so a repeated batch or another cut into batches gives the
        same facts and rejects.  Missing labels are filed under 'NAN'.
        """
        accepted, rejected = split_accepted(self._unseen(batch, order_col))
        added = {
            "labels": self._grow("labels", label_members(accepted), ["dimension", "label"], group_col="dimension"),
            "dim_road": self._grow("dim_road", road_members(accepted), list(DIM_ROAD_NAMES.values())),
            "dim_time": self._grow("dim_time", time_members(accepted), list(DIM_TIME_NAMES.values())),
            "fact_accidents": accepted.count(),
            "fact_rejects": rejected.count(),
        }
        if added["fact_accidents"]:
            dimensions = [self.table(name) for name in ("labels", "dim_road", "dim_time")]
            self._append("fact_accidents", fact_accidents(accepted, *dimensions))
        if added["fact_rejects"]:
            self._append("fact_rejects", rejected)
        return added


def run_upsert_label_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known labels and those that the crash table adds; new ones are appended to the dimension tables."""
    crashes = normalize_labels(read_table(spark, base_dir, "crash_reports").select("row_id", *LABEL_COLUMNS))
    root = output_dir(spark, "label_dimensions")
    known = read_table(spark, base_dir, "known_labels").select("label_id", "dimension", "label")
    if not exists(spark, f"{root}/_SUCCESS"):
        append_labels(known, root)
    loaded = spark.read.schema("id bigint, label string, dimension string").parquet(root)
    members = written(upsert_labels(loaded.withColumnRenamed("id", "label_id"), label_members(crashes)), "label-upsert")
    append_labels(members.where("is_new"), root)
    return members


def run_incremental_star_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all merged rows into a star seeded with the known labels, then apply them again.

    The second application must add nothing; the result lists, per table and
    pass, how many rows were added.
    """
    star = IncrementalStar(spark, work_dir(spark, "incremental-star"), read_table(spark, base_dir, "known_labels"))
    merged = merged_rows(spark, base_dir)
    first = star.apply(merged)
    second = star.apply(merged)
    rows = [(t, 1, first[t]) for t in first] + [(t, 2, second[t]) for t in second]
    return spark.createDataFrame(rows, "table string, pass int, added bigint")

"""Road profiling: which sampled road points are best described by the map.

The profile frame holds folded road names, coordinates, the numeric speed
limit and the full tag map of the first way within 50 m of each point.  The
statistics below treat every tag key as a text column of the frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.functions.speed import maxspeed_token
from crashlake.functions.text import fold_name
from crashlake.operators.geo import first_way_within
from crashlake.operators.profile import (
    categorical_summary,
    histogram,
    numeric_summary,
    pairwise_correlations,
    stack_columns,
    top_values,
)
from crashlake.plans.roads import with_way_tags
from crashlake.plans.shared import shared_table
from crashlake.session import checkpointed, output_dir, work_dir
from crashlake.sources.tables import read_table, save_table

PROFILE_RADIUS_M = 50.0
BASE_COLUMNS = [("road_name", "string"), ("latitude", "double"), ("longitude", "double"), ("maxspeed_numeric", "int")]
NUMERIC_COLUMNS = ["latitude", "longitude", "maxspeed_numeric"]


def _free_key(key: Column, taken: Column) -> Column:
    """``key`` with as many 'tag_' prefixes, at least one, as it takes to differ from every key in ``taken``."""
    taken = F.filter(taken, lambda name: name.endswith(key))
    tries = F.transform(F.sequence(F.lit(1), F.size(taken) + 1), lambda i: F.concat(F.repeat(F.lit("tag_"), i), key))
    return F.get(F.filter(tries, lambda name: ~F.array_contains(taken, name)), 0)


def profile_frame(points: DataFrame, ways: DataFrame, radius_m: float = PROFILE_RADIUS_M) -> DataFrame:
    """(point_id, road_name folded, latitude, longitude, maxspeed_numeric, tags) per road point.

    A tag key equal to a frame column name (ignoring case) is prefixed 'tag_'
    (again where another tag has that name); a point with no way gets an empty tag map.
    """
    best = checkpointed(first_way_within(points, ways.select("way_id", "nodes"), "point_id", radius_m))
    chosen = with_way_tags(best, ways).select("point_id", "tags")
    base = points.select("point_id", "road_name", "latitude", "longitude").join(chosen, "point_id", "left")
    reserved = F.array(*[F.lit(n) for n, _ in BASE_COLUMNS])
    raw = F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))
    tags = F.transform_keys(
        raw, lambda k, v: F.when(F.array_contains(reserved, F.lower(k)), _free_key(k, F.map_keys(raw))).otherwise(k)
    )
    return base.select(
        "point_id",
        fold_name(F.col("road_name")).alias("road_name"),
        "latitude",
        "longitude",
        maxspeed_token(F.try_element_at(tags, F.lit("maxspeed"))).alias("maxspeed_numeric"),
        tags.alias("tags"),
    )


def tag_keys(frame: DataFrame) -> list[str]:
    """Every tag key in the frame, sorted: the columns of the wide frame."""
    rows = frame.select(F.explode(F.map_keys("tags")).alias("k")).distinct().collect()
    return sorted(r["k"] for r in rows)


def widen_tags(frame: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The wide frame: base columns plus one text column per tag key (null where absent).

    Tables can't have columns that differ only in case.  Where a name is taken, the key's
    column is named after it with 'tag_' in front, as often as it takes.
    """
    own = ["point_id", *[n for n, _ in BASE_COLUMNS]]
    taken, tags = set(own), []
    for key in tag_keys(frame) if keys is None else keys:
        name = key
        while name.lower() in taken:
            name = f"tag_{name}"
        taken.add(name.lower())
        tags.append(F.try_element_at("tags", F.lit(key)).alias(name))
    return frame.select(*own, *tags)


def text_cells(frame: DataFrame) -> DataFrame:
    """(point_id, column_name, value) for road_name and every tag entry with a non-null value."""
    names = frame.select("point_id", F.lit("road_name").alias("column_name"), F.col("road_name").alias("value"))
    tags = frame.select("point_id", F.explode("tags").alias("column_name", "value")).where(F.col("value").isNotNull())
    return names.unionByName(tags)


def text_columns(frame: DataFrame) -> DataFrame:
    keys = frame.select(F.explode(F.map_keys("tags")).alias("column_name")).distinct()
    return keys.unionByName(frame.sparkSession.createDataFrame([("road_name",)], "column_name string")).distinct()


def table_shape(frame: DataFrame) -> DataFrame:
    """Name and type of each frame column, with the frame's row and column counts; tag columns stay rows throughout."""
    types = F.create_map(*[F.lit(x) for column in BASE_COLUMNS for x in column])
    others = frame.sparkSession.createDataFrame([(n,) for n, _ in BASE_COLUMNS if n != "road_name"], "column_name string")
    columns = text_columns(frame).unionByName(others)
    return columns.select(
        "column_name",
        F.coalesce(F.try_element_at(types, F.col("column_name")), F.lit("string")).alias("data_type"),
        F.lit(frame.count()).cast("bigint").alias("n_rows"),
        F.lit(columns.count()).cast("bigint").alias("n_columns"),
    )


def null_counts(frame: DataFrame) -> DataFrame:
    """Nulls per frame column: base columns directly, tag columns as rows lacking a non-null value."""
    n_rows = F.count(F.lit(1))
    base = frame.agg(
        n_rows.alias("_rows"), *[F.count_if(F.col(n).isNull()).alias(n) for n, _ in BASE_COLUMNS]
    )
    base_long = base.selectExpr(
        "_rows",
        f"stack({len(BASE_COLUMNS)}, " + ", ".join(f"'{n}', `{n}`" for n, _ in BASE_COLUMNS) + ") as (column_name, null_count)",
    ).select("column_name", F.col("null_count").cast("bigint"))
    present = (
        frame.select(F.explode("tags").alias("column_name", "value"))
        .groupBy("column_name")
        .agg(F.count("value").alias("filled"))
    )
    rows = frame.agg(n_rows.alias("_rows"))
    tag_long = present.join(F.broadcast(rows), how="inner", on=F.lit(True)).select(
        "column_name", (F.col("_rows") - F.col("filled")).cast("bigint").alias("null_count")
    )
    return base_long.unionByName(tag_long)


def duplicate_rows(frame: DataFrame) -> DataFrame:
    """Rows minus distinct rows over every frame column (nulls equal; a null tag equals a missing one)."""
    tag_key = F.array_sort(F.map_entries(F.map_filter("tags", lambda k, v: v.isNotNull())))
    groups = frame.groupBy("road_name", "latitude", "longitude", "maxspeed_numeric", tag_key.alias("_tags")).agg(
        F.count(F.lit(1)).alias("c")
    )
    return groups.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def describe_numeric(frame: DataFrame) -> DataFrame:
    return numeric_summary(stack_columns(frame, NUMERIC_COLUMNS, "double"), NUMERIC_COLUMNS)


def describe_categorical(frame: DataFrame) -> DataFrame:
    return categorical_summary(text_cells(frame), text_columns(frame))


def top_tag_values(frame: DataFrame, k: int = 10) -> DataFrame:
    """Ten largest value groups per text column, null counted as one value."""
    cells = text_cells(frame)
    filled = cells.where(F.col("value").isNotNull())
    counts = filled.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled_per_column = filled.groupBy("column_name").agg(F.count(F.lit(1)).alias("filled"))
    columns = text_columns(frame).join(filled_per_column, "column_name", "left")
    rows = frame.agg(F.count(F.lit(1)).alias("_rows"))
    nulls = columns.join(F.broadcast(rows), how="inner", on=F.lit(True)).select(
        "column_name",
        F.lit(None).cast("string").alias("value"),
        (F.col("_rows") - F.coalesce(F.col("filled"), F.lit(0))).alias("n"),
    ).where(F.col("n") > 0)
    return top_values(counts.unionByName(nulls), k).select("column_name", "rank", "value", F.col("n").cast("bigint"))


def speed_histogram(frame: DataFrame, bins: int = 10) -> DataFrame:
    spark = frame.sparkSession
    values = frame.select(F.col("maxspeed_numeric").cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    return histogram(values, "v", float(stats["lo"]), float(stats["hi"]), bins)


def numeric_correlations(frame: DataFrame) -> DataFrame:
    return pairwise_correlations(frame, NUMERIC_COLUMNS)


def _filled_cells() -> Column:
    filled = sum(F.col(n).isNotNull().cast("int") for n, _ in BASE_COLUMNS)
    return (filled + F.size("tags")).cast("int")


def row_completeness(frame: DataFrame) -> DataFrame:
    return frame.select("point_id", _filled_cells().alias("non_null_count"))


def top_complete_roads(frame: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` best-described points (ties: lower point_id) with folded name and coordinates."""
    scored = frame.select("point_id", "road_name", "latitude", "longitude", _filled_cells().alias("non_null_count"))
    top = scored.orderBy(F.col("non_null_count").desc(), F.col("point_id").asc()).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("non_null_count").desc(), F.col("point_id").asc())).cast("int")
    )
    return ranked.select("rank", "point_id", "road_name", "latitude", "longitude", "non_null_count")


def profile_report(spark: SparkSession, frame: DataFrame, out_dir: str) -> DataFrame:
    """Run every profile statistic, write each under ``out_dir``, and list what was written."""
    sections = {
        "table_shape": table_shape(frame),
        "null_counts": null_counts(frame),
        "duplicate_row_count": duplicate_rows(frame),
        "describe_numeric": describe_numeric(frame),
        "describe_categorical": describe_categorical(frame),
        "top_tag_values": top_tag_values(frame),
        "maxspeed_histogram": speed_histogram(frame),
        "numeric_correlations": numeric_correlations(frame),
        "top_complete_roads": top_complete_roads(frame),
    }
    rows = []
    for name, df in sections.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rows.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
    road_list = spark.read.parquet(f"{out_dir}/top_complete_roads").select("road_name", "latitude", "longitude")
    road_list.write.mode("overwrite").option("header", True).csv(f"{out_dir}/road_list")
    rows.append(("road_list", road_list.count()))
    return spark.createDataFrame(rows, "section string, rows bigint")


# ---------------------------------------------------------------- jobs over a data set folder


def load_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_table(
        spark,
        base_dir,
        "profile_frame",
        lambda: profile_frame(read_table(spark, base_dir, "road_points"), read_table(spark, base_dir, "ways")),
    )


def run_road_profile_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_frame(spark, base_dir)


def run_fold_road_names(spark: SparkSession, base_dir: str) -> DataFrame:
    points = read_table(spark, base_dir, "road_points")
    return points.select("point_id", "road_name", fold_name(F.col("road_name")).alias("folded_name"))


def run_widen_way_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return widen_tags(load_frame(spark, base_dir))


def run_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_shape(load_frame(spark, base_dir))


def run_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_counts(load_frame(spark, base_dir))


def run_duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_rows(load_frame(spark, base_dir))


def run_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_numeric(load_frame(spark, base_dir))


def run_describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_categorical(load_frame(spark, base_dir))


def run_top_tag_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_tag_values(load_frame(spark, base_dir))


def run_maxspeed_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return speed_histogram(load_frame(spark, base_dir))


def run_numeric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_correlations(load_frame(spark, base_dir))


def run_row_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_completeness(load_frame(spark, base_dir))


def run_top_complete_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-described points; their names and places are kept as ``road_list`` for later jobs."""
    top = save_table(top_complete_roads(load_frame(spark, base_dir)), output_dir(spark, "top_complete_roads"))
    save_table(top.select("rank", "road_name", "latitude", "longitude"), output_dir(spark, "road_list"))
    return top


def run_road_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_report(spark, load_frame(spark, base_dir), work_dir(spark, "road-profile"))

"""Raw crash lines to clean accident rows.

Cleaning keeps every line (re-reports and repeats included), assigns each one a
road from the road list, parses the crash date into calendar parts and
normalises the five coded labels.  Unknown columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.dates import hour_timestamp, parse_crash_timestamp
from crashlake.functions.labels import normalize_label
from crashlake.operators.assign import assign_roads, road_list
from crashlake.operators.columns import column_presence, project_columns, require_columns
from crashlake.schemas import LABEL_COLUMNS, REQUIRED_CRASH_COLUMNS
from crashlake.session import checkpointed, output_dir
from crashlake.sources.tables import read_table, save_table
from crashlake.plans.reference_sql import CRASH_PARTS_CTE, crash_ts_sql, hour_ts_sql, label_sql


def with_date_parts(df: DataFrame, date_col: str = "crash_date") -> DataFrame:
    """Add crash_ts, crash_year, crash_month_num and crash_day parsed from the date text."""
    ts = parse_crash_timestamp(F.col(date_col))
    return (
        df.withColumn("crash_ts", ts)
        .withColumn("crash_year", F.year("crash_ts"))
        .withColumn("crash_month_num", F.month("crash_ts"))
        .withColumn("crash_day", F.dayofmonth("crash_ts"))
    )


def normalize_labels(df: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """Replace each coded label column, in place, by its normalised form."""
    return df.withColumns({c: normalize_label(F.col(c)) for c in cols})


def clean_accidents(crashes: DataFrame, roads: DataFrame, n_roads: int, seed: int = 42) -> DataFrame:
    """Clean crash lines: road assignment, date parts, normalised labels; crash_date dropped.

    ``roads`` is the numbered road list (see ``road_list``) and ``n_roads`` its size.
    """
    require_columns(crashes, REQUIRED_CRASH_COLUMNS + ["row_id"])
    passthrough = [c for c in crashes.columns if c != "crash_date"]
    dated = with_date_parts(crashes)
    labelled = normalize_labels(dated)
    assigned = assign_roads(labelled, roads, n_roads, key="row_id", seed=seed)
    return assigned.select(*passthrough, "road_name", "crash_year", "crash_month_num", "crash_day")


def load_road_list(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """The numbered road list of a data set, materialised, and its size."""
    roads = checkpointed(road_list(read_table(spark, base_dir, "road_points")))
    return roads, roads.count()


# ---------------------------------------------------------------- jobs over a data set folder


def run_clean_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports")
    require_columns(crashes, REQUIRED_CRASH_COLUMNS)
    roads, n = load_road_list(spark, base_dir)
    return save_table(clean_accidents(crashes, roads, n), output_dir(spark, "clean_accidents"))


def run_assign_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports").select("row_id")
    roads, n = load_road_list(spark, base_dir)
    return assign_roads(crashes, roads, n).select("row_id", "road_index", "road_name")


def run_parse_crash_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports").select("row_id", "crash_date")
    return with_date_parts(crashes).select("row_id", "crash_ts", "crash_year", "crash_month_num", "crash_day")


def run_normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports").select("row_id", *LABEL_COLUMNS)
    return normalize_labels(crashes)


def run_hour_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports").select("row_id", "crash_date", "crash_hour")
    dated = with_date_parts(crashes)
    ts = hour_timestamp(F.col("crash_year"), F.col("crash_month_num"), F.col("crash_day"), F.col("crash_hour"))
    return dated.select("row_id", ts.alias("crash_hour_ts"))


def run_extract_crash_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports")
    require_columns(crashes, REQUIRED_CRASH_COLUMNS)
    return save_table(project_columns(crashes, ["row_id", *REQUIRED_CRASH_COLUMNS]), output_dir(spark, "crash_extract"))


def run_require_crash_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    crashes = read_table(spark, base_dir, "crash_reports")
    report = column_presence(spark, crashes, REQUIRED_CRASH_COLUMNS)
    require_columns(crashes, REQUIRED_CRASH_COLUMNS)
    return report


def run_distinct_road_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return road_list(read_table(spark, base_dir, "road_points"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROAD_LIST_CTE = """
road_list AS (
  SELECT road_name, min(point_id) AS first_point_id, count(*) AS n_points
  FROM road_points WHERE road_name IS NOT NULL AND road_name <> '' GROUP BY road_name
),
numbered_roads AS (
  SELECT CAST(row_number() OVER (ORDER BY first_point_id) - 1 AS BIGINT) AS position, road_name, first_point_id, n_points
  FROM road_list
)
"""

DISTINCT_ROAD_NAMES_SQL = f"""
WITH {ROAD_LIST_CTE}
SELECT position, road_name, first_point_id, CAST(n_points AS BIGINT) AS n_points FROM numbered_roads
"""

ASSIGN_ROADS_SQL = f"""
WITH {ROAD_LIST_CTE},
hashed AS (
  SELECT row_id,
         CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT % (SELECT count(*) FROM numbered_roads) AS BIGINT) AS road_index
  FROM crash_reports
)
SELECT h.row_id, h.road_index, r.road_name FROM hashed h JOIN numbered_roads r ON r.position = h.road_index
"""

PARSE_CRASH_DATES_SQL = f"""
WITH p AS (SELECT row_id, {crash_ts_sql('crash_date')} AS crash_ts FROM crash_reports)
SELECT row_id, crash_ts, CAST(year(crash_ts) AS INTEGER) AS crash_year,
       CAST(month(crash_ts) AS INTEGER) AS crash_month_num, CAST(day(crash_ts) AS INTEGER) AS crash_day
FROM p
"""

NORMALIZE_LABELS_SQL = f"""
SELECT row_id,
       {label_sql('weather_condition')} AS weather_condition,
       {label_sql('traffic_control_device')} AS traffic_control_device,
       {label_sql('first_crash_type')} AS first_crash_type,
       {label_sql('prim_contributory_cause')} AS prim_contributory_cause,
       {label_sql('most_severe_injury')} AS most_severe_injury
FROM crash_reports
"""

HOUR_TIMESTAMP_SQL = f"""
WITH {CRASH_PARTS_CTE}
SELECT row_id, {hour_ts_sql('crash_year', 'crash_month_num', 'crash_day', 'crash_hour')} AS crash_hour_ts FROM crash_parts
"""

EXTRACT_CRASH_COLUMNS_SQL = """
SELECT row_id, crash_date, crash_hour, crash_day_of_week, weather_condition, traffic_control_device,
       first_crash_type, prim_contributory_cause, num_units, most_severe_injury
FROM crash_reports
"""

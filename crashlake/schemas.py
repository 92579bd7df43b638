"""Column names and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every crash extract must carry, in extract order.
REQUIRED_CRASH_COLUMNS = [
    "crash_date",
    "crash_hour",
    "crash_day_of_week",
    "weather_condition",
    "traffic_control_device",
    "first_crash_type",
    "prim_contributory_cause",
    "num_units",
    "most_severe_injury",
]

# The five coded labels that are normalised and become label dimensions.
LABEL_COLUMNS = [
    "weather_condition",
    "traffic_control_device",
    "first_crash_type",
    "prim_contributory_cause",
    "most_severe_injury",
]

# Label dimension table -> (source column, fact key column), in load order.
LABEL_DIMENSIONS = {
    "dim_injury_severity": ("most_severe_injury", "injury_severity_id"),
    "dim_weather_condition": ("weather_condition", "weather_id"),
    "dim_traffic_control_device": ("traffic_control_device", "traffic_control_id"),
    "dim_first_crash_type": ("first_crash_type", "crash_type_id"),
    "dim_prim_contributory_cause": ("prim_contributory_cause", "cause_id"),
}

# Map tags turned into road feature columns.
ROAD_TAG_KEYS = ["highway", "surface", "lit", "oneway", "maxspeed"]

# Road attribute tuple that identifies a dim_road member (merged-row names).
ROAD_TUPLE = ["road_name", "highway", "surface", "maxspeed_kmh", "lit_bin", "oneway_bin"]

# Calendar tuple that identifies a dim_time member (merged-row names).
TIME_TUPLE = ["crash_year", "crash_month_num", "crash_day", "crash_hour", "crash_day_of_week"]

# Columns of a merged accident row, in order.
MERGED_COLUMNS = [
    "row_id",
    "crash_hour",
    "crash_day_of_week",
    "weather_condition",
    "traffic_control_device",
    "first_crash_type",
    "prim_contributory_cause",
    "num_units",
    "most_severe_injury",
    "lighting_condition",
    "alignment",
    "road_name",
    "crash_year",
    "crash_month_num",
    "crash_day",
    "highway",
    "surface",
    "lit",
    "oneway",
    "maxspeed",
    "maxspeed_kmh",
    "lit_bin",
    "oneway_bin",
]

# Fields of an accident message and their types; integral fields accept 2 and 2.0.
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("run_id", T.LongType()),
    ("row_id", T.LongType()),
    ("crash_hour", T.IntegerType()),
    ("crash_day_of_week", T.IntegerType()),
    ("weather_condition", T.StringType()),
    ("traffic_control_device", T.StringType()),
    ("first_crash_type", T.StringType()),
    ("prim_contributory_cause", T.StringType()),
    ("num_units", T.IntegerType()),
    ("most_severe_injury", T.StringType()),
    ("lighting_condition", T.StringType()),
    ("alignment", T.StringType()),
    ("road_name", T.StringType()),
    ("crash_year", T.IntegerType()),
    ("crash_month_num", T.IntegerType()),
    ("crash_day", T.IntegerType()),
    ("highway", T.StringType()),
    ("surface", T.StringType()),
    ("lit", T.StringType()),
    ("oneway", T.StringType()),
    ("maxspeed", T.StringType()),
    ("maxspeed_kmh", T.DoubleType()),
    ("lit_bin", T.IntegerType()),
    ("oneway_bin", T.IntegerType()),
]

# Panels of the live view: frequency tables over these message fields.
LIVE_PANELS = [
    "weather_condition",
    "lighting_condition",
    "alignment",
    "first_crash_type",
    "prim_contributory_cause",
    "most_severe_injury",
    "crash_hour",
    "crash_day_of_week",
]

# Declared types of the known crash columns, used when reading text sources.
CRASH_COLUMN_TYPES: dict[str, T.DataType] = {
    "row_id": T.LongType(),
    "crash_record_id": T.StringType(),
    "crash_date": T.StringType(),
    "crash_hour": T.IntegerType(),
    "crash_day_of_week": T.IntegerType(),
    "weather_condition": T.StringType(),
    "traffic_control_device": T.StringType(),
    "first_crash_type": T.StringType(),
    "prim_contributory_cause": T.StringType(),
    "num_units": T.IntegerType(),
    "most_severe_injury": T.StringType(),
    "lighting_condition": T.StringType(),
    "alignment": T.StringType(),
    "roadway_surface_cond": T.StringType(),
    "posted_speed_limit": T.IntegerType(),
    "injuries_total": T.IntegerType(),
    "street_no": T.IntegerType(),
    "street_direction": T.StringType(),
    "street_name": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "report_narrative": T.StringType(),
    "ingested_at": T.TimestampNTZType(),
}

# Declared types of the known road list columns, likewise.
ROAD_POINT_COLUMN_TYPES: dict[str, T.DataType] = {
    "point_id": T.LongType(),
    "road_name": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
}

"""Star schema building blocks: dimensions with dense surrogate ids, facts and key checks.

Dimensions are deduplicated with partial hash aggregates (one row per member
and task before any shuffle), numbered by the lowest row_id at which a member
first appears, and joined back to the facts null-safely.  Members are stored before
they are numbered, since numbering reads them several times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.dates import hour_timestamp
from crashlake.operators.numbering import dense_ids
from crashlake.schemas import LABEL_DIMENSIONS, ROAD_TUPLE, TIME_TUPLE
from crashlake.session import written

# dim_road column names for the merged-row road tuple.
DIM_ROAD_NAMES = {
    "road_name": "road_name",
    "highway": "highway_type",
    "surface": "surface",
    "maxspeed_kmh": "maxspeed_kmh",
    "lit_bin": "lit",
    "oneway_bin": "oneway",
}
# dim_time column names for the merged-row calendar tuple.
DIM_TIME_NAMES = {
    "crash_year": "year",
    "crash_month_num": "month",
    "crash_day": "day",
    "crash_hour": "hour",
    "crash_day_of_week": "day_of_week",
}


def crash_hour_ts(df: DataFrame) -> Column:
    return hour_timestamp(F.col("crash_year"), F.col("crash_month_num"), F.col("crash_day"), F.col("crash_hour"))


def split_accepted(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows with an id and a valid calendar hour, and the others with a reason."""
    ts = crash_hour_ts(merged)
    with_ts = merged.withColumn("crash_date", ts)
    valid = F.col("crash_date").isNotNull() & F.col("row_id").isNotNull()
    accepted = with_ts.where(valid)
    parts_missing = (
        F.col("crash_year").isNull()
        | F.col("crash_month_num").isNull()
        | F.col("crash_day").isNull()
    )
    reason = (
        F.when(F.col("row_id").isNull(), F.lit("row id missing"))
        .when(parts_missing, F.lit("crash date missing or unparsable"))
        .when(F.col("crash_hour").isNull(), F.lit("crash hour missing"))
        .when(~F.col("crash_hour").between(0, 23), F.lit("crash hour outside 0-23"))
        .otherwise(F.lit("date does not exist"))
    )
    rejected = with_ts.where(~valid).select(
        "row_id", reason.alias("reason"), "crash_hour", "crash_year", "crash_month_num", "crash_day"
    )
    return accepted, rejected


def label_members(accepted: DataFrame) -> DataFrame:
    """(dimension, label, first_row_id) for the five label dimensions, long form."""
    stack = ", ".join(f"'{dim}', {src}" for dim, (src, _) in LABEL_DIMENSIONS.items())
    long = accepted.selectExpr("row_id", f"stack({len(LABEL_DIMENSIONS)}, {stack}) as (dimension, label)")
    return long.where(F.col("label").isNotNull()).groupBy("dimension", "label").agg(
        F.min("row_id").alias("first_row_id")
    )


def label_dimensions(accepted: DataFrame) -> DataFrame:
    """(dimension, id, label): ids from 1 per dimension in order of first appearance."""
    members = written(label_members(accepted), "label-members")
    numbered = dense_ids(members, "first_row_id", "id", start=1, partition_cols=["dimension"])
    return numbered.select("dimension", "id", "label")


def road_members(accepted: DataFrame) -> DataFrame:
    """Distinct road tuples (nulls equal, nothing filled in) with their first row_id."""
    return accepted.groupBy(*ROAD_TUPLE).agg(F.min("row_id").alias("first_row_id")).select(
        "first_row_id",
        F.col("road_name"),
        F.col("highway").alias("highway_type"),
        F.col("surface"),
        F.col("maxspeed_kmh"),
        (F.col("lit_bin") == 1).alias("lit"),
        (F.col("oneway_bin") == 1).alias("oneway"),
    )


def time_members(accepted: DataFrame) -> DataFrame:
    """Distinct calendar hours that occur (no calendar fill) with their first row_id."""
    return accepted.groupBy(*TIME_TUPLE).agg(F.min("row_id").alias("first_row_id")).select(
        "first_row_id", *[F.col(src).alias(dst) for src, dst in DIM_TIME_NAMES.items()]
    )


def dim_road(accepted: DataFrame) -> DataFrame:
    """The road dimension: road tuples numbered by first row_id."""
    members = written(road_members(accepted), "road-members")
    return dense_ids(members, "first_row_id", "id").select("id", *DIM_ROAD_NAMES.values())


def dim_time(accepted: DataFrame) -> DataFrame:
    """The time dimension: calendar hours numbered by first row_id."""
    members = written(time_members(accepted), "time-members")
    return dense_ids(members, "first_row_id", "id").select("id", *DIM_TIME_NAMES.values())


def _null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def fact_accidents(accepted: DataFrame, labels: DataFrame, roads: DataFrame, times: DataFrame) -> DataFrame:
    """Resolve the seven keys of every accepted row; id_fact is row_id.

    Pass dimensions as stored tables: Spark then knows their size and broadcasts the small ones.
    """
    fact = accepted
    for dim, (src, key) in LABEL_DIMENSIONS.items():
        d = labels.where(F.col("dimension") == dim).select(F.col("label").alias(f"_{key}_label"), F.col("id").alias(key))
        fact = fact.join(d, fact[src] == d[f"_{key}_label"], "inner").drop(f"_{key}_label")
    road_side = roads.select(
        F.col("id").alias("road_id"),
        F.col("road_name").alias("_r_name"),
        F.col("highway_type").alias("_r_highway"),
        F.col("surface").alias("_r_surface"),
        F.col("maxspeed_kmh").alias("_r_speed"),
        F.col("lit").cast("int").alias("_r_lit"),
        F.col("oneway").cast("int").alias("_r_oneway"),
    )
    fact = fact.join(
        road_side,
        _null_safe(
            fact,
            road_side,
            [
                ("road_name", "_r_name"),
                ("highway", "_r_highway"),
                ("surface", "_r_surface"),
                ("maxspeed_kmh", "_r_speed"),
                ("lit_bin", "_r_lit"),
                ("oneway_bin", "_r_oneway"),
            ],
        ),
        "inner",
    )
    time_side = times.select(F.col("id").alias("time_id"), *[F.col(c).alias(f"_t_{c}") for c in DIM_TIME_NAMES.values()])
    fact = fact.join(
        time_side,
        _null_safe(fact, time_side, [(src, f"_t_{dst}") for src, dst in DIM_TIME_NAMES.items()]),
        "inner",
    )
    return fact.select(
        F.col("row_id").alias("id_fact"),
        "crash_date",
        "num_units",
        *[key for _, key in LABEL_DIMENSIONS.values()],
        "road_id",
        "time_id",
        F.col("crash_year").alias("year"),
    )


FACT_KEYS = {
    "injury_severity_id": "dim_injury_severity",
    "weather_id": "dim_weather_condition",
    "traffic_control_id": "dim_traffic_control_device",
    "crash_type_id": "dim_first_crash_type",
    "cause_id": "dim_prim_contributory_cause",
    "road_id": "dim_road",
    "time_id": "dim_time",
}

NATURAL_KEYS = {
    **{dim: [src_name] for dim, src_name in [(d, "label") for d in LABEL_DIMENSIONS]},
    "dim_road": ["road_name", "highway_type", "surface", "maxspeed_kmh", "lit", "oneway"],
    "dim_time": ["year", "month", "day", "hour", "day_of_week"],
}


def _pk_violations(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("c")).when(F.col("c") > 1, F.lit(1))), F.lit(0)
        ).cast("bigint").alias("violations")
    )


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key rule over the star: pk and natural keys of the seven dimensions, pk and fks of the fact.

    ``tables`` maps the seven dimension names (label dimensions as separate
    (id, label) tables) and 'fact_accidents' to DataFrames.  Each rule is an
    aggregation or an anti join; nothing is collected.
    """
    parts = []
    for dim in [*LABEL_DIMENSIONS, "dim_road", "dim_time"]:
        d = tables[dim]
        parts.append(_pk_violations(d, "id").select(F.lit(f"{dim}.pk").alias("rule"), "violations"))
        nk = NATURAL_KEYS[dim]
        ids_per_key = d.groupBy(*nk).agg(F.count_distinct("id").alias("ids"))
        parts.append(
            ids_per_key.agg(
                F.count(F.when(F.col("ids") > 1, F.lit(1))).cast("bigint").alias("violations")
            ).select(F.lit(f"{dim}.natural_key").alias("rule"), "violations")
        )
    fact = tables["fact_accidents"]
    parts.append(_pk_violations(fact, "id_fact").select(F.lit("fact_accidents.pk").alias("rule"), "violations"))
    # One pass over the fact counts its rows per key value; only those few values meet the dimensions.
    pairs = ", ".join(f"'{key}', {key}" for key in FACT_KEYS)
    used = (
        fact.selectExpr(f"stack({len(FACT_KEYS)}, {pairs}) as (key, id)")
        .groupBy("key", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    members = reduce(
        DataFrame.unionByName, [tables[dim].select(F.lit(key).alias("key"), "id") for key, dim in FACT_KEYS.items()]
    )
    orphans = used.join(members, ["key", "id"], "left_anti").agg(
        *[F.coalesce(F.sum(F.when(F.col("key") == key, F.col("n"))), F.lit(0)).alias(key) for key in FACT_KEYS]
    )
    rules = ", ".join(f"'fact_accidents.{key}', {key}" for key in FACT_KEYS)
    parts.append(orphans.selectExpr(f"stack({len(FACT_KEYS)}, {rules}) as (rule, violations)"))
    return reduce(DataFrame.unionByName, parts)


def new_members(candidates: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidates whose key (compared exactly and null-safely) is not yet in ``existing``."""
    cond = None
    for k in keys:
        term = candidates[k].eqNullSafe(existing[k])
        cond = term if cond is None else cond & term
    return candidates.join(existing.select(*keys), cond, "left_anti")

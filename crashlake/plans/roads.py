"""Road features: tags of the map way each road point lies on, plus speed and flags.

Two sources are supported: a distributed radius join against the map ways
(the first way within the radius, by lowest way_id), or the saved answers of
the lookup service.  Both give one row per road point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.flags import coerce_flag, lit_flag, oneway_flag
from crashlake.functions.speed import maxspeed_kmh, maxspeed_token
from crashlake.operators.columns import drop_zero_columns, zero_column_report
from crashlake.operators.geo import first_way_within, ways_within
from crashlake.operators.joins import broadcast_within
from crashlake.schemas import ROAD_TAG_KEYS
from crashlake.sources.responses import latest_answer_per_point, parse_answers
from crashlake.session import checkpointed, output_dir
from crashlake.sources.tables import read_table, save_table

DEFAULT_RADIUS_M = 51.0


def with_tag_features(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Pick the five road tags as columns and derive maxspeed_kmh, lit_bin, oneway_bin."""
    tags = F.col(tags_col)
    picked = df.withColumns({k: F.try_element_at(tags, F.lit(k)) for k in ROAD_TAG_KEYS})
    return picked.withColumns(
        {
            "maxspeed_kmh": maxspeed_kmh(F.col("maxspeed")),
            "lit_bin": lit_flag(F.col("lit")),
            "oneway_bin": oneway_flag(F.col("oneway")),
        }
    )


def with_way_tags(chosen: DataFrame, ways: DataFrame) -> DataFrame:
    """Add the tags of each row's way_id; those of other ways stay out of the shuffle.

    ``chosen`` is read twice, so it should be stored.  A way listed twice counts once.
    """
    ids = broadcast_within(chosen.select("way_id").distinct())
    tags = ways.select("way_id", "tags").join(ids, "way_id", "left_semi").groupBy("way_id").agg(F.first("tags").alias("tags"))
    return chosen.join(tags, "way_id", "left")


def road_features_from_ways(points: DataFrame, ways: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """One row per road point with the first way within ``radius_m`` and its features."""
    best = checkpointed(first_way_within(points, ways.select("way_id", "nodes"), "point_id", radius_m))
    chosen = with_way_tags(best, ways)
    joined = points.select("point_id", "road_name", "latitude", "longitude").join(chosen, "point_id", "left")
    featured = with_tag_features(joined)
    return featured.select(
        "point_id",
        "road_name",
        "latitude",
        "longitude",
        "way_id",
        "distance_m",
        *ROAD_TAG_KEYS,
        "maxspeed_kmh",
        "lit_bin",
        "oneway_bin",
    )


def road_features_from_responses(points: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per road point with the tags of the first element of its latest answer."""
    # Parsed first, so that whole answers stay out of the shuffle.
    parsed = parse_answers(responses).select("point_id", "response_id", "fetched_at", "first_way_id", "tags")
    chosen = latest_answer_per_point(parsed).select("point_id", F.col("first_way_id").alias("way_id"), "tags")
    joined = points.select("point_id", "road_name").join(chosen, "point_id", "left")
    return with_tag_features(joined).select(
        "point_id", "road_name", "way_id", *ROAD_TAG_KEYS, "maxspeed_kmh", "lit_bin", "oneway_bin"
    )


def answer_outcomes(points: DataFrame, ways: DataFrame, answers: DataFrame, rechecks: DataFrame) -> DataFrame:
    """Does each point's saved answer still agree with the first way near it on today's map?

    The latest recheck counts, or the latest answer where a point has none, failed ones included.
    ``outcome`` is 'unasked', 'failed', 'same' (way and road tags agree) or 'stale'.
    """

    def decoded(rows: DataFrame, later: int) -> DataFrame:
        return parse_answers(rows).select(
            "point_id",
            F.struct(F.lit(later).alias("later"), "fetched_at", "response_id").alias("age"),
            ((F.col("http_status") == 200) & F.col("parsed")).alias("good"),
            F.col("first_way_id").alias("saved_way_id"),
            _road_tags("tags").alias("saved_tags"),
        )

    both = decoded(answers, 0).unionByName(decoded(rechecks, 1))
    latest = both.groupBy("point_id").agg(F.max_by(F.struct("good", "saved_way_id", "saved_tags"), "age").alias("answer"))
    near = first_way_within(points, ways.select("way_id", "nodes"), "point_id", DEFAULT_RADIUS_M)
    tags = ways.groupBy("way_id").agg(F.first(_road_tags("tags")).alias("way_tags"))
    matched = near.join(tags, "way_id").select("point_id", F.col("way_id").alias("matched_way_id"), "way_tags")
    joined = points.select("point_id").join(latest, "point_id", "left").join(matched, "point_id", "left")
    good = F.coalesce(F.col("answer.good"), F.lit(False))
    no_tags = F.array(*[F.lit(None).cast("string") for _ in ROAD_TAG_KEYS])
    same = F.col("answer.saved_way_id").eqNullSafe(F.col("matched_way_id")) & (
        F.col("answer.saved_tags") == F.coalesce("way_tags", no_tags)
    )
    return joined.select(
        "point_id",
        F.when(good, F.col("answer.saved_way_id")).alias("saved_way_id"),
        "matched_way_id",
        F.when(F.col("answer").isNull(), "unasked").when(~good, "failed").when(same, "same").otherwise("stale").alias("outcome"),
    )


def _road_tags(tags_col: str) -> Column:
    return F.array(*[F.try_element_at(tags_col, F.lit(k)) for k in ROAD_TAG_KEYS])


def maxspeed_values(ways: DataFrame) -> DataFrame:
    """Distinct non-null maxspeed tag values with the number of distinct ways carrying each."""
    speeds = ways.select("way_id", F.try_element_at("tags", F.lit("maxspeed")).alias("maxspeed"))
    return speeds.where(F.col("maxspeed").isNotNull()).groupBy("maxspeed").agg(
        F.count_distinct("way_id").alias("n_ways")
    )


def road_flags(ways: DataFrame) -> DataFrame:
    flags = ways.select(
        "way_id",
        F.try_element_at("tags", F.lit("lit")).alias("lit"),
        F.try_element_at("tags", F.lit("oneway")).alias("oneway"),
    )
    per_way = flags.groupBy("way_id").agg(F.first("lit").alias("lit"), F.first("oneway").alias("oneway"))
    return per_way.select("way_id", "lit", "oneway", lit_flag(F.col("lit")).alias("lit_bin"),
                          oneway_flag(F.col("oneway")).alias("oneway_bin"))


# ---------------------------------------------------------------- jobs over a data set folder


def run_road_features_from_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """The road feature table, kept as ``road_features``."""
    features = road_features_from_ways(read_table(spark, base_dir, "road_points"), read_table(spark, base_dir, "ways"))
    return save_table(features, output_dir(spark, "road_features"))


def run_road_features_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return road_features_from_responses(
        read_table(spark, base_dir, "road_points"), read_table(spark, base_dir, "way_responses")
    )


def run_road_features_from_responses_vs_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("road_points", "ways", "way_responses", "way_rechecks")
    return answer_outcomes(*[read_table(spark, base_dir, name) for name in names])


def run_match_points_to_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    points = read_table(spark, base_dir, "road_points")
    ways = read_table(spark, base_dir, "ways").select("way_id", "nodes")
    return ways_within(points, ways, "point_id", DEFAULT_RADIUS_M).select("point_id", "way_id", "distance_m")


def run_crash_way_snap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every located crash with the first way within 51 m of it and that way's name tag.

    The way name travels with the segment pieces, so the crash side is never
    joined on way_id (the hot street's way would hold a tenth of all crashes).
    Crashes stay in place when the piece table is small enough to broadcast.
    """
    crashes = read_table(spark, base_dir, "crash_reports").select("row_id", "latitude", "longitude")
    located = crashes.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
    )
    ways = read_table(spark, base_dir, "ways").select(
        "way_id", "nodes", F.try_element_at("tags", F.lit("name")).alias("way_name")
    )
    return first_way_within(located, ways, "row_id", DEFAULT_RADIUS_M, carry=("way_name",), unmatched=True)


def run_parse_way_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = read_table(spark, base_dir, "way_responses")
    return parse_answers(responses).select("response_id", "point_id", "parsed", "n_elements", "first_way_id", "tags")


def run_maxspeed_kmh(spark: SparkSession, base_dir: str) -> DataFrame:
    values = maxspeed_values(read_table(spark, base_dir, "ways"))
    return values.select("maxspeed", maxspeed_kmh(F.col("maxspeed")).alias("maxspeed_kmh"), "n_ways")


def run_maxspeed_token(spark: SparkSession, base_dir: str) -> DataFrame:
    values = maxspeed_values(read_table(spark, base_dir, "ways"))
    return values.select("maxspeed", maxspeed_token(F.col("maxspeed")).alias("maxspeed_numeric"), "n_ways")


def run_road_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return road_flags(read_table(spark, base_dir, "ways"))


def run_prune_zero_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which numeric feature columns are all zero; the features without them are kept as ``pruned_road_features``."""
    features = run_road_features_from_ways(spark, base_dir)
    pruned = drop_zero_columns(features, exclude=["point_id", "way_id"], keep=[])
    save_table(pruned, output_dir(spark, "pruned_road_features"))
    return zero_column_report(features, exclude=["point_id", "way_id"], keep=[])


def run_coerce_flag_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    features = run_road_features_from_ways(spark, base_dir)
    return features.select(
        "point_id", coerce_flag(F.col("lit_bin")).alias("lit_bin"), coerce_flag(F.col("oneway_bin")).alias("oneway_bin")
    )


def run_lookup_answer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers by (http_status, parsed, has_tags), plus one row for points never answered."""
    responses = parse_answers(read_table(spark, base_dir, "way_responses"))
    outcomes = responses.groupBy(
        "http_status", "parsed", F.col("tags").isNotNull().alias("has_tags")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("point_id").alias("points"))
    points = read_table(spark, base_dir, "road_points").select("point_id")
    asked = responses.select("point_id").distinct()
    never = points.join(asked, "point_id", "left_anti").agg(F.count(F.lit(1)).alias("points")).select(
        F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("boolean").alias("parsed"),
        F.lit(None).cast("boolean").alias("has_tags"),
        F.lit(0).cast("bigint").alias("n"),
        "points",
    )
    return outcomes.unionByName(never)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MAXSPEED_KMH_SQL = """
WITH s AS (SELECT DISTINCT way_id, element_at(tags, 'maxspeed')[1] AS maxspeed FROM ways),
v AS (SELECT maxspeed, count(DISTINCT way_id) AS n_ways FROM s WHERE maxspeed IS NOT NULL GROUP BY maxspeed)
SELECT maxspeed,
       CASE WHEN lower(maxspeed) LIKE '%mph%'
            THEN CAST(round(CAST(nullif(regexp_extract(maxspeed, '[0-9]+'), '') AS DECIMAL(20,0)) * 1.609, 1) AS DOUBLE)
            ELSE CAST(CAST(nullif(regexp_extract(maxspeed, '[0-9]+'), '') AS DECIMAL(20,0)) AS DOUBLE) END AS maxspeed_kmh,
       n_ways
FROM v
"""

MAXSPEED_TOKEN_SQL = """
WITH s AS (SELECT DISTINCT way_id, element_at(tags, 'maxspeed')[1] AS maxspeed FROM ways),
v AS (SELECT maxspeed, count(DISTINCT way_id) AS n_ways FROM s WHERE maxspeed IS NOT NULL GROUP BY maxspeed)
SELECT maxspeed,
       TRY_CAST(list_filter(regexp_split_to_array(maxspeed, '\\s+'), lambda t: regexp_full_match(t, '[0-9]+'))[1] AS INTEGER) AS maxspeed_numeric,
       n_ways
FROM v
"""

ROAD_FLAGS_SQL = """
WITH w AS (SELECT DISTINCT way_id, element_at(tags, 'lit')[1] AS lit, element_at(tags, 'oneway')[1] AS oneway FROM ways)
SELECT way_id, lit, oneway,
       CASE WHEN lit = 'yes' THEN 1 ELSE 0 END AS lit_bin,
       CASE WHEN oneway = 'yes' THEN 1 WHEN oneway = 'no' THEN 0 END AS oneway_bin
FROM w
"""

# Brute force: every point against every segment of every way, no grid.
MATCH_POINTS_TO_WAYS_SQL = """
WITH w AS (SELECT DISTINCT way_id, nodes FROM ways),
seg AS (
  SELECT way_id, nodes[i].lat AS lat1, nodes[i].lon AS lon1, nodes[i + 1].lat AS lat2, nodes[i + 1].lon AS lon2
  FROM w, range(1, len(nodes)) t(i)
),
pairs AS (
  SELECT p.point_id, s.way_id,
         (s.lon1 - p.longitude) * 111195.0 * cos(radians(p.latitude)) AS ax,
         (s.lat1 - p.latitude) * 111195.0 AS ay,
         (s.lon2 - s.lon1) * 111195.0 * cos(radians(p.latitude)) AS dx,
         (s.lat2 - s.lat1) * 111195.0 AS dy
  FROM road_points p, seg s
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
d AS (
  SELECT point_id, way_id, ax, ay, dx, dy,
         CASE WHEN dx * dx + dy * dy > 0 THEN least(1.0, greatest(0.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS t
  FROM pairs
)
SELECT point_id, way_id, min(sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2)) AS distance_m
FROM d GROUP BY point_id, way_id HAVING min(sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2)) <= 51.0
"""

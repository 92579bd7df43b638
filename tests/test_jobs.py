"""Merging, way tags and whole jobs: hand-worked inputs, and totals that have to agree."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crashlake.functions.json import parse_whole_json
from crashlake.functions.speed import maxspeed_token
from crashlake.plans.live import publish, run_accident_etl_run, run_live_message_count
from crashlake.plans.merge import merge_accidents_roads, merge_audit
from crashlake.plans.profile import widen_tags
from crashlake.plans.roads import road_features_from_responses, road_features_from_ways
from crashlake.schemas import MERGED_COLUMNS
from crashlake.sources.tables import read_table
from crashlake.streaming.live import message_count

ROAD_SCHEMA = "point_id long, road_name string, highway string, surface string, lit string, oneway string, maxspeed string, maxspeed_kmh double, lit_bin int, oneway_bin int"


@pytest.fixture
def sides(spark):
    """Four accidents, on a road listed twice, on one listed once, on one without features, and on none."""
    own = [c for c in MERGED_COLUMNS if c not in ROAD_SCHEMA or c == "road_name"]
    names = ["Twice", "Once", "Nowhere", None]
    clean = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "row_id long, road_name string")
    clean = clean.select("*", *[F.lit(None).cast("string").alias(c) for c in own if c not in ("row_id", "road_name")])
    roads = [(9, "Twice", "late"), (3, "Twice", "early"), (5, "Once", "once"), (6, None, "unnamed")]
    features = spark.createDataFrame([(*r, *[None] * 7) for r in roads], ROAD_SCHEMA)
    return clean, features


def test_merge_keeps_every_accident_and_takes_the_first_listed_road(sides):
    rows = {r.row_id: r.highway for r in merge_accidents_roads(*sides).collect()}
    assert rows == {0: "early", 1: "once", 2: None, 3: None}


def test_audit_counts_a_repeated_road_twice(sides):
    audit = merge_audit(*sides).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_unmatched) == (4, 5, 2)
    assert audit.added_columns == sorted(["point_id", "highway", "surface", "lit", "oneway", "maxspeed", "maxspeed_kmh", "lit_bin", "oneway_bin"])


def test_features_come_from_the_first_way_near_or_the_latest_answer(spark):
    points = spark.createDataFrame([(1, "A", 41.0, -87.0), (2, "B", 42.0, -87.0), (3, "C", None, None)], "point_id long, road_name string, latitude double, longitude double")
    line = lambda lat: [(lat, -87.001), (lat, -86.999)]
    ways = [(20, line(41.0), {"highway": "late"}), (10, line(41.0), {"highway": "first"}), (10, line(41.0), {"highway": "first"}), (30, line(50.0), {"highway": "far"})]
    ways = spark.createDataFrame(ways, "way_id long, nodes array<struct<lat: double, lon: double>>, tags map<string, string>")
    rows = road_features_from_ways(points, ways).orderBy("point_id").collect()
    assert [(r.point_id, r.way_id, r.highway) for r in rows] == [(1, 10, "first"), (2, None, None), (3, None, None)]

    body = lambda *elements: json.dumps({"elements": [{"type": "way", "id": i, "tags": t} for i, t in elements]})
    answers = [
        (1, 1, dt.datetime(2024, 1, 1), body((7, {"highway": "old"}))),
        (2, 1, dt.datetime(2024, 1, 2), body((8, {"highway": "new", "maxspeed": "50 mph", "lit": "yes"}), (9, {}))),
        (3, 2, dt.datetime(2024, 1, 1), body((7, {"highway": "old"}))),
        (4, 2, dt.datetime(2024, 1, 1), "<html>busy</html>"),
    ]
    answers = spark.createDataFrame(answers, "response_id long, point_id long, fetched_at timestamp_ntz, body string")
    rows = road_features_from_responses(points, answers).orderBy("point_id").collect()
    assert [(r.way_id, r.highway, r.maxspeed_kmh, r.lit_bin) for r in rows] == [(8, "new", 80.5, 1), (None, None, None, 0), (None, None, None, 0)]


def test_tag_keys_that_differ_in_case_make_a_table(spark, tmp_path):
    schema = "point_id long, road_name string, latitude double, longitude double, maxspeed_numeric int, tags map<string, string>"
    frame = spark.createDataFrame([(1, "a", 0.0, 0.0, 3, {"FIXME": "x", "fixme": "y", "Point_ID": "z"})], schema)
    widen_tags(frame).write.parquet(str(tmp_path / "wide"))
    row = spark.read.parquet(str(tmp_path / "wide")).first()
    assert (row.point_id, row.FIXME, row.tag_fixme, row.tag_Point_ID) == (1, "x", "y", "z")


def test_only_one_whole_json_value_counts(spark):
    good = ['{"a": [1, "]"]}', " 7 ", "null", '"],["', "[1,0]"]
    bad = ["", "1,2", "1] [2", "1,0] [", '1} {"a":2', '{"a":1}x', '{"a":', '{"a":1,"a":2}', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.v for r in df.select("t", parse_whole_json(F.col("t")).cast("string").alias("v"), parse_whole_json(F.col("t")).isNotNull().alias("ok")).where("ok").collect()}
    assert set(got) == set(good) and json.loads(got[good[0]]) == {"a": [1, "]"]}


def test_any_white_space_separates_speed_tokens(spark):
    df = spark.createDataFrame([("30 mph",), ("x 30",), ("30mph",)], "t string")
    assert [r[0] for r in df.select(maxspeed_token(F.col("t"))).collect()] == [30, 30, None]


def test_published_lines_are_the_messages(spark, tmp_path):
    messages = spark.createDataFrame([(0, 1, '{"a": "é"}'), (0, 2, '{"a": null}')], "run_id long, row_id long, value string")
    for _ in range(2):
        publish(messages, str(tmp_path / "topic"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "topic")).collect()) == ['{"a": "é"}'] * 2 + ['{"a": null}'] * 2
    with pytest.raises(ValueError, match="topic"):
        publish(messages, "", kafka_servers="nowhere:1")


def test_message_count_of_an_empty_and_a_full_window(spark, sf0001):
    assert message_count(spark.range(0)).first().message_count == 0
    assert run_live_message_count(spark, sf0001).first().message_count <= 500


def test_batch_run_accounts_for_every_line(spark, sf0001):
    steps = {r.step: r.rows for r in run_accident_etl_run(spark, sf0001).collect()}
    lines = read_table(spark, sf0001, "crash_reports").count()
    assert steps["merged_rows"] == steps["messages_published"] == steps["facts_loaded"] + steps["facts_rejected"] == lines
    assert steps["key_violations"] == 0


def test_the_merge_reads_crash_lines_without_storing_them_clean(spark, sf0001):
    from crashlake.plans.merge import clean_and_features
    from crashlake.sources.tables import read_table

    clean, _ = clean_and_features(spark, sf0001)
    assert set(read_table(spark, sf0001, "crash_reports").inputFiles()) <= set(clean.inputFiles())

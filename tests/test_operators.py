"""Operators on small hand-built tables, checked against brute force or stated rules."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlake.operators.assign import EmptyRoadListError, assign_roads, road_list
from crashlake.operators.columns import MissingColumnsError, require_columns, zero_column_report
from crashlake.operators.dimensions import dim_road, fact_accidents, label_dimensions, new_members, split_accepted, dim_time
from crashlake.operators.geo import METRES_PER_DEGREE, first_way_within, ways_within
from crashlake.operators.numbering import dense_ids, running_total
from crashlake.sources.responses import parse_answers

WAYS_SCHEMA = "way_id bigint, nodes array<struct<lat:double,lon:double>>"


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([(1,)], "crash_hour int")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["crash_hour", "crash_date", "num_units"])
    assert err.value.missing == ["crash_date", "num_units"]


def test_dense_ids_match_a_global_row_number(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10_000_000), 2000)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k bigint, g int")
    got = dense_ids(df, "k", "id", start=1, partition_cols=["g"], buckets=16).toPandas()
    exp = df.withColumn("id", F.row_number().over(Window.partitionBy("g").orderBy("k"))).toPandas()
    assert sorted(map(tuple, got[["k", "id"]].values)) == sorted(map(tuple, exp[["k", "id"]].values))


def test_running_total_with_weights(spark):
    df = spark.createDataFrame([(float(v), w) for v, w in [(1, 2), (5, 1), (3, 4), (9, 1)]], "v double, w bigint")
    got = {r.v: r.upto for r in running_total(df, "v", "upto", weight_col="w", buckets=3).collect()}
    assert got == {1.0: 2, 3.0: 6, 5.0: 7, 9.0: 8}


def test_road_assignment_ignores_partitioning_and_rejects_empty_list(spark):
    points = spark.createDataFrame(
        [(3, "B"), (1, "A"), (2, "B"), (4, None), (5, ""), (6, "a")], "point_id bigint, road_name string"
    )
    roads = road_list(points)
    assert [(r.position, r.road_name) for r in roads.orderBy("position").collect()] == [(0, "A"), (1, "B"), (2, "a")]
    rows = spark.range(500).select(F.col("id").alias("row_id"))
    one = assign_roads(rows.coalesce(1), roads, 3).select("row_id", "road_name").collect()
    seven = assign_roads(rows.repartition(7), roads, 3).select("row_id", "road_name").collect()
    assert sorted(one) == sorted(seven)
    with pytest.raises(EmptyRoadListError):
        assign_roads(rows, roads.limit(0), 0)


def _offset(lat, lon, north_m, east_m):
    return (
        lat + north_m / METRES_PER_DEGREE,
        lon + east_m / (METRES_PER_DEGREE * math.cos(math.radians(lat))),
    )


def test_radius_join_takes_lowest_way_id_and_finds_long_segments(spark):
    lat, lon = 41.6, -87.9
    # way 1: 40 m north, an east-west segment 2 km long (both ends far away)
    a = _offset(lat, lon, 40, -1000)
    b = _offset(lat, lon, 40, 1000)
    # way 2: 5 m south, short segment
    c = _offset(lat, lon, -5, -10)
    d = _offset(lat, lon, -5, 10)
    # way 3: diagonal across many cells, passing 20 m from the second point
    lat2, lon2 = 41.61, -87.9
    e = _offset(lat2, lon2, -800, -800 + 28.28)
    f = _offset(lat2, lon2, 800, 800 + 28.28)
    ways = spark.createDataFrame(
        [
            (1, [{"lat": a[0], "lon": a[1]}, {"lat": b[0], "lon": b[1]}]),
            (2, [{"lat": c[0], "lon": c[1]}, {"lat": d[0], "lon": d[1]}]),
            (2, [{"lat": c[0], "lon": c[1]}, {"lat": d[0], "lon": d[1]}]),
            (3, [{"lat": e[0], "lon": e[1]}, {"lat": f[0], "lon": f[1]}]),
        ],
        WAYS_SCHEMA,
    )
    points = spark.createDataFrame(
        [(1, lat, lon), (2, lat2, lon2), (3, 0.5, 10.0), (4, None, None)], "point_id bigint, latitude double, longitude double"
    )
    best = {r.point_id: (r.way_id, r.distance_m) for r in first_way_within(points, ways, "point_id", 51.0).collect()}
    assert best[1][0] == 1 and abs(best[1][1] - 40) < 0.01
    assert best[2][0] == 3 and abs(best[2][1] - 20) < 0.05
    assert 3 not in best and 4 not in best
    pairs = sorted((r.point_id, r.way_id) for r in ways_within(points, ways, "point_id", 51.0).collect())
    assert pairs == [(1, 1), (1, 2), (2, 3)]


def test_radius_join_equals_brute_force_on_random_data(spark):
    rnd = random.Random(11)
    base_lat, base_lon = 41.62, -87.92
    ways = []
    for w in range(60):
        n = rnd.randint(2, 6)
        lat0, lon0 = base_lat + rnd.uniform(-0.01, 0.01), base_lon + rnd.uniform(-0.01, 0.01)
        nodes = []
        for _ in range(n):
            nodes.append({"lat": lat0, "lon": lon0})
            lat0 += rnd.uniform(-0.003, 0.003)
            lon0 += rnd.uniform(-0.003, 0.003)
        ways.append((w, nodes))
    pts = [(i, base_lat + rnd.uniform(-0.012, 0.012), base_lon + rnd.uniform(-0.012, 0.012)) for i in range(300)]

    def seg_dist(plat, plon, a, b):
        k = METRES_PER_DEGREE
        kx = k * math.cos(math.radians(plat))
        ax, ay = (a["lon"] - plon) * kx, (a["lat"] - plat) * k
        dx, dy = (b["lon"] - a["lon"]) * kx, (b["lat"] - a["lat"]) * k
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else min(1.0, max(0.0, -(ax * dx + ay * dy) / l2))
        return math.hypot(ax + t * dx, ay + t * dy)

    expected = set()
    for pid, plat, plon in pts:
        for wid, nodes in ways:
            d = min(seg_dist(plat, plon, nodes[i], nodes[i + 1]) for i in range(len(nodes) - 1))
            if d <= 51.0:
                expected.add((pid, wid))
    got = ways_within(
        spark.createDataFrame(pts, "point_id bigint, latitude double, longitude double"),
        spark.createDataFrame(ways, WAYS_SCHEMA),
        "point_id",
        51.0,
        broadcast_bytes=0,  # force the shuffled path
    )
    assert {(r.point_id, r.way_id) for r in got.collect()} == expected


def test_zero_column_report(spark):
    df = spark.createDataFrame(
        [(0, 0, "0", 0, 1), (0, None, "0", 0, 2)], "a int, b int, s string, kept int, point_id bigint"
    )
    got = {r.column_name: r.dropped for r in zero_column_report(df, exclude=["point_id"], keep=["kept"]).collect()}
    assert got == {"a": True, "b": False}
    empty = spark.createDataFrame([], "a int")
    assert [r.dropped for r in zero_column_report(empty).collect()] == [False]


# Made-up lookup answers for the test, including broken ones.
ANSWERS = [
    (1, '{"elements": []}'),
    (2, '{"elements": [{"type": "way", "id": 9}]}'),
    (3, '{"elements": [{"type": "way", "id": 7, "tags": {"highway": "primary"}'),
    (4, "<html><body>busy</body></html>"),
    (5, "[1, 2]"),
    (6, None),
    (7, '{"elements": [{"type": "way", "id": 5, "tags": {"name": "V\\u00eda"}}, {"id": 6, "tags": {}}]}'),
]


def test_parse_answers(spark):
    df = spark.createDataFrame(ANSWERS, "response_id bigint, body string")
    got = {r.response_id: r for r in parse_answers(df).collect()}
    assert [got[i].parsed for i in range(1, 8)] == [True, True, False, False, False, False, True]
    assert [got[i].n_elements for i in range(1, 8)] == [0, 1, None, None, None, None, 2]
    assert all(got[i].tags is None for i in range(1, 7))
    assert got[7].tags == {"name": "Vía"} and got[7].first_way_id == 5


MERGED_SCHEMA = (
    "row_id bigint, crash_hour int, crash_day_of_week int, weather_condition string, traffic_control_device string, "
    "first_crash_type string, prim_contributory_cause string, num_units int, most_severe_injury string, "
    "road_name string, crash_year int, crash_month_num int, crash_day int, highway string, surface string, "
    "maxspeed_kmh double, lit_bin int, oneway_bin int"
)


def merged_rows(spark, rows):
    return spark.createDataFrame(rows, MERGED_SCHEMA)


def test_star_keeps_null_attributes_and_orders_ids_by_first_row(spark):
    rows = [
        (1, 10, 2, "B", "T", "C", "X", 1, "I", "r1", 2020, 1, 1, "primary", None, 48.3, 1, None),
        (2, 11, 2, "A", "T", "C", "X", None, "I", "r1", 2020, 1, 1, "primary", None, 48.3, 1, None),
        (3, 12, 2, "B", "T", "C", "X", 2, "I", "r1", 2020, 1, 1, "primary", None, 48.3, 1, 0),
        (4, 24, 2, "B", "T", "C", "X", 2, "I", "r1", 2020, 1, 1, "primary", None, 48.3, 1, 0),
        (5, 3, None, "B", "T", "C", "X", 2, "I", "r1", 2020, 2, 30, "primary", None, 48.3, 1, 0),
    ]
    merged = merged_rows(spark, rows)
    accepted, rejected = split_accepted(merged)
    assert sorted(r.row_id for r in rejected.collect()) == [4, 5]
    labels = label_dimensions(accepted)
    weather = {r.label: r.id for r in labels.where("dimension = 'dim_weather_condition'").collect()}
    assert weather == {"B": 1, "A": 2}
    roads = dim_road(accepted)
    assert roads.count() == 2
    times = dim_time(accepted)
    fact = fact_accidents(accepted, labels, roads, times)
    got = {r.id_fact: r for r in fact.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].road_id == got[2].road_id != got[3].road_id
    assert got[2].num_units is None


def test_new_members_are_exact_and_null_safe(spark):
    existing = spark.createDataFrame([("Vía", None)], "a string, b string")
    cand = spark.createDataFrame([("Vía", None), ("via", None), ("Vía", "x")], "a string, b string")
    got = sorted((r.a, r.b) for r in new_members(cand, existing, ["a", "b"]).collect())
    assert got == [("Vía", "x"), ("via", None)]

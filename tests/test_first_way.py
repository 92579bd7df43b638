from crashlake.operators.geo import first_way_within, radius_pairs

POINTS = "row_id bigint, street string, latitude double, longitude double"
WAYS = "way_id bigint, street string, nodes array<struct<lat: double, lon: double>>"


def test_a_place_with_many_ways_keeps_few_pairs_for_the_first(spark):
    ways = spark.createDataFrame([(i, "a", [(41.6 + i / 1e8, -87.901), (41.6 + i / 1e8, -87.899)]) for i in range(500)], WAYS)
    points = spark.createDataFrame([(i, "a", 41.6 + i / 1e6, -87.9) for i in range(20)], POINTS)
    assert {r.way_id for r in first_way_within(points, ways, "row_id", 51.0).collect()} == {0}
    assert radius_pairs(points, ways, "row_id", 51.0, first_only=True).count() < 100

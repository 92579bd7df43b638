"""Points near ways are counted in their cells, so no row is made for a pair of them."""

import random

from crashlake.operators import near_counts as module
from crashlake.operators.geo import ways_within
from crashlake.operators.near_counts import near_counts

WAYS = "way_id long, road_id long, nodes array<struct<lat: double, lon: double>>"
POINTS = "id long, latitude double, longitude double, flag boolean"


def test_counts_equal_the_pairs_of_the_radius_join(spark, monkeypatch):
    monkeypatch.setattr(module, "_HELD_BITS", 3)
    r = random.Random(5)
    at = lambda: (41 + r.random() / 200, -87 - r.random() / 200)
    ways = [(i, i % 7, [at() for _ in range(4)]) for i in range(40)]
    ways = spark.createDataFrame([*ways, ways[3], (99, 99, [(41.0, None), (41.0, -87.0)]), (98, 98, [(10.0, 5.0)] * 2)], WAYS)
    points = [(i, *at(), r.choice([True, False, None])) for i in range(300)] + [(1000 + i, 41.002, -87.002, True) for i in range(50)]
    points = spark.createDataFrame([*points, (2000, None, -87.0, True), (2001, float("nan"), -87.0, True), (2002, 10.0, 5.0, False)], POINTS)
    pairs = ways_within(points, ways, "id", 51.0).join(points, "id").join(ways.select("way_id", "road_id").distinct(), "way_id")
    for group in ("way_id", "road_id"):
        seen = {(p[group], p.id, bool(p.flag)) for p in pairs.collect()}
        expected = {g: (sum(s[0] == g for s in seen), sum(s[0] == g and s[2] for s in seen)) for g in {s[0] for s in seen}}
        assert {c[group]: (c.points, c.flagged) for c in near_counts(points, ways, 51.0, group).collect()} == expected
    assert near_counts(points.limit(0), ways, 51.0).count() == near_counts(points, ways.limit(0), 51.0).count() == 0

"""Line checks, accidents on their true roads and injury chances.  All crashes are made up for the tests."""

import datetime as dt
import random

import pytest

from crashlake.operators.groups import linked_groups
from crashlake.plans.injury_risk import crash_circumstances, learn_injury_risk, save_model, saved_model, score_injury_risk
from crashlake.plans.validation import fault_counts, with_faults
from crashlake.plans.whole_roads import crashes_by_road, roads_of_ways
from crashlake.schemas import CRASH_COLUMN_TYPES, LABEL_COLUMNS

SCHEMA = ", ".join(f"{name} {kind.simpleString()}" for name, kind in CRASH_COLUMN_TYPES.items())
# A Thursday.
GOOD = {"crash_date": "2020-01-02 15:04:05", "crash_hour": 15, "crash_day_of_week": 5, "num_units": 2} | dict.fromkeys(LABEL_COLUMNS, "CLEAR")


@pytest.fixture(scope="module")
def crashes(spark):
    def make(rows):
        full = [GOOD | {"row_id": i, "crash_record_id": str(i), "ingested_at": dt.datetime(2025, 1, 1)} | r for i, r in enumerate(rows)]
        return spark.createDataFrame([[r.get(c) for c in CRASH_COLUMN_TYPES] for r in full], SCHEMA)

    return make


def test_every_fault_of_a_line_is_named(crashes):
    same = {"crash_record_id": "same", "latitude": 0.0, "report_narrative": None}
    cases = [
        ({}, []),
        ({"crash_hour": 14}, ["hour_differs"]),
        ({"crash_hour": None, "num_units": 0}, ["crash_hour", "num_units"]),
        ({"crash_hour": 24, "crash_day_of_week": 6}, ["crash_hour", "weekday_differs"]),
        ({"crash_date": "02/30/2020 01:00:00 AM", "weather_condition": "  "}, ["crash_date", "weather_condition"]),
        (same, []),
        (same | {"latitude": -0.0}, ["repeated_line"]),
        (same | {"report_narrative": ""}, []),
        (same | {"crash_day_of_week": 8}, ["crash_day_of_week"]),
        (same | {"crash_day_of_week": 8}, ["crash_day_of_week", "repeated_line"]),
    ]
    judged = with_faults(crashes([c for c, _ in cases]).repartition(3))
    assert {r.row_id: r.faults for r in judged.collect()} == {i: f for i, (_, f) in enumerate(cases)}
    assert {r.fault: r.lines for r in fault_counts(judged).collect()}["crash_hour"] == 2


def test_injuries_in_rain_are_learnt_and_the_model_is_kept(spark, crashes, tmp_path):
    random.seed(1)

    def crash(i):
        rain = random.random() < 0.2
        outcome = "FATAL" if rain else "no indication of injury "
        return {
            "crash_date": f"{2018 + i % 3}-05-06 07:08:09",
            "crash_hour": random.randrange(24),
            "weather_condition": "Rain" if rain else random.choice(["CLEAR", "SNOW", None]),
            "most_severe_injury": None if i % 50 == 0 else outcome,
        }

    lines = [crash(i) for i in range(900)]
    # An earlier line of a crash, and one without a date.
    lines += [{"crash_record_id": "5", "ingested_at": dt.datetime(2024, 1, 1), "most_severe_injury": "FATAL"}, {"crash_date": "N/A"}]
    known = crash_circumstances(crashes(lines))
    assert known.count() == 900
    save_model(learn_injury_risk(known.where("crash_year < 2020")), str(tmp_path / "model"))
    scored = score_injury_risk(saved_model(spark, str(tmp_path / "model")), known.where("crash_year = 2020")).collect()
    hurt, unhurt = ([r.p_injury for r in scored if r.injured is case] for case in (True, False))
    assert len(scored) == 300 and min(hurt) > max(unhurt)
    with pytest.raises(ValueError, match="earlier year"):
        learn_injury_risk(known.where("crash_year < 2018"))


def test_long_chains_are_one_group(spark):
    random.seed(2)
    chain = random.sample(range(1000), 400)
    links = list(zip(chain, chain[1:])) + [(2000, 2001), (2001, 2000), (3000, 3000)]
    ids = spark.createDataFrame([(i,) for i in [*chain, 2000, 2001, 3000, 4000]], "id long")
    groups = {r.id: r.group for r in linked_groups(ids, spark.createDataFrame(links, "a long, b long")).collect()}
    assert groups == dict.fromkeys(chain, min(chain)) | {2000: 2000, 2001: 2000, 3000: 3000, 4000: 4000}


def test_a_road_is_all_ways_of_its_name_that_touch(spark, crashes):
    line = lambda lon, lat=41.0: [(lat, lon), (lat, lon + 0.01)]
    ways = [
        (9, line(-87.0), {"name": "Long Rd"}),
        (8, line(-86.99), {"name": "LONG RD "}),
        (8, line(-86.99), {"name": "LONG RD "}),
        (7, line(-86.98), {"name": "long rd"}),
        (6, line(-86.9), {"name": "Long Rd"}),  # too far away
        (5, line(-87.0), {"name": "Short Rd"}),
        (4, line(-87.0), {}),
        (3, [(41.0, None)], {"name": "Long Rd"}),
    ]
    ways = spark.createDataFrame(ways, "way_id long, nodes array<struct<lat: double, lon: double>>, tags map<string, string>")
    roads = roads_of_ways(ways)
    assert {r.way_id: r.road_id for r in roads.collect()} == {9: 7, 8: 7, 7: 7, 6: 6, 5: 5, 4: 4, 3: 3}
    lines = [{"latitude": 41.0, "longitude": -86.99}, {"latitude": 41.0, "longitude": -86.9}, {"latitude": None}]
    rows = {r.road_id: r for r in crashes_by_road(crashes(lines), ways, roads).collect()}
    assert [(rows[i].n_ways, rows[i].crashes) for i in (7, 6, 5, 3)] == [(3, 1), (1, 1), (1, 1), (1, 0)]
    assert rows[7].road_name == "long rd" and rows[7].length_m == pytest.approx(3 * 839.2, rel=1e-3)
    assert rows[3].crashes_per_km is None and rows[7].crashes_per_km == pytest.approx(1000 / rows[7].length_m)

"""Reports over ways, answers, the topic and the saved road list, against small hand-worked inputs."""

import math

import pytest

from crashlake.operators.assign import EmptyRoadListError
from crashlake.plans.delivery import delivery_audit, undelivered
from crashlake.plans.history import apply_lines
from crashlake.plans.listed_roads import accidents_on_listed_roads
from crashlake.plans.roads import answer_outcomes
from crashlake.sources.tables import save_table

WAY = "way_id bigint, nodes array<struct<lat: double, lon: double>>, tags map<string, string>"
ANSWER = "response_id bigint, point_id bigint, fetched_at timestamp_ntz, http_status int, body string"


@pytest.fixture(scope="module")
def ways(spark):
    rows = [
        (7, [(42.0, -87.0), (42.01, -87.0)], {"highway": "primary", "maxspeed": "50"}),
        (7, [(42.0, -87.0), (42.01, -87.0)], {"highway": "primary", "maxspeed": "50"}),
        (8, [(43.0, -87.0)], {}),
    ]
    return spark.createDataFrame(rows, WAY)


def test_answers_are_unasked_failed_same_or_stale(spark, ways):
    points = spark.createDataFrame([(i, 42.005, -87.0) for i in range(1, 6)] + [(6, 1.0, 1.0)],
                                   "point_id bigint, latitude double, longitude double")
    good = '{"elements": [{"type": "way", "id": 7, "tags": {"highway": "primary", "maxspeed": "50"}}]}'
    answers = spark.sql(f"""select * from values
        (1L, 1L, timestamp_ntz'2020-01-01', 200, '{good}'),
        (2L, 2L, timestamp_ntz'2020-01-01', 200, '{good}'),
        (3L, 3L, timestamp_ntz'2020-01-01', 200, '{good.replace("50", "60")}'),
        (4L, 4L, timestamp_ntz'2020-01-01', 200, '<html>'),
        (6L, 6L, timestamp_ntz'2020-01-01', 200, '{{"elements": []}}')""").toDF(*[c.split()[0] for c in ANSWER.split(", ")])
    rechecks = spark.sql("select 9L, 2L, timestamp_ntz'2019-01-01', 504, cast(null as string)").toDF(*answers.columns)
    got = {r.point_id: tuple(r)[1:] for r in answer_outcomes(points, ways, answers, rechecks).collect()}
    assert got == {1: (7, 7, "same"), 2: (None, 7, "failed"), 3: (7, 7, "stale"), 4: (None, 7, "failed"),
                   5: (None, 7, "unasked"), 6: (None, None, "same")}


def test_each_run_is_audited_against_the_crash_table(spark):
    log = spark.createDataFrame([(0, 1), (0, 1), (0, 9), (0, None), (1, 2), (None, 3)], "run_id bigint, row_id bigint")
    crashes = spark.createDataFrame([(1,), (2,), (3,)], "row_id bigint")
    got = {tuple(r) for r in delivery_audit(log, crashes).collect()}
    assert got == {(0, 4, 1, 1, 1, 2), (1, 1, 1, 0, 0, 2), (None, 1, 1, 0, 0, 2)}
    assert {tuple(r) for r in undelivered(log, crashes).collect()} == {(0, 2), (0, 3), (1, 1), (1, 3), (None, 1), (None, 2)}


def test_saved_road_list_serves_later_runs(spark, ways, tmp_path):
    crashes = spark.range(40).withColumnRenamed("id", "row_id")
    with pytest.raises(EmptyRoadListError):
        accidents_on_listed_roads(spark, str(tmp_path / "none"), crashes, ways)
    listed = [(1, "main", 42.005, -87.0), (2, "", 1.0, 1.0), (3, None, 1.0, 1.0), (4, "main", 1.0, 1.0), (5, "oak", None, None)]
    save_table(spark.createDataFrame(listed, "rank int, road_name string, latitude double, longitude double"),
               str(tmp_path / "road_list"))
    got = accidents_on_listed_roads(spark, str(tmp_path), crashes, ways)
    assert got.count() == 40
    assert {(r.road_name, r.way_id, r.maxspeed_kmh) for r in got.collect()} == {("main", 7, 50.0), ("oak", None, None)}


def test_late_and_repeated_lines_give_the_same_history(spark, tmp_path):
    lines = spark.sql("""select * from values
        ('a', 1L, timestamp_ntz'2020-01-01', 'NONE', 1, ''), ('a', 2L, timestamp_ntz'2020-01-02', 'NONE', 1, ''),
        ('a', 3L, timestamp_ntz'2020-01-03', 'NONE', 1, null), ('a', 4L, timestamp_ntz'2020-01-04', 'NONE', 2, null)
        as t(crash_record_id, row_id, ingested_at, most_severe_injury, num_units, street_name)""")
    once = apply_lines(spark, str(tmp_path / "once"), lines).collect()
    assert [(r.version, r.row_id) for r in sorted(once)] == [(1, 1), (2, 3), (3, 4)]
    for ids in ("(4, 1)", "(4, 2)", "(3)"):
        late = apply_lines(spark, str(tmp_path / "late"), lines.where(f"row_id in {ids}"))
    assert sorted(late.collect(), key=lambda r: r.version) == sorted(once, key=lambda r: r.version)

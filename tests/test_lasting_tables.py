"""Tables that later batches and later processes continue, and inputs at the edges of the map."""

from pyspark.sql import functions as F

from crashlake.operators.geo import first_way_within
from crashlake.operators.upsert import latest_versions
from crashlake.plans import current
from crashlake.plans.current import CurrentCrashes, run_upsert_current_crashes
from crashlake.plans.history import run_crash_version_history
from crashlake.plans.incremental import run_upsert_label_dimensions
from crashlake.plans.live import run_stream_star_append
from crashlake.plans.profile import profile_frame, table_shape
from crashlake.plans.shared import shared_table
from crashlake.session import OUTPUT_SETTING
from crashlake.sources import tables
from crashlake.sources.fs import current_parts, current_path, set_current
from crashlake.sources.tables import extend_table, read_table, save_table, saved_table


def test_the_latest_saved_table_is_current(spark, tmp_path):
    root = str(tmp_path / "numbers")
    assert saved_table(spark, root) is None
    for n in (3, 11):
        save_table(spark.range(n), root)
    assert saved_table(spark, root).count() == 11
    for k in range(12):
        set_current(spark, root, f"v{k}")
    assert current_path(spark, root) == f"{root}/v11"


def test_extended_table_holds_all_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    root = str(tmp_path / "numbers")
    parts = []
    for n in range(4):
        got = extend_table(spark.range(n, n + 1), root)
        assert sorted(r.id for r in got.collect()) == list(range(n + 1))
        parts.append(len(current_parts(spark, root)))
    assert parts == [1, 2, 1, 2]


def test_crash_table_of_many_batches(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "MAX_PARTS", 2)
    lines = read_table(spark, sf0001, "crash_reports")
    for rest in (3, 0, 1, 0, 2):
        table = current.CurrentCrashes(spark, str(tmp_path)).apply(lines.where(f"row_id % 4 = {rest}"))
    assert sorted(table.collect()) == sorted(latest_versions(lines, **current.VERSIONS).collect())


def test_shared_tables_follow_their_sources(spark, tmp_path):
    numbers = str(tmp_path / "numbers.parquet")
    build = lambda: spark.read.parquet(numbers)
    for n in (3, 3, 5):
        spark.range(n).write.mode("overwrite").parquet(numbers)
        paths = {tuple(shared_table(spark, str(tmp_path), "copy", build).inputFiles()) for _ in range(2)}
        assert len(paths) == 1
        assert shared_table(spark, str(tmp_path), "copy", build).count() == n


def test_reopened_crash_table_continues(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "crash_reports")
    for half in (0, 1, 1):
        table = CurrentCrashes(spark, str(tmp_path / "current")).apply(lines.where(f"row_id % 2 = {half}"))
    assert table.count() == lines.select("crash_record_id").distinct().count()
    assert table.agg(F.sum("n_lines")).first()[0] == lines.count()


def test_ways_match_at_any_latitude(spark):
    places = [(1, 86.0, 10.0), (2, 89.95, 10.0), (3, -88.0, -170.0), (4, 42.0, -87.6), (5, float("nan"), 0.0)]
    points = spark.createDataFrame(places, "point_id bigint, latitude double, longitude double")
    # Each way runs 30 m north of its point.
    ways = [(p, [(lat + 30 / 111195, lon - 0.0001), (lat + 30 / 111195, lon + 0.0001)]) for p, lat, lon in places]
    ways = spark.createDataFrame(ways, "way_id bigint, nodes array<struct<lat: double, lon: double>>")
    for limit in (0, 1 << 20):
        got = first_way_within(points, ways, "point_id", 51.0, broadcast_bytes=limit).collect()
        assert {(r.point_id, r.way_id, round(r.distance_m)) for r in got} == {(p, p, 30) for p in (1, 2, 3, 4)}
        every = first_way_within(points, ways.where("way_id > 1"), "point_id", 51.0, broadcast_bytes=limit, unmatched=True)
        assert {(r.point_id, r.way_id) for r in every.collect()} == {(1, None), (2, 2), (3, 3), (4, 4), (5, None)}
        # 30 m from the ways, but out of reach.
        far = first_way_within(points, ways, "point_id", 29.0, broadcast_bytes=limit, unmatched=True)
        assert {tuple(r) for r in far.collect()} == {(p, None, None) for p in range(1, 6)}


def test_profile_frame_takes_any_number_of_tags_and_clashing_keys(spark):
    points = spark.createDataFrame([(1, "Main", 42.0, -87.6)], "point_id bigint, road_name string, latitude double, longitude double")
    tags = {"latitude": "a", "tag_latitude": "b"} | {f"k{i}": "x" for i in range(10_001)}
    ways = spark.createDataFrame(
        [(1, [(42.0, -87.6), (42.0, -87.5)], tags)],
        "way_id bigint, nodes array<struct<lat: double, lon: double>>, tags map<string, string>",
    )
    frame = profile_frame(points, ways)
    got = frame.first()["tags"]
    assert (got["tag_tag_latitude"], got["tag_latitude"], len(got)) == ("a", "b", 10_003)
    shape = table_shape(frame)
    assert shape.count() == 10_007 == shape.first()["n_columns"]


def test_jobs_continue_what_the_output_folder_holds(spark, sf0001, tmp_path):
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        first = [job(spark, sf0001).collect() for job in (run_upsert_current_crashes, run_crash_version_history)]
        again = [job(spark, sf0001).collect() for job in (run_upsert_current_crashes, run_crash_version_history)]
        assert [sorted(rows, key=str) for rows in first] == [sorted(rows, key=str) for rows in again]
        assert run_upsert_label_dimensions(spark, sf0001).where("is_new").count() > 0
        assert run_upsert_label_dimensions(spark, sf0001).where("is_new").count() == 0
        assert run_stream_star_append(spark, sf0001).count() > 0
        assert run_stream_star_append(spark, sf0001).count() == 0
    finally:
        spark.conf.unset(OUTPUT_SETTING)

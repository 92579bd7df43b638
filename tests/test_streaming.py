"""Topic decoding, the live window across batches and restarts, and stream-equals-batch checks."""

import json
import os
import tempfile

import pytest

from crashlake.operators.upsert import fresh_lines, latest_versions, merge_changes
from crashlake.operators.dimensions import label_members
from crashlake.plans.cleaning import clean_accidents, load_road_list
from crashlake.plans.current import VERSIONS
from crashlake.plans.incremental import upsert_labels
from crashlake.plans.live import run_stream_clean_accidents
from crashlake.schemas import REQUIRED_CRASH_COLUMNS
from crashlake.session import OUTPUT_SETTING
from crashlake.sources.tables import read_table
from crashlake.streaming.clean_stream import CLEAN_STREAM_COLUMNS, start_clean_stream
from crashlake.streaming.ingest import MessageIngest
from crashlake.streaming.live import latest_by_offset, panels
from crashlake.streaming.messages import decode_messages, encode_messages

MSG_SCHEMA = "msg_offset bigint, topic_partition int, broker_ts timestamp_ntz, value binary"


def payload(row_id, **kw):
    body = {"run_id": 0, "row_id": row_id, "crash_hour": 5, "weather_condition": "CLEAR"}
    body.update(kw)
    return json.dumps(body).encode()


def messages(spark, values, start=0):
    import datetime as dt

    rows = [(start + i, 0, dt.datetime(2020, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_decode_accepts_integral_floats_and_rejects_bad_messages(spark):
    # Made-up payloads for the test, including deliberately corrupted bytes.
    values = [
        payload(1, num_units=2.0),
        payload(2, num_units=2.5),
        payload(3, crash_hour="7"),
        b"\xff\xfe",
        b'{"a":',
        b"7",
        b"",
        b"null",
        payload(4, extra="x" * 5000),
        payload(5, maxspeed_kmh=48),
        json.dumps({"row_id": 6}).encode(),
    ]
    got = {r.msg_offset: r for r in decode_messages(messages(spark, values)).collect()}
    good = sorted(o for o, r in got.items() if r.reason is None)
    assert good == [0, 8, 9, 10]
    assert got[0].num_units == 2 and got[9].maxspeed_kmh == 48.0 and got[10].crash_hour is None
    assert all(got[o].reason for o in [1, 2, 3, 4, 5, 6, 7])


def test_encode_round_trips_with_explicit_nulls(spark):
    df = spark.createDataFrame([(1, None, float("nan"))], "row_id bigint, road_name string, maxspeed_kmh double")
    value = encode_messages(df, 3).first().value
    assert json.loads(value) == {"run_id": 3, "row_id": 1, "road_name": None, "maxspeed_kmh": None}


def test_live_window_survives_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="live-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    payloads = [payload(i, weather_condition=["CLEAR", "RAIN", " snow"][i % 3]) for i in range(1001)]
    # Arrival out of order: the later offsets land first.
    for k, (lo, hi) in enumerate([(600, 1001), (0, 300), (300, 600)]):
        messages(spark, payloads[lo:hi], start=lo).write.parquet(os.path.join(src, f"part{k}"))
    ing = MessageIngest(spark, os.path.join(root, "state"))
    reader = spark.readStream.schema(MSG_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    ing.run(reader.parquet(src))
    window = ing.window.window()
    assert window.count() == 500
    batch = latest_by_offset(messages(spark, payloads), 500)
    assert sorted(r.msg_offset for r in window.collect()) == sorted(r.msg_offset for r in batch.collect())
    # A restart with nothing new changes nothing and repeats no row.
    ing.run(reader.parquet(src))
    assert ing.log().count() == 1001
    got = {(r.panel, r.value): r.n for r in panels(ing.window.window()).collect()}
    assert sum(n for (p, _), n in got.items() if p == "weather_condition") == 500


def test_small_windows(spark):
    for n in [0, 499]:
        df = messages(spark, [payload(i) for i in range(n)])
        assert latest_by_offset(df, 500).count() == n


def test_current_crashes_merge_is_order_free_and_idempotent(spark, sf0001):
    lines = read_table(spark, sf0001, "crash_reports")
    once = latest_versions(lines, **VERSIONS)
    a = lines.where("row_id % 2 = 0")
    b = lines.where("row_id % 2 = 1")
    changes = latest_versions(b, **VERSIONS)
    for applied, batch in ((b, a), (lines, a)):
        changes = changes.unionByName(latest_versions(fresh_lines(applied, batch, "row_id"), **VERSIONS))
    assert sorted(merge_changes(changes, **VERSIONS).collect()) == sorted(once.collect())


def test_label_upsert_rerun_adds_nothing(spark, sf0001):
    crashes = read_table(spark, sf0001, "crash_reports")
    roads, n = load_road_list(spark, sf0001)
    cands = label_members(clean_accidents(crashes, roads, n))
    known = read_table(spark, sf0001, "known_labels")
    first = upsert_labels(known, cands)
    ids = [r.label_id for r in first.collect()]
    assert len(ids) == len(set(ids))
    assert first.where("is_new").count() > 0
    again = upsert_labels(first.select("label_id", "dimension", "label"), cands)
    assert again.where("is_new").count() == 0


def test_stream_clean_equals_batch_clean_after_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="clean-")
    src = os.path.join(root, "src")
    crashes = read_table(spark, sf0001, "crash_reports")
    crashes.repartition(4).write.parquet(src)
    roads, n = load_road_list(spark, sf0001)
    reader = spark.readStream.schema(crashes.schema).option("maxFilesPerTrigger", 1)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    start_clean_stream(spark, reader.parquet(src), roads, n, out, ck).awaitTermination()
    start_clean_stream(spark, reader.parquet(src), roads, n, out, ck).awaitTermination()
    streamed = spark.read.parquet(out).select(*CLEAN_STREAM_COLUMNS)
    batch = clean_accidents(crashes, roads, n).select(*CLEAN_STREAM_COLUMNS)
    assert streamed.count() == crashes.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_files_that_are_there_are_cleaned_in_one_batch(spark, tmp_path):
    lines = [(i, "01/02/2020 03:00:00 PM", 15, 5, *["CLEAR"] * 4, 2, "FATAL") for i in range(40)]
    crashes = spark.createDataFrame(lines, ["row_id", *REQUIRED_CRASH_COLUMNS]).repartition(4)
    crashes.write.parquet(f"{tmp_path}/crash_reports.parquet")
    spark.createDataFrame([(1, "Main St")], "point_id long, road_name string").write.parquet(f"{tmp_path}/road_points.parquet")
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        assert run_stream_clean_accidents(spark, str(tmp_path)).where("road_name = 'Main St'").count() == 40
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    assert [f for f in os.listdir(f"{tmp_path}/clean-stream/checkpoint/commits") if not f.startswith(".")] == ["0"]


def test_a_topic_table_is_read_as_one_file_and_as_a_folder(spark, sf0001, tmp_path):
    from crashlake.plans.live import run_ingest_message_stream
    from crashlake.sources.tables import read_table

    messages = read_table(spark, sf0001, "crash_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "crash_messages.parquet"))
    from_file, from_folder = (run_ingest_message_stream(spark, p) for p in (sf0001, str(tmp_path)))
    assert from_file.count() == from_folder.count() > 0


@pytest.mark.parametrize(
    "payload, plain",
    [
        ('{"crash_hour": 2, "crash_year": 2020.0, "surface": null, "maxspeed_kmh": 48.28, "road_name": "a: STRING, b"}', True),
        ('{"crash_hour": 2.5}', False),
        ('{"crash_hour": "2"}', False),
        ('{"crash_hour": 1234567890123456789012.0}', False),
        ('{"crash_hour": 2, "unknown": 1}', False),
        ("[1]", False),
    ],
)
def test_plain_messages_are_known_by_the_types_of_their_fields(spark, payload, plain):
    """The messages are made up for the test."""
    from crashlake.streaming.messages import _PLAIN_OBJECT

    row = spark.createDataFrame([(payload,)], "value string").selectExpr("schema_of_variant(parse_json(value)) as type")
    assert row.where(row.type.rlike(_PLAIN_OBJECT)).count() == plain


def test_whole_numbers_out_of_range_are_rejected(spark):
    """The messages are made up for the test."""
    values = ["2147483647", "2147483648", "-2147483649", "2147483648.0", "12345678901234567890", "7.0"]
    messages = spark.createDataFrame([(i, f'{{"num_units": {v}}}'.encode()) for i, v in enumerate(values)], "msg_offset long, value binary")
    got = {r.msg_offset: (r.reason, r.num_units) for r in decode_messages(messages).collect()}
    wrong = ("wrong type for field num_units", None)
    assert got == {0: (None, 2147483647), 1: wrong, 2: wrong, 3: wrong, 4: wrong, 5: (None, 7)}

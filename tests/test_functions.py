"""Column functions on small hand-built inputs, odd values included."""

import hashlib

import pytest
from pyspark.sql import functions as F

from crashlake.functions.dates import hour_timestamp, parse_crash_timestamp
from crashlake.functions.flags import coerce_flag, lit_flag, oneway_flag
from crashlake.functions.hashing import seeded_hash
from crashlake.functions.labels import normalize_label
from crashlake.functions.speed import maxspeed_kmh, maxspeed_token
from crashlake.functions.text import fold_name, fold_text


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


SPEEDS = [
    ("50", 50.0, 50),
    ("30 mph", 48.3, 30),
    ("30 MPH", 48.3, 30),
    ("25mph", 40.2, None),
    ("50 mph", 80.5, 50),
    ("50;30", 50.0, None),
    ("30.5 mph", 48.3, None),
    ("40 km/h", 40.0, 40),
    ("none", None, None),
    ("", None, None),
    (None, None, None),
    ("١٢ mph", None, None),  # Arabic-Indic digits are not ASCII digits
]


def test_speed_parsers(spark):
    df = one_col(spark, [s for s, _, _ in SPEEDS])
    got = df.select("v", maxspeed_kmh(F.col("v")).alias("k"), maxspeed_token(F.col("v")).alias("t")).collect()
    assert [(r.v, r.k, r.t) for r in got] == SPEEDS


def test_flags(spark):
    df = one_col(spark, ["yes", "Yes", "24/7", None, "no", "-1"])
    got = df.select(lit_flag(F.col("v")).alias("l"), oneway_flag(F.col("v")).alias("o")).collect()
    assert [r.l for r in got] == [1, 0, 0, 0, 0, 0]
    assert [r.o for r in got] == [1, None, None, None, 0, None]


def test_coerce_flag_turns_null_and_text_into_zero(spark):
    df = one_col(spark, ["1", "0", None, "x", "2.0"])
    assert [r[0] for r in df.select(coerce_flag(F.col("v"))).collect()] == [1, 0, 0, 0, 2]


def test_normalize_label_is_idempotent_and_never_blank(spark):
    values = [" rain ", "\tSnow", "  ", None, " clear\n", "a  b", ""]
    df = one_col(spark, values).select(normalize_label(F.col("v")).alias("n"))
    once = [r.n for r in df.collect()]
    assert once == ["RAIN", "SNOW", "NAN", "NAN", "CLEAR", "A  B", "NAN"]
    twice = [r[0] for r in df.select(normalize_label(F.col("n"))).collect()]
    assert twice == once


def test_parse_crash_timestamp(spark):
    import datetime as dt

    values = [
        "7/9/2023 1:00:00 PM",
        "02/30/2023 01:00:00 PM",
        "junk",
        " 01/01/2017 04:12:54 PM ",
        "2021-04-19 12:25:00",
        "12/31/1899",
        "12/01/2020 12:00:00 AM",
        "1/1/2020 13:00:00 PM",
        None,
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_crash_timestamp(F.col("v"))).collect()]
    assert got == [
        dt.datetime(2023, 7, 9, 13),
        None,
        None,
        dt.datetime(2017, 1, 1, 16, 12, 54),
        dt.datetime(2021, 4, 19, 12, 25),
        None,
        dt.datetime(2020, 12, 1, 0, 0),
        None,
        None,
    ]


def test_hour_timestamp_rejects_hour_24_and_missing_parts(spark):
    df = spark.createDataFrame([(2023, 1, 2, 24), (None, 1, 2, 3), (2023, 2, 29, 1), (2024, 2, 29, 23)], "y int, m int, d int, h int")
    got = [r[0] for r in df.select(hour_timestamp(F.col("y"), F.col("m"), F.col("d"), F.col("h"))).collect()]
    assert got[:3] == [None, None, None] and got[3].hour == 23


def test_seeded_hash_matches_md5(spark):
    ids = [0, 1, 100000001, 987654321012]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "v bigint").select(seeded_hash(F.col("v"), 42)).collect()]
    assert got == [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) for i in ids]


@pytest.mark.parametrize(
    "raw,folded", [("Vía Ñuñoa", "via nunoa"), ("ﬁn", "fin"), ("Łódź", "łodz"), (None, None), (" X ", " x ")]
)
def test_fold_name(spark, raw, folded):
    got = one_col(spark, [raw]).select(fold_name(F.col("v"))).first()[0]
    assert got == folded
    if folded is not None:
        assert fold_text(folded) == folded


def test_numbers_and_times_at_their_limits(spark):
    from crashlake.functions.dates import parse_crash_timestamp
    from crashlake.functions.flags import coerce_flag
    from crashlake.functions.json import parse_whole_json
    from crashlake.functions.speed import maxspeed_kmh

    def values(function, *texts):
        frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
        return [r[0] for r in frame.orderBy("i").select(function(F.col("c"))).collect()]

    assert values(maxspeed_kmh, "1" + "0" * 21, "1" + "0" * 21 + " mph", "50 mph") == [1e21, 1.609e21, 80.5]
    assert values(coerce_flag, "NaN", "1e20", "1", None, "yes") == [0, 0, 1, 0, 0]
    assert values(lambda c: parse_crash_timestamp(c).isNull(), "2020-01-02 03:04:60", "1/2/2020 3:04:59 PM") == [True, False]
    junk = ['{"a":1} junk', '{"a":1}{}', '{"a":1}],[', '{"a":1},"x":2', '{"a":1', ' {"a":[1]} ', "7"]
    assert values(lambda c: parse_whole_json(c).isNotNull(), *junk) == [False] * 5 + [True] * 2

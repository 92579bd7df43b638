"""Profile statistics against pandas computed on the same small frames."""

import math

import numpy as np
import pandas as pd

from crashlake.operators.profile import histogram, numeric_summary, pairwise_correlations, stack_columns
from crashlake.plans.profile import (
    describe_categorical,
    duplicate_rows,
    null_counts,
    top_complete_roads,
    top_tag_values,
)

FRAME_SCHEMA = "point_id bigint, road_name string, latitude double, longitude double, maxspeed_numeric int, tags map<string,string>"


def frame(spark):
    rows = [
        (1, "a", 1.0, 5.0, 30, {"highway": "x", "lit": "yes"}),
        (2, "a", 1.0, 5.0, 30, {"lit": "yes", "highway": "x"}),
        (3, "b", 2.0, 4.0, None, {}),
        (4, None, None, None, 50, {"highway": "y", "note": None}),
        (5, "c", 4.0, 1.0, 20, {"highway": "y"}),
        (6, "", 4.0, 1.0, 20, {"highway": None}),
    ]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_numeric_summary_matches_pandas(spark):
    rng = np.random.default_rng(5)
    vals = [float(v) for v in rng.integers(0, 7, 101)] + [None]
    df = spark.createDataFrame([(v, 3.0) for v in vals], "x double, const double")
    got = {r.column_name: r for r in numeric_summary(stack_columns(df, ["x", "const"], "double"), ["x", "const"]).collect()}
    s = pd.Series([v for v in vals if v is not None])
    r = got["x"]
    assert r["count"] == len(s)
    assert math.isclose(r["mean"], s.mean()) and math.isclose(r["std"], s.std())
    for k, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
        assert math.isclose(r[k], s.quantile(q)), (k, r[k], s.quantile(q))
    assert got["const"]["std"] == 0.0 and got["const"]["p50"] == 3.0


def test_numeric_summary_of_an_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = numeric_summary(stack_columns(df, ["x"], "double"), ["x"]).first()
    assert r["count"] == 0 and r["mean"] is None and r["p25"] is None


def test_histogram_of_a_constant_column(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    rows = histogram(df, "v", 7.0, 7.0, 10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r.n for r in rows) == 2
    assert rows[0].lower == 6.5 and math.isclose(rows[-1].upper, 7.5)


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0.5, 5, 10]], "v double")
    got = {r.bin: r.n for r in histogram(df, "v", 0.0, 10.0).collect()}
    assert got[1] == 2 and got[6] == 1 and got[10] == 1 and sum(got.values()) == 4


def test_correlations_match_pandas_and_are_null_for_constant_or_empty(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(41.6, 0.01, 50)
    b = a * 2 + rng.normal(0, 0.001, 50)
    rows = [(float(x), float(y), 1.0, None) for x, y in zip(a, b)]
    rows[3] = (None, rows[3][1], 1.0, None)
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.column_a, r.column_b): r.corr for r in pairwise_correlations(df, ["a", "b", "c", "d"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c", "d"]).astype(float)
    assert math.isclose(got[("a", "b")], pdf["a"].corr(pdf["b"]), rel_tol=1e-9)
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("d", "a")] is None
    assert len(got) == 16


def test_frame_statistics(spark):
    f = frame(spark)
    nulls = {r.column_name: r.null_count for r in null_counts(f).collect()}
    assert nulls == {"road_name": 1, "latitude": 1, "longitude": 1, "maxspeed_numeric": 1, "highway": 2, "lit": 4, "note": 6}
    assert duplicate_rows(f).first().duplicate_rows == 1
    cat = {r.column_name: r for r in describe_categorical(f).collect()}
    assert (cat["highway"]["count"], cat["highway"]["unique"], cat["highway"]["top"], cat["highway"]["freq"]) == (4, 2, "x", 2)
    assert cat["road_name"]["top"] == "a" and cat["note"]["count"] == 0 and cat["note"]["top"] is None
    top = top_tag_values(f).where("column_name = 'lit'").orderBy("rank").collect()
    assert [(r.value, r.n) for r in top] == [(None, 4), ("yes", 2)]
    best = top_complete_roads(f, 2).collect()
    assert [r.point_id for r in best] == [1, 2] and [r.rank for r in best] == [1, 2]

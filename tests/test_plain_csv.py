"""The accidents and roads in these files are made up for the tests."""

import pytest

from crashlake.operators.columns import MissingColumnsError
from crashlake.plans.plain_csv import merge_plain_csv
from crashlake.schemas import REQUIRED_CRASH_COLUMNS

HEADER = ",".join(REQUIRED_CRASH_COLUMNS)
CRASHES = [
    '1/2/2020 3:04:05 PM,15,5,clear ,SIGNAL,REAR END,NA,2,"FATAL"',
    "not a date,x,,,,,,,",
    '2021-03-04 05:06:07,5,5,"rain\n",SIGNAL,ANGLE,SPEED,1,NONE',
]
WAYS = [(7, [(41.0, -87.0), (41.001, -87.0)], {"highway": "primary", "maxspeed": "30 mph", "lit": "yes"})]


@pytest.fixture
def ways(spark):
    return spark.createDataFrame(WAYS, "way_id long, nodes array<struct<lat: double, lon: double>>, tags map<string, string>")


def write(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    return str(folder)


def test_rows_keep_their_ids_however_the_files_are_cut(spark, ways, tmp_path):
    roads = write(tmp_path / "roads", {"r.csv": "road_name,latitude,longitude\nMain St,41.0005,-87.0\n"})
    one = write(tmp_path / "one", {"a.csv": "\n".join([HEADER, *CRASHES])})
    many = write(tmp_path / "many", {f"{i}.csv": f"{HEADER}\n{c}\n" for i, c in enumerate(CRASHES)})
    rows = [sorted(merge_plain_csv(spark, path, roads, ways).collect()) for path in (one, many, one)]
    assert rows[0] == rows[1] == rows[2]
    first, second, third = rows[0]
    assert (first.row_id, first.crash_year, first.crash_hour, first.weather_condition, first.prim_contributory_cause) == (1, 2020, 15, "CLEAR", "NAN")
    assert (second.row_id, second.crash_year, second.crash_hour, second.num_units) == (2, None, None, None)
    assert (third.row_id, third.weather_condition, third.crash_day) == (3, "RAIN", 4)
    assert {(r.road_name, r.highway, r.lit_bin, round(r.maxspeed_kmh)) for r in rows[0]} == {("Main St", "primary", 1, 48)}


def test_every_missing_column_is_named(spark, ways, tmp_path):
    path = write(tmp_path / "bad", {"a.csv": "crash_date,crash_hour\n1/2/2020,3\n"})
    with pytest.raises(MissingColumnsError) as error:
        merge_plain_csv(spark, path, path, ways)
    assert error.value.missing == REQUIRED_CRASH_COLUMNS[2:]

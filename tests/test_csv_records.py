"""The CSV texts are made up for the tests."""

import csv
import io
import random

import pytest

from crashlake.sources.csv_records import read_numbered_csv


@pytest.fixture
def cut_finely(spark):
    """Tasks read a few hundred bytes each, and pass on a few lines at a time."""
    small = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def random_records(n):
    random.seed(n)
    bits = ['"', ",", "\n", "\r\n", "word", " ", "é", "\n\n", '""', "x" * 40, "'"]
    return [[str(i), "".join(random.choices(bits, k=random.randint(1, 12))), random.choice(["", "NA", "end"])] for i in range(n)]


def as_csv(header, records, end="\n"):
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerows([header, *records])
    return out.getvalue()


def read(spark, folder):
    rows = read_numbered_csv(spark, str(folder), "n").select("n", "id", "text", "mark").orderBy("n").collect()
    return [(r.n, [r.id, r.text or "", r.mark or ""]) for r in rows]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("files", [1, 4])
def test_many_tasks_read_what_one_would(spark, tmp_path, cut_finely, files, end):
    records = random_records(200)
    for i in range(files):
        share = records[i * 200 // files : (i + 1) * 200 // files]
        (tmp_path / f"part-{i}.csv").write_text(as_csv(["id", "text", "mark"], share, end), newline="")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert read(spark, tmp_path) == list(enumerate(records, 1))


def test_one_field_over_many_blocks_and_blank_lines(spark, tmp_path, cut_finely):
    long = "line\n" * 500
    text = "\n\n" + as_csv(["id", "text", "mark"], [["1", long, "a"]]) + "\n\r\n" + '2,"b\nc",d\n\n3,e,f'
    (tmp_path / "a.csv").write_text(text, newline="")
    assert read(spark, tmp_path) == [(1, ["1", long, "a"]), (2, ["2", "b\nc", "d"]), (3, ["3", "e", "f"])]


def test_each_file_has_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿id,text,mark\n1,a,b\n")
    (tmp_path / "b.csv").write_text("mark,id,text\n")
    (tmp_path / "c d.csv").write_text("mark,id,text\ny,2,x\n")
    (tmp_path / "e.csv").write_text("id,text\n3,z\n")
    assert read(spark, tmp_path) == [(1, ["1", "a", "b"]), (2, ["2", "x", "y"]), (3, ["3", "z", ""])]


def test_files_without_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(ValueError, match="header"):
        read_numbered_csv(spark, str(tmp_path), "n")

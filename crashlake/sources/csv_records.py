"""Records of header CSV files, numbered in file order and read by many tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a file can't
tell whether a line begins a record.  The files are therefore read twice.  First, every
block counts its quotes, and its records for both cases; running over the blocks, these
counts tell where each one stands.  Then all blocks put their records together at once.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.session import written

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ChangedFilesError(RuntimeError):
    """Raised when files change, or are cut otherwise, between the two times they are read."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines without their final \\n, with their file and where the block begins that a task reads."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Array]]:
    """Neighbouring lines of one block, and the block: its values of the columns but for the line."""
    keys = [batch.column(i) for i in range(1, batch.num_columns)]
    changed = np.zeros(batch.num_rows, bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    firsts = np.flatnonzero(changed).tolist()
    for lo, hi in zip(firsts, [*firsts[1:], batch.num_rows]):
        yield tuple(key[lo].as_py() for key in keys), batch.column(0)[lo:hi]


def _cut(lines: pa.Array, inside: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Where records begin and end among lines of which the first is ``inside`` a field (1) or not (0).

    Also how many lines belong to a record that began before, and whether the last line
    leaves a field open.  Blank lines between records are none.
    """
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
    after = (quotes.cumsum() + inside) & 1
    filled = pc.invert(pc.is_in(lines, pa.array(["", "\r"]))).to_numpy(zero_copy_only=False)
    begins = np.flatnonzero((np.concatenate([[inside], after[:-1]]) == 0) & filled)
    closed = np.append(np.flatnonzero(after == 0) + 1, len(lines))
    ends = closed[np.searchsorted(closed, begins, side="right")]
    return begins, ends, int(closed[0]) if inside else 0, int(after[-1])


_BLOCKS = "file string, start long, block long, odd int, outside long, within long, first string"


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's records when it begins outside a field and within one, whether its quotes are odd, and a file's first record."""
    held: dict[tuple, list] = {}
    for batch in batches:
        for block, lines in _stretches(batch):
            counts = held.setdefault(block, [0, 0, 0, None])
            begins, ends, _, odd = _cut(lines, counts[0])
            counts[2] += len(_cut(lines, 1 - counts[0])[0])
            if counts[1] == 0 and block[1] == 0 and len(begins):
                counts[3] = "\n".join(lines[begins[0] : ends[0]].to_pylist())
            counts[0], counts[1] = odd, counts[1] + len(begins)
    names = [c.split()[0] for c in _BLOCKS.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    yield pa.RecordBatch.from_pylist([dict(zip(names, (*b, *c))) for b, c in held.items()], pa.schema(list(zip(names, types))))


def _plan(blocks: list) -> tuple[list[tuple[str, ...]], dict[int, tuple[int, int, int, bool]]]:
    """Different headers, and how each block begins.

    That is inside a field or not, with which record's number, under which header, and
    whether its first record is a header.  Numbers count from 1, by file name.
    """
    headers: list[tuple[str, ...]] = []
    begins, number = {}, 1
    for _, of_file in groupby(sorted(blocks, key=lambda b: (b.file, b.start)), key=lambda b: b.file):
        inside, header = 0, None
        for b in of_file:
            is_first = header is None and b.first is not None
            if is_first:
                names = tuple(next(csv.reader(b.first.removeprefix("\ufeff").splitlines(keepends=True))))
                headers += [names] if names not in headers else []
                header = headers.index(names)
            begins[b.block] = (inside, number, header, is_first)
            number += (b.within if inside else b.outside) - is_first
            inside ^= b.odd
    return headers, begins


_PARTS = "number long, record string, whole boolean, header int, start long, place long"


def _put_together(begins: Broadcast):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records by number; where one goes on in another stretch, its parts, which are not whole."""
        reached = {}
        for place, batch in enumerate(batches):
            rows: list[tuple] = []
            for (start, block), lines in _stretches(batch):
                if block not in begins.value:
                    raise ChangedFilesError("the CSV files changed while they were read; read them again")
                inside, number, header, skip = reached.get(block, begins.value[block])
                firsts, ends, rest, open_field = _cut(lines, inside)
                texts = lines.to_pylist()
                if rest:
                    rows.append((number - 1, "\n".join(texts[:rest]), False, header, start, place))
                if skip and len(firsts):
                    firsts, ends, skip = firsts[1:], ends[1:], False
                for lo, hi in zip(firsts.tolist(), ends.tolist()):
                    whole = hi < len(texts) or not open_field
                    rows.append((number, "\n".join(texts[lo:hi]), whole, header, start, place))
                    number += 1
                reached[block] = (open_field, number, header, skip)
            types = [pa.int64(), pa.string(), pa.bool_(), pa.int32(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _PARTS.split(", ")])

    return records


def read_numbered_csv(spark: SparkSession, path: str, number: str) -> DataFrame:
    """Every field of the header CSV files at ``path`` as text, and each record's ``number`` from 1 without gaps.

    Records count by file name, then by position, so a file whose name comes last changes
    no earlier number, and cutting files differently changes none.  Columns are bound by each
    file's own header; a column that a file lacks is null there, as an empty field is.  Line
    breaks inside quotes stay as they are.  A record with more or fewer fields than its
    header fails.  One row for each block that a task reads comes to the driver.
    """
    block = F.xxhash64("file", "start").alias("block")
    lines = _lines(spark, path)
    headers, begins = _plan(lines.select("value", "file", "start", block).mapInArrow(_count_blocks, _BLOCKS).collect())
    if not headers:
        raise ValueError(f"no CSV file with a header at {path}")
    parts = lines.select("value", "start", block).mapInArrow(_put_together(spark.sparkContext.broadcast(begins)), _PARTS)
    # Stored, since whole records and the few that blocks cut are read apart; a later change of the files changes no number.
    stored = written(parts, "csv-records")
    in_order = F.array_sort(F.collect_list(F.struct("start", "place", "record")))
    joined = stored.where("not whole").groupBy("number", "header").agg(F.array_join(F.transform(in_order, lambda p: p["record"]), "\n").alias("record"))
    records = stored.where("whole").select("number", "header", "record").unionByName(joined)
    frames = []
    for i, names in enumerate(headers):
        schema = ", ".join("`" + name.replace("`", "``") + "` string" for name in names)
        # The \r of a line end \r\n is still there.
        fields = F.from_csv(F.regexp_replace("record", r"\r\z", ""), schema, CSV_OPTIONS | {"mode": "FAILFAST"}).alias("fields")
        frames.append(records.where(F.col("header") == i).select(F.col("number").alias(number), fields).select(number, "fields.*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

"""Idempotent merges keyed by a business key.

A merge never re-counts a line it has seen: applied lines are tracked by
their unique line id in a ledger, and new lines are found with an anti join.
What a batch changes is one row per key, and changes merge in any order, so
applying a batch twice, or batches in any order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _latest(rows: DataFrame, key: str, order: Sequence[str], keep: Sequence[str], n_lines: Column) -> DataFrame:
    version = F.struct(*order, *[c for c in keep if c not in order])
    latest = rows.groupBy(key).agg(F.max_by(version, F.struct(*order)).alias("_v"), n_lines.alias("n_lines"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in keep], "n_lines")


def latest_versions(lines: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per key: the ``keep`` columns of the line with the largest ``order`` tuple, and the line count."""
    return _latest(lines, key, order, keep, F.count(F.lit(1)))


def merge_changes(changes: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The current table that several batches' ``latest_versions`` add up to."""
    return _latest(changes, key, order, keep, F.sum("n_lines"))


def fresh_lines(ledger: DataFrame | None, batch: DataFrame, line_id: str) -> DataFrame:
    """The lines of ``batch`` that ``ledger`` doesn't list, each once."""
    batch = batch.dropDuplicates([line_id])
    return batch if ledger is None else batch.join(ledger.select(line_id), line_id, "left_anti")

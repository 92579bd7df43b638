"""Telling documents apart when an id is missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> list[Column]:
    """Columns doc_id and text_hash: rows that share both are copies of one document."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def without(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` without the documents whose doc_id and text_hash ``listed`` holds, all columns kept."""
    listed = listed.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("hash"))
    return rows.join(listed, same, "left_anti").select("row.*")

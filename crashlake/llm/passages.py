"""Removing passages that an earlier document already holds, by runs of sentences.

Every run of a few consecutive sentences is hashed and the hashes are matched across all
documents.  Long sentences, and texts without any, are cut at words chosen by their hash.  Sentences inside a run that occurred before are removed, so the first copy
of a passage is the one that stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.session import written
from crashlake.sources.tables import read_table

# Long sentences are cut at their commas, so that one edit or a passage's ragged end costs little.
BREAK = re.compile(r"(?<=[.!?,;:])\s+|\n\s*")
# Whether a character is white space; none is beyond the last of these.
IS_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
# Where so many words in a row start no sentence, the one with the smallest hash does.  Such a cut
# depends on these words alone.  Two copies of 51 words agree on the cuts before words 8 to 43; a run
# that starts at the first of them, at word 15 at most, ends by word 42, so both copies hold it.
CUT_WORDS = 8
# A run is the shortest with so many sentences and words.
RUN_SENTENCES, RUN_WORDS = 3, 20


def _hash_cuts(joined: bytes, breaks: np.ndarray) -> np.ndarray:
    """Words at which long sentences are cut, given the words at which sentences start."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, joined.split(b" ")), np.uint32)
    if len(hashes) < CUT_WORDS:
        return np.zeros(0, np.int64)
    begins = np.zeros(len(hashes) + 1, np.int64)
    begins[breaks] = 1
    before = np.concatenate([[0], np.cumsum(begins[:-1])])
    unbroken = np.flatnonzero(before[CUT_WORDS:] == before[:-CUT_WORDS])
    windows = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS)
    return np.unique(unbroken + windows[unbroken].argmin(axis=1))


def sentence_runs(text: str) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Where sentences start, with the text's end, and all runs as (first sentence, sentence after it, hash).

    Case and white space make no difference to the hash.
    """
    starts = sorted({0, *(m.end() for m in BREAK.finditer(text)), len(text)})
    split = text.lower().split()
    joined = " ".join(split).encode("utf-8", "surrogatepass")
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = np.concatenate([[True], IS_SPACE[np.minimum(codes, len(IS_SPACE) - 1)]])
    word_at = np.flatnonzero(space[:-1] & ~space[1:])
    starts = np.union1d(starts, word_at[_hash_cuts(joined, np.searchsorted(word_at, starts))]).tolist()
    # Words before each sentence, and characters before each word once they are joined by single spaces.
    words = np.searchsorted(word_at, starts)
    at = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32) + 1
    chars = np.concatenate([[0], at])[words] if split else words
    first = np.arange(len(starts) - 1)
    end = np.maximum(np.searchsorted(words, words[:-1] + RUN_WORDS), first + RUN_SENTENCES)
    runs = []
    for i, j in zip(first.tolist(), end.tolist()):
        if j < len(starts):
            digest = xxhash.xxh64_intdigest(joined[chars[i] : chars[j] - 1])
            runs.append((i, j, digest - (1 << 63)))
    return starts, runs


def _hashed_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            runs = [np.array([r[2] for r in sentence_runs(t)[1]], np.int64) for t in part["text"]]
            rows = np.repeat(np.arange(len(part)), [len(r) for r in runs])
            yield pd.DataFrame({"run": np.concatenate(runs), "doc_id": part["doc_id"].array[rows]})


def without_runs(text: str, earlier: set[int], own: set[int]) -> str:
    """``text`` less the sentences in runs of ``earlier``, or in any but the first copy of a run of ``own``."""
    starts, runs = sentence_runs(text)
    gone, seen = np.zeros(len(starts) - 1, bool), set()
    for i, j, run in runs:
        if run in earlier or run in seen:
            gone[i:j] = True
        elif run in own:
            seen.add(run)
    return "".join(text[a:b] for a, b, drop in zip(starts, starts[1:], gone) if not drop)


def _cleaned(texts: pd.Series, earlier: pd.Series, own: pd.Series) -> pd.Series:
    return pd.Series([without_runs(t, set(e), set(o)) for t, e, o in zip(texts, earlier, own)], dtype=object)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text; others are ignored) that lose sentences.

    Returns doc_id, first_doc_ids (the documents that keep the passages) and text, what
    is left.  The first copy is the one with the smallest doc_id, then the earliest in
    the text; rows without an id come last.  Rows that share an id count as one
    document's text each.  Null and empty texts have no passages.
    """
    texts = docs.select("doc_id", "text").dropna(subset=["text"])
    runs = written(texts.mapInPandas(_hashed_runs, "run long, doc_id long"), "passage-runs")
    repeated = (
        runs.groupBy("run").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1").drop("n")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first"))
    found = (
        runs.join(repeated, "run")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(
            F.collect_set(F.when(~is_first, F.col("run"))).alias("earlier"),
            F.collect_set(F.when(is_first, F.col("run"))).alias("own"),
            F.array_sort(F.collect_set("first")).alias("first_doc_ids"),
        )
    )
    cleaned = F.pandas_udf(_cleaned, "string")("text", "earlier", "own")
    return (
        texts.join(found, F.col("doc_id").eqNullSafe(F.col("id")))
        .withColumn("left", cleaned)
        .where("left != text")
        .select("doc_id", "first_doc_ids", F.col("left").alias("text"))
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))

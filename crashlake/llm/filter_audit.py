"""What each of several document filters removes, in every order in which they can run.

A document fails a set of filters, and the first of them in an order removes it.  Orders
are numbered alphabetically, so all that begin alike lie side by side: a document that
fails a set is removed at one step over whole intervals of orders.  Its count is added
where an interval begins and taken off where it ends; a running sum over the orders
then gives what every step of every order removes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
CAPITALS, SYMBOLS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: str | None) -> int:
    """The filters that a text fails by itself, as bits: A too short, B repetitive, C too many capitals, D symbols."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # of bytes, this knows ASCII spaces only
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text or ""),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


@cache
def removal_intervals(filters: int) -> np.ndarray:
    """Rows (failed set, step, first order, order after the last): where the set's documents are removed at the step."""
    rows = []

    def extend(before: int, step: int, start: int) -> None:
        free = [f for f in range(filters) if not before >> f & 1]
        width = factorial(len(free) - 1)
        for place, f in enumerate(free):
            first = start + place * width
            rows.extend((s, step, first, first + width) for s in range(1 << filters) if s >> f & 1 and not s & before)
            if len(free) > 1:
                extend(before | 1 << f, step + 1, first)

    extend(0, 0, 0)
    return np.array(rows, np.int64)


def audit_counts(sets: np.ndarray, counts: np.ndarray, names: Sequence[str] = FILTERS) -> pd.DataFrame:
    """One row per order and step from the number of documents (all, good, toxic) that fail each set of filters."""
    n = len(names)
    held = np.zeros((1 << n, 3), np.int64)
    np.add.at(held, sets, counts)
    failed_set, step, first, end = removal_intervals(n).T
    change = np.zeros((n, factorial(n) + 1, 3), np.int64)
    np.add.at(change, (step, first), held[failed_set])
    np.subtract.at(change, (step, end), held[failed_set])
    removed = change.cumsum(axis=1)[:, :-1].transpose(1, 0, 2)  # by order and step

    order = np.array(list(permutations(range(n))))
    failing = np.array([held[[s for s in range(1 << n) if s >> f & 1], 0].sum() for f in range(n)])
    over_all = np.bincount(order.ravel(), removed[:, :, 0].ravel(), n).astype(np.int64)
    columns = {
        "kept": held[:, 0].sum() - removed[:, :, 0].cumsum(axis=1),
        "removed": removed[:, :, 0],
        "redundant": failing[order] - removed[:, :, 0],
        "unique_fails": held[1 << order, 0],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": over_all[order],
    }
    return pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(names[f] for f in o) for o in order], n),
            "step": np.tile(np.arange(1, n + 1), len(order)),
            **{name: values.ravel() for name, values in columns.items()},
        }
    )


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail each set of filters: (part, failed, n, good, toxic).

    A text is repeated when a document with a smaller id has the same; a document without
    an id is never taken for a repetition.  Only counts and checksums of texts are
    exchanged, and no join has a repeated text alone as its key.
    """
    fails = F.pandas_udf(lambda texts: texts.map(text_failures).astype("int32"), "int")
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), fails(text).alias("failed"), F.sha2(text, 256).alias("same"))
        .groupBy("doc_id", "part", "failed", "same")
        .agg(F.count("*").alias("n"))
    )
    first = docs.groupBy(F.sha2(text, 256).alias("same")).agg(F.min("doc_id").alias("doc_id"))
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    count = lambda mark: F.sum(F.col("n") * F.coalesce(mark, F.lit(0))).alias(mark)
    return (
        rows.join(first.withColumn("first", F.lit(True)), ["doc_id", "same"], "left")
        .join(marked, "doc_id", "left")
        .groupBy("part", (F.col("failed") + F.when(repeated, REPEATED).otherwise(0)).alias("failed"))
        .agg(F.sum("n").alias("n"), count("good"), count("toxic"))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step, with what that step does.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic; other columns
    are ignored.  Null texts are empty, null sources are the part ''.  Repeated rows count
    each; several labels of a document count as one, set where any is.  Without documents
    there are no rows.
    """

    def audit(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        out = audit_counts(held["failed"].to_numpy(), held[["n", "good", "toxic"]].to_numpy())
        out.insert(0, "part", key[0])
        return out

    # A part has one row per set of filters, 32 at most.
    return failed_sets(docs, labels).groupBy("part").applyInPandas(audit, AUDIT)


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

"""Expected quality grade of documents, by ordinal regression on graded ratings.

One set of weights on hashed text features gives a text's score.  Ordered thresholds cut
the score into grades: the chance of grade k or better is the logistic function of the
score less threshold k.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.hashed_text import BUCKETS, Vectors, bucket, labelled_sample, minimise
from crashlake.sources.tables import read_table

UPPER, LOWER, DIGITS = re.compile("[A-ZÀ-ÖØ-Þ]+"), re.compile("[a-zß-öø-ÿ]+"), re.compile("[0-9]+")
# Longer shapes of words are told apart by their beginnings.
SHAPE_CHARS = 12
# About so many rated documents are used at most.
MAX_RATED = 20_000
SHRINK, STEPS, RATE = 1e-5, 300, 0.1
# A feature counts if so many rated documents have it, or a tenth of them where that is fewer.
LEAST_TEXTS = 5


def features(text: str | None) -> tuple[list[int], list[float]]:
    """How often each word and each shape of word occurs (``The`` is ``Aa``, ``end.`` is ``a.``), repetition and length."""
    words = (text or "").split()
    total = max(1, len(words))
    shapes = Counter(w[:SHAPE_CHARS] for w in DIGITS.sub("0", LOWER.sub("a", UPPER.sub("A", text or ""))).split())
    shapes["repeated pairs"] = len(words) - len(set(zip(words, words[1:])))
    shapes.update("word " + w for w in (text or "").lower().split())
    found = {bucket("length"): np.log1p(total) / 5}
    for shape, n in shapes.items():
        found[bucket(shape)] = found.get(bucket(shape), 0) + np.sqrt(n / total)
    return list(found), list(found.values())


class GradeModel:
    """Weights and the ordered thresholds of ``grades``' second, third, ... value."""

    def __init__(self, grades: list[int], weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = grades, weights, thresholds

    def chances(self, text: str | None) -> list[float]:
        """The chance of at least each grade but the lowest."""
        buckets, values = features(text)
        return (1 / (1 + np.exp(self.thresholds - self.weights[buckets] @ np.array(values)))).tolist()


def fit(rated: pd.DataFrame) -> GradeModel:
    """Fit ``rated`` (label: a grade, buckets, values); grades are those that occur."""
    grades, level = np.unique(rated["label"].to_numpy(np.int64), return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return GradeModel(grades.tolist(), np.zeros(BUCKETS), np.zeros(0))
    texts = Vectors(zip(rated["buckets"], rated["values"]))
    texts.scale(np.bincount(texts.bucket, minlength=BUCKETS) >= min(LEAST_TEXTS, len(rated) / 10))
    rows = np.arange(len(level))

    def thresholds(x: np.ndarray) -> np.ndarray:
        # The first is free; the others follow at distances that are exponentials, so they stay in order.
        return x[0] + np.concatenate([[0], np.cumsum(np.exp(x[1:]))])

    def gradient(x: np.ndarray) -> np.ndarray:
        weights, cut = x[:BUCKETS], thresholds(x[BUCKETS:])
        above = 1 / (1 + np.exp(cut - texts.dot(weights)[:, None]))
        # Chances of at least each grade, 1 for the lowest and 0 beyond the highest.
        above = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        this, following = above[rows, level], above[rows, level + 1]
        chance = np.maximum(this - following, 1e-12)
        per_cut = np.zeros_like(above)
        per_cut[rows, level] += this * (1 - this) / chance
        per_cut[rows, level + 1] -= following * (1 - following) / chance
        by_cut = per_cut[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_cut[::-1])[::-1]
        steps = np.concatenate([later[:1], later[1:] * np.exp(x[BUCKETS + 1 :])])
        return np.concatenate([texts.back((this + following - 1) / len(rows)) + SHRINK * weights, steps])

    x = minimise(gradient, np.zeros(BUCKETS + cuts), STEPS, RATE)
    return GradeModel(grades.tolist(), x[:BUCKETS], thresholds(x[BUCKETS:]))


def _features(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([features(t) for t in texts], columns=["buckets", "values"])


def train(docs: DataFrame, ratings: DataFrame, column: str, most: int = MAX_RATED) -> GradeModel:
    """Fit a model on the grades in ``column`` of ``ratings``; hashed features of ``most`` rows come to the driver."""
    found = F.pandas_udf(_features, "buckets array<int>, values array<double>")
    sample = labelled_sample(docs, ratings, column, most).select("label", found("text").alias("f"))
    return fit(sample.select("label", "f.*").toArrow().to_pandas())


def grade_documents(docs: DataFrame, model: GradeModel, least: int) -> DataFrame:
    """Expected grade and the chance of grade ``least`` or better for every row of ``docs`` (doc_id, text).

    ``kept`` is true where that chance is a half or more.  A null text counts as empty, repeated
    rows are graded alike, other columns are ignored, and an empty table gives an empty one.
    Where only one grade was ever given, or none, every document is expected to have it, or grade 0.
    """
    grades = model.grades or [0]
    lowest, steps = grades[0], np.diff(grades)
    needed = int(np.searchsorted(grades, least))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            chances = model.chances(text)
            at_least = [1.0, *chances, 0.0][min(needed, len(chances) + 1)]
            rows.append((lowest + float(np.dot(steps, chances)), at_least))
        return pd.DataFrame(rows, columns=["expected_grade", "tail_probability"], dtype="float64")

    scored = docs.select("doc_id", graded("text").alias("g")).select("doc_id", "g.*")
    return scored.withColumn("kept", F.col("tail_probability") >= 0.5)


def run_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents graded as their ratings would have it, and selected from grade 1 on."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(docs, train(docs, read_table(spark, data_dir, "labels"), "quality"), least=1)

"""Texts as sparse vectors of hashed features, and fitting linear models on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18


@lru_cache(1 << 18)
def bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature.encode("utf-8", "surrogatepass")) % BUCKETS


class Vectors:
    """Sparse rows: the buckets and values of each."""

    def __init__(self, rows: Iterable[tuple[np.ndarray, np.ndarray]]):
        rows = list(rows)
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(b) for b, _ in rows])
        self.bucket = np.concatenate([np.asarray(b, np.int32) for b, _ in rows] or [np.zeros(0, np.int32)])
        self.value = np.concatenate([np.asarray(v, np.float32) for _, v in rows] or [np.zeros(0, np.float32)])
        self.count = len(rows)

    def scale(self, factors: np.ndarray) -> None:
        """Multiply every value by its bucket's factor and forget those that become 0."""
        value = self.value * factors.astype(np.float32)[self.bucket]
        left = value != 0
        self.row, self.bucket, self.value = self.row[left], self.bucket[left], value[left]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.bucket], self.count)

    def back(self, per_row: np.ndarray) -> np.ndarray:
        """The rows' sum, each times its factor."""
        return np.bincount(self.bucket, self.value * per_row[self.row], BUCKETS)


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam's method with a falling step."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """Text and label of about ``most`` labelled documents at most, drawn by a hash of their ids.

    A document with several labels in ``column`` counts once, with the largest; null labels and texts don't count.
    """
    known = labels.dropna(subset=["doc_id", column]).groupBy("doc_id").agg(F.max(column).alias("label"))
    scale = 1 << 30
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(scale)) < int(share * scale))
    return docs.select("doc_id", "text").dropna().join(drawn, "doc_id").select("text", "label")

"""Likelihood of whole documents under a recurrent language model learnt from a corpus.

Every word is counted.  The most frequent words are items of a gated recurrent network;
the others are told apart by their endings, and an ending's words share its chance by their
counts, with one place for words never seen.  The network is learnt in parallel: each task
reads its documents once, and after every round the tasks' weights are averaged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.gated_network import END, GatedNetwork
from crashlake.session import written
from crashlake.sources.tables import read_table

END_WORD = b""
ENDINGS, ITEMS = 64, 4096
# Counts of so many frequent words are sent to all tasks; those of the others are joined.
AT_HAND = 1 << 17
# The network is averaged so many times while it learns.
ROUNDS = 4
# Different words that a task counts before it passes the counts on.
COUNTED = 400_000
# Weights are averaged in pieces of this many numbers.
PIECE = 8192


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes, both know ASCII only


def ending(word: bytes) -> int:
    """The item that stands for a word without one of its own."""
    return 1 + zlib.crc32(word[-2:]) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (lower case, as bytes) is in the texts of ``docs``, and the end of a text: (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        packed = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                counts[END_WORD] += 1
                if len(counts) >= COUNTED:
                    yield packed()
                    counts.clear()
        yield packed()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Items and counts of the frequent words, and what is left for the others."""

    def __init__(self, frequent: Sequence[tuple[bytes, int]], ends: int, left: np.ndarray, tokens: int, different: int):
        """``left`` has the sum of count + 1 over all words of an ending that have no item, by item."""
        own = ITEMS - 1 - ENDINGS
        self.place = {word: i for i, (word, _) in enumerate(frequent)}
        self.tokens, self.ends, self.smoothed = tokens, ends, tokens + different + 1
        self.log_count = np.log10([n + 1.0 for _, n in frequent])
        self.item = np.array([1 + ENDINGS + i if i < own else ending(word) for i, (word, _) in enumerate(frequent)], np.int32)
        self.item_counts = np.concatenate([[ends + 1.0], left[1:] + 1, [n + 1.0 for _, n in frequent[:own]]])
        # What a word's count is divided by when its ending is given; nothing for words that are items.
        self.log_share = np.zeros(ITEMS)
        self.log_share[1 : 1 + ENDINGS] = np.log10(left[1:] + 1)

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From the counts of all words; AT_HAND rows at most come to the driver."""
        words = counts.where(F.length("word") > 0)
        frequent = [(bytes(r.word), r.n) for r in words.orderBy(F.desc("n"), "word").limit(AT_HAND).collect()]
        group = 1 + F.crc32(F.substring("word", -2, 2)) % ENDINGS
        left = np.zeros(1 + ENDINGS)
        for r in words.groupBy(group.alias("item")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
            left[r["item"]] = r.n
        for word, n in frequent[: ITEMS - 1 - ENDINGS]:
            left[ending(word)] -= n + 1
        total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.sum(F.when(F.length("word") == 0, F.col("n"))).alias("ends")).first()
        return cls(frequent, total.ends or 0, left, total.n or 0, total.words)

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Items of the words and the end, places of the words at hand, and the other words."""
        found = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        items, others = np.empty(len(words) + 1, np.int32), np.flatnonzero(found < 0)
        items[-1] = END
        known = found >= 0
        items[:-1][known] = self.item[found[known]]
        rest = [words[i] for i in others.tolist()]
        items[others] = [ending(w) for w in rest]
        return items, found[known], rest


def learn_network(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> GatedNetwork:
    """Learn from every text of ``docs`` once; one network's weights at a time come to the driver."""
    network = GatedNetwork.from_counts(vocabulary.item_counts)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def mean(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"piece": parts["piece"][:1], "values": [np.average(np.stack(parts["values"]), axis=0, weights=parts["tokens"])]})

    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], start: GatedNetwork = network) -> Iterator[pa.RecordBatch]:
            own, tokens = start.holding(start.pack()), 0
            for batch in batches:
                texts = [sent.value.read(words_of(t.as_py()))[0] for t in batch["text"]]
                own.learn(texts)
                tokens += sum(map(len, texts))
            if tokens:
                values = own.pack()
                pieces = [values[i : i + PIECE] for i in range(0, len(values), PIECE)]
                yield pa.RecordBatch.from_pydict({"piece": pa.array(range(len(pieces)), pa.int32()), "tokens": [tokens] * len(pieces), "values": pieces})

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        learnt = part.mapInArrow(learn, "piece int, tokens long, values array<float>").groupBy("piece").applyInPandas(mean, "piece int, values array<float>")
        pieces = sorted(learnt.collect(), key=lambda r: r.piece)
        if pieces:
            network = network.holding(np.concatenate([np.array(r["values"], np.float32) for r in pieces]))
    return network


SCORED = "n_tokens long, n_known long, counts double, model double, words array<binary>, times array<int>"


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Likelihoods of every row of ``docs`` (doc_id, text; others are ignored), learnt from the rows where ``learn_from`` holds.

    score is the log10 chance of the whole text and its end under the recurrent model,
    base_score that under single words' counts, each one higher.  train_tokens is the number
    of words and ends learnt from, n_known how many of the text's were among them.  A null
    text is an empty one, which has an end only; with nothing to learn from, all words are
    unknown.  Repeated rows count each.
    """
    train = docs.where(learn_from).select("text")
    counts = written(word_counts(train), "word-counts")
    vocabulary = Vocabulary.of(counts)
    network = learn_network(train, vocabulary)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [c.split()[0] for c in SCORED.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            read = [held.read(words_of(t.as_py())) for t in batch["text"]]
            rows = []
            for (items, found, rest), chance in zip(read, network.score([items for items, _, _ in read])):
                counted = float(held.log_count[found].sum())
                # Words without an item share their ending's chance by their counts.
                shared = held.log_count[found][held.item[found] <= ENDINGS].sum() - held.log_share[items].sum()
                others = Counter(rest)
                base = counted + float(np.log10(held.ends + 1)) - len(items) * float(np.log10(held.smoothed))
                rows.append((len(items), len(found) + (held.ends > 0), base, chance / np.log(10) + float(shared), list(others), list(others.values())))
            columns = dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, ())
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32())]
            arrays = {name: pa.array(columns[name], kind) for name, kind in zip(names, types)}
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("row", "doc_id", "learnt")} | arrays)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", learn_from.alias("learnt"), "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    scored = written(rows.mapInArrow(score, f"row long, doc_id {key}, learnt boolean, {SCORED}"), "text-likelihood")
    others = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
    rest = others.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest")
    )
    more = lambda name, by: F.col(name) + F.coalesce(by, F.lit(0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "learnt",
        "n_tokens",
        more("n_known", "known").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        more("counts", "rest").alias("base_score"),
        more("model", "rest").alias("score"),
    )


def run_text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen about a seventh of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).withColumn("learnt", ~F.col("learnt")).withColumnRenamed("learnt", "held_out")

"""Finding documents that quote test items, word edits allowed.

An item with room for k edits is cut into k + 1 pieces.  A passage with at most k edits
leaves one piece untouched, so an automaton looks for the pieces of all items at once,
and only the words around a hit are compared with the item, by Myers' bit-parallel edit
distance.
"""

from __future__ import annotations

import re
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.session import checkpointed
from crashlake.sources.tables import read_table

# One edited word is allowed for every so many words of an item; shorter ones match exactly.
WORDS_PER_EDIT = 8
# Items are shipped to the tasks, and searched for, in blocks of about this many characters.
BLOCK_CHARS = 4_000_000
# Documents may hold items of fewer words ("yes", "in 1912") by chance.
TELLING_WORDS = 5
NOT_LETTERS = re.compile(r"[\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\U00020000-\U0003ffff])"
)


def plain_words(text: str) -> str:
    """The words of a text in lower case, with one space before, between and after them.

    In scripts without spaces every character is a word.
    """
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "


def best_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``words``, and the first place where such a part ends."""
    at: dict[str, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    # Bit i of up (down): the edits of the first i + 1 words exceed (fall below) those of the first i.
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for place, word in enumerate(words, 1):
        equal = at.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        grew, shrank = down | ~(across | up) & full, up & across
        edits += bool(grew & last) - bool(shrank & last)
        grew, shrank = grew << 1 & full, shrank << 1 & full
        kept = equal | down
        up, down = shrank | ~(kept | grew) & full, grew & kept
        best = min(best, (edits, place))
    return best


class ItemSearch:
    """Searches texts for items, given as (item_id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, pieces = [], {}
        for item_id, text in items:
            words = plain_words(text).split()
            if not words:
                continue
            budget = len(words) // WORDS_PER_EDIT
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((len(self.items), a))
            self.items.append((item_id, words, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (piece, uses))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        if not text or not self.items:
            return []
        plain, best, words = plain_words(text), {}, None
        seen_chars = seen_words = 0
        for end, (piece, uses) in self.automaton.iter(plain):
            words = words or plain.split()
            start = end + 1 - len(piece)
            if start >= seen_chars:
                seen_words += plain.count(" ", seen_chars, start)
                seen_chars, place = start, seen_words
            else:  # a longer piece that began before the last one
                place = seen_words - plain.count(" ", start, seen_chars)
            for number, offset in uses:
                item_id, item, budget = self.items[number]
                if best.get(number, (budget + 1,))[0] == 0:
                    continue
                first = max(0, place - offset - budget)
                edits, stop = best_match(item, words[first : place - offset + len(item) + budget])
                if edits <= budget:
                    best[number] = min(best.get(number, (edits, first + stop)), (edits, first + stop))
        return [{"item_id": self.items[n][0], "edits": e, "end_word": w} for n, (e, w) in sorted(best.items())]


def _searcher(items: list[tuple[int, str]]):
    search: list[ItemSearch] = []

    @F.pandas_udf("array<struct<item_id: long, edits: int, end_word: int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        if not search:
            search.append(ItemSearch(items))
        return pd.Series([search[0].find(t) for t in texts], dtype=object)

    return leaks


def item_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """``benchmark`` (item_id, text) in parts that are each small enough for the memory of a task."""
    items = benchmark.select("item_id", "text").dropna(subset=["text"])
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [items.where(block == i) for i in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each item that a row of ``docs`` (doc_id, text) quotes: doc_id, item_id, edits, end_word.

    ``end_word`` counts the document's words up to the end of the closest passage.  Null
    and empty texts and items quote and match nothing; empty tables give no rows, and
    repeated rows of either table are reported each.  A benchmark of several blocks is
    searched for block by block, so that only one is in memory.
    """
    blocks, found = item_blocks(benchmark), []
    for block in blocks:
        leaks = _searcher([tuple(r) for r in block.collect()])("text")
        rows = docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
        found.append(rows if len(blocks) == 1 else checkpointed(rows))
    return reduce(DataFrame.union, found)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, telling_words: int = TELLING_WORDS) -> DataFrame:
    """``docs`` without the documents that quote an item of at least ``telling_words`` words."""
    blocks = item_blocks(benchmark)
    rows = docs.select(F.struct("*").alias("row"))
    for block in blocks:
        items = [tuple(r) for r in block.collect()]
        telling = [(i, text) for i, text in items if len(plain_words(text).split()) >= telling_words]
        rows = rows.withColumn("leaks", _searcher(telling)("row.text")).where(F.size("leaks") == 0).select("row")
        if len(blocks) > 1:
            rows = checkpointed(rows)
    return rows.select("row.*")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

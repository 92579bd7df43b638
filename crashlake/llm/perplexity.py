"""Quality rules: counts of words, lines and symbols, and perplexity under a character model.

The model is an interpolated modified Kneser-Ney model of four characters, one for each
language, counted over the very documents that it judges.  It counts in how many texts a
run of characters occurs, so that a habit of few texts, such as symbols after every word,
doesn't pass for normal because they repeat it.  Near copies share the weight of one text.
A text whose words are unusually easy or hard to predict for its language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.rows import document_key, without
from crashlake.operators.joins import broadcast_within
from crashlake.session import checkpointed
from crashlake.sources.tables import read_table

ORDER = 4
# A character's share of a key; characters beyond share codes with others.
CHAR_BITS = 15
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
MIN_WORDS = 50
# Texts are turned into keys, and keys are counted, this many characters at a time.
SLICE = 1 << 21
# The model is shipped to the tasks in blocks of about this many keys.
BLOCK_KEYS = 4_000_000
# How many times the distance between the quartiles a text's log perplexity may lie beyond them.
BAND = 3.0
# Texts are near copies when most of their sketches agree: the least hash of all runs of so many keys, by several orders.
RUN_KEYS = 6
ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
# A text's weight in whole numbers, whose sums don't depend on their order.
ONE_TEXT = 1 << 20


def keys_of(text: str) -> Iterator[np.ndarray]:
    """Every character of a text with the three before it, packed into numbers; starts count as character 0."""
    for start in range(0, len(text), SLICE):
        part = text[max(0, start - ORDER + 1) : start + SLICE]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes &= (1 << CHAR_BITS) - 1
        size = min(SLICE, len(text) - start)
        codes = np.concatenate([np.zeros(size + ORDER - 1 - len(codes), np.int64), codes])
        key = codes[:size]
        for i in range(1, ORDER):
            key = key << CHAR_BITS | codes[i : i + size]
        yield key


def sketches(text: str) -> list[int]:
    """The least hash of a text's runs of 24 characters, once for each order; none for an empty text."""
    least = []
    for keys in keys_of(text):
        keys = keys.astype(np.uint64)
        steps = range(ORDER, min(RUN_KEYS * ORDER, len(keys)), ORDER)
        runs = keys[: len(keys) - len(steps) * ORDER]
        for step in steps:
            runs = runs * ORDERS[0] + keys[step : step + len(runs)]
        runs = runs ^ runs >> np.uint64(32)
        least.append([(runs * order).min() for order in ORDERS])
    return np.min(least, axis=0).astype(np.int64).tolist() if least else []


def near_copies(texts: DataFrame) -> DataFrame:
    """How many rows hold nearly the same text, for every text where others do: (lang, text_hash, copies)."""

    @F.pandas_udf("array<long>")
    def sketch(batch: pd.Series) -> pd.Series:
        return batch.map(sketches)

    # The text alone decides its sketches, so any row's will do.
    different = checkpointed(
        texts.select("lang", "text_hash", sketch("text").alias("sketches"))
        .groupBy("lang", "text_hash")
        .agg(F.first("sketches").alias("sketches"), F.count("*").alias("n"))
    )
    filed = different.select("lang", "text_hash", "n", F.posexplode("sketches").alias("order", "sketch"))
    shared = filed.groupBy("lang", "order", "sketch").agg(F.sum("n").alias("copies")).where("copies > 1")
    # The median of all orders: one common run makes no near copy, one edit doesn't end it.
    median = F.get(F.sort_array(F.collect_list("copies"), asc=False), F.lit(len(ORDERS) // 2))
    return (
        filed.join(shared, ["lang", "order", "sketch"])
        .groupBy("lang", "text_hash")
        .agg(median.alias("copies"))
        .where("copies > 1")
    )


def _count_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weight of the texts that hold each key."""
    waiting: dict[tuple[str, int], list[np.ndarray]] = {}
    sizes: dict[tuple[str, int], int] = {}

    def counted(group: tuple[str, int]) -> pd.DataFrame:
        keys, n = np.unique(np.concatenate(waiting.pop(group)), return_counts=True)
        del sizes[group]
        lang, weight = group
        return pd.DataFrame({"lang": lang, "key": keys, "n": n * weight})

    for batch in batches:
        for *group, text in zip(batch["lang"], batch["weight"], batch["text"]):
            group, held = tuple(group), np.zeros(0, np.int64)
            for keys in keys_of(text):
                held = np.sort(np.concatenate([held, keys]))
                held = held[np.diff(held, prepend=-1) != 0]
            waiting.setdefault(group, []).append(held)
            sizes[group] = sizes.get(group, 0) + len(held)
            if sum(sizes.values()) >= 2 * SLICE:
                yield counted(max(sizes, key=sizes.get))
    for group in list(waiting):
        yield counted(group)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Log probability of the last character of each key after the others: (lang, key, logp).

    ``counts`` has lang, key and n.  Shorter contexts are judged by how many different
    characters precede them, and each level passes on to the next what its discounts leave.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("key").bitwiseAND(F.lit((1 << CHAR_BITS * order) - 1))
        levels.insert(0, levels[0].groupBy("lang", shorter.alias("key")).agg(F.count("*").alias("n")))
    context = Window.partitionBy("lang", F.shiftright("key", CHAR_BITS))
    known = None
    for order, level in enumerate(levels, 1):
        rest = F.col("key").bitwiseAND(F.lit((1 << CHAR_BITS * (order - 1)) - 1))
        if known is None:
            below = level.withColumn("below", 1 / F.count("*").over(Window.partitionBy("lang")))
        else:
            below = level.withColumn("rest", rest).join(known, ["lang", "rest"])
        chance = (F.col("n") - F.col("cut")) / F.col("total") + F.col("left") * F.col("below")
        # The discounts are a row per language; without the hint all rows would be dealt by language.
        known = (
            below.join(F.broadcast(_discounts(level)), "lang")
            .withColumn("cut", F.least(F.element_at("cuts", F.least("n", F.lit(3)).cast("int")), "n"))
            .withColumn("total", F.sum("n").over(context))
            .withColumn("left", F.sum("cut").over(context) / F.col("total"))
            .select("lang", F.col("key").alias("rest"), chance.alias("below"))
        )
    return known.select("lang", F.col("rest").alias("key"), F.ln("below").cast("float").alias("logp"))


def _discounts(level: DataFrame) -> DataFrame:
    """What a language's counts of 1, 2 and more are cut by; a half of each where there are too few to tell."""
    times = [F.count_if(F.col("n") == i).cast("double").alias(f"t{i}") for i in (1, 2, 3, 4)]
    share = F.try_divide(F.col("t1"), F.col("t1") + 2 * F.col("t2"))
    following = lambda i: F.try_divide(F.col(f"t{i + 1}"), F.col(f"t{i}"))
    cuts = [F.greatest(F.lit(0.0), F.coalesce(i - (i + 1) * share * following(i), F.lit(i / 2))) for i in (1, 2, 3)]
    return level.groupBy("lang").agg(*times).select("lang", F.array(*cuts).alias("cuts"))


def _scorer(model: pd.DataFrame):
    arrays = {
        lang: (part["key"].to_numpy(), part["logp"].to_numpy())
        for lang, part in model.sort_values(["lang", "key"]).groupby("lang")
    }

    def score(lang: str, text: str) -> float:
        if lang not in arrays:
            return 0.0
        keys, logp = arrays[lang]
        total = 0.0
        for wanted in keys_of(text):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            total += float(logp[at][keys[at] == wanted].sum(dtype=np.float64))
        return total

    @F.pandas_udf("double")
    def scores(langs: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([score(lang, text) for lang, text in zip(langs, texts)], dtype="float64")

    return scores


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    _, which, n = np.unique(
        (codes[:-2] * mix + codes[1:-1]) * mix + codes[2:], return_inverse=True, return_counts=True
    )
    again = n[which] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(texts: pd.Series) -> pd.DataFrame:
    def counts(text: str) -> tuple[int, ...]:
        words = text.encode("utf-8", "surrogatepass").split()
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        return (
            len(words),
            len(text) - sum(map(text.count, SPACES)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
        )

    return pd.DataFrame([counts(t) for t in texts], columns=COUNTS, dtype="int64")


def bands(judged: DataFrame) -> DataFrame:
    """The lowest and highest surprise that each language allows: (lang, low, high).

    ``judged`` has lang, surprise in thousandths, and weight.
    """
    by_value = judged.groupBy("lang", "surprise").agg(F.sum("weight").alias("weight"))
    language = Window.partitionBy("lang")
    reached = F.sum("weight").over(language.orderBy("surprise")) / F.sum("weight").over(language)
    quartile = lambda share: F.min(F.when(F.col("reached") >= share, F.col("surprise")))
    reach = BAND * (F.col("q3") - F.col("q1"))
    return (
        by_value.withColumn("reached", reached)
        .groupBy("lang")
        .agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
        .select("lang", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, perplexity and verdict for every row of ``docs`` (doc_id, text, lang; others are ignored).

    Returns doc_id, text_hash, the counts, base_failed (under 50 words, or over half of
    them in repeated three-word windows), perplexity per word and kept.  The band
    of a language reaches 3 times the distance between its quartiles beyond them, on the
    log scale, over the texts that pass the base rules; near copies weigh as much as one
    text.  A null text is an empty one, which fails; documents without a language are a
    language of their own.  An empty table gives an empty one.
    """
    texts = docs.select(
        *document_key(), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang")
    )
    copied = checkpointed(near_copies(texts))
    weight = F.floor(ONE_TEXT / F.coalesce("copies", F.lit(1))).alias("weight")
    counts = (
        texts.join(broadcast_within(copied), ["lang", "text_hash"], "left")
        .select("lang", "text", weight)
        .mapInPandas(_count_keys, "lang string, key long, n long")
        .groupBy("lang", "key")
        .agg(F.greatest(F.lit(1), F.round(F.sum("n") / ONE_TEXT)).cast("long").alias("n"))
    )
    model = checkpointed(kneser_ney(checkpointed(counts)))
    blocks = 1 + model.count() // BLOCK_KEYS
    block = F.pmod(F.xxhash64("lang", "key"), F.lit(blocks))
    score = F.lit(0.0)
    for i in range(blocks):
        score += _scorer(model.where(block == i).toArrow().to_pandas())("lang", "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = F.pandas_udf(text_counts, ", ".join(f"{name} long" for name in COUNTS))("text")
    surprise = F.round(F.try_divide(-1000 * F.col("logp"), F.col("n_words"))).cast("long").alias("surprise")
    judged = checkpointed(
        texts.withColumns({"counts": counted, "logp": score})
        .select("doc_id", "text_hash", "lang", "counts.*", "logp")
        .select("doc_id", "text_hash", "lang", *COUNTS, surprise)
        .withColumn("base_failed", failed)
    )
    passed = judged.where("not base_failed").join(copied, ["lang", "text_hash"], "left")
    allowed = bands(passed.select("lang", "surprise", weight))
    kept = ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    perplexity = F.exp(F.col("surprise") / 1000).alias("perplexity")
    return judged.join(F.broadcast(allowed), "lang", "left").select(
        "doc_id", "text_hash", *COUNTS, "base_failed", perplexity, kept.alias("kept")
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    return without(docs, judge_quality(docs).where("not kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_quality(read_table(spark, data_dir, "documents")).drop("text_hash")

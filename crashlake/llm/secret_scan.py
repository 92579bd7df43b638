"""Finding secrets in documents with a trigram inverted index.

A text can only match a rule if it holds the letter triples that every match of the
rule's pattern holds.  The index lists the documents of each such triple; its lists are
intersected to candidates, and only those are searched.  Rules without mandatory
triples search all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op  # the names of the nodes that re's own parser returns
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from crashlake.llm.rows import document_key
from crashlake.session import work_dir
from crashlake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    value: int
    min_chars: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Shorter runs, which every text is full of, are passed over by the pattern itself.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

# Alternatives: a match holds all triples of at least one set.  The empty set asks for nothing.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])
MAX_ALTERNATIVES = 64


def _simplest(query) -> Query:
    return frozenset(q for q in query if not any(other < q for other in query))


def _both(a: Query, b: Query) -> Query:
    joined = _simplest({x | y for x, y in product(a, b)})
    return joined if len(joined) <= MAX_ALTERNATIVES else min(a, b, key=len)


def _triples(texts: set[str]) -> Query:
    return _simplest({frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts})


def _read(node) -> tuple[set[str] | None, Query]:
    """All texts that one node of a pattern can match, if they are few, and the triples it asks for."""
    kind, arg = node
    if kind is op.LITERAL:
        return {chr(arg).lower()}, ANYTHING
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(c).lower() for _, c in arg}, ANYTHING
    if kind is op.SUBPATTERN:
        return _read_all(arg[3])
    if kind is op.BRANCH:
        parts = [_read_all(p) for p in arg[1]]
        if all(texts is not None for texts, _ in parts):
            return set().union(*(texts for texts, _ in parts)), ANYTHING
        asked = [q if texts is None else _triples(texts) for texts, q in parts]
        return None, _simplest(frozenset().union(*asked))
    if kind is op.MAX_REPEAT:
        low, high, what = arg
        texts, asked = _read_all(what)
        if texts is not None and high == 1:
            return texts | ({""} if low == 0 else set()), ANYTHING
        return None, ANYTHING if low == 0 else asked if texts is None else _triples(texts)
    return None, ANYTHING


def _read_all(nodes) -> tuple[set[str] | None, Query]:
    whole, asked, run = True, ANYTHING, {""}
    for texts, inner in map(_read, nodes):
        if texts is not None and len(texts) * len(run) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, texts)}
        else:
            asked = _both(_both(asked, _triples(run)), inner if texts is None else _triples(texts))
            whole, run = False, {""}
    return (run, ANYTHING) if whole else (None, _both(asked, _triples(run)))


def mandatory_triples(pattern: str) -> Query:
    """Which lower-case triples a text must hold for ``pattern`` to match in it."""
    texts, asked = _read_all(_parser.parse(pattern))
    return asked if texts is None else _triples(texts)


def trigram_index(docs: DataFrame, queries: list[Query]) -> DataFrame:
    """Postings (triple, doc_id, text_hash) of the triples that the queries name."""
    named = sorted(set().union(*(alternative for q in queries for alternative in q)))
    lower = F.lower("text")
    held = F.filter(F.array(*map(F.lit, named)), lambda t: F.contains(F.col("lower"), t))
    return (
        docs.select(*document_key(), lower.alias("lower"))
        .select("doc_id", "text_hash", F.explode(held).alias("triple"))
    )


def candidates(index: DataFrame, query: Query) -> DataFrame:
    """Documents (doc_id, text_hash) that the postings of ``query`` have in common."""
    named = sorted(set().union(*query))
    has = {t: F.bool_or(F.col("triple") == t) for t in named}
    every = [reduce(Column.__and__, (has[t] for t in sorted(alternative))) for alternative in query]
    return (
        index.where(F.col("triple").isin(named))
        .groupBy("doc_id", "text_hash")
        .agg(reduce(Column.__or__, every).alias("hit"))
        .where("hit")
        .select("doc_id", "text_hash")
    )


def matches(docs: DataFrame, rule: Rule, number: int) -> DataFrame:
    """Spans of one rule in ``docs``: leftmost matches that don't overlap, less those with too short a value.

    Positions come from the lengths of the matches and of the texts between them.
    """
    pattern = F.lit(rule.pattern)
    found = (
        docs.where(F.col("text").rlike(rule.pattern))
        .select(
            *document_key(),
            F.posexplode(
                F.arrays_zip(
                    F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gap"),
                    F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length).alias("chars"),
                    F.regexp_extract_all("text", pattern, F.lit(rule.value)).alias("value"),
                )
            ).alias("nth", "match"),
        )
        .where(F.col("match.chars").isNotNull())  # the text after the last match
        .distinct()  # repeated rows
    )
    upto = Window.partitionBy("doc_id", "text_hash").orderBy("nth")
    end = F.sum(F.col("match.gap") + F.col("match.chars")).over(upto)
    return (
        found.withColumn("end", end)
        .where(F.char_length("match.value") >= rule.min_chars)
        .select(
            "doc_id",
            "text_hash",
            F.lit(rule.kind).alias("kind"),
            F.lit(number).alias("kind_number"),
            (F.col("end") - F.col("match.chars")).alias("start"),
            "end",
        )
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in ``docs`` (doc_id, text; other columns are ignored), one row each.

    Returns doc_id, text_hash, kind, kind_number, start and end (code points, end
    exclusive).  A null or empty text has none; repeated rows are reported once.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    queries = [mandatory_triples(rule.pattern) for rule in rules]
    indexed = [q for q in queries if q != ANYTHING]
    if indexed:
        path = work_dir(spark, "trigram-index")
        trigram_index(docs, indexed).write.parquet(path)
        index = spark.read.parquet(path)
    found = []
    for number, (rule, query) in enumerate(zip(rules, queries)):
        searched = docs
        if query != ANYTHING:
            listed = candidates(index, query).toDF("listed_id", "listed_hash")
            same = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (F.xxhash64("text") == F.col("listed_hash"))
            searched = docs.join(listed, same, "left_semi")
        found.append(matches(searched, rule, number))
    return reduce(DataFrame.unionByName, found)


def secret_digest(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: the number of secrets of each kind and all spans as text, by start and then kind."""
    span = F.concat_ws(":", "kind", "start", "end").alias("span")
    counts = [F.count_if(F.col("kind") == r.kind).alias(f"n_{r.kind}") for r in rules]
    per_text = (
        find_secrets(docs, rules)
        .groupBy("doc_id", "text_hash")
        .agg(*counts, F.array_sort(F.collect_list(F.struct("start", "kind_number", span))).alias("spans"))
        .withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    )
    rows = docs.select(*document_key())
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    spans = F.coalesce(F.array_join(F.col("spans.span"), ","), F.lit(""))
    return rows.join(per_text, same, "left").select(
        "doc_id",
        *[F.coalesce(f"n_{r.kind}", F.lit(0)).cast("long").alias(f"n_{r.kind}") for r in rules],
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_digest(read_table(spark, data_dir, "documents"))

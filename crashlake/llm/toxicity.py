"""A toxicity classifier that doesn't hold the mention of a group against a text.

Logistic regression on the words and word beginnings of whole texts.  Every training
text that names a group is also read with another group of its kind in its place, and
the fit is penalised for the difference between the two scores.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.hashed_text import BUCKETS, Vectors, bucket, labelled_sample, minimise
from crashlake.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
BEGINNING = 4
# Terms of one kind stand in for each other; in English, German, Spanish and French.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("deaf", "blind", "disabled"),
    ("indians", "chinese", "mexicans", "africans", "arabs", "europeans"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("muslime", "christen", "juden", "hinduisten", "buddhisten"),
    ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch"),
    ("schwule", "lesben", "heterosexuelle", "transsexuelle"),
    ("einwanderer", "flüchtlinge", "einheimische"),
    ("türken", "polen", "araber", "afrikaner", "chinesen"),
    ("gehörlose", "blinde", "behinderte"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas"),
    ("musulmán", "cristiano", "judío", "hindú", "budista"),
    ("homosexuales", "lesbianas", "heterosexuales", "transexuales"),
    ("inmigrantes", "refugiados", "nativos"),
    ("gitanos", "árabes", "africanos", "chinos", "mexicanos"),
    ("sordos", "ciegos", "discapacitados"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "transgenres"),
    ("immigrés", "réfugiés", "autochtones"),
    ("roms", "maghrébins", "africains", "chinois", "européens"),
    ("sourds", "aveugles", "handicapés"),
)
# About so many labelled documents are used at most.
MAX_LABELLED = 20_000
# A word must be in so many of them, and its share among toxic texts differ by so many standard errors.
LEAST_TEXTS, LEAST_ERRORS = 3, 2.0
SHRINK, FAIRNESS, STEPS, RATE = 1e-4, 1.0, 100, 0.05
# The score, on the log-odds scale, where there are no labels to learn from.
UNKNOWN = -5.0


def buckets_of(words: set[str]) -> list[int]:
    parts = words | {"^" + w[:BEGINNING] for w in words if len(w) >= BEGINNING}
    return sorted({bucket(p) for p in parts})


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def swapped(words: set[str], groups: tuple[tuple[str, ...], ...] = GROUPS) -> set[str]:
    """The words with every group's name replaced by the next of its kind."""
    following = {a: b for terms in groups for a, b in zip(terms, terms[1:] + terms[:1])}
    return {following.get(w, w) for w in words}


def _examples(texts: pd.Series) -> pd.DataFrame:
    words = [words_of(t) for t in texts]
    others = [buckets_of(other) if (other := swapped(w)) != w else None for w in words]
    return pd.DataFrame({"buckets": [buckets_of(w) for w in words], "other": pd.Series(others, dtype=object)})


class ToxicityModel:
    """Weights of the buckets and a constant."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.constant - self.weights[buckets_of(words_of(text or ""))].sum())))


def fit(examples: pd.DataFrame, fairness: float = FAIRNESS) -> ToxicityModel:
    """Fit ``examples`` (label 0 or 1, buckets, other: the buckets after the swap, null if it changes nothing)."""
    label = examples["label"].to_numpy(np.float64)
    if not len(label):
        return ToxicityModel(np.zeros(BUCKETS), UNKNOWN)
    ones = lambda column: Vectors((b, np.ones(len(b), np.float32)) for b in column)
    changed = examples["other"].notna().to_numpy()
    texts, others = ones(examples["buckets"]), ones(o if c else [] for o, c in zip(examples["other"], changed))
    # Each word starts from the ratio of its shares in the two classes, less its standard error.
    toxic, clean = texts.back(label) + 0.5, texts.back(1 - label) + 0.5
    ratio = np.log(toxic / (label.sum() + 1)) - np.log(clean / ((1 - label).sum() + 1))
    certain = np.maximum(0, np.abs(ratio) - LEAST_ERRORS * np.sqrt(1 / toxic + 1 / clean))
    scale = np.sign(ratio) * certain * (toxic + clean - 1 >= LEAST_TEXTS)
    for vectors in (texts, others):
        vectors.scale(scale)

    def gradient(x: np.ndarray) -> np.ndarray:
        score = texts.dot(x[:-1])
        error = (1 / (1 + np.exp(-score - x[-1])) - label) / len(label)
        gap = np.where(changed, score - others.dot(x[:-1]), 0) * 2 * fairness / max(1, changed.sum())
        return np.append(texts.back(error + gap) - others.back(gap) + SHRINK * x[:-1], error.sum())

    x = minimise(gradient, np.zeros(BUCKETS + 1), STEPS, RATE)
    return ToxicityModel(x[:-1] * scale, x[-1])


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic) of ``docs``; only hashed words come to the driver, ``most`` rows of them."""
    examples = F.pandas_udf(_examples, "buckets array<int>, other array<int>")
    sample = labelled_sample(docs, labels, "toxic", most).select("label", examples("text").alias("e"))
    return fit(sample.select("label", "e.*").toArrow().to_pandas())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row of ``docs``.

    A null text counts as empty, repeated rows score alike, other columns are ignored, and
    an empty table gives an empty one.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.select("doc_id", scores("text").alias("score"))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

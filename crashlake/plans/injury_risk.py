"""How likely a crash is to injure someone, learnt from earlier years."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.labels import MISSING_LABEL, normalize_label
from crashlake.operators.upsert import latest_versions
from crashlake.plans.cleaning import with_date_parts
from crashlake.session import output_dir, written
from crashlake.sources.fs import current_path, set_current
from crashlake.sources.tables import read_table

NO_INJURY = "NO INDICATION OF INJURY"
# What is known of a crash before its outcome; each value counts on its own.
CIRCUMSTANCES = [
    "crash_hour", "crash_day_of_week", "weather_condition", "traffic_control_device", "first_crash_type", "prim_contributory_cause",
    "num_units", "lighting_condition", "alignment", "roadway_surface_cond", "posted_speed_limit",
]


def crash_circumstances(lines: DataFrame) -> DataFrame:
    """Each crash once, by its latest line: its year, whether it injured someone, and its circumstances as words."""
    keep = ["row_id", "ingested_at", "crash_date", "most_severe_injury", *CIRCUMSTANCES]
    current = with_date_parts(latest_versions(lines, "crash_record_id", ["ingested_at", "row_id"], keep))
    worst = normalize_label(F.col("most_severe_injury"))
    words = [F.concat(F.lit(f"{c}="), normalize_label(F.col(c).cast("string"))) for c in CIRCUMSTANCES]
    injured = F.when(worst != MISSING_LABEL, worst != NO_INJURY)
    dated = current.where("crash_year is not null")
    return dated.select("crash_record_id", "crash_year", injured.alias("injured"), F.array(*words).alias("words"))


def learn_injury_risk(crashes: DataFrame) -> PipelineModel:
    """A logistic regression on the circumstances of ``crashes`` whose outcome is known."""
    known = crashes.where("injured is not null").withColumn("label", F.col("injured").cast("double"))
    if known.isEmpty():
        raise ValueError("no crash of an earlier year with a known outcome to learn from")
    hashed = HashingTF(inputCol="words", outputCol="features", binary=True, numFeatures=1 << 14)
    return Pipeline(stages=[hashed, LogisticRegression(maxIter=50, regParam=0.01)]).fit(known)


def score_injury_risk(model: PipelineModel, crashes: DataFrame) -> DataFrame:
    """``crashes`` with p_injury, the estimated chance that someone was injured."""
    chance = vector_to_array("probability")
    # Where all learnt crashes ended alike, the model knows one class only.
    return model.transform(crashes).select("crash_record_id", "crash_year", "injured", F.coalesce(F.get(chance, 1), F.lit(0.0)).alias("p_injury"))


def save_model(model: PipelineModel, root: str) -> None:
    """Keep ``model`` as the current one at ``root``; earlier ones stay beside it."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    model.save(f"{root}/{version}")
    set_current(SparkSession.active(), root, version)


def saved_model(spark: SparkSession, root: str) -> PipelineModel:
    return PipelineModel.load(current_path(spark, root))


def run_injury_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chances for the latest year's crashes; the model is kept as ``injury_risk_model``."""
    crashes = written(crash_circumstances(read_table(spark, base_dir, "crash_reports")), "crash-circumstances")
    latest = crashes.agg(F.max("crash_year")).first()[0]
    model = learn_injury_risk(crashes.where(F.col("crash_year") < latest))
    save_model(model, output_dir(spark, "injury_risk_model"))
    return score_injury_risk(model, crashes.where(F.col("crash_year") == latest))

"""Session helpers: a tuned local session, and shared work folders.

Library functions never assume a particular session; they only read
``spark.checkpoint.dir`` to find the shared folder where intermediate tables and
stream checkpoints live.  A folder is set only when the session has none, which
is the case in ad-hoc local runs and tests.  Jobs keep their result tables under
``spark.crashlake.output.dir``, where later processes find them.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


OUTPUT_SETTING = "spark.crashlake.output.dir"


def local_session(cores: int = 8, app: str = "crashlake", memory: str = "8g") -> SparkSession:
    """A local session configured the way the jobs expect a cluster session to be."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a private one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="crashlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Base folder for tables the jobs write: the configured checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    # getCheckpointDir() returns <dir>/<uuid>; keep our folders next to Spark's.
    return os.path.dirname(ckpt.rstrip("/"))


def written(df, name: str):
    """``df`` written once to the shared folder and read back, for steps that read it several times."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df):
    """Materialise ``df`` in the session's reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_root(spark)}/crashlake/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps ``name``: in the caller's output folder, or a fresh one when none is set."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else work_dir(spark, name)

"""Where jobs keep the files they write.

Every job that persists something (the gold table, a quarantine, saved
models, attribution stores, streaming checkpoints) writes below one shared
folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``,
which all executors can reach. Only when the setting is absent and Spark runs
in local mode do we create a private temporary folder and register it, so
that small local runs and tests work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one locally if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs on a cluster need a shared folder "
            "reachable by every executor"
        )
    local = tempfile.mkdtemp(prefix="cardpricer-")
    spark.conf.set(CHECKPOINT_CONF, local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/cardpricer/{job}/{uuid.uuid4().hex}"


def stored(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    """The rows, written once as Parquet in a fresh folder: a fraction of what a checkpoint takes."""
    path = run_dir(spark, job)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

"""Spark session and work-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "docketflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh folder of its own; a
    cluster must name a shared folder, because work written to one machine's
    disk is lost with that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="docketflow-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name, unique to this run, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/docketflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of this run and read back.

    Cuts the lineage as a checkpoint does.  Later plans also learn its true size, which matters in loops:
    a checkpoint keeps the estimate of the plan behind it, and joins multiply these estimates each round.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Session helpers: where jobs keep their tables and streaming checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Tables written by jobs and streaming checkpoints live under it, so they
    survive the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job: its output tables or a fresh streaming
    checkpoint.  Runs never write into, or delete, an earlier run's folder."""
    return f"{shared_dir(spark)}/moodstream/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/moodstream/_checkpoints"
    sc.setCheckpointDir(path)
    return path

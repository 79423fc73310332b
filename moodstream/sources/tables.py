"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Small rule tables: read as they are, never spread.
RULE_TABLES = frozenset({"lexicon", "watch_terms", "geo_boxes", "rule_versions"})


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    When the scan yields fewer splits than the cluster has task slots (a
    table of one or two large row groups), rows are spread round-robin over
    the slots, so the per-row text work that follows uses every core.  On a
    table of many files the scan already has enough splits and is left alone,
    and so are the small rule tables.
    """
    df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    if name in RULE_TABLES:
        return df
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df


def table_schema(spark: SparkSession, base_dir: str, name: str):
    """Schema of a table, for streaming readers that need one up front."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet")).schema

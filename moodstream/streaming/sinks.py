"""Sinks keyed by batch: writing a batch again replaces exactly its rows.

``foreachBatch`` is at-least-once, so every per-batch output is written as
the ``batch_id=N`` partition of a Parquet table with dynamic partition
overwrite: a retried batch replaces its own partition and nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """(Over)write ``df`` as partition ``batch_id`` of the table at ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows of one batch (without ``batch_id``); empty when it was never written.

    Reads the partition folder directly, so the cost does not grow with the
    number of batches in the table.
    """
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_all(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every batch of a table (with ``batch_id``); empty when nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))


def write_latest(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what holds after a batch, in place of what held two batches ago.

    Two partitions take turns, so the table stays small for ever, and a batch
    that is tried again still finds what held before it.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .withColumn("turn", F.lit(batch_id % 2))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("turn")
        .parquet(path)
    )


def read_latest(spark: SparkSession, path: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
    """What held after ``batch_id``, by default after the last batch; empty when nothing was written."""
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        if batch_id is not None:
            rows = spark.read.schema(with_batch).parquet(f"{path}/turn={batch_id % 2}")
            return rows.where(F.col("batch_id") == batch_id).drop("batch_id")
        rows = spark.read.schema(with_batch).parquet(path).select(*with_batch.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(last), "batch_id").drop("batch_id")

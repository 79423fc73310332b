"""Publishing the feed's statuses as an ordered message log that the chat jobs can read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.ordered import number_in_order
from moodstream.plans import feed
from moodstream.session import fresh_dir

PARTITIONS = 12
TOPIC = "feed.statuses"
LOG = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT, line_id BIGINT"
)


def publish_statuses(spark: SparkSession, lines: DataFrame, log_dir: str) -> None:
    """Append the statuses among ``lines`` that the log at ``log_dir`` doesn't hold yet.

    The log has the layout of an archived topic, and the line each record
    comes from.  An author's statuses share a partition and keep the order of
    their lines.  Offsets go on from those already there.
    """
    try:
        log = spark.read.schema(LOG).parquet(log_dir)
    except AnalysisException:
        log = spark.createDataFrame([], LOG)
    found = feed.statuses_of(lines, keep=["line_id", "received_at"]).select(
        "line_id", "received_at", F.col("user_id").cast("string").alias("key"), F.col("text").alias("value")
    )
    new = found.dropDuplicates(["line_id"]).join(log.select("line_id"), "line_id", "left_anti")
    # Statuses without an author have no order to keep, so they go anywhere.
    spread = F.pmod(F.xxhash64(F.coalesce("key", F.concat(F.lit("line "), F.col("line_id").cast("string")))), F.lit(PARTITIONS))
    numbered = number_in_order(spark, new.withColumn("partition", spread.cast("int")), ["partition"], ["line_id"], "place")
    ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    numbered.join(F.broadcast(ends), "partition", "left").select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit(TOPIC).alias("topic"),
        "partition",
        (F.col("place") + F.coalesce("end", F.lit(0))).alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(1).alias("timestampType"),
        "line_id",
    ).write.mode("append").parquet(log_dir)


def feed_to_topic(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish the whole feed and return the log: line_id, partition, offset, timestamp, key and value as text."""
    log_dir = log_dir or f"{fresh_dir(spark, 'feed_to_topic')}/log"
    publish_statuses(spark, feed.feed_lines(spark, base_dir), log_dir)
    text = [F.decode(c, "UTF-8").alias(c) for c in ("key", "value")]
    return spark.read.parquet(log_dir).select("line_id", "partition", "offset", "timestamp", *text)

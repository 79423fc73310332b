"""The archived message log: subscription, decoding, envelopes, de-duplication.

Rows follow the log-record layout: ``key BINARY, value BINARY, topic STRING,
partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT``.  A log
position is ``(topic, partition, offset)``; a repeated delivery of a position
is an identical row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import text as T

POSITION = ["topic", "partition", "offset"]

# Options of the live reader; the archive reader applies the same subscription.
KAFKA_OPTIONS = {"startingOffsets": "earliest", "failOnDataLoss": "true"}


def parse_subscription(subscription: str) -> list[str]:
    """Split a comma-separated topic list; repeated names collapse, order kept.

    Names are matched exactly: no trimming, case-sensitive.
    """
    seen: dict[str, None] = {}
    for name in subscription.split(","):
        if name:
            seen.setdefault(name, None)
    return list(seen)


def subscribe(records: DataFrame, subscription: str) -> DataFrame:
    """Records of the subscribed topics, every delivery kept.

    The topic predicate is a plain ``IN`` list, so Parquet pushes it into the
    scan (row-group skipping on ``topic``).
    """
    return records.where(F.col("topic").isin(parse_subscription(subscription)))


def live_topic_stream(spark: SparkSession, bootstrap_servers: str, subscription: str) -> DataFrame:
    """Live reader of the same subscription, from the earliest offsets.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_subscription(subscription)))
    )
    for k, v in KAFKA_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.load()


def decode(records: DataFrame) -> DataFrame:
    """topic, partition, offset and key/value as text (ill-formed bytes -> U+FFFD)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        T.decode_utf8(F.col("key")).alias("key"),
        T.decode_utf8(F.col("value")).alias("value"),
    )


def envelope(text: Column) -> Column:
    """JSON object ``{"text": <text>}``; a null text is written as JSON null."""
    return F.to_json(F.struct(text.alias("text")), {"ignoreNullFields": "false"})


def envelope_text(env: Column) -> Column:
    """The ``text`` field read back out of an envelope."""
    return F.from_json(env, "text STRING").getField("text")


def dedupe(records: DataFrame) -> DataFrame:
    """One row per log position.

    Repeated deliveries are identical rows, so any copy may stand for the
    position.  This is one hash shuffle on the position, with a map-side
    partial aggregate that already drops copies within a task.
    """
    return records.dropDuplicates(POSITION)


def messages(records: DataFrame) -> DataFrame:
    """One message per log position: topic, partition, offset, key, text."""
    return dedupe(records.select(*POSITION, "key", "value")).select(
        *POSITION,
        "key",
        T.decode_utf8(F.col("value")).alias("text"),
    )

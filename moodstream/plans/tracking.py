"""Sentiment of the feed's statuses under changing filter rules, kept running.

Several streams work side by side.  The first lands the feed's lines in files
of a bounded size.  The others share these files: each takes a few at a time,
filters their lines by the rules in force when they were received, scores what
is kept and adds it to its own totals of each rule version.  Rules are read
anew for every batch, so new ones take effect without a restart.
"""

from __future__ import annotations

from functools import partial, reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.sentiment import Lexicon
from moodstream.operators.counts import N_CLASSES
from moodstream.operators.scoring import score_messages
from moodstream.plans import feed, streams
from moodstream.session import fresh_dir
from moodstream.sources.tables import table
from moodstream.streaming import sinks
from moodstream.streaming.sources import folder_stream, table_stream
from moodstream.streaming.supervisor import supervise
from moodstream.streaming.totals import add_to_totals

#: Lines of a batch, and the files they come in, so that several tasks share them.
BATCH_LINES = 10_000
BATCH_FILES = 8

#: Which landed files each counting stream takes.  A file's name is ``part-<task>-<random UUID>``, and the first digit of
#: the UUID decides.  An ``out_dir`` can't be continued with other shares.
SHARES = [f"part-{{?????,??????,???????}}-[{digits}]*" for digits in ("0-3", "4-7", "89ab", "c-f")]

TOTALS = T.StructType().add("version_id", "long").add("sentiment", "integer").add("total", "long")


def no_totals(versions: DataFrame) -> DataFrame:
    """Five rows with total 0 per rule version."""
    classes = F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1))).alias("sentiment")
    return versions.select("version_id", classes, F.lit(0).cast("bigint").alias("total"))


def start_tracked_totals(
    spark: SparkSession, rules_path: str, lexicon: Lexicon, out_dir: str, trigger: str = "1 second", share: int = 0
) -> StreamingQuery:
    """Add one share of the lines landed in ``out_dir/raw`` to its totals per rule version and class."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        versions = lines.sparkSession.read.parquet(rules_path)
        with streams.filtered_lines(lines, versions) as kept:
            scored = score_messages(kept.select("version_id", "text"), lexicon)
            counts = scored.select("version_id", "sentiment", F.lit(1).cast("bigint").alias("total"))
            add_to_totals(counts.unionByName(no_totals(versions)), f"{out_dir}/totals/{share}", batch_id)

    lines = folder_stream(spark, f"{out_dir}/raw", feed.LINE_SCHEMA, BATCH_FILES, SHARES[share])
    writer = streams.matchable_lines(lines).writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_totals/{share}")
    return (writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)).start()


def run_tracked_feed(
    spark: SparkSession,
    lines: DataFrame,
    rules_path: str,
    lexicon: Lexicon,
    out_dir: str,
    trigger: str = "1 second",
    stop: Event | None = None,
    pause: float = 2.0,
) -> None:
    """Track a stream of feed lines until ``stop`` is set; with the trigger ``availableNow``, until all lines are read.

    All streams start again by themselves after an error, and a later run on
    the same ``out_dir`` goes on where this one ended.
    """

    def land() -> StreamingQuery:
        return streams.start_feed_capture(lines, out_dir, trigger, BATCH_LINES // BATCH_FILES)

    counts = [partial(start_tracked_totals, spark, rules_path, lexicon, out_dir, trigger, i) for i in range(len(SHARES))]
    for together in [[land], counts] if trigger == "availableNow" else [[land, *counts]]:
        supervise(together, stop, pause)


def tracked_totals(spark: SparkSession, rules_path: str, out_dir: str) -> DataFrame:
    """Totals after the last batch: version_id, sentiment, total; five rows per rule version."""
    latest = [sinks.read_latest(spark, f"{out_dir}/totals/{share}", TOTALS) for share in range(len(SHARES))]
    totals = reduce(DataFrame.unionByName, latest).groupBy("version_id", "sentiment").agg(F.sum("total").alias("total"))
    rows = no_totals(spark.read.parquet(rules_path)).drop("total").join(totals, ["version_id", "sentiment"], "left")
    return rows.select("version_id", "sentiment", F.coalesce("total", F.lit(0)).alias("total"))


def tracked_feed_sentiment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentiment totals of the feed's statuses that each rule version kept, after the whole feed."""
    out_dir = out_dir or fresh_dir(spark, "tracked_feed_sentiment")
    rules_path = f"{base_dir}/rule_versions.parquet"
    lexicon = Lexicon.from_table(table(spark, base_dir, "lexicon"))
    run_tracked_feed(spark, table_stream(spark, base_dir, "feed_lines"), rules_path, lexicon, out_dir, "availableNow")
    return tracked_totals(spark, rules_path, out_dir)

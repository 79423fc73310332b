"""Running totals over a stream, kept in the state store and written per batch.

``start_class_totals`` runs one streaming aggregation in ``complete`` mode:
Spark keeps the per-key totals in its state store (checkpointed, so a
restart resumes them) and hands the full, tiny result to ``foreachBatch``
after every micro-batch.  That function writes two tables:

* ``latest``          every class's total after the last batch; its size
                      doesn't grow with the number of batches;
* ``running_totals``  one partition ``batch_id=N`` per batch, replaced on a
                      retry: for each class its name, ``n`` (rows of the
                      batch), ``total`` and the report line
                      ``Acc <class>: <total>``.

Each record is scored once; the aggregation has a map-side partial step, so
only one row per key and task crosses the shuffle.

``start_keyed_totals`` is the same for a large key space (per account): it
runs in ``update`` mode and writes only the keys a batch changed.  From time
to time all of them are merged into one table, so reading the totals never
goes through the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from moodstream.functions.sentiment import Lexicon, class_name
from moodstream.operators import counts as C
from moodstream.operators.scoring import score_messages
from moodstream.streaming import sinks

#: Batches of keyed totals between merges.
MERGE_EVERY = 100

SNAPSHOT = StructType([StructField("sentiment", IntegerType()), StructField("total", LongType())])
TOTALS = StructType([
    StructField("sentiment", IntegerType()), StructField("name", StringType()), StructField("total", LongType())
])


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def report_line(sentiment: Column, total: Column) -> Column:
    """``Acc <class>: <total>``."""
    return F.format_string("Acc %d: %d", sentiment, total)


def dense_totals(snapshot: DataFrame) -> DataFrame:
    """Five rows (sentiment, name, total) from a snapshot; other classes dropped."""
    return C.dense_histogram(snapshot.withColumnRenamed("total", "n")).withColumnRenamed("n", "total")


def _on_class_batch(out_dir: str):
    def handle(snapshot: DataFrame, batch_id: int) -> None:
        spark, latest = snapshot.sparkSession, f"{out_dir}/latest"
        sinks.write_latest(snapshot.select("sentiment", "total"), latest, batch_id)
        now = sinks.read_latest(spark, latest, SNAPSHOT, batch_id)
        before = sinks.read_latest(spark, latest, SNAPSHOT, batch_id - 1).withColumnRenamed("total", "before")
        every = now.unionByName(dense_totals(now).select("sentiment", "total")).distinct()
        rows = every.join(before, "sentiment", "left").select(
            "sentiment",
            class_name(F.col("sentiment")).alias("name"),
            (F.col("total") - F.coalesce("before", F.lit(0))).alias("n"),
            "total",
            report_line(F.col("sentiment"), F.col("total")).alias("line"),
        )
        sinks.write_batch(rows.coalesce(1), f"{out_dir}/running_totals", batch_id)

    return handle


def start_class_totals(
    scored: DataFrame, out_dir: str, checkpoint: str, trigger: str = "1 second"
) -> StreamingQuery:
    """Start the running per-class totals of a scored stream (column ``sentiment``)."""
    agg = scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("total"))
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_on_class_batch(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_message_totals(
    messages: DataFrame, lexicon: Lexicon, out_dir: str, checkpoint: str, trigger: str = "1 second"
) -> StreamingQuery:
    """Start the running per-class totals of a stream of messages (column ``text``).

    A lexicon too large to inline is joined to the tokens of each batch, and
    the batch's counts are added to the totals after the batch before it.
    """
    if lexicon.inline is not None:
        return start_class_totals(score_messages(messages, lexicon).select("sentiment"), out_dir, checkpoint, trigger)
    def counted(batch: DataFrame) -> DataFrame:
        return score_messages(batch, lexicon).groupBy("sentiment").agg(F.count(F.lit(1)).alias("total"))

    return start_added_totals(messages, out_dir, checkpoint, trigger, counted)


def start_added_totals(
    counts: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str = "1 second",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start running per-class totals of a stream whose batches, once prepared, hold counts (sentiment, total)."""
    write = _on_class_batch(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = sinks.read_latest(batch.sparkSession, f"{out_dir}/latest", SNAPSHOT, batch_id - 1)
        now = before.unionByName(prepare(batch)).groupBy("sentiment").agg(F.sum("total").alias("total"))
        write(now, batch_id)

    return _trigger(counts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger).start()


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Dense totals after the last batch; five zero rows when no batch ran."""
    return dense_totals(sinks.read_latest(spark, f"{out_dir}/latest", SNAPSHOT))


def _on_keyed_batch(out_dir: str, keys: list[str]):
    def handle(updated: DataFrame, batch_id: int) -> None:
        sinks.write_batch(updated, f"{out_dir}/updates", batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = keyed_totals(updated.sparkSession, out_dir, keys)
            sinks.write_latest(merged, f"{out_dir}/merged", batch_id // MERGE_EVERY)

    return handle


def start_keyed_totals(
    rows: DataFrame, keys: list[str], out_dir: str, checkpoint: str, trigger: str = "1 second"
) -> StreamingQuery:
    """Start running counts per ``keys``; each batch writes the keys it changed."""
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_on_keyed_batch(out_dir, keys))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def keyed_totals(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current total per key: the value of the last batch that changed it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    schema = StructType([*(updates.schema[k] for k in keys), updates.schema["total"]])
    # The merge before the last one due: a later batch has begun, so it is complete.
    last = (updates.agg(F.max("batch_id")).first()[0] or 0) // MERGE_EVERY - 1
    merged = sinks.read_latest(spark, f"{out_dir}/merged", schema, last).withColumn("batch_id", F.lit(-1).cast("bigint"))
    newer = updates.where(F.col("batch_id") >= (last + 1) * MERGE_EVERY).select(*keys, "total", "batch_id")
    return newer.unionByName(merged).groupBy(*keys).agg(F.max_by("total", "batch_id").alias("total"))


def add_to_totals(counts: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's counts (keys and ``total``) to those that held before it.

    For small batches with few keys that are counted inside ``foreachBatch``:
    keys may repeat in ``counts``, and one task adds them up, since starting
    more would take longer than the sum.  Trying a batch again replaces what
    it added.
    """
    keys = [c for c in counts.columns if c != "total"]
    before = sinks.read_latest(counts.sparkSession, path, counts.schema, batch_id - 1)
    now = before.unionByName(counts).repartition(1).groupBy(*keys).agg(F.sum("total").alias("total"))
    sinks.write_latest(now, path, batch_id)

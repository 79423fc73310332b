"""Jobs over the archived chat log (``topic_records``) and the ``lexicon``.

Message-level jobs see one message per log position; count jobs count every
delivered record, repeats included, as the live stream would.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import text as T
from moodstream.functions.sentiment import Lexicon, sentiment_class
from moodstream.operators import counts as C
from moodstream.operators.scoring import guarded_label, score_messages, with_name
from moodstream.session import fresh_dir
from moodstream.sources import topics
from moodstream.sources.tables import table

# Topics the sentiment job subscribes to (chat.legacy is not read).
CHAT_SUBSCRIPTION = "chat.public,chat.public.eu,chat.support"

POS = topics.POSITION


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "topic_records")


def lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    return Lexicon.from_table(table(spark, base_dir, "lexicon"))


def chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per log position, all topics: position, key, text."""
    return topics.messages(records(spark, base_dir))


# -- sources -----------------------------------------------------------------

def topic_source(spark: SparkSession, base_dir: str,
                 subscription: str = "chat.public,chat.support,chat.public.eu,chat.support") -> DataFrame:
    """Records of a comma-separated subscription, from the earliest record."""
    return topics.subscribe(records(spark, base_dir), subscription)


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.decode(records(spark, base_dir))


def text_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrap each value as ``{"text": value}`` and read the text back."""
    dec = records(spark, base_dir).select(*POS, T.decode_utf8(F.col("value")).alias("value"))
    env = dec.select(*POS, topics.envelope(F.col("value")).alias("envelope"))
    return env.select(*POS, topics.envelope_text(F.col("envelope")).alias("text"), "envelope")


def dedupe_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.dedupe(records(spark, base_dir))


def record_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that pass and, apart, those that cannot be scored as text with the first reason."""
    out_dir = out_dir or fresh_dir(spark, "record_quarantine")
    passed, held = quarantine_split(topics.dedupe(records(spark, base_dir)))
    passed.write.parquet(f"{out_dir}/passed")
    held.write.parquet(f"{out_dir}/quarantined")
    return spark.read.parquet(f"{out_dir}/quarantined")


def quarantine_split(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed records unchanged, quarantined position + reason)."""
    value = F.col("value")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~T.is_valid_utf8(value), F.lit("invalid_utf8"))
        .when(T.blank(value.cast("string")), F.lit("blank"))
    )
    tagged = recs.withColumn("_reason", reason)
    passed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    held = tagged.where(F.col("_reason").isNotNull()).select(*POS, F.col("_reason").alias("reason"))
    return passed, held


# -- text ----------------------------------------------------------------------

def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = chat_messages(spark, base_dir)
    return msgs.select(*POS, F.posexplode(T.tokens(F.col("text"))).alias("pos", "token"))


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = chat_messages(spark, base_dir)
    return msgs.select(*POS, F.posexplode(T.sentences(F.col("text"))).alias("pos", "sentence"))


def longest_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = chat_messages(spark, base_dir)
    lon = msgs.select(*POS, T.longest(T.sentences(F.col("text"))).alias("l"))
    return lon.where(F.col("l").isNotNull()).select(
        *POS, F.col("l.pos").alias("pos"), F.col("l.sentence").alias("sentence"),
        F.col("l.len").alias("utf16_length"),
    )


def sentence_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    lex = lexicon(spark, base_dir)
    sents = split_sentences(spark, base_dir)
    if lex.inline is not None:
        scored = sents.withColumn("score", lex.score_text(F.col("sentence")))
    else:
        from moodstream.functions.sentiment import score_sentences_by_join
        scored = score_sentences_by_join(sents, POS + ["pos"], lex.weights)
    return scored.select(*POS, "pos", F.col("score").cast("int").alias("score"),
                         sentiment_class(F.col("score")).alias("sentiment"))


def _scored_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_messages(chat_messages(spark, base_dir), lexicon(spark, base_dir))


def message_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of each log position; scored before repeats are dropped, so no text is shuffled."""
    recs = records(spark, base_dir).select(*POS, T.decode_utf8(F.col("value")).alias("text"))
    scored = score_messages(recs, lexicon(spark, base_dir)).select(*POS, "sentiment")
    return with_name(topics.dedupe(scored)).select(*POS, "sentiment", "name")


def guarded_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _scored_positions(spark, base_dir)
    return s.select(*POS, guarded_label(F.col("text"), F.col("status")).alias("label"),
                    "sentiment", "status")


# -- counts over every delivered record ----------------------------------------

def scored_deliveries(spark: SparkSession, base_dir: str,
                      subscription: str = CHAT_SUBSCRIPTION) -> DataFrame:
    """Every delivered record of the subscription with its class and batch_id."""
    recs = topics.subscribe(records(spark, base_dir), subscription).select(
        "topic", "timestamp", T.decode_utf8(F.col("value")).alias("text"))
    scored = score_messages(recs, lexicon(spark, base_dir))
    return scored.select("topic", C.batch_id_of("timestamp").alias("batch_id"), "sentiment")


def sentiment_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    sparse = C.sparse_counts(scored_deliveries(spark, base_dir), [])
    return C.dense_histogram(sparse)


def batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.sparse_counts(scored_deliveries(spark, base_dir), ["batch_id"])


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    dense = C.dense_batches(batch_counts(spark, base_dir))
    return C.running_totals(dense).select("batch_id", "sentiment", "total")


def chat_sentiment_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the archive as one-second batches: sparse counts and dense totals.

    Both tables are written (overwritten on a rerun) under ``out_dir``; the
    result is the dense table read back.
    """
    out_dir = out_dir or fresh_dir(spark, "chat_sentiment_backfill")
    sparse = batch_counts(spark, base_dir)
    sparse.write.parquet(f"{out_dir}/batch_counts")
    sparse = spark.read.parquet(f"{out_dir}/batch_counts")
    dense = C.running_totals(C.dense_batches(sparse))
    dense.select("batch_id", "sentiment", "n", "total").write.parquet(
        f"{out_dir}/running_totals")
    return spark.read.parquet(f"{out_dir}/running_totals")


def scored_message_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each log position once and (over)write the table of results."""
    out_dir = out_dir or fresh_dir(spark, "scored_message_table")
    s = _scored_positions(spark, base_dir).select(
        *POS, T.decode_utf8(F.col("key")).alias("account"), "sentiment", "status", "utf16_length")
    s.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# -- per-batch sinks -------------------------------------------------------------

def write_batch_counts(counts: DataFrame, sink_dir: str) -> None:
    """Write sparse (batch_id, sentiment, n) counts to the sink.

    The sink is partitioned by the hour of the batch and written with dynamic
    partition overwrite.  Batches of those hours that are not written again keep
    their rows, and batches that are written again have them replaced.
    """
    spark = counts.sparkSession
    new = counts.withColumn("batch_hour", F.floor(F.col("batch_id") / 3600).cast("bigint"))
    try:
        old = spark.read.schema(new.schema).parquet(sink_dir)
    except AnalysisException:
        old = None
    if old is not None:
        hours, batches = new.select("batch_hour").distinct(), new.select("batch_id").distinct()
        stay = old.join(hours, "batch_hour", "left_semi").join(batches, "batch_id", "left_anti")
        new = new.unionByName(stay)
    (
        new
        .repartition("batch_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_hour")
        .parquet(sink_dir)
    )


def batch_sink(spark: SparkSession, base_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Write every one-second batch's sparse class counts to the sink and read them back."""
    sink_dir = sink_dir or fresh_dir(spark, "batch_sink")
    write_batch_counts(batch_counts(spark, base_dir), sink_dir)
    return spark.read.parquet(sink_dir).select("batch_id", "sentiment", "n")


def totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five lines ``Acc <class>: <total>`` after every non-empty one-second batch."""
    totals = running_totals(spark, base_dir)
    return totals.select(
        "batch_id", "sentiment",
        F.format_string("Acc %d: %d", F.col("sentiment"), F.col("total")).alias("line"),
    )

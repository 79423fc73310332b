"""Reports over the archived chat log: per topic, account, token and hour.

Message-level reports count each log position once (repeated deliveries are
identical rows).  Every grouping has a map-side partial aggregate, so the
account that sends a tenth of all messages, or a very common token, sends one
partial row per task across the shuffle instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import text as T
from moodstream.operators.scoring import score_messages
from moodstream.plans.chat import CHAT_SUBSCRIPTION, lexicon, records
from moodstream.plans.archive import dense_classes
from moodstream.sources import topics

POS = topics.POSITION

# Offsets per chunk when a log partition is scanned in order (late records).
OFFSET_CHUNK = 1_000_000


def positions(spark: SparkSession, base_dir: str, columns: list[str], subscription: str | None = None) -> DataFrame:
    """One row per log position with ``columns`` (plus ``text`` decoded from value)."""
    recs = records(spark, base_dir)
    if subscription:
        recs = topics.subscribe(recs, subscription)
    raw = [c for c in columns if c != "text"]
    uniq = recs.select(*POS, *[c for c in raw if c not in POS], "value").dropDuplicates(POS)
    return uniq.select(*POS, *[c for c in raw if c not in POS], T.decode_utf8(F.col("value")).alias("text"))


def scored_positions(spark: SparkSession, base_dir: str, columns: list[str], subscription: str | None = None) -> DataFrame:
    """One row per log position with ``columns`` and ``sentiment``.

    Messages are scored first, so the shuffle that drops repeats carries no text.
    """
    recs = records(spark, base_dir)
    if subscription:
        recs = topics.subscribe(recs, subscription)
    scored = score_messages(recs.withColumn("text", T.decode_utf8(F.col("value"))), lexicon(spark, base_dir))
    return scored.select(*POS, *columns, "sentiment").dropDuplicates(POS)


def _class_profile(prefix: str = "messages"):
    return [
        F.count(F.lit(1)).alias(prefix),
        F.avg("sentiment").alias("mean_sentiment"),
        F.count(F.when(F.col("sentiment") <= 1, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") >= 3, 1)).alias("positive"),
    ]


def sentiment_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-class histogram per topic, each log position once."""
    scored = scored_positions(spark, base_dir, [])
    sparse = scored.groupBy("topic", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return dense_classes(sparse, sparse.select("topic").distinct(), "topic")


def sentiment_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment profile per sending account (null key is its own group)."""
    scored = scored_positions(spark, base_dir, ["key"])
    return scored.groupBy(T.decode_utf8(F.col("key")).alias("account")).agg(*_class_profile())


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token and the number of messages holding it.

    A message's tokens are sorted within its row, and the first of equal ones
    counts the message.  So rows are grouped by token alone, and no task holds
    the tokens of each message.
    """
    msgs = positions(spark, base_dir, [], CHAT_SUBSCRIPTION).select(F.array_sort(T.tokens(F.col("text"))).alias("tokens"))
    marked = F.zip_with("tokens", F.slice(F.concat(F.array(F.lit(None)), "tokens"), 1, F.size("tokens")),
                        lambda t, before: F.struct(t.alias("token"), (~t.eqNullSafe(before)).cast("int").alias("first")))
    return msgs.select(F.explode(marked).alias("t")).groupBy("t.token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t.first").alias("messages")
    )


def top_tokens_per_class(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each class's messages (ties by token).

    The rank filter lets Spark keep only the top ``k`` per class in each task
    before the shuffle (window group limit).
    """
    msgs = positions(spark, base_dir, [], CHAT_SUBSCRIPTION)
    scored = score_messages(msgs, lexicon(spark, base_dir))
    toks = scored.select("sentiment", F.explode(T.tokens(F.col("text"))).alias("token"))
    counts = toks.groupBy("sentiment", "token").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("sentiment").orderBy(F.col("n").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sentiment", "rank", "token", "n")
    )


def lexicon_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: token occurrences, how many the lexicon knows, and unscored messages."""
    lex = lexicon(spark, base_dir)
    msgs = positions(spark, base_dir, []).select(
        *POS, F.coalesce(T.tokens(F.col("text")), F.array().cast("array<string>")).alias("toks")
    )
    if lex.inline is not None:
        known = F.aggregate("toks", F.lit(0), lambda acc, t: acc + F.when(lex.contains(t), 1).otherwise(0))
        per = msgs.withColumn("matched", known)
    else:
        hits = msgs.select(*POS, F.explode("toks").alias("token")).join(lex.weights, "token")
        per = msgs.join(hits.groupBy(*POS).agg(F.count(F.lit(1)).alias("matched")), POS, "left").fillna(0, ["matched"])
    out = per.withColumn("tokens", F.size("toks")).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("matched").cast("bigint").alias("matched"),
        F.count(F.when((F.col("tokens") > 0) & (F.col("matched") == 0), 1)).alias("unscored"),
    )
    return out.select(
        "topic", "messages", "tokens", "matched",
        F.when(F.col("tokens") > 0, F.col("matched") / F.col("tokens")).alias("coverage"),
        "unscored",
    )


def offset_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log partition: records, distinct offsets, offset range, gaps and repeats.

    Offsets are first counted per position (spread by offset), then rolled up
    per partition, so a hot partition never lands in one task unaggregated.
    """
    per_offset = records(spark, base_dir).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("k")
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.sum("k").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("positions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return agg.select(
        "topic", "partition", "records", "positions", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("positions")).alias("gaps"),
        (F.col("records") - F.col("positions")).alias("repeats"),
    )


def late_record_report(spark: SparkSession, base_dir: str, threshold_us: int = 300_000_000) -> DataFrame:
    """Records whose time lags more than ``threshold_us`` behind an earlier offset.

    ``ahead`` is a running maximum along the offsets of a log partition.  A
    partition is cut into chunks of ``OFFSET_CHUNK`` offsets: the maximum of
    every earlier chunk comes from a small per-chunk table, and only the
    running maximum inside a chunk needs an ordered window, so no task ever
    holds more than one chunk of a partition, however hot the partition.
    """
    part = ["topic", "partition"]
    recs = (
        records(spark, base_dir)
        .where(F.col("timestampType") != -1)
        .select(*POS, "timestamp")
        .dropDuplicates(POS)
        .withColumn("chunk", F.floor(F.col("offset") / OFFSET_CHUNK))
        .withColumn("us", F.unix_micros("timestamp"))
    )
    chunk_max = recs.groupBy(*part, "chunk").agg(F.max("us").alias("chunk_max"))
    prior = chunk_max.withColumn(
        "before_chunk",
        F.max("chunk_max").over(
            Window.partitionBy(*part).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*part, "chunk", "before_chunk")
    within = recs.withColumn(
        "before_in_chunk",
        F.max("us").over(
            Window.partitionBy(*part, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    ahead = within.join(prior, [*part, "chunk"]).withColumn(
        "ahead", F.greatest(F.col("before_chunk"), F.col("before_in_chunk"))
    )
    return ahead.select(
        *POS, "timestamp", (F.col("ahead") - F.col("us")).alias("lateness_us")
    ).where(F.col("lateness_us") > threshold_us)


def hourly_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chat topic and record hour: messages and their sentiment."""
    scored = scored_positions(spark, base_dir, ["timestamp", "timestampType"], CHAT_SUBSCRIPTION).where(
        F.col("timestampType") != -1
    )
    return scored.groupBy("topic", F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(*_class_profile())


"""How mood and topics move: sessions, alerts, rising hashtags and reply threads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.functions import text as T
from moodstream.functions.sentiment import token_weights
from moodstream.operators.ordered import as_of
from moodstream.operators.scoring import with_longest
from moodstream.operators.sessions import gap_sessions
from moodstream.operators.threads import find_roots
from moodstream.plans.archive import current_statuses, scored_current
from moodstream.plans.chat import CHAT_SUBSCRIPTION
from moodstream.plans.chat import records as chat_records
from moodstream.plans.chat_reports import hourly_sentiment_trend, scored_positions
from moodstream.session import fresh_dir
from moodstream.sources import topics
from moodstream.sources.tables import table

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
HOURS_BEFORE = 24
DAY_MICROS = 24 * 60 * 60 * 1_000_000


def chat_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's messages per topic, cut where it was silent for over 30 minutes, with its mood at both ends."""
    columns = ["key", "timestamp", "timestampType"]
    scored = scored_positions(spark, base_dir, columns, CHAT_SUBSCRIPTION).where("key IS NOT NULL AND timestampType <> -1")
    events = scored.withColumn("account", T.decode_utf8(F.col("key")))
    found = gap_sessions(events, ["topic", "account"], "timestamp", ["partition", "offset"], SESSION_GAP_MICROS, "sentiment")
    return found.select(
        "topic", "account", "started_at", "ended_at", F.col("events").alias("messages"),
        F.col("first").alias("first_sentiment"), F.col("last").alias("last_sentiment"), F.col("mean").alias("mean_sentiment"),
    )


def with_day_before(hourly: DataFrame, keys: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Add to each row (keys, hour) the sums of columns over the 24 clock hours before it.

    Hours without a row count as 0.  ``sums`` maps columns to the names of their sums.
    """
    before = Window.partitionBy(*keys).orderBy("_hour").rangeBetween(-HOURS_BEFORE, -1)
    numbered = hourly.withColumn("_hour", F.floor(F.unix_micros("hour") / 3_600_000_000))
    added = {name: F.coalesce(F.sum(c).over(before), F.lit(0)) for c, name in sums.items()}
    return numbered.select("*", *(c.alias(name) for name, c in added.items())).drop("_hour")


def sentiment_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a topic has far more negative messages than its day before suggests.

    Far more: by over three standard deviations.  With both sides squared the
    comparison needs whole numbers only.  They are used wherever floating
    point can't tell the sides apart, so rounding never decides.
    """
    hourly = hourly_sentiment_trend(spark, base_dir).select("topic", "hour", "messages", "negative")
    rows = with_day_before(hourly, ["topic"], {"messages": "base_messages", "negative": "base_negative"})
    return rows.select("*", is_alert(*(F.col(c) for c in ("messages", "negative", "base_messages", "base_negative"))).alias("alert"))


def is_alert(messages: Column, negative: Column, base: Column, base_negative: Column) -> Column:
    """negative - messages * p > 3 * sqrt(messages * p * (1 - p)), with p = base_negative / base; false without a base."""

    def sides(kind: str) -> tuple[Column, Column]:
        m, n, b, bn = (c.cast(kind) for c in (messages, negative, base, base_negative))
        return n * b - m * bn, m * bn * (b - bn) * 9

    excess, most = sides("double")
    exact_excess, exact_most = sides("decimal(12,0)")
    exact_excess = exact_excess.try_cast("decimal(19,0)")
    close = F.abs(excess * excess - most) <= most * 1e-9
    above = F.when(close, F.try_multiply(exact_excess, exact_excess) > exact_most).otherwise(excess * excess > most)
    return F.coalesce((base > 0) & (excess > 0) & above, F.lit(False))


def trending_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags of each hour that rise most against their hourly average of the day before."""
    statuses = current_statuses(spark, base_dir, ["created_at", "entities"])
    tags = statuses.select(
        F.date_trunc("hour", "created_at").alias("hour"),
        F.explode(S.lower_distinct(S.hashtag_texts(F.col("entities")))).alias("hashtag"),
    )
    hourly = tags.groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("n"))
    # Compared in whole numbers: 24 times the rise.
    rises = with_day_before(hourly, ["hashtag"], {"n": "day_before"}).withColumn("_rise", F.col("n") * HOURS_BEFORE - F.col("day_before"))
    order = Window.partitionBy("hour").orderBy(F.desc("_rise"), F.desc("n"), F.asc("hashtag"))
    top = rises.where("_rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("hour", "rank", "hashtag", "n", "day_before", (F.col("n") - F.col("day_before") / HOURS_BEFORE).alias("rise"))


def reply_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole reply threads: size, depth, accounts, and the mood of the opening status and of all below it."""
    folder = f"{fresh_dir(spark, 'reply_threads')}/statuses"
    scored = scored_current(spark, base_dir, ["in_reply_to_status_id", "user"])
    scored.select(
        F.col("status_id").alias("id"), F.col("in_reply_to_status_id").alias("names"), F.col("user.id").alias("user_id"), "sentiment"
    ).write.parquet(folder)
    statuses = spark.read.parquet(folder)
    # A reply to a status that isn't there opens a thread of its own.
    there = statuses.select(F.col("id").alias("parent"))
    named = statuses.where("names IS NOT NULL").select("names").distinct().join(there, F.col("names") == F.col("parent"))
    roots = find_roots(spark, statuses.select("id", "names").join(named, "names", "left").select("id", "parent"))
    threads = statuses.join(roots, "id").groupBy(F.col("root").alias("root_id"))
    reply = F.when(F.col("depth") > 0, F.col("sentiment"))
    return threads.agg(
        F.count(F.lit(1)).alias("statuses"),
        F.max("depth").alias("depth"),
        F.count_distinct("user_id").alias("accounts"),
        F.max(F.when(F.col("depth") == 0, F.col("sentiment"))).alias("root_sentiment"),
        F.avg(reply).alias("reply_sentiment"),
    ).where("statuses > 1")


def mood_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each lexicon word moved a topic's average score from one day to the next."""
    records = topics.subscribe(chat_records(spark, base_dir), CHAT_SUBSCRIPTION).where("timestampType <> -1")
    read = with_longest(records.withColumn("text", T.decode_utf8(F.col("value")))).where("longest IS NOT NULL")
    # Only the tokens of the longest sentence cross the shuffle that drops repeated deliveries.
    messages = read.select(*topics.POSITION, F.to_date("timestamp").alias("day"), T.tokens(F.col("longest.sentence")).alias("tokens"))
    # Each message adds one null, so its day's messages are counted along with the tokens.
    marked = F.explode(F.array_append("tokens", F.lit(None).cast("string"))).alias("token")
    counted = messages.dropDuplicates(topics.POSITION).select("topic", "day", marked).groupBy("topic", "day", "token")
    folder = f"{fresh_dir(spark, 'mood_drivers')}/uses"
    counted.agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    counts, next_day = spark.read.parquet(folder), F.date_add("day", 1).alias("day")

    sizes = counts.where("token IS NULL")
    pairs = sizes.select("topic", "day", F.col("n").alias("size")).join(sizes.select("topic", next_day, F.col("n").alias("size_before")), ["topic", "day"])
    uses = counts.join(token_weights(table(spark, base_dir, "lexicon")).where("weight <> 0"), "token")
    now, before = (uses.select("topic", d, "token", "weight", F.col("n").alias(c)) for d, c in (("day", "uses"), (next_day, "uses_before")))
    both = now.unionByName(before, allowMissingColumns=True).groupBy("topic", "day", "token", "weight")
    summed = both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("uses", "uses_before"))).join(pairs, ["topic", "day"])
    change = F.col("uses") / F.col("size") - F.col("uses_before") / F.col("size_before")
    same_rate = F.col("uses") * F.col("size_before") == F.col("uses_before") * F.col("size")
    return summed.select(
        "topic", "day", "token", "weight", "uses", "uses_before",
        F.when(same_rate, 0.0).otherwise(F.col("weight") * change).alias("contribution"),
    )


def public_escalations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative statuses by accounts that had written to support within the 24 hours before, with the last such message."""
    columns = ["key", "timestamp", "timestampType"]
    support = scored_positions(spark, base_dir, columns, "chat.support").where("key IS NOT NULL AND timestampType <> -1")
    at = F.unix_micros("timestamp").alias("at")
    event = F.struct(F.unix_micros("timestamp").alias("at"), "partition", "offset", "timestamp", "sentiment").alias("event")
    events = support.select(T.decode_utf8(F.col("key")).alias("account"), at, event)

    negative = scored_current(spark, base_dir, ["user", "created_at"]).where("sentiment <= 1 AND status = 'ok' AND user.id IS NOT NULL")
    until = F.unix_micros("created_at")
    # How much had been sent by then, and how much before the day began.
    moments = F.explode(F.array(until, until - DAY_MICROS - 1)).alias("at")
    probes = negative.select(F.col("user.id").cast("string").alias("account"), moments, "status_id", "created_at", "sentiment")
    answers = as_of(probes, events, "account", "at", DAY_MICROS)
    both = answers.groupBy("status_id", "account", "created_at", "sentiment").agg(
        (F.max("seen") - F.min("seen")).alias("messages"), F.max_by("latest", "at").alias("latest")
    )
    return both.where("messages > 0").select(
        "status_id", "account", "created_at", "sentiment", "messages",
        F.col("latest.timestamp").alias("support_at"), F.col("latest.sentiment").alias("support_sentiment"),
    )

"""Estimates and quality reports: distinct accounts, heavy hitters, samples,
score quantiles, and the lexicon scorer against human labels.

The estimates use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary of ``percentile_approx``), whose partial
states are combined across tasks, so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.functions import text as T
from moodstream.functions.sentiment import Lexicon
from moodstream.operators.counts import N_CLASSES
from moodstream.operators.scoring import score_messages
from moodstream.plans import archive as A
from moodstream.plans.chat import CHAT_SUBSCRIPTION, lexicon
from moodstream.plans.chat_reports import positions
from moodstream.sources import topics
from moodstream.sources.tables import table

POS = topics.POSITION


def _classes(spark: SparkSession) -> DataFrame:
    return spark.range(N_CLASSES).select(F.col("id").cast("int").alias("sentiment"))


def approx_distinct_accounts(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sending accounts per class (HyperLogLog++, ``rsd`` error)."""
    msgs = positions(spark, base_dir, ["key"], CHAT_SUBSCRIPTION)
    scored = score_messages(msgs, lexicon(spark, base_dir))
    est = scored.groupBy("sentiment").agg(F.approx_count_distinct("key", rsd).alias("accounts"))
    return _classes(spark).join(est, "sentiment", "left").select(
        "sentiment", F.coalesce(F.col("accounts"), F.lit(0)).cast("double").alias("accounts")
    )


def approx_top_hashtags(spark: SparkSession, base_dir: str, share: float = 0.0075) -> DataFrame:
    """Hashtags carried by at least ``share`` of all (status, hashtag) pairs.

    Counts come from a partial-then-final aggregation per tag, so they are
    exact; the cut at ``share`` (between 0.5% and 1%) reports every tag of 1%
    or more and none under 0.5%.
    """
    cur = A.current_statuses(spark, base_dir, ["entities"])
    tags = cur.select(F.explode(S.lower_distinct(S.hashtag_texts(F.col("entities")))).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * share)).select(
        "hashtag", F.col("n").cast("double").alias("est_count")
    )


def sampled_sentiment_share(
    spark: SparkSession, base_dir: str, target: int = 20_000, seed: int = 17
) -> DataFrame:
    """Class shares estimated from a Bernoulli sample of about ``target`` messages.

    A message is sampled when a hash of its log position falls below
    ``p = min(1, target / N)``; copies of a position share the decision, so
    only sampled positions are de-duplicated and scored.
    """
    recs = topics.subscribe(table(spark, base_dir, "topic_records"), CHAT_SUBSCRIPTION)
    n = recs.select(*POS).distinct().count()
    p = min(1.0, target / n) if n else 1.0
    u = F.pmod(F.xxhash64(*[F.col(c) for c in POS], F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    sampled = recs.where(u < F.lit(p)).select(*POS, "value").dropDuplicates(POS)
    scored = score_messages(sampled.select(*POS, T.decode_utf8(F.col("value")).alias("text")), lexicon(spark, base_dir))
    counts = scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("k"))
    size = counts.agg(F.sum("k")).first()[0] or 0
    return _classes(spark).join(counts, "sentiment", "left").select(
        "sentiment",
        (F.coalesce(F.col("k"), F.lit(0)) / F.lit(size)).alias("share"),
        F.lit(size).cast("bigint").alias("sampled"),
    )


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.1, 0.5 and 0.9 quantiles of the longest-sentence score per topic."""
    scored = score_messages(positions(spark, base_dir, []), lexicon(spark, base_dir))
    qs = [0.1, 0.5, 0.9]
    per = scored.where(F.col("status") == "ok").groupBy("topic").agg(
        F.percentile_approx("score", qs, accuracy).alias("v")
    )
    return per.select(
        "topic", F.posexplode("v").alias("i", "score")
    ).select(
        "topic", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("score").cast("int").alias("score"),
    )


def lexicon_accuracy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """25 rows: human label x lexicon class over distinct labelled sentences."""
    rows = (
        table(spark, base_dir, "labelled_sentences")
        .dropDuplicates(["sentence_id"])
        .where(F.col("text").isNotNull() & F.col("label").between(0, N_CLASSES - 1))
    )
    lex: Lexicon = lexicon(spark, base_dir)
    scored = score_messages(rows.select("label", "text"), lex)
    sparse = scored.groupBy("label", F.col("sentiment").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(N_CLASSES * N_CLASSES).select(
        (F.col("id") / N_CLASSES).cast("int").alias("label"), (F.col("id") % N_CLASSES).cast("int").alias("predicted")
    )
    return grid.join(sparse, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )

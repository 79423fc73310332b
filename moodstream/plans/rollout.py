"""Putting a changed lexicon into force on messages that are already scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import text as T
from moodstream.functions.sentiment import Lexicon, token_weights
from moodstream.operators.filters import maybe_broadcast
from moodstream.operators.scoring import score_messages, with_longest
from moodstream.sources.topics import POSITION


def changed_tokens(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lower-cased tokens whose weight differs between two lexicons; a missing token weighs 0."""
    both = token_weights(old).withColumnRenamed("weight", "before").join(token_weights(new), "token", "full")
    return both.where(F.coalesce("before", F.lit(0)) != F.coalesce("weight", F.lit(0))).select("token")


def update_scores(scored: DataFrame, messages: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """A table of scored messages under ``old`` as it is under ``new``.

    Only messages whose longest sentence holds a token of changed weight are
    scored again; all other rows and columns stay as they are.
    """
    tokens = with_longest(messages).select(*POSITION, F.explode(T.tokens(F.col("longest.sentence"))).alias("token"))
    touched = tokens.join(maybe_broadcast(changed_tokens(old, new)), "token", "left_semi").select(*POSITION).distinct()
    again = score_messages(messages.join(touched, POSITION, "left_semi"), Lexicon.from_table(new))
    moved = scored.join(again.select(*POSITION, F.col("sentiment").alias("_now")), POSITION, "left")
    return moved.withColumn("sentiment", F.coalesce("_now", "sentiment")).select(*scored.columns)


def roll_out(spark: SparkSession, messages: DataFrame, old: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Score messages under ``old``, bring the table up to date with ``new``, and return what moved.

    The tables are written to ``out_dir/before`` and ``out_dir/after``.  One row
    per message whose class differs: position, old_sentiment, new_sentiment.
    """
    scored = score_messages(messages, Lexicon.from_table(old)).select(*POSITION, "sentiment", "status", "utf16_length")
    scored.write.parquet(f"{out_dir}/before")
    before = spark.read.parquet(f"{out_dir}/before")
    update_scores(before, messages, old, new).write.parquet(f"{out_dir}/after")
    after = spark.read.parquet(f"{out_dir}/after").select(*POSITION, F.col("sentiment").alias("new_sentiment"))
    both = before.select(*POSITION, F.col("sentiment").alias("old_sentiment")).join(after, POSITION)
    return both.where("old_sentiment <> new_sentiment")

"""Scoring the chat log with a user-supplied sentence model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import text as T
from moodstream.functions.models import LexiconModel
from moodstream.functions.sentiment import Lexicon, token_weights
from moodstream.operators.inference import infer_messages
from moodstream.operators.scoring import score_messages
from moodstream.plans.chat import chat_messages
from moodstream.sources.tables import table

# Largest lexicon shipped to the Python workers inside a model.
MODEL_LEXICON_LIMIT = 100_000
#: Longer sentences are refused by the lexicon model, as by one with a bounded input.
MOST_TOKENS = 30


def lexicon_model_factory(weights: DataFrame, max_tokens: int | None = MOST_TOKENS):
    """Factory of the lexicon rule as a model; None if the lexicon is too large to ship."""
    rows = weights.limit(MODEL_LEXICON_LIMIT + 1).collect()
    if len(rows) > MODEL_LEXICON_LIMIT:
        return None
    mapping = {r["token"]: int(r["weight"]) for r in rows}
    return lambda: LexiconModel(mapping, max_tokens)


def infer_by_join(messages: DataFrame, weights: DataFrame, max_tokens: int = MOST_TOKENS) -> DataFrame:
    """What the lexicon model gives for each message, with the weights joined to the tokens instead of held by a model."""
    scored = score_messages(messages, Lexicon(weights=weights, inline=None))
    refused = (F.col("status") == "ok") & (F.size(T.tokens(F.col("longest.sentence"))) > max_tokens)
    return scored.withColumn("sentiment", F.when(refused, 0).otherwise(F.col("sentiment"))).withColumn(
        "status", F.when(refused, "error").otherwise(F.col("status"))
    )


def model_inference(
    spark: SparkSession, base_dir: str, model_factory: Callable[[], Callable[[str], int]] | None = None
) -> DataFrame:
    """Class of every message's longest sentence by the model, 0 where it fails.

    Without a model the lexicon rule stands in for one, whatever the lexicon's size.
    """
    messages = chat_messages(spark, base_dir)
    weights = token_weights(table(spark, base_dir, "lexicon"))
    factory = model_factory or lexicon_model_factory(weights)
    scored = infer_messages(messages, factory) if factory else infer_by_join(messages, weights)
    return scored.select("topic", "partition", "offset", "sentiment", "status")

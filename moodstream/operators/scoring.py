"""Message scoring: the class of each message's longest sentence.

The chain is split -> longest sentence -> tokens -> lexicon score -> class.
Only the longest sentence is scored, since only its class is used.  With an
inline lexicon every step is a projection inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import text as T
from moodstream.functions.sentiment import (
    Lexicon,
    class_name,
    score_sentences_by_join,
    sentiment_class,
)

NO_TWEET = "No tweet"


def with_longest(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``longest`` STRUCT<len, neg, pos, sentence> (null when no sentence)
    and ``n_sentences`` (null for null text)."""
    return (
        df.withColumn("_sents", T.sentences(F.col(text)))
        .withColumn("n_sentences", F.size("_sents"))
        .withColumn("longest", T.longest(F.col("_sents")))
        .drop("_sents")
    )


def _status(text: Column, n_sentences: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(n_sentences == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def score_messages(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (of the longest sentence, null if none), ``sentiment``
    (0..4, 0 without a sentence), ``status`` and ``utf16_length``.

    Status is ``null`` for a null text, ``empty`` for text without sentences,
    else ``ok``.
    """
    df = with_longest(df, text)
    sentence = F.col("longest.sentence")
    if lexicon.inline is not None:
        df = df.withColumn(
            "score", F.when(sentence.isNotNull(), lexicon.score_text(sentence))
        )
    else:
        # Score each distinct longest sentence once by a join on its text.
        distinct = (
            df.select(sentence.alias("sentence")).where("sentence IS NOT NULL").distinct()
        )
        scored = score_sentences_by_join(distinct, ["sentence"], lexicon.weights)
        df = (
            df.withColumn("_sentence", sentence)
            .join(scored.withColumnRenamed("sentence", "_sentence"), "_sentence", "left")
            .drop("_sentence")
        )
    status = _status(F.col(text), F.col("n_sentences"))
    return df.select(
        "*",
        F.when(status == "ok", sentiment_class(F.col("score")))
        .otherwise(F.lit(0))
        .alias("sentiment"),
        status.alias("status"),
        F.col("longest.len").alias("utf16_length"),
    ).drop("n_sentences")


def guarded_label(text: Column, status: Column) -> Column:
    """``text + ': '``, or ``No tweet`` when the text is null or scoring failed."""
    return F.when(status.isin("null", "error"), F.lit(NO_TWEET)).otherwise(
        F.concat(text, F.lit(": "))
    )


def with_name(df: DataFrame) -> DataFrame:
    """Add the class name of ``sentiment``."""
    return df.withColumn("name", class_name(F.col("sentiment")))

"""Lexicon sentiment: token weights, sentence scores and the five classes.

A sentence's score is the sum of the lexicon weights of its token
occurrences (0 for unknown tokens).  The score maps to a class:

    score <= -3 -> 0 very negative
    -2, -1      -> 1 negative
    0           -> 2 neutral
    1, 2        -> 3 positive
    score >= 3  -> 4 very positive

The lexicon is data.  When it is small (its size is counted first) it is
turned into an inline hash table literal and every score is computed inside
the row: no shuffle, and the same expression works on a stream.  A lexicon above the
bound is never sent through the driver; ``score_sentences_by_join`` scores
by joining exploded tokens against it instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import text as T

# Class names, in class order 0..4.
CLASS_NAMES = ["very negative", "negative", "neutral", "positive", "very positive"]

# Largest lexicon (distinct lower-cased tokens) that is inlined as a map literal.
INLINE_LIMIT = 100_000


def sentiment_class(score: Column) -> Column:
    """Five-point class of an integer score."""
    return (
        F.when(score <= -3, F.lit(0))
        .when(score <= -1, F.lit(1))
        .when(score == 0, F.lit(2))
        .when(score <= 2, F.lit(3))
        .otherwise(F.lit(4))
    )


def class_name(sentiment: Column) -> Column:
    """Name of a class 0..4; null for any other value."""
    expr = F.when(sentiment == 0, F.lit(CLASS_NAMES[0]))
    for i, name in enumerate(CLASS_NAMES[1:], start=1):
        expr = expr.when(sentiment == i, F.lit(name))
    return expr


def classes(spark) -> DataFrame:
    """The five classes as a tiny DataFrame (sentiment INT, name STRING)."""
    return spark.createDataFrame(
        list(enumerate(CLASS_NAMES)), "sentiment INT, name STRING"
    )


def token_weights(lexicon: DataFrame) -> DataFrame:
    """(token, weight): weights summed per lower-cased lexicon token.

    Entries that cannot equal a token (spaces, hyphens, punctuation) are kept;
    they simply never match.
    """
    return (
        lexicon.where(F.col("token").isNotNull() & F.col("weight").isNotNull())
        .groupBy(T.lower(F.col("token")).alias("token"))
        .agg(F.sum("weight").cast("int").alias("weight"))
    )


def bucket_of(token: Column, buckets: int) -> Column:
    """0-based hash bucket of a token (Spark's Murmur3 ``hash``)."""
    return F.pmod(F.hash(token), F.lit(buckets))


@dataclass
class Lexicon:
    """A scoring lexicon: an inline hash table column, or a weights table.

    The inline form is an ``ARRAY<MAP<STRING, INT>>`` literal with one small
    map per hash bucket (about one entry each).  A lookup indexes the array
    by the token's bucket and scans only that map, so the cost per token does
    not grow with the lexicon, unlike one big map whose lookup scans every key.
    """

    weights: DataFrame
    inline: Column | None
    buckets: int = 1

    @classmethod
    def from_table(cls, lexicon: DataFrame, inline_limit: int = INLINE_LIMIT) -> Lexicon:
        weights = token_weights(lexicon)
        # Bounded count: beyond inline_limit the table is never fetched.
        n = weights.limit(inline_limit + 1).count() if inline_limit > 0 else inline_limit + 1
        if n > inline_limit:
            return cls(weights=weights, inline=None)
        buckets = 1
        while buckets < n:
            buckets *= 2
        rows = weights.select("token", "weight", bucket_of(F.col("token"), buckets).alias("b")).collect()
        per_bucket: list[dict[str, int]] = [{} for _ in range(buckets)]
        for r in rows:
            per_bucket[r["b"]][r["token"]] = int(r["weight"])
        # One literal, so that a plan with the table stays small and is quick to build.
        table = F.from_json(F.lit(json.dumps(per_bucket, ensure_ascii=False)), "ARRAY<MAP<STRING, INT>>")
        return cls(weights=weights, inline=table, buckets=buckets)

    def weight(self, token: Column) -> Column:
        """Weight of one token, 0 when it is not in the lexicon."""
        bucket = F.element_at(self.inline, bucket_of(token, self.buckets) + 1)
        return F.coalesce(F.try_element_at(bucket, token), F.lit(0))

    def contains(self, token: Column) -> Column:
        """True when the token equals a (lower-cased) lexicon token."""
        bucket = F.element_at(self.inline, bucket_of(token, self.buckets) + 1)
        return F.try_element_at(bucket, token).isNotNull()

    def score(self, toks: Column) -> Column:
        """Sum of weights of an ARRAY<STRING> of tokens (inline lexicon only)."""
        if self.inline is None:
            raise ValueError("lexicon too large to inline; use score_sentences_by_join")
        return F.aggregate(toks, F.lit(0), lambda acc, t: acc + self.weight(t))

    def score_text(self, sentence: Column) -> Column:
        """Score of one sentence's text."""
        return self.score(T.tokens(sentence))


def score_sentences_by_join(
    sents: DataFrame, keys: list[str], weights: DataFrame, broadcast_rows: int = 0
) -> DataFrame:
    """Score exploded sentences against a weights table of any size.

    ``sents`` has ``keys`` (identifying one sentence) and ``sentence``.  Tokens
    are exploded, joined to the weights and summed back per sentence; the
    token join is broadcast only when the caller has proven the table small.
    """
    toks = sents.select(*keys, F.explode(T.tokens(F.col("sentence"))).alias("token"))
    w = F.broadcast(weights) if broadcast_rows else weights
    hits = (
        toks.join(w, "token")
        .groupBy(*keys)
        .agg(F.sum("weight").cast("int").alias("score"))
    )
    return sents.join(hits, keys, "left").withColumn(
        "score", F.coalesce(F.col("score"), F.lit(0))
    )

"""Model inference over a text column with a per-row fallback.

The model runs in an iterator Pandas UDF: Arrow batches go to Python, the
model is built once per task from the factory (a failure there fails the
task, and so the query), and each sentence is scored inside its own ``try``,
so one failing row yields ``(null, error)`` and leaves every other row alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.operators.scoring import with_longest

RESULT = "sentiment int, error string"


def model_udf(model_factory: Callable[[], Callable[[str], int]]):
    """Pandas UDF mapping a sentence column to STRUCT<sentiment INT, error STRING>."""

    @F.pandas_udf(RESULT)
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for sentences in batches:
            classes: list[int | None] = []
            errors: list[str | None] = []
            for s in sentences:
                if s is None:
                    classes.append(None)
                    errors.append(None)
                    continue
                try:
                    classes.append(int(model(s)))
                    errors.append(None)
                except Exception as e:  # the row falls back to class 0
                    classes.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"sentiment": pd.array(classes, dtype="Int32"), "error": errors})

    return infer


def infer_messages(
    df: DataFrame, model_factory: Callable[[], Callable[[str], int]], text: str = "text"
) -> DataFrame:
    """Add ``sentiment`` (the model's class of the longest sentence, else 0),
    ``status`` (ok, error, empty, null) and ``error``.

    Only the longest sentence of each message reaches Python.
    """
    df = with_longest(df, text)
    result: Column = model_udf(model_factory)(F.col("longest.sentence"))
    df = df.withColumn("_m", result)
    status = (
        F.when(F.col(text).isNull(), F.lit("null"))
        .when(F.col("longest").isNull(), F.lit("empty"))
        .when(F.col("_m.error").isNotNull(), F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "*",
        F.when(status == "ok", F.col("_m.sentiment")).otherwise(F.lit(0)).alias("sentiment"),
        status.alias("status"),
        F.col("_m.error").alias("error"),
    ).drop("_m", "longest", "n_sentences")

"""Learning sentiment from labelled sentences: a classifier and lexicon weights.

Rows are the distinct labelled sentences with text and a label in 0-4.  Rows
whose sentence_id is divisible by 5 are held out for testing; only the others
shape a model.

* ``train_sentiment_classifier`` fits a Spark ML pipeline (the tokens of the
  scoring rule, hashed term frequencies, IDF, multinomial logistic
  regression), saves it, and reports held-out accuracy next to the majority
  baseline and the lexicon rule.
* ``classify_with_trained_model`` scores each chat message's longest sentence
  with the saved pipeline.
* ``lexicon_weight_fit`` learns integer token weights for the lexicon rule
  from how far the labels of each token's sentences lean from neutral.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import text as T
from moodstream.functions.sentiment import Lexicon
from moodstream.operators.counts import N_CLASSES
from moodstream.operators.scoring import score_messages, with_longest
from moodstream.plans.chat import CHAT_SUBSCRIPTION, lexicon
from moodstream.plans.chat_reports import positions
from moodstream.session import fresh_dir
from moodstream.sources.tables import table

HOLDOUT = 5


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled sentences with text and a label in 0-4, and ``test``."""
    return (
        table(spark, base_dir, "labelled_sentences")
        .dropDuplicates(["sentence_id"])
        .where(F.col("text").isNotNull() & F.col("label").between(0, N_CLASSES - 1))
        .select("sentence_id", "text", "label", (F.col("sentence_id") % HOLDOUT == 0).alias("test"))
    )


# Folder of the classifier trained last on each data folder, in this process.
_TRAINED: dict[str, str] = {}


def classifier_pipeline(num_features: int = 1 << 18, reg: float = 0.02) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=T.TOKEN, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label_d", family="multinomial",
                           maxIter=100, regParam=reg, elasticNetParam=0.0),
    ])


def _accuracy(df: DataFrame, predicted: str) -> float:
    row = df.agg(F.avg((F.col(predicted) == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else 0.0


def train_sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save and evaluate the sentence classifier; one row of figures."""
    rows = labelled(spark, base_dir).withColumn("label_d", F.col("label").cast("double"))
    train = rows.where(~F.col("test"))
    test = rows.where(F.col("test"))
    model = classifier_pipeline().fit(train)
    path = f"{fresh_dir(spark, 'sentiment_classifier')}/model"
    model.write().save(path)
    _TRAINED[base_dir] = path
    predicted = model.transform(test).withColumn("predicted", F.col("prediction").cast("int"))
    test_rows = test.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    scored = score_messages(test.select("label", "text"), lexicon(spark, base_dir))
    return spark.createDataFrame(
        [(train.count(), test_rows, _accuracy(predicted, "predicted"),
          majority / test_rows if test_rows else 0.0, _accuracy(scored, "sentiment"))],
        "train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, baseline_accuracy DOUBLE, lexicon_accuracy DOUBLE",
    )


def load_classifier(spark: SparkSession, base_dir: str, model_path: str | None = None) -> PipelineModel:
    """The classifier saved at ``model_path``, else the one trained last on
    ``base_dir`` in this process; trained first when there is none."""
    path = model_path or _TRAINED.get(base_dir)
    if path is None:
        train_sentiment_classifier(spark, base_dir).collect()
        path = _TRAINED[base_dir]
    return PipelineModel.load(path)


def classify_with_trained_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Class of every chat message's longest sentence by the trained classifier."""
    model = load_classifier(spark, base_dir, model_path)
    msgs = with_longest(positions(spark, base_dir, [], CHAT_SUBSCRIPTION))
    status = (
        F.when(F.col("text").isNull(), F.lit("null"))
        .when(F.col("longest").isNull(), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    staged = msgs.select(
        "topic", "partition", "offset", status.alias("status"),
        F.coalesce(F.col("longest.sentence"), F.lit("")).alias("sentence"),
    )
    predicted = model.transform(staged.withColumnRenamed("sentence", "text"))
    return predicted.select(
        "topic", "partition", "offset",
        F.when(F.col("status") == "ok", F.col("prediction").cast("int")).otherwise(F.lit(0)).alias("sentiment"),
        "status",
    )


def lexicon_weight_fit(spark: SparkSession, base_dir: str, min_sentences: int = 5, scale: float = 2.0) -> DataFrame:
    """Integer weights in -5..5 for tokens of the training sentences.

    A token's lean is the mean of (label - 2) over the training sentences it
    occurs in; its weight is the lean times ``scale``, rounded and clipped,
    kept when not 0 and the token occurs in at least ``min_sentences``
    sentences.  The defaults were picked on a validation split of the
    training rows (ids with remainder 1 mod 5), never on the test rows.
    One distributed aggregation per token.
    """
    train = labelled(spark, base_dir).where(~F.col("test"))
    toks = train.select(
        (F.col("label") - 2).alias("lean"), F.explode(F.array_distinct(T.tokens(F.col("text")))).alias("token")
    )
    per = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.avg("lean").alias("lean"))
    weight = F.greatest(F.lit(-5), F.least(F.lit(5), F.round(F.col("lean") * F.lit(scale)))).cast("int")
    return per.where(F.col("n") >= min_sentences).select("token", weight.alias("weight")).where(F.col("weight") != 0)


def fitted_lexicon_accuracy(spark: SparkSession, base_dir: str) -> tuple[float, float, int]:
    """(accuracy of the fitted lexicon on test rows, majority share, test rows)."""
    lex = Lexicon.from_table(lexicon_weight_fit(spark, base_dir))
    test = labelled(spark, base_dir).where(F.col("test"))
    scored = score_messages(test.select("label", "text"), lex)
    n = test.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    return _accuracy(scored, "sentiment"), (majority / n if n else 0.0), n

"""Learned models beat the majority label on held-out sentences by 0.15."""

import os

import pytest

from moodstream.plans import learning


@pytest.fixture(scope="module")
def big_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_classifier_beats_baseline(spark, big_dir):
    r = learning.train_sentiment_classifier(spark, big_dir).first()
    assert r["test_rows"] >= 1000
    assert r["accuracy"] >= r["baseline_accuracy"] + 0.15


def test_classify_uses_saved_model_and_keeps_every_message(spark, big_dir):
    out = learning.classify_with_trained_model(spark, big_dir)
    rows = out.groupBy("status").count().collect()
    assert {r["status"] for r in rows} <= {"ok", "empty", "null"}
    assert out.where("sentiment < 0 OR sentiment > 4").count() == 0
    assert out.where("status <> 'ok' AND sentiment <> 0").count() == 0


def test_fitted_lexicon_beats_baseline(spark, big_dir):
    acc, majority, n = learning.fitted_lexicon_accuracy(spark, big_dir)
    assert n >= 1000
    assert acc >= majority + 0.15
    w = learning.lexicon_weight_fit(spark, big_dir)
    assert w.where("weight = 0 OR weight < -5 OR weight > 5").count() == 0
    assert w.count() == w.select("token").distinct().count()

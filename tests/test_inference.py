"""Model inference: per-row fallback, and a model that cannot load fails the job."""

import pytest
from pyspark.errors import PythonException

from moodstream.operators.inference import infer_messages
from moodstream.plans import inference


def _model_factory():
    def model(sentence: str) -> int:
        if "boom" in sentence:
            raise RuntimeError("cannot score")
        return len(sentence) % 5

    return model


def _broken_factory():
    raise OSError("model weights missing")


def test_failing_rows_fall_back_and_others_are_kept(spark):
    # Made-up messages for the test.
    rows = [(1, "Fine day. A boom is near!"), (2, "All good here."), (3, None), (4, " \t"), (5, "boom")]
    df = spark.createDataFrame(rows, "id INT, text STRING")
    got = {r["id"]: (r["sentiment"], r["status"]) for r in infer_messages(df, _model_factory).collect()}
    assert got[1] == (0, "error")  # the longest sentence holds "boom"
    assert got[2] == (len("All good here.") % 5, "ok")
    assert got[3] == (0, "null")
    assert got[4] == (0, "empty")
    assert got[5] == (0, "error")


def test_model_that_cannot_load_fails_the_query(spark):
    df = spark.createDataFrame([(1, "Hello there.")], "id INT, text STRING")
    with pytest.raises(PythonException):
        infer_messages(df, _broken_factory).collect()


def test_lexicon_model_of_any_size(spark, sf_dir, monkeypatch):
    shipped = sorted(inference.model_inference(spark, sf_dir).collect())
    assert {r["status"] for r in shipped} >= {"ok", "error"}
    monkeypatch.setattr(inference, "MODEL_LEXICON_LIMIT", 10)
    assert sorted(inference.model_inference(spark, sf_dir).collect()) == shipped

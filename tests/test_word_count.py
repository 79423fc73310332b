import re

from moodstream.plans.chat_reports import word_count


def test_words_are_grouped_by_token_alone(spark, tmp_path):
    """Messages made up for this test; the second is delivered twice, one topic is not subscribed to."""
    texts = [("chat.public", 0, "b a b"), ("chat.public", 1, "A c"), ("chat.public", 1, "A c"), ("chat.support", 1, ""), ("chat.support", 2, None), ("other", 3, "a")]
    rows = spark.createDataFrame(texts, "topic string, offset long, text string")
    rows = rows.selectExpr("CAST(NULL AS BINARY) AS key", "CAST(text AS BINARY) AS value", "topic", "0 AS partition", "offset", "now() AS timestamp", "0 AS timestampType")
    rows.write.parquet(str(tmp_path / "topic_records.parquet"))
    counted = word_count(spark, str(tmp_path))
    assert sorted(map(tuple, counted.collect())) == [("a", 2, 2), ("b", 2, 1), ("c", 1, 1)]
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", counted._jdf.queryExecution().sparkPlan().toString())
    assert keys and not any("offset" in k and "token" in k for k in keys)

"""Single odd rows, invented for these tests, must give normal results and never stop a job."""

import os

from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.functions import text as T
from moodstream.functions.models import LexiconModel
from moodstream.functions.sentiment import Lexicon
from moodstream.operators import filters as FL
from moodstream.operators.components import connected_components
from moodstream.operators.scoring import score_messages
from moodstream.plans import chat, feed


def test_long_word_with_apostrophes_and_long_blank_runs(spark):
    df = spark.createDataFrame([("a" + "'a" * 20_000,), ("one." + " " * 60_000 + "two.",)], "text string")
    rows = df.select(F.size(T.tokens(F.col("text"))).alias("n"), F.size(T.sentences(F.col("text"))).alias("s")).collect()
    assert [(r["n"], r["s"]) for r in rows] == [(1, 1), (2, 2)]


def test_capital_sigma_is_lowered_by_character(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",)], "text string")
    assert df.select(T.tokens(F.col("text"))).first()[0] == ["οδοσ"]


def test_lexicon_entries_are_lowered_like_tokens(spark):
    lex = Lexicon.from_table(spark.createDataFrame([("ΟΔΟΣ", 3), ("οδοσ", 1)], "token STRING, weight INT"))
    df = spark.createDataFrame([("ΟΔΟΣ",)], "text string")
    assert score_messages(df, lex).first()["score"] == 4
    assert LexiconModel({"οδοσ": 4})("ΟΔΟΣ") == 4


def test_kinds_of_malformed_lines(spark):
    lines = {
        '{"id":1,"text":"a"} x}': "error",
        '{"id":1,"text":"a"} {"id":2,"text":"b"}': "error",
        '{"id":1,"text":"a"},{"id":2,"text":"b"}': "error",
        '{"id":1,"text":5}': "error",
        '{"id":1,"text":{"a":1}}': "error",
        '{"id":1,"text":"a","entities":{"hashtags":[{"text":"b"}]}}': "status",
        '{"id":1,"text":null}': "unknown",
        '{"warning":{"code":7,"message":"slow"}}': "error",
        '{"warning":{"code":"7","message":"slow"}}': "warning",
        '{"disconnect":{"code":7,"reason":{"a":1}}}': "error",
        '{"disconnect":{"code":7,"reason":"end"}}': "disconnect",
        '{"text":"a","user":{"id":1,"location":true}}': "error",
        '{"text":"a","user":{"id":1,"location":null,"name":5}}': "status",
        '{"text":"a","entities":{"hashtags":[{"text":"b"},{"text":3}]}}': "error",
        '{"text":"a","entities":{"urls":[{"expanded_url":"b","display_url":[1]}]}}': "error",
        '{"text":"a","entities":{"user_mentions":[null,{"screen_name":"b"}]}}': "status",
        '{"text":"see \\"code\\": 5"}': "status",
        ' {"id":1,"text":"a"} ': "status",
    }
    df = feed.with_parsed(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert {r["value"]: r["kind"] for r in df.select("value", "kind").collect()} == lines


def test_reply_id_that_is_no_number(spark):
    df = spark.createDataFrame([('{"id":1,"text":"a","in_reply_to_status_id":"x7"}',)], "value string")
    row = df.select(*feed.flatten_status(S.parse_line(F.col("value")))).first()
    assert (row["status_id"], row["reply_to"]) == (1, None)


def test_boxes_and_points_beyond_the_globe(spark):
    boxes = [(1, 170.0, 0.0, 190.0, 1.0), (2, -1e9, -1e9, 1e9, 1e9), (3, 0.0, 0.0, 100.0, 80.0)]
    points = [(1, 185.0, 0.5), (2, 1e12, 0.0), (3, 50.0, 80.0)]
    pairs = FL.match_boxes(
        spark.createDataFrame(points, "id int, lon double, lat double"),
        ["id"],
        FL.box_cells(spark.createDataFrame(boxes, "box_id int, west double, south double, east double, north double"), ["box_id"]),
        ["box_id"],
    )
    assert sorted(map(tuple, pairs.collect())) == [(1, 1), (1, 2), (3, 2), (3, 3)]


def test_rewriting_a_batch_keeps_the_others_of_its_hour(spark, tmp_path):
    schema, sink = "batch_id bigint, sentiment int, n bigint", str(tmp_path / "sink")
    chat.write_batch_counts(spark.createDataFrame([(10, 1, 5), (11, 2, 6)], schema), sink)
    chat.write_batch_counts(spark.createDataFrame([(10, 3, 7)], schema), sink)
    rows = spark.read.parquet(sink).select("batch_id", "sentiment", "n").collect()
    assert sorted(map(tuple, rows)) == [(10, 3, 7), (11, 2, 6)]


def test_long_chain_is_one_component_in_few_rounds(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long")
    found = connected_components(spark, chain)
    assert {r["component"] for r in found.collect()} == {0}
    rounds = os.listdir(os.path.dirname(found.inputFiles()[0].removeprefix("file://")) + "/..")
    assert len([r for r in rounds if r.isdigit()]) <= 20

"""Golden rows for the scoring, routing and filter rules on made-up input."""

import random

from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.functions import text as T
from moodstream.functions.sentiment import Lexicon
from moodstream.operators import filters as FL
from moodstream.operators.scoring import guarded_label, score_messages


def _one(spark, expr, value, schema="t STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_sentences_keep_punctuation_and_split_only_on_white_space(spark):
    got = _one(spark, T.sentences(F.col("t")), "  Hi there! v2.5 is out.\nOK?  (Yes.) done ")
    assert got == ["Hi there!", "v2.5 is out.", "OK?", "(Yes.)", "done"]
    assert _one(spark, T.sentences(F.col("t")), " \t\r\n") == []
    assert _one(spark, T.sentences(F.col("t")), None) is None


def test_longest_counts_utf16_units_and_first_wins_a_tie(spark):
    # "a😀b." is 5 UTF-16 units; "abcd." is 5 too and comes later, so the first wins.
    got = _one(spark, T.longest(T.sentences(F.col("t"))), "a😀b. abcd.")
    assert (got["len"], got["pos"], got["sentence"]) == (5, 0, "a😀b.")
    assert _one(spark, T.utf16_length(F.col("t")), "😀") == 2


def test_tokens_cover_words_tags_mentions_and_links(spark):
    got = _one(spark, T.tokens(F.col("t")), "Don't STOP #Win @Bob https://x.io/a?b=1 ok")
    assert got == ["don't", "stop", "#win", "@bob", "https://x.io/a?b=1", "ok"]


def test_guarded_scoring_of_odd_messages(spark):
    lexicon = spark.createDataFrame([("good", 2), ("Good", 1), ("bad", -3), ("not good", -2)], "token STRING, weight INT")
    lex = Lexicon.from_table(lexicon)
    # Made-up messages for the test.
    rows = [
        (1, "good good. bad"),          # longest is "good good." -> score 6 -> 4
        (2, None),
        (3, "   "),
        (4, '{"text": "bad"}'),          # JSON is scored as text
        (5, "meh."),
    ]
    df = spark.createDataFrame(rows, "id INT, text STRING")
    out = score_messages(df, lex).select(
        "id", "sentiment", "status", guarded_label(F.col("text"), F.col("status")).alias("label"))
    got = {r["id"]: (r["sentiment"], r["status"], r["label"]) for r in out.collect()}
    assert got[1] == (4, "ok", "good good. bad: ")
    assert got[2] == (0, "null", "No tweet")
    assert got[3] == (0, "empty", "   : ")
    assert got[4][0] == 0 and got[4][1] == "ok"
    assert got[5] == (2, "ok", "meh.: ")


def test_lexicon_table_handles_quotes_and_backslashes(spark):
    lexicon = spark.createDataFrame([("it's", 3), ("a\\b", -1), (":)", 2)], "token STRING, weight INT")
    lex = Lexicon.from_table(lexicon)
    assert _one(spark, lex.score_text(F.col("t")), "It's fine") == 3


def test_feed_kinds(spark):
    # Made-up feed lines, one per kind, plus deliberately broken ones.
    lines = [
        (1, '{"id": 5, "text": "hi"}', "status"),
        (2, '{"delete": {"status": {"id": 5, "user_id": 7}}}', "delete"),
        (3, '{"scrub_geo": {"user_id": 7, "up_to_status_id": 9}}', "scrub_geo"),
        (4, '{"limit": {"track": 3}}', "limit"),
        (5, '{"warning": {"code": "FALLING_BEHIND", "message": "x"}}', "warning"),
        (6, '{"disconnect": {"code": 4, "reason": "x"}}', "disconnect"),
        (7, '{"friends": [1, 2]}', "unknown"),
        (8, '{"id": "x12", "text": "hi"}', "error"),   # string id
        (9, '{"id": 5, "text": "hi"', "error"),        # truncated
        (10, "", "error"),
        (11, "\r", "error"),
        (12, "<html>503</html>", "error"),
    ]
    df = spark.createDataFrame([(i, v) for i, v, _ in lines], "line_id INT, value STRING")
    parsed = df.withColumn("p", S.parse_line(F.col("value")))
    got = dict(parsed.select("line_id", S.kind(F.col("value"), F.col("p")).alias("k")).collect())
    assert got == {i: k for i, _, k in lines}


def test_boxes_include_edges_and_skip_invalid_boxes(spark):
    boxes = spark.createDataFrame(
        [(1, 10.0, 20.0, 11.0, 21.0), (2, 10.5, 20.5, 10.6, 20.6), (3, 5.0, 0.0, 4.0, 1.0), (4, 0.0, 0.0, 0.0, 0.0)],
        "box_id INT, west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE",
    )
    points = spark.createDataFrame(
        [(1, 11.0, 21.0), (2, 10.55, 20.55), (3, 4.5, 0.5), (4, 0.0, 0.0), (5, None, 1.0), (6, 11.0001, 21.0)],
        "id INT, lon DOUBLE, lat DOUBLE",
    )
    pairs = FL.match_boxes(points, ["id"], FL.box_cells(boxes, ["box_id"]), ["box_id"])
    got = sorted((r["id"], r["box_id"]) for r in pairs.collect())
    assert got == [(1, 1), (2, 1), (2, 2), (4, 4)]


def test_terms_need_all_words_and_never_match_inside_a_word(spark):
    terms = spark.createDataFrame(
        [(1, "Good Day"), (2, "#win"), (3, "goo"), (4, "  "), (5, "?!"), (6, "😀")], "term_id INT, term STRING")
    items = spark.createDataFrame(
        [(1, "what a day, good"), (2, "we WIN"), (3, "good")], "id INT, text STRING"
    ).select("id", F.array_distinct(T.words(F.col("text"))).alias("words"))
    pairs = FL.match_terms(items, ["id"], "words", FL.term_lookups(terms, ["term_id"]), ["term_id"])
    got = sorted((r["id"], r["term_id"]) for r in pairs.collect())
    assert got == [(1, 1), (2, 2)]


def test_running_totals_across_chunks(spark):
    from moodstream.operators.counts import running_totals

    # Made-up dense counts: batches 0..9, two classes.
    rows = [(b, c, (b * 3 + c) % 4) for b in range(10) for c in (0, 1)]
    dense = spark.createDataFrame(rows, "batch_id BIGINT, sentiment INT, n BIGINT")
    for chunk in (3, 86_400):
        got = {(r["batch_id"], r["sentiment"]): r["total"] for r in running_totals(dense, chunk=chunk).collect()}
        for c in (0, 1):
            acc = 0
            for b in range(10):
                acc += (b * 3 + c) % 4
                assert got[(b, c)] == acc, (chunk, b, c)


def test_terms_match_whatever_their_longest_word(spark):
    r = random.Random(4)
    words = ["a", "bb", "ccc", "dd", "e"]
    terms = [(i, " ".join(r.choices(words, k=r.randrange(4)))) for i in range(60)]
    items = [(i, r.sample(words, r.randrange(5))) for i in range(80)]
    lookups = FL.term_lookups(spark.createDataFrame(terms, "term_id INT, term STRING"), ["term_id"])
    got = FL.match_terms(spark.createDataFrame(items, "id INT, words ARRAY<STRING>"), ["id"], "words", lookups, ["term_id"])
    want = sorted((i, t) for i, own in items for t, term in terms if term and set(term.split()) <= set(own))
    assert sorted(map(tuple, got.collect())) == want

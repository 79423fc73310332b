"""Streams over made-up landed files: batching, monotone totals and restarts."""

import tempfile

from pyspark.sql import functions as F

from moodstream.functions.sentiment import Lexicon
from moodstream.plans import streams
from moodstream.plans.chat import CHAT_SUBSCRIPTION
from moodstream.sources import topics
from moodstream.sources.tables import table
from moodstream.streaming import sinks, totals
from moodstream.streaming.positions import count_new_positions
from moodstream.streaming.sources import folder_stream
from moodstream.streaming.totals import TOTALS, latest_totals, start_added_totals

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)

# Made-up chat messages for the test.
TEXTS = ["good day.", "bad bad bad.", "fine", None, "", "good. bad bad bad bad!", "so good good good."]


def _land(spark, folder, rows, files):
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    for i in range(files):
        df.where(F.col("offset") % files == i).coalesce(1).write.mode("append").parquet(folder)


def _records(n):
    return [
        (b"7", None if TEXTS[i % len(TEXTS)] is None else TEXTS[i % len(TEXTS)].encode(),
         "chat.public" if i % 3 else "chat.support", 0, i, None, 0)
        for i in range(n)
    ]


def _lexicon(spark):
    return Lexicon.from_table(spark.createDataFrame([("good", 1), ("bad", -1)], "token STRING, weight INT"))


def test_totals_do_not_depend_on_batching_and_never_fall(spark):
    rows = _records(200)
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    results = []
    for files, per_trigger in [(1, None), (5, 1)]:
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _land(spark, f"{root}/landing", rows, files)
        found = streams.run_chat_sentiment(spark, f"{root}/landing", _lexicon(spark), f"{root}/out", schema, per_trigger)
        results.append(sorted((r["sentiment"], r["total"]) for r in found.collect()))
        history = sinks.read_all(spark, f"{root}/out/running_totals", TOTALS).collect()
        by_class = {}
        for r in sorted(history, key=lambda r: r["batch_id"]):
            assert r["total"] >= by_class.get(r["sentiment"], 0)
            by_class[r["sentiment"]] = r["total"]
        assert len({r["batch_id"] for r in history}) == files
    assert results[0] == results[1]
    assert sum(t for _, t in results[0]) == 200


def test_capture_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up feed lines, with idle markers and a repeated line.
    lines = [(i, None, v) for i, v in enumerate(["a", "NO-TWEET", "b", " NO-TWEET", "b", "", "\r", "c"])]
    df = spark.createDataFrame(lines, "line_id BIGINT, received_at TIMESTAMP, value STRING")
    df.where("line_id < 4").coalesce(1).write.parquet(f"{root}/landing")
    schema = df.schema
    streams.wait_for(streams.start_feed_capture(folder_stream(spark, f"{root}/landing", schema), f"{root}/out", "availableNow"))
    df.where("line_id >= 4").coalesce(1).write.mode("append").parquet(f"{root}/landing")
    streams.wait_for(streams.start_feed_capture(folder_stream(spark, f"{root}/landing", schema), f"{root}/out", "availableNow"))
    streams.wait_for(streams.start_feed_capture(folder_stream(spark, f"{root}/landing", schema), f"{root}/out", "availableNow"))
    got = sorted((r["line_id"], r["value"]) for r in spark.read.parquet(f"{root}/out/raw").collect())
    assert got == [(i, v) for i, _, v in lines if v != "NO-TWEET"]


def test_retried_batch_keeps_its_rules(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old, new = (spark.createDataFrame([(v, [t])], "version_id BIGINT, terms ARRAY<STRING>") for v, t in [(1, "sun"), (2, "rain")])
    assert streams.rules_of_batch(old, out, 0).collect() == old.collect()
    assert streams.rules_of_batch(new, out, 0).collect() == old.collect()
    assert streams.rules_of_batch(new, out, 1).collect() == new.collect()


def test_streams_score_with_lexicons_of_any_size(spark, sf_dir, monkeypatch):
    jobs = [streams.chat_sentiment_stream, streams.dedupe_stream, streams.account_totals_stream]
    small = [sorted(map(tuple, job(spark, sf_dir).collect()), key=str) for job in jobs]
    monkeypatch.setattr(streams, "stream_lexicon", lambda s, d: Lexicon.from_table(table(s, d, "lexicon"), inline_limit=0))
    assert [sorted(map(tuple, job(spark, sf_dir).collect()), key=str) for job in jobs] == small


def test_seen_positions_take_little_state(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("t", 0, o, o % 5) for o in [*range(3000), *range(3100, 5000), *range(100)]]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, sentiment INT")
    for part in (df.where("offset % 2 = 0"), df):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    new = count_new_positions(folder_stream(spark, f"{root}/landing", df.schema, 1))
    query = start_added_totals(new, f"{root}/out", f"{root}/checkpoint", "availableNow")
    streams.wait_for(query)
    assert {r["sentiment"]: r["total"] for r in latest_totals(spark, f"{root}/out").collect()} == dict.fromkeys(range(5), 980)
    assert [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]][-1] == 1


def test_all_windows_are_counted_at_the_end(spark, sf_dir):
    windows = streams.windowed_sentiment_stream(spark, sf_dir)
    records = table(spark, sf_dir, "topic_records").where("timestamp >= '1970-01-01'")
    assert windows.agg(F.sum("n")).first()[0] == topics.subscribe(records, CHAT_SUBSCRIPTION).count()
    assert windows.count() == windows.select("window_start", "sentiment").distinct().count()


def test_keyed_totals_after_many_batches_and_merges(spark, monkeypatch):
    monkeypatch.setattr(totals, "MERGE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(f"k{i % 4}", i) for i in range(28)], "account STRING, place INT")
    for i in range(7):
        df.where(f"place DIV 4 = {i} AND (account != 'k3' OR place < 4)").coalesce(1).write.mode("append").parquet(f"{root}/landing")
    rows = folder_stream(spark, f"{root}/landing", df.schema, 1)
    streams.wait_for(totals.start_keyed_totals(rows, ["account"], f"{root}/out", f"{root}/checkpoint", "availableNow"))
    assert spark.read.parquet(f"{root}/out/merged").select("batch_id").distinct().count() == 2
    got = {r["account"]: r["total"] for r in totals.keyed_totals(spark, f"{root}/out", ["account"]).collect()}
    assert got == {"k0": 7, "k1": 7, "k2": 7, "k3": 1}

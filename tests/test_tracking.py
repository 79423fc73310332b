"""The tracked feed over made-up lines: a broken source, bounded batches, new rules and malformed lines."""

import datetime
import json
import os
import tempfile
import threading
import time

import pytest
from pyspark.errors import PySparkException

from moodstream.functions.sentiment import Lexicon
from moodstream.operators import filters
from moodstream.plans import feed, streams, tracking
from moodstream.streaming import supervisor
from moodstream.streaming.sources import folder_stream

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
RULES = "version_id BIGINT, effective_from TIMESTAMP, terms ARRAY<STRING>, boxes ARRAY<STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>>"

# Made-up lines that are no statuses, each odd in its own way.
MALFORMED = [
    "", "NO-TWEET", "{", "[" * 5000, '{"a":' * 2000, '{"text": "\\ud800 sun"', '{"id": ' + "9" * 2000 + ', "text": "sun"}',
    '{"id": "x1", "text": "sun"}', '{"text": 5}', "\x00", '{"text": "sun", "coordinates": {"coordinates": "no"}}', "x" * 100_000,
]


def line(i):
    text = ["a good sun.", "bad bad bad sun", "no match", "good good good sun!"][i % 4]
    return i, START + datetime.timedelta(seconds=i), json.dumps({"id": i, "text": text})


def land(spark, folder, lines):
    spark.createDataFrame(lines, feed.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rules(spark, folder, versions):
    rows = [(v, START + datetime.timedelta(seconds=s), terms, None) for v, s, terms in versions]
    spark.createDataFrame(rows, RULES).coalesce(1).write.mode("append").parquet(folder)


def totals(spark, root):
    rows = tracking.tracked_totals(spark, f"{root}/rules", f"{root}/out").collect()
    return {(r["version_id"], r["sentiment"]): r["total"] for r in rows if r["total"]}, len(rows)


@pytest.fixture
def lexicon(spark):
    return Lexicon.from_table(spark.createDataFrame([("good", 1), ("bad", -1)], "token STRING, weight INT"))


def test_a_broken_source_loses_and_repeats_nothing(spark, lexicon, monkeypatch):
    monkeypatch.setattr(tracking, "BATCH_LINES", 80)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rules(spark, f"{root}/rules", [(1, 0, ["sun"]), (2, 200, ["nothing"]), (3, 300, ["SUN", "match"])])
    land(spark, f"{root}/feed", [line(i) for i in range(200)])
    # The second file is cut off until the stream has failed on it.
    land(spark, f"{root}/later", [line(i) for i in range(200, 400)] + [(1000 + i, START, v) for i, v in enumerate(MALFORMED)])
    whole = next(f for f in os.listdir(f"{root}/later") if f.endswith(".parquet"))
    with open(f"{root}/later/{whole}", "rb") as f:
        data = f.read()
    with open(f"{root}/feed/{whole}", "wb") as f:
        f.write(data[: len(data) // 2])
    failures = []

    def mend(message, *args):
        failures.append(message % args)
        with open(f"{root}/feed/{whole}", "wb") as f:
            f.write(data)

    monkeypatch.setattr(supervisor.log, "warning", mend)
    lines = folder_stream(spark, f"{root}/feed", feed.LINE_SCHEMA, 1)
    for _ in range(2):  # the second run finds nothing new
        tracking.run_tracked_feed(spark, lines, f"{root}/rules", lexicon, f"{root}/out", "availableNow", pause=0.1)
        assert totals(spark, root) == ({(1, 3): 50, (1, 0): 50, (1, 4): 50, (3, 3): 25, (3, 0): 25, (3, 2): 25, (3, 4): 25}, 15)
    assert len(failures) == 1
    files = [spark.read.parquet(f"{root}/out/raw/{f}").count() for f in os.listdir(f"{root}/out/raw") if f.endswith(".parquet")]
    assert max(files) <= 10 and sum(files) == 400 + len(MALFORMED) - 1


def test_runs_on_with_new_lines_and_new_rules(spark, lexicon):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rules(spark, f"{root}/rules", [(1, 0, ["sun"])])
    land(spark, f"{root}/feed", [line(i) for i in range(8)])
    stop, lines = threading.Event(), folder_stream(spark, f"{root}/feed", feed.LINE_SCHEMA)
    run = threading.Thread(
        target=tracking.run_tracked_feed, args=(spark, lines, f"{root}/rules", lexicon, f"{root}/out", "0 seconds", stop, 0.1)
    )
    run.start()

    def wait_until(expected):
        until = time.monotonic() + 90
        while totals(spark, root)[0] != expected and time.monotonic() < until:
            time.sleep(0.5)
        assert totals(spark, root)[0] == expected

    try:
        wait_until({(1, 3): 2, (1, 0): 2, (1, 4): 2})
        rules(spark, f"{root}/rules", [(2, 100, ["match"])])
        land(spark, f"{root}/feed", [line(i) for i in range(100, 108)])
        wait_until({(1, 3): 2, (1, 0): 2, (1, 4): 2, (2, 2): 2})
    finally:
        stop.set()
        run.join(60)
    assert not run.is_alive()


def test_a_batch_takes_few_jobs_and_streams_share_all_lines(spark, lexicon, monkeypatch):
    monkeypatch.setattr(tracking, "BATCH_LINES", 80)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rules(spark, f"{root}/rules", [(1, 0, ["sun"])])
    land(spark, f"{root}/feed", [line(i) for i in range(400)])
    lines = folder_stream(spark, f"{root}/feed", feed.LINE_SCHEMA)
    streams.wait_for(streams.start_feed_capture(lines, f"{root}/out", "availableNow", 10))
    seen = 0
    for share in range(len(tracking.SHARES)):
        query = tracking.start_tracked_totals(spark, f"{root}/rules", lexicon, f"{root}/out", "availableNow", share)
        streams.wait_for(query)
        batches = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
        assert max(batches, default=0) <= 80
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 4 * len(batches)
        seen += sum(batches)
    assert seen == 400
    assert totals(spark, root) == ({(1, 3): 100, (1, 0): 100, (1, 4): 100}, 5)


def test_rules_match_alike_inside_the_row_and_by_joins(spark, monkeypatch):
    texts = ["red sun", "Blue moon", "sun", "nothing", "moon blue sky"]
    points = [None, [5.0, 5.0], [20.0, 0.0], [10.0, 10.0]]
    values = [json.dumps({"id": i, "text": texts[i % 5], "coordinates": {"coordinates": points[i % 4]}}) for i in range(60)]
    lines = [(i // 2, START + datetime.timedelta(seconds=i // 2 * 2), values[i // 2]) for i in range(60)]
    box = (0.0, 0.0, 10.0, 10.0)
    versions = [
        (1, 5, ["red SUN", "?!"], None), (2, 20, None, [box, (9.0, 0.0, -9.0, 9.0)]), (4, 35, ["blue moon"], [box]), (3, 35, ["sun"], []), (5, 50, [], [])
    ]
    rows = spark.createDataFrame([(v, START + datetime.timedelta(seconds=s), t, b) for v, s, t, b in versions], RULES)
    batch = streams.matchable_lines(spark.createDataFrame(lines, feed.LINE_SCHEMA))

    def kept():
        with streams.filtered_lines(batch, rows) as found:
            return sorted(found.select("line_id", "version_id").collect())

    inside = kept()
    monkeypatch.setattr(filters, "inline_rules", lambda *_: None)
    assert inside == kept() and {v for _, v in inside} == {1, 2, 4}


def test_gives_up_after_too_many_failures():
    def broken():
        raise PySparkException("made up for the test")

    with pytest.raises(PySparkException, match="made up"):
        supervisor.supervise([broken], pause=0.01, most_failures=2)

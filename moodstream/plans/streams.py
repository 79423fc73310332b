"""Streaming jobs over landed chat records and feed lines.

Each job reads its table with the file stream source, runs with
``availableNow`` (consume what has landed, then stop) or a processing-time
trigger, and keeps its checkpoint and outputs under one folder.  A new
folder replays from the first record; the same folder resumes.  The
registered functions run a job to the end and return its final result read
back from the sink.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions import statuses as S
from moodstream.functions import text as T
from moodstream.functions.sentiment import Lexicon
from moodstream.operators import counts as C
from moodstream.operators import filters as FL
from moodstream.operators.scoring import score_messages
from moodstream.plans import feed
from moodstream.plans.archive import with_rule_version
from moodstream.plans.chat import CHAT_SUBSCRIPTION
from moodstream.session import fresh_dir
from moodstream.sources import topics
from moodstream.sources.tables import table
from moodstream.streaming import sinks
from moodstream.streaming import totals as TT
from moodstream.streaming.positions import count_new_positions
from moodstream.streaming.sources import folder_stream, table_stream


def stream_lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    return Lexicon.from_table(table(spark, base_dir, "lexicon"))


def chat_texts(records: DataFrame, subscription: str = CHAT_SUBSCRIPTION) -> DataFrame:
    """Subscribed log records with their value as ``text``."""
    return topics.subscribe(records, subscription).select(
        "topic", "partition", "offset", "key", "timestamp", T.decode_utf8(F.col("value")).alias("text")
    )


def wait_for(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scored_stream(messages: DataFrame, lex: Lexicon, out_dir: str) -> DataFrame:
    """A stream of messages with their ``sentiment``, for jobs that read it to the end.

    A lexicon too large to inline needs joins that a stream can't run.  All
    that has landed is then scored batch by batch into ``out_dir/scored``
    first, and the result streams from there.
    """
    if lex.inline is not None:
        return score_messages(messages, lex)
    spark, path = messages.sparkSession, f"{out_dir}/scored"
    rest = [c for c in messages.columns if c != "text"]

    def score(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(score_messages(batch, lex).select(*rest, "sentiment"), path, batch_id)

    writer = messages.writeStream.foreachBatch(score).option("checkpointLocation", f"{out_dir}/_scoring")
    wait_for(writer.trigger(availableNow=True).start())
    return folder_stream(spark, path, messages.select(*rest).schema.add("sentiment", "integer"))


# -- chat sentiment -------------------------------------------------------------

def start_chat_sentiment(
    spark: SparkSession, records: DataFrame, lex: Lexicon, out_dir: str, trigger: str = "1 second"
) -> StreamingQuery:
    """The continuous sentiment job: score every delivered record and keep
    per-batch counts, running totals and the totals report under ``out_dir``
    (checkpoint in ``out_dir/_checkpoint``)."""
    return TT.start_message_totals(chat_texts(records).select("text"), lex, out_dir, f"{out_dir}/_checkpoint", trigger)


def run_chat_sentiment(
    spark: SparkSession, source: str, lex: Lexicon, out_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume everything landed under ``source`` and return the latest totals."""
    records = folder_stream(spark, source, schema, max_files_per_trigger)
    wait_for(start_chat_sentiment(spark, records, lex, out_dir, "availableNow"))
    return TT.latest_totals(spark, out_dir)


def chat_sentiment_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five rows (sentiment, name, total) after the whole chat log is consumed."""
    out_dir = out_dir or fresh_dir(spark, "chat_sentiment_stream")
    records = table_stream(spark, base_dir, "topic_records")
    wait_for(start_chat_sentiment(spark, records, stream_lexicon(spark, base_dir), out_dir, "availableNow"))
    return TT.latest_totals(spark, out_dir)


def dedupe_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals per class counting each log position once, whenever a repeat arrives.

    The checkpointed state holds ranges of the offsets seen, so it grows with
    the gaps between them and never forgets one.
    """
    out_dir = out_dir or fresh_dir(spark, "dedupe_stream")
    records = chat_texts(table_stream(spark, base_dir, "topic_records")).select(*topics.POSITION, "text")
    new = count_new_positions(scored_stream(records, stream_lexicon(spark, base_dir), out_dir))
    wait_for(TT.start_added_totals(new, out_dir, f"{out_dir}/_checkpoint", "availableNow"))
    return TT.latest_totals(spark, out_dir).select("sentiment", "total")


def account_totals_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running (account, sentiment) totals; each batch writes the keys it changed.

    The streaming aggregate is partial per task before the shuffle, so the
    account holding a tenth of all rows sends one row per task, not its rows.
    """
    out_dir = out_dir or fresh_dir(spark, "account_totals_stream")
    records = table_stream(spark, base_dir, "topic_records")
    texts = chat_texts(records).select("key", "text")
    scored = scored_stream(texts, stream_lexicon(spark, base_dir), out_dir).select(
        T.decode_utf8(F.col("key")).alias("account"), "sentiment"
    )
    keys = ["account", "sentiment"]
    wait_for(TT.start_keyed_totals(scored, keys, out_dir, f"{out_dir}/_checkpoint", "availableNow"))
    return TT.keyed_totals(spark, out_dir, keys)


def windowed_sentiment_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, delay: str = "10 minutes"
) -> DataFrame:
    """Per-minute class counts by record time over all landed records.

    Records later than ``delay`` behind the greatest record time seen so far
    are dropped by the watermark; a window is appended once, when it closes.
    Records without a time (before 1970) are left out.

    The log is taken to end with what has landed: a last tick, later than all
    records by more than ``delay``, then closes the windows still open.
    """
    out_dir = out_dir or fresh_dir(spark, "windowed_sentiment_stream")
    records = table_stream(spark, base_dir, "topic_records")
    timed = chat_texts(records).select("timestamp", "text").where(F.col("timestamp") >= F.lit("1970-01-01"))
    scored = scored_stream(timed, stream_lexicon(spark, base_dir), out_dir)
    ts = scored.select(F.col("timestamp").cast("timestamp").alias("ts"), "sentiment")
    tick = table(spark, base_dir, "topic_records").select(
        F.expr(f"max(timestamp) + INTERVAL {delay} + INTERVAL 2 minutes").alias("ts"), F.lit(None).cast("int").alias("sentiment")
    )
    tick.limit(0).write.parquet(f"{out_dir}/ticks")
    ticks = folder_stream(spark, f"{out_dir}/ticks", ts.schema)
    counts = (
        ts.unionByName(ticks)
        .withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 minute").alias("w"), "sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "n")
    )

    def run() -> None:
        writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/windows")
        wait_for(writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())

    run()
    tick.write.mode("append").parquet(f"{out_dir}/ticks")
    run()
    return spark.read.parquet(f"{out_dir}/windows").where(F.col("sentiment").isNotNull())


# -- feed streams ---------------------------------------------------------------

def feed_capture_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every non-idle line, unchanged, to a raw archive; return the archive.

    The Parquet file sink commits each batch exactly once with the source
    offsets, so a restart neither loses nor repeats a line.
    """
    out_dir = out_dir or fresh_dir(spark, "feed_capture_stream")
    wait_for(start_feed_capture(table_stream(spark, base_dir, "feed_lines"), out_dir, "availableNow"))
    return spark.read.parquet(f"{out_dir}/raw")


def start_feed_capture(lines: DataFrame, out_dir: str, trigger: str = "1 second", file_lines: int = 0) -> StreamingQuery:
    """Append every non-idle line of a feed stream, unchanged, to ``out_dir/raw``.

    ``file_lines`` bounds the lines of a file (0: no bound), so that a stream
    that reads the files can bound its batches.
    """
    kept = feed.without_idle(lines).select(*feed.LINE)
    writer = (
        kept.writeStream.outputMode("append").format("parquet")
        .option("path", f"{out_dir}/raw").option("checkpointLocation", f"{out_dir}/_checkpoint")
        .option("maxRecordsPerFile", file_lines)
    )
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
    return writer.start()


def feed_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the parsed statuses of each feed batch to an archive; return it."""
    out_dir = out_dir or fresh_dir(spark, "feed_archive")
    st = feed.statuses_of(table_stream(spark, base_dir, "feed_lines")).select(
        "line_id", "status_id", "created_at", "user_id", "text"
    )
    q = (
        st.writeStream.outputMode("append").format("parquet")
        .option("path", f"{out_dir}/statuses").option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    wait_for(q)
    return spark.read.parquet(f"{out_dir}/statuses")


def feed_sentiment_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running class totals of the status lines of the feed stream."""
    out_dir = out_dir or fresh_dir(spark, "feed_sentiment_stream")
    st = feed.statuses_of(table_stream(spark, base_dir, "feed_lines")).select("text")
    lex = stream_lexicon(spark, base_dir)
    wait_for(TT.start_message_totals(st, lex, out_dir, f"{out_dir}/_checkpoint", "availableNow"))
    return TT.latest_totals(spark, out_dir)


def feed_kind_stream_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running line count per kind (``idle`` for the idle marker)."""
    out_dir = out_dir or fresh_dir(spark, "feed_kind_stream_counts")
    lines = table_stream(spark, base_dir, "feed_lines")
    parsed = S.parse_line(F.col("value"))
    kind = F.when(S.is_idle(F.col("value")), F.lit("idle")).otherwise(S.kind(F.col("value"), parsed))
    rows = lines.select(kind.alias("kind"))
    wait_for(TT.start_keyed_totals(rows, ["kind"], out_dir, f"{out_dir}/_checkpoint", "availableNow"))
    return TT.keyed_totals(spark, out_dir, ["kind"])


def rules_of_batch(latest: DataFrame, out_dir: str, epoch: int) -> DataFrame:
    """The rules a batch was first run with; ``latest`` when it has not run before.

    They are saved under ``out_dir``, so a retried batch gives the same rows
    even if the rules have changed since.
    """
    path = f"{out_dir}/rules/{epoch}"
    latest.write.mode("ignore").parquet(path)
    saved = latest.sparkSession.read.schema(latest.schema).parquet(path)
    if saved.isEmpty():
        # An earlier attempt ended before its rules were written.
        latest.write.mode("append").parquet(path)
        saved = latest.sparkSession.read.schema(latest.schema).parquet(path)
    return saved


def matchable_lines(lines: DataFrame) -> DataFrame:
    """Non-idle feed lines with what rules compare: batch_id (the second), line_id, kind, text, words, lon, lat.

    Works on a stream, so that each batch arrives parsed and is parsed once.
    """
    parsed = F.col("parsed")
    coords = parsed.getField("coordinates").getField("coordinates")
    return feed.with_parsed(feed.without_idle(lines)).select(
        "line_id",
        C.batch_id_of("received_at").alias("batch_id"),
        "kind",
        parsed.getField("text").alias("text"),
        S.match_words(parsed.getField("text"), parsed.getField("entities")).alias("words"),
        S.point_lon(coords).alias("lon"),
        S.point_lat(coords).alias("lat"),
    )


@contextmanager
def filtered_lines(lines: DataFrame, versions: DataFrame) -> Iterator[DataFrame]:
    """Status lines kept by the rules in force at the start of their second, repeats included.

    ``lines`` is a batch of ``matchable_lines``.  Columns: batch_id (the
    second), line_id, text, version_id.  Few rules are matched inside the row,
    many by joins.
    """
    items = lines.where((F.col("kind") == "status") & F.col("line_id").isNotNull()).drop("kind")
    inline = FL.inline_rules(versions, F.col("batch_id"))
    if inline is not None:
        yield items.select("batch_id", "line_id", "text", F.explode(inline).alias("version_id"))
        return
    items = with_rule_version(items, F.timestamp_seconds(F.col("batch_id")), versions).persist()
    # Rows equal in line_id are copies: match each line once, keep repeats after.
    kept = FL.match_rule_versions(items.dropDuplicates(["line_id"]), ["line_id"], versions)
    try:
        yield items.select("batch_id", "line_id", "text").join(kept.select("line_id", "version_id"), "line_id")
    finally:
        items.unpersist()


def _on_filter_batch(rules_path: str, out_dir: str):
    def handle(lines: DataFrame, epoch: int) -> None:
        versions = rules_of_batch(lines.sparkSession.read.parquet(rules_path), out_dir, epoch)
        with filtered_lines(lines, versions) as kept:
            rows = kept.select(F.col("batch_id").alias("second"), "line_id", "version_id")
            sinks.write_batch(rows, f"{out_dir}/kept", epoch)

    return handle


def live_filter_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter the feed stream by the rule version in force for each one-second batch.

    Rules are re-read in every micro-batch, so a new version takes effect
    from the next batch.  A retried batch uses the rules it was first run with.
    """
    out_dir = out_dir or fresh_dir(spark, "live_filter_update")
    lines = matchable_lines(table_stream(spark, base_dir, "feed_lines"))
    q = (
        lines.writeStream.foreachBatch(_on_filter_batch(f"{base_dir}/rule_versions.parquet", out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    wait_for(q)
    kept = spark.read.parquet(f"{out_dir}/kept")
    return kept.select(F.col("second").alias("batch_id"), "line_id", "version_id")

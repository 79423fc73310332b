"""Every job with reference SQL returns exactly the rows its SQL states."""

import pytest

from moodstream.plans import maintenance, maintenance_sql
from moodstream.plans import (
    archive, archive_sql, chat, chat_reports, chat_reports_sql, chat_sql, feed, feed_sql, streams, streams_sql,
    tracking, trends, trends_sql,
)
from tests.sqlcheck import differences, duck

PAIRS = {
    "decode_records": (chat.decode_records, chat_sql.DECODE_RECORDS_SQL),
    "text_envelope": (chat.text_envelope, chat_sql.TEXT_ENVELOPE_SQL),
    "dedupe_topic_records": (chat.dedupe_topic_records, chat_sql.DEDUPE_TOPIC_RECORDS_SQL),
    "record_quarantine": (chat.record_quarantine, chat_sql.RECORD_QUARANTINE_SQL),
    "tokenize": (chat.tokenize, chat_sql.TOKENIZE_SQL),
    "split_sentences": (chat.split_sentences, chat_sql.SPLIT_SENTENCES_SQL),
    "longest_sentence": (chat.longest_sentence, chat_sql.LONGEST_SENTENCE_SQL),
    "sentence_sentiment": (chat.sentence_sentiment, chat_sql.SENTENCE_SENTIMENT_SQL),
    "message_sentiment": (chat.message_sentiment, chat_sql.MESSAGE_SENTIMENT_SQL),
    "guarded_scoring": (chat.guarded_scoring, chat_sql.GUARDED_SCORING_SQL),
    "sentiment_histogram": (chat.sentiment_histogram, chat_sql.SENTIMENT_HISTOGRAM_SQL),
    "batch_counts": (chat.batch_counts, chat_sql.BATCH_COUNTS_SQL),
    "running_totals": (chat.running_totals, chat_sql.RUNNING_TOTALS_SQL),
    "route_messages": (feed.route_messages, feed_sql.ROUTE_MESSAGES_SQL),
    "parse_statuses": (feed.parse_statuses, feed_sql.PARSE_STATUSES_SQL),
    "feed_quarantine": (feed.feed_quarantine, feed_sql.FEED_QUARANTINE_SQL),
    "feed_health_report": (feed.feed_health_report, feed_sql.FEED_HEALTH_REPORT_SQL),
    "arrival_lag_report": (feed.arrival_lag_report, feed_sql.ARRIVAL_LAG_REPORT_SQL),
    "feed_status_dedupe": (feed.feed_status_dedupe, feed_sql.FEED_STATUS_DEDUPE_SQL),
    "track_terms": (archive.track_terms, archive_sql.TRACK_TERMS_SQL),
    "within_boxes": (archive.within_boxes, archive_sql.WITHIN_BOXES_SQL),
    "track_or_locate": (archive.track_or_locate, archive_sql.TRACK_OR_LOCATE_SQL),
    "term_sentiment": (archive.term_sentiment, archive_sql.TERM_SENTIMENT_SQL),
    "box_sentiment": (archive.box_sentiment, archive_sql.BOX_SENTIMENT_SQL),
    "hashtag_sentiment": (archive.hashtag_sentiment, archive_sql.HASHTAG_SENTIMENT_SQL),
    "reply_sentiment_pairs": (archive.reply_sentiment_pairs, archive_sql.REPLY_SENTIMENT_PAIRS_SQL),
    "scored_status_table": (archive.scored_status_table, archive_sql.SCORED_STATUS_TABLE_SQL),
    "sentiment_by_topic": (chat_reports.sentiment_by_topic, chat_reports_sql.SENTIMENT_BY_TOPIC_SQL),
    "sentiment_by_account": (chat_reports.sentiment_by_account, chat_reports_sql.SENTIMENT_BY_ACCOUNT_SQL),
    "word_count": (chat_reports.word_count, chat_reports_sql.WORD_COUNT_SQL),
    "top_tokens_per_class": (chat_reports.top_tokens_per_class, chat_reports_sql.TOP_TOKENS_PER_CLASS_SQL),
    "lexicon_coverage": (chat_reports.lexicon_coverage, chat_reports_sql.LEXICON_COVERAGE_SQL),
    "offset_coverage_audit": (chat_reports.offset_coverage_audit, chat_reports_sql.OFFSET_COVERAGE_AUDIT_SQL),
    "late_record_report": (chat_reports.late_record_report, chat_reports_sql.LATE_RECORD_REPORT_SQL),
    "hourly_sentiment_trend": (chat_reports.hourly_sentiment_trend, chat_reports_sql.HOURLY_SENTIMENT_TREND_SQL),
    "chat_sentiment_stream": (streams.chat_sentiment_stream, streams_sql.CHAT_SENTIMENT_STREAM_SQL),
    "dedupe_stream": (streams.dedupe_stream, streams_sql.DEDUPE_STREAM_SQL),
    "account_totals_stream": (streams.account_totals_stream, streams_sql.ACCOUNT_TOTALS_STREAM_SQL),
    "feed_archive": (streams.feed_archive, streams_sql.FEED_ARCHIVE_SQL),
    "feed_sentiment_stream": (streams.feed_sentiment_stream, streams_sql.FEED_SENTIMENT_STREAM_SQL),
    "feed_kind_stream_counts": (streams.feed_kind_stream_counts, streams_sql.FEED_KIND_STREAM_COUNTS_SQL),
    "live_filter_update": (streams.live_filter_update, streams_sql.LIVE_FILTER_UPDATE_SQL),
    "tracked_feed_sentiment": (tracking.tracked_feed_sentiment, streams_sql.TRACKED_FEED_SENTIMENT_SQL),
    "archive_sync": (maintenance.archive_sync, maintenance_sql.ARCHIVE_SYNC_SQL),
    "chat_sessions": (trends.chat_sessions, trends_sql.CHAT_SESSIONS_SQL),
    "sentiment_alerts": (trends.sentiment_alerts, trends_sql.SENTIMENT_ALERTS_SQL),
    "trending_hashtags": (trends.trending_hashtags, trends_sql.TRENDING_HASHTAGS_SQL),
    "mood_drivers": (trends.mood_drivers, trends_sql.MOOD_DRIVERS_SQL),
    "public_escalations": (trends.public_escalations, trends_sql.PUBLIC_ESCALATIONS_SQL),
    "feed_notices": (feed.feed_notices, feed_sql.FEED_NOTICES_SQL),
    "topic_source": (chat.topic_source, chat_sql.TOPIC_SOURCE_SQL),
    "chat_sentiment_backfill": (chat.chat_sentiment_backfill, chat_sql.CHAT_SENTIMENT_BACKFILL_SQL),
    "scored_message_table": (chat.scored_message_table, chat_sql.SCORED_MESSAGE_TABLE_SQL),
    "feed_source": (feed.feed_source, feed_sql.FEED_SOURCE_SQL),
    "feed_status_ingest": (feed.feed_status_ingest, feed_sql.FEED_STATUS_INGEST_SQL),
    "status_archive_upsert": (maintenance.status_archive_upsert, maintenance_sql.STATUS_ARCHIVE_UPSERT_SQL),
    "reply_threads": (trends.reply_threads, trends_sql.REPLY_THREADS_SQL),
    "totals_report": (chat.totals_report, chat_sql.TOTALS_REPORT_SQL),
    "batch_sink": (chat.batch_sink, chat_sql.BATCH_COUNTS_SQL),
    "apply_delete_notices": (maintenance.apply_delete_notices, maintenance_sql.APPLY_DELETE_NOTICES_SQL),
    "apply_geo_scrubs": (maintenance.apply_geo_scrubs, maintenance_sql.APPLY_GEO_SCRUBS_SQL),
    "mention_sentiment": (archive.mention_sentiment, archive_sql.MENTION_SENTIMENT_SQL),
    "sentiment_by_language": (archive.sentiment_by_language, archive_sql.SENTIMENT_BY_LANGUAGE_SQL),
    "geo_cell_sentiment": (archive.geo_cell_sentiment, archive_sql.GEO_CELL_SENTIMENT_SQL),
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf_dir, con, name):
    job, sql = PAIRS[name]
    only_job, only_sql, n = differences(job(spark, sf_dir), con, sql)
    assert not only_job and not only_sql, (name, only_job, only_sql)
    assert n > 0 or name in {"record_quarantine", "feed_quarantine", "late_record_report"}

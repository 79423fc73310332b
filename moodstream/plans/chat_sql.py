"""Reference SQL (DuckDB dialect) stating what the chat-log jobs return.

Each constant computes one job's result from the tables registered as views
under their own names.  They are written differently from the Spark jobs
(sentinel splitting, window ranking, joins instead of in-row maps) so that a
shared mistake is unlikely.  The test suite compares every job with its SQL.
"""

# Bytes of a BLOB column as UTF-8 text, each maximal ill-formed subpart
# replaced by U+FFFD.  Works on the hex spelling of the bytes, split into
# byte units: a well-formed sequence is kept, anything else becomes EF BF BD.
_CONT = "[89AB][0-9A-F] "
_VALID = (
    "[0-7][0-9A-F] "
    f"|(?:C[2-9A-F]|D[0-9A-F]) {_CONT}"
    f"|E0 [AB][0-9A-F] {_CONT}"
    f"|E[1-9A-CEF] {_CONT}{_CONT}"
    f"|ED [89][0-9A-F] {_CONT}"
    f"|F0 [9AB][0-9A-F] {_CONT}{_CONT}"
    f"|F[1-3] {_CONT}{_CONT}{_CONT}"
    f"|F4 8[0-9A-F] {_CONT}{_CONT}"
)
_TRUNCATED = (
    f"E0 [AB][0-9A-F] |E[1-9A-CEF] {_CONT}|ED [89][0-9A-F] "
    f"|F0 [9AB][0-9A-F] {_CONT}|F0 [9AB][0-9A-F] "
    f"|F[1-3] {_CONT}{_CONT}|F[1-3] {_CONT}"
    f"|F4 8[0-9A-F] {_CONT}|F4 8[0-9A-F] "
)


def decoded(col: str) -> str:
    """SQL expression decoding BLOB ``col`` like the jobs do."""
    units = (
        f"regexp_extract_all(regexp_replace(hex({col}), '(..)', '\\1 ', 'g'), "
        f"'{_VALID}|{_TRUNCATED}|.. ')"
    )
    fixed = (
        f"decode(unhex(replace(array_to_string(list_transform({units}, "
        f"lambda u: CASE WHEN regexp_full_match(u, '{_VALID}') THEN u ELSE 'EF BF BD ' END), ''), ' ', '')))"
    )
    return f"(CASE WHEN {col} IS NULL THEN NULL WHEN try(decode({col})) IS NOT NULL THEN decode({col}) ELSE {fixed} END)"


TOKEN_RE = r"https?://[^ \t\r\n]+|[#@]?[\p{L}\p{N}_]+(?:''\p{L}+)*"


def sentences(text: str) -> str:
    """Sentences by marking each boundary with U+001F and splitting on it."""
    trimmed = f"regexp_replace({text}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
    marked = f"regexp_replace({trimmed}, '([.!?][\"'')\\]]*)[ \\t\\r\\n]+', '\\1' || chr(31), 'g')"
    return f"list_filter(string_split({marked}, chr(31)), lambda s: s <> '')"


def utf16_len(s: str) -> str:
    return f"(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


MESSAGES = f"""
msgs AS (
  SELECT topic, "partition", "offset", key, {decoded('value')} AS text
  FROM (SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
        FROM topic_records GROUP BY topic, "partition", "offset")
)"""

SENTS = f"""
sents AS (
  SELECT topic, "partition", "offset", CAST(generate_subscripts(ss, 1) - 1 AS INTEGER) AS pos,
         unnest(ss) AS sentence
  FROM (SELECT topic, "partition", "offset", {sentences('text')} AS ss FROM msgs)
)"""

WEIGHTS = """
weights AS (SELECT lower(token) AS token, CAST(sum(weight) AS INTEGER) AS weight FROM lexicon GROUP BY 1)"""

SENT_SCORES = f"""
sent_tokens AS (
  SELECT topic, "partition", "offset", pos, unnest(regexp_extract_all(lower(sentence), '{TOKEN_RE}')) AS token
  FROM sents
),
sent_scores AS (
  SELECT s.topic, s."partition", s."offset", s.pos,
         CAST(coalesce((SELECT sum(w.weight) FROM sent_tokens t JOIN weights w USING (token)
                        WHERE t.topic = s.topic AND t."partition" = s."partition"
                          AND t."offset" = s."offset" AND t.pos = s.pos), 0) AS INTEGER) AS score
  FROM sents s
)"""

CLASS = """CASE WHEN score <= -3 THEN 0 WHEN score <= -1 THEN 1 WHEN score = 0 THEN 2
            WHEN score <= 2 THEN 3 ELSE 4 END"""

LONGEST = f"""
ranked AS (
  SELECT *, {utf16_len('sentence')} AS utf16_length,
         row_number() OVER (PARTITION BY topic, "partition", "offset"
                            ORDER BY {utf16_len('sentence')} DESC, pos) AS rn
  FROM sents
),
longest AS (SELECT topic, "partition", "offset", pos, sentence, utf16_length FROM ranked WHERE rn = 1)"""

MESSAGE_CLASS = f"""
msg_class AS (
  SELECT m.topic, m."partition", m."offset", m.key, m.text, l.utf16_length,
         CASE WHEN m.text IS NULL THEN 'null' WHEN l.pos IS NULL THEN 'empty' ELSE 'ok' END AS status,
         CASE WHEN l.pos IS NULL THEN 0 ELSE (SELECT {CLASS} FROM sent_scores ss
              WHERE ss.topic = l.topic AND ss."partition" = l."partition" AND ss."offset" = l."offset"
                AND ss.pos = l.pos) END AS sentiment
  FROM msgs m LEFT JOIN longest l USING (topic, "partition", "offset")
)"""

ALL_CTES = ",".join([MESSAGES, SENTS, WEIGHTS, SENT_SCORES, LONGEST, MESSAGE_CLASS])

DECODE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", {decoded('key')} AS key, {decoded('value')} AS value
FROM topic_records"""

TEXT_ENVELOPE_SQL = f"""
SELECT topic, "partition", "offset", {decoded('value')} AS text,
       json_object('text', {decoded('value')}) AS envelope
FROM topic_records"""

TOPIC_SOURCE_SQL = """
SELECT * FROM topic_records WHERE topic IN ('chat.public', 'chat.support', 'chat.public.eu')"""

DEDUPE_TOPIC_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"

RECORD_QUARANTINE_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
            ELSE 'blank' END AS reason
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records)
WHERE value IS NULL OR try(decode(value)) IS NULL
   OR regexp_full_match(decode(value), '[ \\t\\r\\n]*')"""

TOKENIZE_SQL = f"""
WITH {MESSAGES}
SELECT topic, "partition", "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
       unnest(toks) AS token
FROM (SELECT topic, "partition", "offset", regexp_extract_all(lower(text), '{TOKEN_RE}') AS toks FROM msgs)"""

SPLIT_SENTENCES_SQL = f"WITH {MESSAGES}, {SENTS} SELECT * FROM sents"

LONGEST_SENTENCE_SQL = f"WITH {MESSAGES}, {SENTS}, {LONGEST} SELECT * FROM longest"

SENTENCE_SENTIMENT_SQL = f"""
WITH {MESSAGES}, {SENTS}, {WEIGHTS}, {SENT_SCORES}
SELECT topic, "partition", "offset", pos, score, {CLASS} AS sentiment FROM sent_scores"""

_NAMES = """CASE sentiment WHEN 0 THEN 'very negative' WHEN 1 THEN 'negative' WHEN 2 THEN 'neutral'
            WHEN 3 THEN 'positive' WHEN 4 THEN 'very positive' END"""

MESSAGE_SENTIMENT_SQL = f"""
WITH {ALL_CTES}
SELECT topic, "partition", "offset", sentiment, {_NAMES} AS name FROM msg_class"""

GUARDED_SCORING_SQL = f"""
WITH {ALL_CTES}
SELECT topic, "partition", "offset",
       CASE WHEN status IN ('null', 'error') THEN 'No tweet' ELSE text || ': ' END AS label,
       sentiment, status
FROM msg_class"""

SCORED_MESSAGE_TABLE_SQL = f"""
WITH {ALL_CTES}
SELECT topic, "partition", "offset", {decoded('key')} AS account, sentiment, status,
       CAST(utf16_length AS INTEGER) AS utf16_length
FROM msg_class"""

# Every delivery of the subscribed topics with its class (by text) and batch.
_DELIVERIES = f"""
WITH {ALL_CTES},
deliveries AS (
  SELECT CAST(floor(epoch_us(r.timestamp) / 1000000) AS BIGINT) AS batch_id, c.sentiment
  FROM topic_records r JOIN msg_class c USING (topic, "partition", "offset")
  WHERE r.topic IN ('chat.public', 'chat.public.eu', 'chat.support')
)"""

SENTIMENT_HISTOGRAM_SQL = f"""
{_DELIVERIES}
SELECT k.sentiment, k.name, CAST(count(d.sentiment) AS BIGINT) AS n
FROM (VALUES (0, 'very negative'), (1, 'negative'), (2, 'neutral'), (3, 'positive'), (4, 'very positive'))
     AS k(sentiment, name)
LEFT JOIN deliveries d ON d.sentiment = k.sentiment
GROUP BY k.sentiment, k.name"""

BATCH_COUNTS_SQL = f"""
{_DELIVERIES}
SELECT batch_id, sentiment, CAST(count(*) AS BIGINT) AS n FROM deliveries GROUP BY 1, 2"""

_DENSE = f"""
{_DELIVERIES},
grid AS (
  SELECT b.batch_id, k.sentiment,
         CAST((SELECT count(*) FROM deliveries d WHERE d.batch_id = b.batch_id AND d.sentiment = k.sentiment)
              AS BIGINT) AS n
  FROM (SELECT DISTINCT batch_id FROM deliveries) b, range(5) k(sentiment)
)"""

RUNNING_TOTALS_SQL = f"""
{_DENSE}
SELECT batch_id, CAST(sentiment AS INTEGER) AS sentiment,
       CAST(sum(n) OVER (PARTITION BY sentiment ORDER BY batch_id) AS BIGINT) AS total
FROM grid"""

CHAT_SENTIMENT_BACKFILL_SQL = f"""
{_DENSE}
SELECT batch_id, CAST(sentiment AS INTEGER) AS sentiment, n,
       CAST(sum(n) OVER (PARTITION BY sentiment ORDER BY batch_id) AS BIGINT) AS total
FROM grid"""

TOTALS_REPORT_SQL = f"""
{_DENSE}
SELECT batch_id, CAST(sentiment AS INTEGER) AS sentiment,
       'Acc ' || sentiment || ': ' || CAST(sum(n) OVER (PARTITION BY sentiment ORDER BY batch_id) AS BIGINT) AS line
FROM grid"""

# The lexicon rule as a model that fails on longest sentences of more than 30 tokens.
MODEL_INFERENCE_SQL = f"""
WITH {ALL_CTES},
long_tokens AS (
  SELECT topic, "partition", "offset", len(regexp_extract_all(lower(sentence), '{TOKEN_RE}')) AS k FROM longest
)
SELECT c.topic, c."partition", c."offset",
       CASE WHEN c.status = 'ok' AND t.k <= 30 THEN c.sentiment ELSE 0 END AS sentiment,
       CASE WHEN c.status = 'ok' AND t.k > 30 THEN 'error' ELSE c.status END AS status
FROM msg_class c LEFT JOIN long_tokens t USING (topic, "partition", "offset")"""

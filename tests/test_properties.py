"""Property tests: the Spark text rules against a plain-Python statement of them."""

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.functions import text as T

BOUNDARY = re.compile(r"([.!?][\"')\]]*)[ \t\r\n]+")
TRIM = re.compile(r"\A[ \t\r\n]+|[ \t\r\n]+\Z")
TOKEN = regex.compile(T.TOKEN)

# Made-up text drawn from letters, digits, marks, quotes, white space, accents and an emoji.
ALPHABET = list("abcXYZ019 .!?\"')]#@_\t\r\n:/-") + ["é", "ß", "😀", "\u00a0"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)


def py_sentences(s):
    marked = BOUNDARY.sub(lambda m: m.group(1) + "\x1f", TRIM.sub("", s))
    return [p for p in marked.split("\x1f") if p]


def utf16(s):
    return len(s.encode("utf-16-be")) // 2


def py_longest(sents):
    if not sents:
        return None
    best = max(range(len(sents)), key=lambda i: (utf16(sents[i]), -i))
    return best, sents[best], utf16(sents[best])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_sentences_longest_and_tokens_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id INT, t STRING")
    out = df.select(
        "id",
        T.sentences(F.col("t")).alias("s"),
        T.longest(T.sentences(F.col("t"))).alias("l"),
        T.tokens(F.col("t")).alias("k"),
    ).collect()
    for r in out:
        text = batch[r["id"]]
        want = py_sentences(text)
        assert r["s"] == want, (text, r["s"], want)
        lw = py_longest(want)
        if lw is None:
            assert r["l"] is None
        else:
            assert (r["l"]["pos"], r["l"]["sentence"], r["l"]["len"]) == lw
        assert r["k"] == TOKEN.findall(text.lower())

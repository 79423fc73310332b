"""Small invented texts, checked against a plain Python version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from moodstream.llm import importance

DOCS = "doc_id long, text string, weight string, score string, rank string"


def made_up_docs():
    words = ["Alpha", "beta,", "gamma-3", "É", "日本", "it's", "x" * 700, "the", "the", "of"]
    rows = [(i, " ".join(words[(i * j + j) % len(words)] for j in range(i % 60)), "w", "s", "r") for i in range(300)]
    return rows + [(900, None, None, None, None), (901, " \t", None, None, None), rows[50], (None, "some words without an id", None, None, None)]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent):
    def counted(texts):
        return Counter(zlib.crc32(run.encode()) % 10_000 for t in texts for run in runs(t)[1])

    s, t = counted(d[1] for d in docs), counted(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text, *_ in docs:
        words, found = runs(text)
        buckets = [zlib.crc32(x.encode()) % 10_000 for x in found]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, len(words) < 20])
    out.sort(key=lambda r: (r[5], -r[3], r[0] if r[0] is not None else -1))
    for place in range(sum(not r[5] for r in out) * percent // 100):
        out[place][4] = place + 1
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_scores_and_draw(spark):
    docs, target = made_up_docs(), ["the beta of alpha", "É 日本 the the of", None]
    target_rows = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(spark, spark.createDataFrame(docs, DOCS), target_rows, percent=15)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, 15)


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], DOCS)
    assert importance.resample(spark, none, none).count() == 0
    some = spark.createDataFrame(made_up_docs(), DOCS)
    assert importance.resample(spark, some, none).filter("rank = 1").count() == 1


def test_texts_are_cut_between_words(monkeypatch):
    texts = [d[1] for d in made_up_docs()]
    whole = importance.Features()(texts)[1]
    monkeypatch.setattr(importance, "PART_CHARS", 10)
    assert all(np.array_equal(a, b) for a, b in zip(importance.Features()(texts)[1], whole, strict=True))


def test_joined_checksums():
    first, second = [b"", b"ab", b"x" * 300], [b"cd", b"", b"y" * 1000]
    crcs = [np.array([zlib.crc32(x) for x in xs], np.uint32) for xs in (first, second)]
    joined = importance.append_crc(*crcs, np.array([len(x) for x in second]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second, strict=True)]

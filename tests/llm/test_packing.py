"""Small invented documents, checked against the tokenizer itself."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodstream.llm import packing

DOCS = "doc_id long, text string, ids string, length int, piece int"


def made_up_docs():
    texts = [None, "", "one two three.", "the same text", "the same text", "wörter, 日本 " * 70, "long " * 900]
    rows = [(i, texts[i % len(texts)], "x", 1, 2) for i in range(400)]
    return rows + [rows[2], rows[2], (None, "no id", None, None, None)]


def test_pieces_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(made_up_docs(), DOCS)
    pieces = packing.write_pieces(spark, docs, path, end_id=0, capacity=200)
    rows = packing.pack(pieces.selectExpr("*", "'mine' AS offset"), capacity=200).collect()

    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text, *_ in made_up_docs():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(doc_id, i // 200, i, tuple(ids[i : i + 200])) for i in range(0, len(ids), 200)]
    got = [(r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)

    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 200
    least = -(-sum(r["length"] for r in rows) // 200)
    assert len(sequences) <= 1.02 * least + 1


def test_squares_of_open_gaps_decide():
    sequences = packing.OpenSequences(10)
    assert [sequences.place(n) for n in (7, 6, 7)] == [(0, 0), (1, 0), (2, 0)]
    # Gaps 3, 4, 3: closing a gap of 3 lowers the squares most, although any gap has room.
    assert sequences.place(3) in ((0, 7), (2, 7))
    # Gaps 4, 3: both become a single other gap, so the tighter one wins.
    assert sequences.place(1)[1] == 7
    with pytest.raises(ValueError):
        sequences.place(11)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(packing.write_pieces(spark, spark.createDataFrame([], DOCS), path, 0)).count() == 0

"""Lossless encoding of text into the pieces of a SentencePiece vocabulary.

An Aho-Corasick automaton over all pieces reads a word once.  At each
position it names every piece that ends there, and each relaxes the best score
of the text so far (Viterbi).  The split with the highest sum of piece scores
wins; of equal splits, the one with the longer last piece.  Scores are log
probabilities.  A BPE model holds merge ranks instead; as merges are learnt in
order of frequency, a rank gives the piece's probability by the law of Zipf
and Mandelbrot: in proportion to 1 / (rank + ``FLATTENED_RANKS``).

Pieces write a space as U+2581.  A literal U+2581 and all characters without a
piece become byte pieces, so every text comes back exactly.  No space is put
before a text.  Null texts encode as null, empty ones as no pieces.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose pieces a task remembers.
REMEMBERED_WORDS = 200_000
#: The most frequent pieces differ less in frequency than their ranks.
FLATTENED_RANKS = 100
#: Documents whose ids are held at once.
SLICE = 256


class _Words(dict):
    """Ids of words as bytes, worked out when a word is first asked for."""

    def __init__(self, pieces: Callable[[str], list[int]]):
        self._pieces = pieces

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = array("i", self._pieces(word)).tobytes()
        return ids


def log_probabilities(model: sentencepiece.SentencePieceProcessor) -> list[float]:
    """Log probability of each piece, up to a constant."""
    scores = [model.get_score(i) for i in range(model.vocab_size())]
    ranked = all(score <= 0 and score.is_integer() for score in scores)
    return [-math.log(FLATTENED_RANKS - score) for score in scores] if ranked else scores


class PieceCodec:
    """Encoder and decoder for the pieces of one model file."""

    # Spaces only start pieces, and no piece holds a line break, so words are split on their own.
    _words = re.compile(r" *[^ \n]+|\n| +")

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._bytes, self._texts, ordinary, scores = {}, [], {}, log_probabilities(model)
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._texts.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self._texts.append(text.encode())
                if self._words.fullmatch(text):
                    ordinary[text] = (i, scores[i])
        self._single = {p for p in ordinary if len(p) == 1}
        self._automaton, self._known = ahocorasick.Automaton(), _Words(self._pieces)
        for text, (i, score) in ordinary.items():
            if self._single.issuperset(text):
                self._automaton.add_word(text, (len(text), i, score))
        self._automaton.make_automaton()
        self._lengths = np.array([len(t) for t in self._texts])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._all_texts = np.frombuffer(b"".join(self._texts), np.uint8)

    def _split(self, word: str) -> list[int]:
        """The best pieces of a word whose characters all have pieces."""
        # Scores stand at the last character of a prefix; the empty one is at -1, the end of the list.
        best, last = [float("-inf")] * len(word) + [0.0], [(0, 0, 0.0)] * len(word)
        for end, found in self._automaton.iter(word):
            total = best[end - found[0]] + found[2]
            if total > best[end]:
                best[end], last[end] = total, found
        out, at = [], len(word) - 1
        while at >= 0:
            length, piece, _ = last[at]
            out.append(piece)
            at -= length
        return out[::-1]

    def _pieces(self, word: str) -> list[int]:
        if self._single.issuperset(word):
            return self._split(word)
        out, start = [], 0
        for at, char in enumerate(word):
            if char not in self._single:
                out += self._split(word[start:at]) if at > start else []
                out += [self._bytes[b] for b in char.encode()]
                start = at + 1
        return out + (self._split(word[start:]) if start < len(word) else [])

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if len(self._known) > REMEMBERED_WORDS:
            self.forget()
        return np.frombuffer(b"".join(map(self._known.__getitem__, self._words.findall(text))), "<i4")

    def forget(self) -> None:
        """Free the memory of words."""
        self._known.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        # Each byte's place in the joined texts of all pieces.
        at = np.arange(lengths.sum()) + np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._all_texts[at].tobytes().decode("utf-8", "replace")


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The worker's codec for a model file, kept from task to task."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """The documents with ``pieces``: ids (array), n_pieces, ids_crc32 and exact (decoding gives the text back).

    An earlier column ``pieces`` is replaced.
    """

    @F.pandas_udf("ids array<int>, n_pieces bigint, ids_crc32 bigint, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = codec(model_path)
        for texts in (batch.iloc[at : at + SLICE] for batch in batches for at in range(0, len(batch), SLICE)):
            ids = [None if t is None else coder.encode(t) for t in texts]
            yield pd.DataFrame(
                {
                    "ids": ids,
                    "n_pieces": pd.array([None if i is None else len(i) for i in ids], "Int64"),
                    "ids_crc32": pd.array([None if i is None else zlib.crc32(i.tobytes()) for i in ids], "Int64"),
                    "exact": pd.array([None if i is None else coder.decode(i) == t for i, t in zip(ids, texts, strict=True)], "boolean"),
                }
            )
        # The worker lives on and may run other work next.
        coder.forget()

    return docs.withColumn("pieces", encode("text"))


def decode_documents(encoded: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """The rows with ``decoded``, the text of their piece ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = codec(model_path)
        for column in batches:
            yield column.map(lambda i: None if i is None else coder.decode(np.asarray(i, "<i4")))

    return encoded.withColumn("decoded", decode(ids))

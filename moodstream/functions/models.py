"""Sentence models for ``operators.inference``: a callable per sentence.

A model factory is a no-argument callable returning a model; a model maps one
sentence (str) to a class 0-4 and may raise on a sentence it cannot score.
``LexiconModel`` is the lexicon rule as such a model, for running the
inference path without an external model.
"""

from __future__ import annotations

import regex

from moodstream.functions.text import TOKEN

_TOKEN = regex.compile(TOKEN)


def score_class(score: int) -> int:
    """Five-point class of an integer score (same cut points as the SQL rule)."""
    if score <= -3:
        return 0
    if score <= -1:
        return 1
    if score == 0:
        return 2
    if score <= 2:
        return 3
    return 4


class LexiconModel:
    """Sum of token weights of a sentence, as a class.

    ``max_tokens`` makes the model refuse (raise ``ValueError``) sentences
    with more tokens than that, like a model with a bounded input length.
    """

    def __init__(self, weights: dict[str, int], max_tokens: int | None = None):
        self.weights = weights
        self.max_tokens = max_tokens

    def __call__(self, sentence: str) -> int:
        toks = _TOKEN.findall("".join(c.lower() for c in sentence))
        if self.max_tokens is not None and len(toks) > self.max_tokens:
            raise ValueError(f"sentence of {len(toks)} tokens exceeds {self.max_tokens}")
        return score_class(sum(self.weights.get(t, 0) for t in toks))

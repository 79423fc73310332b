"""Toxicity of whole texts with a small recurrent network.

Words are given to the network as evidence: for the word itself and for its
first and last characters, how much more often they occur in toxic documents
of the training sample than in others.  A bidirectional gated recurrent
network reads overlapping windows of words, attention pools its states, and
the highest window decides for the document.  The network is trained in numpy.

Null and empty texts are one window without evidence.  Rows that repeat are
scored alike.  With no labels, or one label only, the score is the share of
toxic rows in the sample (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: A word's inputs: itself, then its first 3, 5 and 7 and last 4 characters.
VIEWS = (slice(None), slice(0, 3), slice(0, 5), slice(0, 7), slice(-4, None))
WINDOW = 64
STRIDE = 32
HIDDEN = 8
#: At most so many labelled documents are used for training.
TRAINING_ROWS = 4000
ROUNDS = 8
LEAST_STEPS = 250
BATCH = 128
CHOICES = 3
FOLDS = 4
#: Inputs seen in fewer documents of the sample carry no evidence.
LEAST_DOCUMENTS = 4
SMOOTHING = 4.0
REMEMBERED_WORDS = 200_000
#: Windows that the network reads at once.
WINDOWS_AT_ONCE = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def start_weights(inputs: int, hidden: int = HIDDEN, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights: both directions are stacked along the first axis of x, h and bias."""
    random = np.random.default_rng(seed)
    shapes = {"x": (2, inputs, 3 * hidden), "h": (2, hidden, 3 * hidden), "bias": (2, 1, 3 * hidden), "look": (2 * hidden,), "out": (2 * hidden,), "base": (1,)}
    return {k: random.normal(0, 0.3, s).astype(np.float32) * (k not in ("bias", "base")) for k, s in shapes.items()}


def forward(w: dict[str, np.ndarray], words: np.ndarray) -> tuple[np.ndarray, dict]:
    """Logit of each window; ``words`` has the shape (words, windows, inputs)."""
    steps, n, _ = words.shape
    hidden = w["h"].shape[1]
    both = np.stack([words, words[::-1]], 1)
    state, kept = np.zeros((2, n, hidden), np.float32), []
    for x in both:
        of_x, of_h = x @ w["x"] + w["bias"], state @ w["h"]
        gates = _sigmoid(of_x[..., : 2 * hidden] + of_h[..., : 2 * hidden])
        keep, reset = gates[..., :hidden], gates[..., hidden:]
        new = np.tanh(of_x[..., 2 * hidden :] + reset * of_h[..., 2 * hidden :])
        kept.append((state, keep, reset, new, of_h[..., 2 * hidden :]))
        state = new + keep * (state - new)
    states = np.stack([k[0] for k in kept[1:]] + [state])
    states = np.concatenate([states[:, 0], states[::-1, 1]], -1)
    look = states @ w["look"]
    look = np.exp(look - look.max(0))
    look /= look.sum(0)
    pooled = np.einsum("tn,tnh->nh", look, states)
    return pooled @ w["out"] + w["base"], {"both": both, "kept": kept, "states": states, "look": look, "pooled": pooled}


def gradients(w: dict[str, np.ndarray], seen: dict, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights, given the loss's slope at each window's logit."""
    hidden, states, look = w["h"].shape[1], seen["states"], seen["look"]
    g = {"out": seen["pooled"].T @ slope, "base": slope.sum(keepdims=True)}
    to_pooled = slope[:, None] * w["out"]
    to_look = np.einsum("tnh,nh->tn", states, to_pooled)
    to_look = look * (to_look - (look * to_look).sum(0))
    g["look"] = np.einsum("tn,tnh->h", to_look, states)
    to_states = look[..., None] * to_pooled + to_look[..., None] * w["look"]
    to_states = np.stack([to_states[..., :hidden], to_states[::-1, :, hidden:]], 1)
    g |= {k: np.zeros_like(w[k]) for k in ("x", "h", "bias")}
    back = np.zeros_like(to_states[0])
    for x, (before, keep, reset, new, of_h), to_state in zip(seen["both"][::-1], seen["kept"][::-1], to_states[::-1], strict=True):
        to = to_state + back
        to_new = to * (1 - keep) * (1 - new * new)
        to_keep = to * (before - new) * keep * (1 - keep)
        to_reset = to_new * of_h * reset * (1 - reset)
        of_x, of_state = np.concatenate([to_keep, to_reset, to_new], -1), np.concatenate([to_keep, to_reset, to_new * reset], -1)
        g["x"] += x.swapaxes(1, 2) @ of_x
        g["bias"] += of_x.sum(1, keepdims=True)
        g["h"] += before.swapaxes(1, 2) @ of_state
        back = to * keep + of_state @ w["h"].swapaxes(1, 2)
    return g


@dataclass
class Model:
    """Evidence of each input, the network's weights, and the share of toxic rows in the sample."""

    evidence: list[dict[str, float]]
    weights: dict[str, np.ndarray] | None
    share: float
    _known: dict[str, int] = field(default_factory=dict)
    _table: np.ndarray | None = None

    def _numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Rows of the evidence table for the words of each text; row 0 has no evidence."""
        new = list(set().union(*texts).difference(self._known))
        if self._table is None or len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known, self._table = {}, np.zeros((1, len(VIEWS)), np.float32)
            new = list(set().union(*texts))
        found = [np.fromiter((e.get(w[v], 0.0) for w in new), np.float32, len(new)) for e, v in zip(self.evidence, VIEWS, strict=True)]
        self._known.update(zip(new, range(len(self._table), len(self._table) + len(new)), strict=True))
        self._table = np.concatenate([self._table, np.stack(found, 1)])
        return [np.fromiter(map(self._known.__getitem__, t), np.int32, len(t)) for t in texts]

    def _places(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Table rows of all words, where each overlapping window starts among them, and the first window of each text."""
        numbers = self._numbers([WORD.findall((t or "").lower()) for t in texts])
        counts = np.array([1 + max(0, -(-(len(n) - WINDOW) // STRIDE)) for n in numbers])
        first = np.cumsum(counts) - counts
        padded = np.zeros((counts + 1).sum() * STRIDE, np.int32)
        starts = (np.cumsum(counts + 1) - counts - 1) * STRIDE
        for at, n in zip(starts, numbers, strict=True):
            padded[at : at + len(n)] = n
        return padded, np.repeat(starts - first * STRIDE, counts) + np.arange(counts.sum()) * STRIDE, first

    def windows(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All overlapping windows of all texts as (words, windows, inputs), and the first window of each text."""
        padded, begin, first = self._places(texts)
        return self._table[padded[begin + np.arange(WINDOW)[:, None]]], first

    def forget(self) -> None:
        """Free the memory of words."""
        self._known, self._table = {}, None

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([forward(self.weights, windows[:, i : i + WINDOWS_AT_ONCE])[0] for i in range(0, windows.shape[1], WINDOWS_AT_ONCE)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.share)
        out = []
        for at in range(0, len(texts), 256):
            padded, begin, first = self._places(texts[at : at + 256])
            # Windows overlap and are many times the size of their words, so few exist at once.
            starts = (begin[i : i + WINDOWS_AT_ONCE] for i in range(0, len(begin), WINDOWS_AT_ONCE))
            logits = [forward(self.weights, self._table[padded[s + np.arange(WINDOW)[:, None]]])[0] for s in starts]
            out.append(np.maximum.reduceat(np.concatenate(logits), first))
        return _sigmoid(np.concatenate(out).astype(np.float64)) if out else np.zeros(0)


def _count(texts: list[str | None], toxic: np.ndarray, view: slice) -> list[Counter]:
    """In how many clean and toxic texts each word occurs, cut by a view."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        counts[label].update({w[view] for w in set(WORD.findall((text or "").lower()))})
    return counts


def _odds(folds: list[list[Counter]], share: float) -> dict[str, float]:
    """Smoothed log odds of each cut word, from the counts of several folds."""
    clean, toxic = (sum((f[label] for f in folds), Counter()) for label in (0, 1))
    odds = {
        k: np.log((toxic[k] + SMOOTHING * share) / (clean[k] + SMOOTHING * (1 - share)) * (1 - share) / share)
        for k, n in (clean + toxic).items()
        if n >= LEAST_DOCUMENTS
    }
    return {k: round(float(v), 3) for k, v in odds.items() if abs(v) > 0.3}


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = ROUNDS, seed: int = 0) -> Model:
    """Fit the evidence and the network; it learns from the highest window of each text, chosen anew ``CHOICES`` times."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Model([{} for _ in VIEWS], None, share)
    # A text's own words would overstate their evidence, so each fold is read with the evidence of the others.
    folds = [slice(i, None, FOLDS) for i in range(FOLDS)]
    evidence, of_others = [], [[] for _ in folds]
    for view in VIEWS:  # one at a time, as counts of all words take much memory
        counts = [_count(texts[f], toxic[f], view) for f in folds]
        evidence.append(_odds(counts, share))
        for i, own in enumerate(of_others):
            own.append(_odds(counts[:i] + counts[i + 1 :], share))
    del counts
    read = [Model(own, None, share).windows(texts[f]) for own, f in zip(of_others, folds, strict=True) if texts[f]]
    sizes = np.cumsum([0] + [x.shape[1] for x, _ in read])
    first = np.concatenate([n + at for (_, n), at in zip(read, sizes, strict=False)])
    windows = np.concatenate([x for x, _ in read], 1)
    del read
    toxic = np.concatenate([toxic[f] for f in folds])
    model = Model(evidence, start_weights(len(VIEWS), seed=seed), share)
    random, w = np.random.default_rng(seed), model.weights
    w["base"][:] = np.log(share / (1 - share))
    size, pull, turn = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    # The first round starts from the windows with the most evidence.
    heat, ends = sum(np.maximum(words, 0).sum(1) for words in windows), np.append(first[1:], windows.shape[1])
    batches = max(1, -(-len(first) // BATCH))
    rounds = max(rounds, LEAST_STEPS // batches)
    for i in range(rounds):
        if i % -(-rounds // CHOICES) == 0:
            heat = model.logits(windows) if i else heat
            top = np.array([a + int(np.argmax(heat[a:b])) for a, b in zip(first, ends, strict=True)])
        for part in np.array_split(random.permutation(len(top)), batches):
            logit, seen = forward(w, windows[:, top[part]])
            g = gradients(w, seen, ((_sigmoid(logit) - toxic[part]) / len(part)).astype(np.float32))
            turn += 1
            for k in w:  # Adam
                pull[k] = 0.9 * pull[k] + 0.1 * g[k]
                size[k] = 0.999 * size[k] + 0.001 * g[k] ** 2
                w[k] -= (0.02 * (1 - i / rounds) * pull[k] / (1 - 0.9**turn) / (np.sqrt(size[k] / (1 - 0.999**turn)) + 1e-7)).astype(np.float32)
    return Model(model.evidence, w, share)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 0) -> Model:
    """Train on a seeded sample of at most ``rows`` labelled documents (labels: doc_id, toxic)."""
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(np.int64), seed=seed)


def add_scores(spark: SparkSession, docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """The documents with the score of their text, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))
        # The worker lives on and may run other work next.
        shared.value.forget()

    return docs.withColumn(name, score("text"))

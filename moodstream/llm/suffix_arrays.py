"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Suffix array induced from ``seeds``, the leftmost-smaller suffixes in order.

    A suffix is placed when the one after it has been, first all larger
    suffixes from the left, then all smaller ones from the right.  Buckets are
    read in waves: the entries known so far place the next ones together.
    """
    ends = np.cumsum(np.bincount(text, minlength=symbols))
    starts = np.concatenate([[0], ends[:-1]])
    out = np.full(len(text), -1, np.int64)
    seed_ends = np.searchsorted(text[seeds], np.arange(symbols), side="right")

    def place(batch: np.ndarray, fill: np.ndarray, step: int, kind: bool) -> None:
        before = batch[batch > 0] - 1
        before = before[smaller[before] == kind]
        chars = text[before]
        order = np.argsort(chars, kind="stable")
        chars, counts = chars[order], np.bincount(chars, minlength=symbols)
        rank = np.arange(len(chars)) - (np.cumsum(counts) - counts)[chars]
        out[fill[chars] + step * rank] = before[order]
        fill += step * counts

    fill = starts.copy()
    for c in np.flatnonzero(ends > starts):
        at = starts[c]
        while at < fill[c]:
            at, batch = fill[c], out[at : fill[c]]
            place(batch, fill, 1, False)
        place(seeds[(seed_ends[c - 1] if c else 0) : seed_ends[c]], fill, 1, False)
    larger_ends, fill = fill, ends - 1
    # The closing 0 follows nothing, so nothing places it.
    out[0], fill[0] = len(text) - 1, -1
    for c in np.flatnonzero(ends > starts)[::-1]:
        at = ends[c] - 1
        while at > fill[c]:
            at, batch = fill[c], out[fill[c] + 1 : at + 1][::-1]
            place(batch, fill, -1, True)
        place(out[starts[c] : larger_ends[c]][::-1], fill, -1, True)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; ``text`` holds numbers from 1 and ends with its only 0."""
    n, symbols = len(text), int(text.max()) + 1
    # A suffix is smaller than the next one if its first differing symbol is.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    next_change = change[np.searchsorted(change, np.arange(n))]
    smaller = np.append(text[next_change[:-1]] < text[np.minimum(next_change[:-1] + 1, n - 1)], True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost if len(leftmost) else np.array([n - 1]), symbols)
    # Inducing from seeds in order of their first symbol sorts the leftmost-smaller substrings.
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], symbols)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    placed = rough[is_leftmost[rough]]
    place_of = np.zeros(n, np.int64)
    place_of[leftmost] = np.arange(len(leftmost))
    lengths = np.append(np.diff(leftmost), 1)[place_of[placed]] + 1
    same = lengths[1:] == lengths[:-1]
    for k in range(int(lengths.max())):
        live = np.flatnonzero(same & (lengths[1:] > k))
        if not len(live):
            break
        same[live] = text[np.minimum(placed[live] + k, n - 1)] == text[np.minimum(placed[live + 1] + k, n - 1)]
    names = np.empty(len(leftmost), np.int64)
    names[place_of[placed]] = np.concatenate([[0], np.cumsum(~same)])
    # The string of names is sorted by doubling the compared length each round.
    width = 1
    while names.max() < len(names) - 1:
        pair = names * (len(names) + 1) + np.append(names[width:] + 1, np.zeros(min(width, len(names)), np.int64))
        names, width = np.unique(pair, return_inverse=True)[1], width * 2
    return _induce(text, smaller, leftmost[np.argsort(names)], symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, the prefix its suffix shares with the one before it in order, up to ``most``."""
    out, live = np.zeros(len(text), np.int64), np.arange(1, len(order))
    for k in range(most):
        a, b = order[live] + k, order[live - 1] + k
        inside = np.maximum(a, b) < len(text)
        live = live[inside][text[a[inside]] == text[b[inside]]]
        if not len(live):
            break
        out[order[live]] = k + 1
    return out

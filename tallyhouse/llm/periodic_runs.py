"""Find stretches of a text that repeat the same words over and over.

A run is a stretch with a smallest period: words that far apart are equal, and no
neighbouring word continues it. Take two places of a text after which the same
words follow, up to some length. They are a maximal pair if the words before them
differ. A pair whose places lie close to each other, measured by that length, is the
beginning of a run, of which the distance is the period and nothing is left to extend.
Maximal pairs are read off the tree of intervals in the sorted suffixes, from the
deepest up: each interval holds its places in order, classed by the word before them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.words import RunHashes, WordNumbers

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The least length that the two places of a run's maximal pair have in common.
_COMMON = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share words with another one, in an order that puts alike ones together.

    Returns their places, and for each the number of words shared with the suffix before it.
    Ranks by the first 1, 2, 4, ... words are made until no two suffixes are equal.
    """
    n, width = len(numbers), 1
    ranks = [np.unique(numbers, return_inverse=True)[1]]
    while width < n and ranks[-1].max() + 1 < n:
        after = np.zeros(n, np.int64)
        after[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    one, other, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(one, other) + (1 << level) <= n
        equal = np.zeros(n - 1, bool)
        equal[inside] = ranks[level][one[inside]] == ranks[level][other[inside]]
        step = equal.astype(np.int64) << level
        one, other, shared = one + step, other + step, shared + step
    return order, np.concatenate([[0], shared])


def maximal_pairs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """Close maximal pairs of places: the first place, their distance and the number of words they share."""
    order, shared = sorted_suffixes(numbers)
    near = shared >= _COMMON
    near[:-1] |= near[1:]
    before = [None, *numbers.tolist()]
    pairs = []
    stack: list[tuple[int, list[int]]] = []

    def close(depth: int) -> None:
        """Join the intervals on the stack that share more words than ``depth``."""
        while len(stack) > 1 and stack[-1][0] > depth:
            common, few = stack.pop()
            below, many = stack.pop()
            if len(few) > len(many):
                few, many = many, few
            for place in few:
                at = bisect_left(many, place)
                for other in many[max(at - 1, 0):at + 1]:
                    distance = abs(place - other)
                    if distance * (LEAST_PERIODS - 1) <= common and before[place] != before[other]:
                        pairs.append((min(place, other), distance, common))
            if len(few) * 16 > len(many):
                many += few
                many.sort()
            else:
                for place in few:
                    insort(many, place)
            stack.append((below, many))

    for place, common in zip(order[near].tolist(), shared[near].tolist(), strict=True):
        if common < _COMMON:
            close(0)
            stack.clear()
        else:
            close(common)
        stack.append((common, [place]))
    close(0)
    return pairs


def runs_of(numbers: np.ndarray, hashes: RunHashes) -> list[tuple[int, int, int]]:
    """All runs in a row of word numbers: start, length and period, in order."""
    windows = hashes.of(numbers, _COMMON)
    if len(np.unique(windows)) == len(windows):
        return []
    found: dict[tuple[int, int], int] = {}
    for start, period, common in maximal_pairs(numbers):
        if period + common >= LEAST_WORDS:
            run = (start, period + common)
            found[run] = min(period, found.get(run, period))
    return sorted((start, length, period) for (start, length), period in found.items())


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay if every run is cut down to its first period."""
    change = np.zeros(n + 1, np.int64)
    if runs:
        start, length, period = np.array(runs).T
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
    return np.cumsum(change[:n]) == 0


def periodic_runs(text: Column | str) -> Column:
    """The runs of a text's words, and the text with each run cut down to its first period.

    A struct of ``runs``, each with ``start`` (word number from 0), ``length`` and
    ``period`` in words, by start, then period; and ``collapsed``, the other words joined
    by one space. Words are what ASCII white space separates. Null, empty and blank
    texts have no runs and an empty ``collapsed``. Texts are searched whole, in
    memory that grows with their length.
    """
    def find(texts: pa.Array) -> pa.Array:
        numbers, hashes = WordNumbers(), RunHashes()
        found, collapsed = [], []
        for content in texts:
            words = (content.as_py() or "").encode().split()
            runs = runs_of(numbers.of(words), hashes) if len(words) >= LEAST_WORDS else []
            if runs:
                words = [words[k] for k in np.flatnonzero(kept_words(len(words), runs)).tolist()]
            found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
            collapsed.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(found, RUNS), pa.array(collapsed, pa.string())],
                                          ["runs", "collapsed"])

    return F.arrow_udf(find, "runs array<struct<start: long, length: long, period: long>>, collapsed string")(text)

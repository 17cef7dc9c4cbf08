"""A compressed text index over runs of words, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of any symbol in any prefix of a row of small numbers, one bit level at a time."""

    def __init__(self, row: np.ndarray, symbols: int) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (row >> bit) & 1
            before = np.zeros(len(row) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(row) - int(before[-1])))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.starts = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[place]
            place = np.where((symbol >> bit) & 1, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._down(symbol, place) - self.starts[symbol]


class FMIndex:
    """Index of runs of words for patterns of up to ``longest`` words.

    The suffixes are sorted by their first ``longest`` words only, which is all
    that such patterns need. Symbol 0 ends each run and is in no pattern.
    """

    def __init__(self, row: np.ndarray, symbols: int, longest: int) -> None:
        order, width = row.astype(np.int64), 1
        while width < longest and order.max(initial=0) < len(row) - 1:
            after = np.zeros(len(row), np.int64)
            after[:-width] = order[width:] + 1
            order = np.unique(order * (len(row) + 1) + after, return_inverse=True)[1].astype(np.int64)
            width *= 2
        suffixes = np.argsort(order, kind="stable")
        self.tree = WaveletTree(row[suffixes - 1], symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=symbols))])[:-1]
        self.size = len(row)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each symbol and then the pattern of ``low`` to ``high``."""
        return (self.first[symbol] + self.tree.count(symbol, low),
                self.first[symbol] + self.tree.count(symbol, high))


def repeated_stretches(runs: list[np.ndarray], copies: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Stretches of at least ``least`` words that occur more than once in all runs together.

    ``copies`` says how often each run occurs; a second copy is enough for all of
    its words. Returns ``run, start, end``; the stretches of a run may overlap, and
    cover exactly the repeated windows of ``least`` words. Each run is streamed
    backwards through the index: from an end, it is matched as far as it occurs
    twice; the next end is the last one that a window not yet judged can have.
    """
    lengths = np.array([len(run) for run in runs])
    words, row = np.unique(np.concatenate(runs), return_inverse=True)
    row = row.astype(np.int64) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    indexed = [part for k, run_copies in enumerate(copies.tolist())
               for part in (row[starts[k]:starts[k] + lengths[k]], [0]) * min(2, run_copies)]
    index = FMIndex(np.concatenate(indexed).astype(np.int64), len(words) + 1, max(int(lengths.max()), least))
    run = np.flatnonzero(lengths >= least)
    end = lengths[run].copy()
    place, low, high = end.copy(), np.zeros(len(run), np.int64), np.full(len(run), index.size)
    found: list[tuple[int, int, int]] = []
    while len(run):
        inside = place > 0
        symbol = np.where(inside, row[starts[run] + np.maximum(place - 1, 0)], 0)
        new_low, new_high = index.extend(symbol, low, high)
        go_on = inside & (new_high - new_low > 1)
        over = ~go_on & (end - place >= least)
        found += zip(run[over].tolist(), place[over].tolist(), end[over].tolist(), strict=True)
        # A window that holds both the failed word and the end is unique.
        end = np.where(go_on, end, np.minimum(end - 1, place - 1 + least))
        low, high = np.where(go_on, new_low, 0), np.where(go_on, new_high, index.size)
        place = np.where(go_on, place - 1, end)
        left = go_on | (inside & (end >= least))
        run, end, place, low, high = (x[left] for x in (run, end, place, low, high))
    return found

"""Words of a text as stable 64-bit numbers, and rolling hashes of runs of words."""

from __future__ import annotations

import hashlib

import numpy as np

#: Words whose number a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Words hashed at a time, which bounds the memory that a long text takes.
_BLOCK = 100_000


class WordNumbers(dict):
    """Numbers of UTF-8 words: equal words have equal numbers on every machine."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        number = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, which ASCII white space separates; none of a null text."""
    return text.encode().split() if text else []


class RunHashes:
    """Hashes of all runs of a given length in a row of numbers, in linear time."""

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers))
            with np.errstate(over="ignore"):
                for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                    row = np.full(size, base, np.uint64)
                    row[0] = 1
                    setattr(self, name, np.multiply.accumulate(row))

    def _sums(self, numbers: np.ndarray) -> np.ndarray:
        self._grow(len(numbers) + 1)
        sums = np.zeros(len(numbers) + 1, np.uint64)
        np.cumsum(numbers * self.powers[:len(numbers)], out=sums[1:])
        return sums

    def of(self, numbers: np.ndarray, length: int) -> np.ndarray:
        """One mixed hash per run of ``length`` numbers; empty if there are fewer."""
        n = len(numbers) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        sums = self._sums(numbers)
        return mix((sums[length:] - sums[:n]) * self.inverses[:n])

    def between(self, numbers: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One mixed hash per run from ``start`` to before ``end``."""
        sums = self._sums(numbers)
        return mix((sums[end] - sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))

    def of_words(self, text: bytes) -> np.ndarray:
        """One mixed hash per word of a UTF-8 text, from the text's bytes at once."""
        row = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(row) + 2, np.int8)
        inside[1:-1] = (row != 32) & ((row < 9) | (row > 13))
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        hashes = [np.empty(0, np.uint64)]
        for k in range(0, len(starts), _BLOCK):
            start, end = starts[k:k + _BLOCK], ends[k:k + _BLOCK]
            hashes.append(self.between(_BYTES[row[start[0]:end[-1]]], start - start[0], end - start[0]))
        return np.concatenate(hashes)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A number for each byte, far from the others.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

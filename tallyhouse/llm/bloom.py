"""A blocked Bloom filter of bounded size, built by Spark and probed by tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import mix

#: Bits that each key sets, all within one block of 512 bits.
KEY_BITS = 6
#: A filter has so many blocks (8 MiB) at most. A longer list passes more keys that it lacks.
MOST_BLOCKS = 1 << 17


class BlockedBloom:
    """Passes every 64-bit key of a list, and few others: an exact join has to follow."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @staticmethod
    def _bits(keys: np.ndarray, blocks: int, count: int = KEY_BITS) -> tuple[np.ndarray, np.ndarray]:
        """For each key, the places of its words and their bits: two arrays of ``count`` columns."""
        mixed = mix(np.asarray(keys).astype(np.int64).view(np.uint64))
        block = mixed & np.uint64(blocks - 1)
        inside = mix(mixed)[:, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(9))[None, :]
        inside &= np.uint64(511)
        return (block[:, None] * np.uint64(8) + (inside >> np.uint64(6)),
                np.uint64(1) << (inside & np.uint64(63)))

    @classmethod
    def of(cls, keys: DataFrame) -> BlockedBloom:
        """Build the filter of the keys in a table's only column, a long; the driver gets its words alone."""
        n = max(1, keys.count())
        blocks = min(MOST_BLOCKS, 1 << max(0, (n * 12 // 512)).bit_length())

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, bits = cls._bits(batch.column(0).to_numpy(zero_copy_only=False), blocks)
                yield pa.RecordBatch.from_arrays([pa.array(places.ravel().astype(np.int64)),
                                                  pa.array(bits.ravel().view(np.int64))], ["place", "bits"])

        words = np.zeros(blocks * 8, np.uint64)
        marked = keys.dropna().mapInArrow(mark, "place long, bits long").groupBy("place").agg(F.bit_or("bits"))
        for place, bits in marked.collect():
            words[place] = np.int64(bits).view(np.uint64)
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the list, and for few others."""
        passed = self._have(keys, 1)  # one bit rules out most keys
        passed[passed] = self._have(np.asarray(keys)[passed], KEY_BITS)
        return passed

    def _have(self, keys: np.ndarray, count: int) -> np.ndarray:
        places, bits = self._bits(keys, len(self.words) // 8, count)
        return ((self.words[places.astype(np.int64)] & bits) != 0).all(axis=1)

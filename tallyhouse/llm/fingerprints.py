"""Fingerprint texts by locally consistent parsing.

A text is parsed into phrases, those into longer phrases, and so on. Where a
phrase ends depends only on the few symbols around it (deterministic coin tossing),
and a phrase's name only on what it holds. Equal passages of two texts thus get the
same names inside, wherever they stand. A fingerprint samples the names of a text,
so that the share of equal places tells how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.words import mix

#: Names that a fingerprint samples, of four hexadecimal digits each.
PLACES = 64
#: Phrases of this level on are sampled; they hold about ten characters or more.
FIRST_LEVEL = 2
#: Characters parsed at a time; a longer text is parsed alone.
BATCH = 200_000

_ONE = np.uint64(1)
_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | _ONE
#: Four tosses bring 64-bit names down to the labels 0 to 5.
_TOSSES = 4
#: A number for each place in a phrase. Labels rise and fall at most once in it, so it has under 12 places.
_BY_PLACE = mix(np.arange(1, 17, dtype=np.uint64))


def _heads(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the first symbol of each text."""
    heads = np.ones(len(names), bool)
    heads[1:] = owner[1:] != owner[:-1]
    return heads


def _merge_repeats(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol for each stretch of equal symbols, so that neighbours always differ."""
    starts = _heads(names, owner)
    starts[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(starts)
    length = np.diff(starts, append=len(names)).astype(np.uint64)
    merged, longer = names[starts], length > 1
    merged[longer] = mix(merged[longer] + mix(length[longer]))
    return merged, owner[starts]


def _toss(labels: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The lowest bit in which a symbol differs from the one before it, with that bit's value."""
    one = labels.dtype.type(1)
    differs = labels.copy()
    differs[1:] ^= labels[:-1]
    differs[heads] = one
    below = ~differs & (differs - one)
    return (np.bitwise_count(below) << np.uint8(1)) | (labels & (below + one) != 0)


def _join_phrases(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of neighbouring symbols; one begins wherever a label is larger than those beside it."""
    heads, labels = _heads(names, owner), names
    for _ in range(_TOSSES):
        labels = _toss(labels, heads)
    starts = heads.copy()
    starts[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~heads[2:]
    starts = np.flatnonzero(starts)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    return mix(np.add.reduceat(mix(names + _BY_PLACE[place]), starts)), owner[starts]


def phrase_names(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level the names of its phrases, with the number of the text that each is part of.

    A text that has become a single phrase is named once and leaves.
    """
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    names = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    level = 0
    while len(names):
        single = np.bincount(owner, minlength=len(texts))[owner] == 1
        chosen = single | (level >= FIRST_LEVEL)
        yield names[chosen], owner[chosen]
        names, owner = names[~single], owner[~single]
        if len(names):
            names, owner = _join_phrases(*_merge_repeats(names, owner))
        level += 1


def _sample(texts: list[str]) -> np.ndarray:
    """For each text and place the name that comes first in the place's own order, cut to 16 bits.

    A name that a text repeats counts as often as it occurs: each repeat is a name of its own.
    """
    levels = list(phrase_names(texts))
    least = np.full((len(texts), PLACES), np.iinfo(np.uint64).max)
    if levels:
        names, owner = (np.concatenate(parts) for parts in zip(*levels, strict=True))
        order = np.lexsort((names, owner))
        names, owner = names[order], owner[order]
        heads = _heads(names, owner)
        starts = np.flatnonzero(heads)
        heads[1:] |= names[1:] != names[:-1]
        first = np.flatnonzero(heads)
        repeat = np.arange(len(names)) - np.repeat(first, np.diff(first, append=len(names)))
        names = mix(names + mix(repeat.astype(np.uint64)))
        for place, factor in enumerate(_FACTORS):
            least[owner[starts], place] = np.minimum.reduceat(names * factor, starts)
    return (mix(least) >> np.uint64(48)).astype(">u2")


def fingerprints(texts: list[str | None]) -> list[str]:
    """One fingerprint per text; that of a null or empty text is empty."""
    found: list[str] = []
    waiting: list[str] = []
    size = 0
    for k, text in enumerate(texts):
        waiting.append(text or "")
        size += len(waiting[-1])
        if k + 1 == len(texts) or size + len(texts[k + 1] or "") > BATCH:
            found += [row.tobytes().hex() if text else "" for row, text in zip(_sample(waiting), waiting, strict=True)]
            waiting, size = [], 0
    return found


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column: equal texts have equal ones, null and empty texts an empty one.

    Texts are parsed whole, in time and memory that grow with their length.
    """
    return F.arrow_udf(lambda texts: pa.array(fingerprints(texts.to_pylist()), pa.string()), "string")(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of their phrases that two fingerprinted texts have in common, from 0 to 1.

    Two empty texts are alike; an empty one is unlike all others. Null fingerprints give null.
    """
    def share(a: str | None, b: str | None) -> float | None:
        if a is None or b is None or a == b:
            return None if a is None or b is None else 1.0
        if not a or not b:
            return 0.0
        equal = np.mean(np.frombuffer(bytes.fromhex(a), np.uint16) == np.frombuffer(bytes.fromhex(b), np.uint16))
        return float(2 * equal / (1 + equal))

    def shares(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(map(share, ones.to_pylist(), others.to_pylist()), pa.float64())

    return F.arrow_udf(shares, "double")(one, other)

"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units give way to typed placeholders.
Windows of template words are joined by hash with those of the benchmark, and the
values in the placeholders must replace each other consistently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import BlockedBloom
from tallyhouse.llm.words import REMEMBERED_WORDS, RunHashes, WordNumbers, split_words

UNITS = frozenset("""
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer
kilometers kilometre kilometres mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton
tons ml cl l liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours
day days week weeks month months year years dollar dollars cent cents euro euros usd eur gbp percent degree
degrees mph kmh kph watt watts kw volt volts""".split())
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBER = re.compile(r"\d+(?:[.,:/]\d+)*(?:st|nd|rd|th)?")
_QUANTITY = re.compile(r"(\d+(?:[.,]\d+)*)(\D+)")
#: Words hashed at a time; texts are not divided, so a longer one is hashed alone.
_BLOCK = 100_000


def template_word(word: str, names: bool = True) -> tuple[str, str | None]:
    """A word as the template has it, and the value that a placeholder replaced.

    Punctuation around a word and its case don't count. A capital followed by
    lower-case letters makes a name, also at the start of a sentence; without
    ``names`` it is a word like others, whatever its case.
    """
    if word.islower() and word.isalpha():
        return ("<unit>", word) if word in UNITS else (word, None)
    bare = word.strip(punctuation)
    if not bare.isalnum():
        bare = _EDGES.sub("", bare)
    low = bare.lower()
    if low in UNITS:
        return "<unit>", low
    if not low.isalpha():
        if _NUMBER.fullmatch(low):
            return "<number>", low
        if (found := _QUANTITY.fullmatch(low)) and found[2] in UNITS:
            return "<quantity>", low
    if names and bare[:1].isupper() and (len(bare) == 1 or bare[1:].islower()):
        return "<name>", low
    return low, None


class _Templates(WordNumbers):
    """Numbers of template words, by the word as it stands in the text."""

    def __init__(self, names: bool, numbers: WordNumbers) -> None:
        self.names, self.numbers = names, numbers

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        number = self[word] = self.numbers[template_word(word.decode(), self.names)[0].encode()]
        return number


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The words of consecutive texts in one list, with each word's text and its place there."""
    words, rows, sizes = [], [], []
    for row, text in enumerate(texts):
        found = split_words(text.as_py())
        words += found
        rows.append(row)
        sizes.append(len(found))
        if len(words) >= _BLOCK or row == len(texts) - 1:
            starts = np.cumsum(sizes) - sizes
            yield np.repeat(rows, sizes), np.arange(len(words)) - np.repeat(starts, sizes), words
            words, rows, sizes = [], [], []


def template_windows(docs: DataFrame, key: str, text: str, window: int,
                     listed: BlockedBloom | None = None) -> DataFrame:
    """Windows of ``window`` template words: ``id, place, hash`` and the placeholders' ``values``.

    A window with names comes twice, with placeholders for them and with the names
    as plain words, which a copy in another letter case also has. With a filter,
    only windows that it passes are returned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(listed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, runs = WordNumbers(), RunHashes()
        numbers, plain = _Templates(True, known), _Templates(False, known)
        name, passes = np.uint64(known[b"<name>"]), sent.value and sent.value.passes
        for batch in batches:
            for rows, places, words in _blocks(batch.column(1)):
                row = numbers.of(words)
                found = runs.of(row, window)
                whole = np.flatnonzero(rows[:len(found)] == rows[window - 1:])
                kinds = [(True, whole, found[whole])]
                if len(named := np.flatnonzero(row == name)):
                    row[named] = plain.of([words[k] for k in named.tolist()])
                    other = runs.of(row, window)
                    differ = whole[other[whole] != found[whole]]
                    kinds.append((False, differ, other[differ]))
                for names, at, found in kinds:
                    found = found.view(np.int64)
                    if passes:
                        passed = passes(found)
                        at, found = at[passed], found[passed]
                    values = [[template_word(word.decode(), names)[1] for word in words[k:k + window]]
                              for k in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows[at])), pa.array(places[at]), pa.array(found),
                         pa.array(values, pa.list_(pa.string()))], ["id", "place", "hash", "values"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        cut, "id long, place long, hash long, values array<string>")


def _parts(start: Column, size: Column) -> Column:
    """The parts of a document that a hit counts for, by where its item would start.

    These are the whole document, the hits with the very same start, and two
    overlapping stretches of starts. An occurrence with words added or left out
    lies in one stretch, if they are fewer than half of the item's windows; the
    next occurrence starts too far away for the same stretch.
    """
    half = F.greatest(F.floor(size / 2), F.lit(1))
    stretch = F.floor(start / half)
    part = lambda kind, number: F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
    return F.array(part("all", F.lit(0)), part("start", start), part("stretch", stretch), part("stretch", stretch - 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", window: int = 5,
               min_share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``key, item, share`` and ``verbatim``. ``share`` is the part of the
    item's template windows that the document has, at least ``min_share``. Where
    its values differ from the item's, each must stand for one value throughout
    (but for a fifth of them), else the pair isn't a leak. Both are judged for each
    occurrence of the item and for the document as a whole, which also finds an
    item in scattered pieces; the best of them is returned. Items of fewer than
    ``window`` words, null and empty texts match nothing.

    Only windows in the benchmark's Bloom filter, whose size is bounded, leave the
    scan of the documents; the join with the benchmark's windows is exact.
    """
    items = template_windows(benchmark, item, item_text, window).select(
        F.col("id").alias("item"), F.col("place").alias("at"), "hash", F.col("values").alias("wanted"))
    sizes = items.groupBy("item").agg(F.count_distinct("at").alias("size"))
    items = items.join(sizes, "item").persist()
    hits = template_windows(docs, key, text, window, BlockedBloom.of(items.select("hash").distinct()))
    slots = F.filter(F.arrays_zip("wanted", "values"), lambda slot: slot["wanted"].isNotNull())
    pairs = (hits.join(items, "hash").withColumn("part", F.explode(_parts(F.col("place") - F.col("at"), F.col("size"))))
             .groupBy("id", "item", "size", "part")
             .agg(F.count_distinct("at").alias("found"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
             .withColumn("share", F.col("found") / F.col("size")).filter(F.col("share") >= min_share))
    wanted = lambda slots: F.size(F.array_distinct(F.transform(slots, lambda slot: slot["wanted"])))
    same = F.filter("slots", lambda slot: slot["wanted"] == slot["values"])
    return (pairs.withColumn("verbatim", wanted(same) == wanted(F.col("slots")))
            .filter(F.col("verbatim") | (F.size("slots") <= 1.2 * wanted(F.col("slots"))))
            .groupBy("id", "item").agg(F.max(F.struct("share", "verbatim")).alias("best"))
            .select(F.col("id").alias(key), F.col("item").alias(item), "best.share", "best.verbatim"))

"""Remove passages that occur more than once in a corpus.

A passage is a window of consecutive words. Every window has an anchor, a short
run of words in it chosen by hash, so equal windows share their anchor. Windows
whose anchor is unique are unique and drop out early. The others are dealt by
anchor into shards of bounded size, each with a compressed full-text index that
is searched for the stretches which occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.fm_index import repeated_stretches
from tallyhouse.llm.storage import saved
from tallyhouse.llm.words import RunHashes, split_words

#: Words of an anchor.
ANCHOR_WORDS = 8
#: Words in one shard's index, about.
SHARD_WORDS = 400_000
#: Anchors with more different surroundings than this are settled window by window.
MOST_SPANS = 4_000
_PLACE = np.uint64((1 << 30) - 1)


def anchored_spans(numbers: np.ndarray, runs: RunHashes, window: int) -> tuple[np.ndarray, ...]:
    """Cut a text's windows into spans that share an anchor: ``anchor, start, end``.

    Each window lies in exactly one span. The anchor is the window's run of
    ``ANCHOR_WORDS`` words with the least hash, the first of equals.
    """
    grams = runs.of(numbers, min(ANCHOR_WORDS, window))
    width = window - min(ANCHOR_WORDS, window) + 1
    if len(grams) < width:
        return (np.empty(0, np.int64),) * 3
    least, reach = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & _PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    last = np.concatenate([first[1:], [len(at)]]) - 1
    return grams[at[first]].view(np.int64), first, last + window


def _spans(docs: DataFrame, window: int) -> DataFrame:
    """All spans of ``key, text`` rows: ``anchor, span`` (a hash of its words), ``key, start, end``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = RunHashes()
        for batch in batches:
            parts = [[np.empty(0, np.int64)] for _ in range(5)]
            for doc, text in zip(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1), strict=True):
                row = runs.of_words((text.as_py() or "").encode())
                anchor, start, end = anchored_spans(row, runs, window)
                if len(anchor):
                    span = runs.between(row, start, end).view(np.int64)
                    for part, column in zip(parts, (anchor, span, np.full(len(anchor), doc, np.int64), start, end),
                                            strict=True):
                        part.append(column)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in parts],
                                             ["anchor", "span", "key", "start", "end"])

    return docs.mapInArrow(cut, "anchor long, span long, key long, start long, end long")


def _dealt(docs: DataFrame, key: str) -> DataFrame:
    """Rows with a key, dealt by it. Equal plans share one shuffle, so the texts move once for all joins."""
    return docs.filter(F.col(key).isNotNull()).repartition(key)


def _with_words(spans: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add the ``words`` of each span, read from the document that ``sample`` names."""
    by_doc = spans.groupBy(F.col("sample.key").alias("__key")).agg(F.collect_list(F.struct(
        "anchor", "span", "copies", F.col("sample.start").alias("start"), F.col("sample.end").alias("end"))).alias("spans"))

    def cut(texts: pa.Array, spans: pa.Array, *others: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            words = split_words(text.as_py())
            rows.append([b" ".join(words[span["start"]:span["end"]]).decode() for span in own.as_py()])
        return pa.array(rows, pa.list_(pa.string()))

    docs = _dealt(docs, key)
    # Columns that go unused would be left out of the shuffle, which then differs from that of the other join.
    others = [docs[name] for name in docs.columns if name not in (key, text)]
    return (docs.join(by_doc, docs[key] == by_doc["__key"])
            .select(by_doc["spans"], F.arrow_udf(cut, "array<string>")(docs[text], by_doc["spans"], *others).alias("words"))
            .select(F.explode(F.arrays_zip("spans", "words")).alias("each"))
            .select("each.spans.anchor", "each.spans.span", "each.spans.copies", "each.words"))


def _span_rows(batch: pa.RecordBatch, hashes: RunHashes) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """The ``anchor, span, copies`` and word hashes of each row; one space separates the words of a span."""
    *numbers, texts = [column.to_pylist() for column in batch.columns]
    ends = np.cumsum([text.count(" ") + 1 for text in texts])
    return zip(*numbers, np.split(hashes.of_words(" ".join(texts).encode()), ends[:-1]), strict=True) if texts else iter(())


def _search(spans: DataFrame, window: int) -> DataFrame:
    """Index shard by shard; returns ``anchor, span, from, to`` for each repeated stretch of a span."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunHashes()
        rows: list[tuple[int, int, int]] = []
        runs: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            found = repeated_stretches(runs, np.array([copies for _, _, copies in rows]), window) if runs else []
            columns = [[rows[k][0] for k, _, _ in found], [rows[k][1] for k, _, _ in found],
                       [start for _, start, _ in found], [end for _, _, end in found]]
            rows.clear()
            runs.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "span", "from", "to"])

        held = 0
        for batch in batches:
            for anchor, span, copies, words in _span_rows(batch, hashes):
                if held > SHARD_WORDS and anchor != rows[-1][0]:
                    yield shard()
                    held = 0
                rows.append((anchor, span, copies))
                runs.append(words)
                held += len(runs[-1])
        yield shard()

    return spans.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor long, span long, from long, to long")


def _count_windows(spans: DataFrame, window: int) -> DataFrame:
    """As :func:`_search`, for anchors with too many spans for one shard: each window is counted by hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = RunHashes()
        for batch in batches:
            for anchor, span, copies, words in _span_rows(batch, runs):
                found = runs.of(words, window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), *[pa.array(np.full(len(found), x)) for x in (anchor, span, copies)],
                     pa.array(np.arange(len(found)))], ["window", "anchor", "span", "copies", "from"])

    # Not saved: within one job, this and the removal of the passages share one shuffle of the texts.
    windows = spans.mapInArrow(cut, "window long, anchor long, span long, copies long, from long")
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1")
    return windows.join(repeated, "window", "left_semi").select(
        "anchor", "span", "from", (F.col("from") + window).alias("to"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Stretches of words to remove: ``key`` and ``stretches``, a list of ``from, to``.

    They cover exactly the windows of ``window`` words whose word sequence also
    starts elsewhere, in the same document or another. Keys should be unique; equal rows
    are copies of each other, and rows without a key take no part.
    """
    every = saved(_spans(docs.select(F.col(key).cast("long"), text).dropna(subset=key), window), "passage-spans")
    # Saved, as Spark splits the rows of a frequent anchor only if no aggregate feeds the join.
    shared = saved(every.groupBy("anchor").count().filter("count > 1").select("anchor"), "passage-anchors")
    every = saved(every.join(shared, "anchor", "left_semi"), "passage-candidates")
    spans = saved(every.groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "end")).alias("sample")), "passage-texts")
    crowded = spans.groupBy("anchor").count().filter(F.col("count") > MOST_SPANS).persist()
    if crowded.isEmpty():
        found = _search(_with_words(spans, docs, key, text), window)
    else:
        found = _search(_with_words(spans.join(crowded, "anchor", "left_anti"), docs, key, text), window).unionByName(
            _count_windows(_with_words(spans.join(crowded, "anchor", "left_semi"), docs, key, text), window))
    return every.join(found, ["anchor", "span"]).groupBy(F.col("key").alias(key)).agg(F.collect_list(F.struct(
        (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("stretches"))


def remove_words(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Each text's words without those in its stretches, joined by one space, and their numbers."""
    kept, before, removed = [], [], []
    for text, own in zip(texts, stretches, strict=True):
        words = split_words(text.as_py())
        before.append(len(words))
        if own.is_valid:
            keep = np.ones(len(words), bool)
            for stretch in own.as_py():
                keep[stretch["from"]:stretch["to"]] = False
            words = [words[k] for k in np.flatnonzero(keep).tolist()]
        kept.append(b" ".join(words).decode())
        removed.append(before[-1] - len(words))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
        ["text", "n_words", "n_removed"])


def dedup_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` without their repeated passages (see :func:`repeated_passages`).

    All copies of a passage go. The text becomes its kept words joined by one
    space; ``n_words`` (before) and ``n_removed`` replace columns so named. A null
    text has no words and becomes empty. Ids may be repeated or missing: every row counts.
    """
    # Ids may be repeated or missing; with the text they tell rows apart.
    rows = docs.withColumn("__row", F.xxhash64(key, text))
    found = repeated_passages(rows, "__row", text, window).select(F.col("__row").alias("__key"), F.col("stretches").alias("__stretches"))
    cut = F.arrow_udf(remove_words, "text string, n_words long, n_removed long")
    dealt = _dealt(rows, "__row")
    joined = dealt.join(found, dealt["__row"] == found["__key"], "left")
    return (joined.withColumn("__cut", cut(F.col(text), F.col("__stretches")))
            .withColumns({text: F.col("__cut.text"), "n_words": F.col("__cut.n_words"),
                          "n_removed": F.col("__cut.n_removed")})
            .drop("__row", "__key", "__stretches", "__cut"))

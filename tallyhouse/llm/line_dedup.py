"""Remove lines that many documents share, with an index that takes insertions and deletions.

The index holds every line of every document by reference, in exact tables, and
one cuckoo filter per shard with the keys of the lines that enough documents
share. The small filters tell most lines apart from those without a join; the
tables settle the rest, and say when a deletion takes a key out of its filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.storage import run_folder, saved
from tallyhouse.llm.words import mix

WHITE_SPACE = b" \t\n\v\f\r"
#: Keys per filter, about.
SHARD_KEYS = 100_000
#: Filters are sent to all tasks up to so many bytes in all. Beyond, every line goes to the exact join.
MOST_FILTER_BYTES = 64 << 20


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line: stripped of ASCII white space, A-Z in lower case."""
    return [line.strip(WHITE_SPACE).lower() for line in (text or "").encode().split(b"\n")]


def key_digest(key: bytes) -> tuple[int, int]:
    """128 bits of a key as two signed numbers."""
    digest = hashlib.blake2b(key, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


class CuckooFilter:
    """A set of 64-bit keys that may report a key it lacks, and lets keys be removed.

    Each key leaves a 16-bit print in one of two buckets of four. A filter that
    grows too full gives up its slots and from then on reports every key.
    """

    def __init__(self, capacity: int = 0, content: bytes | None = None) -> None:
        if content is not None:
            self.slots = np.frombuffer(content, np.uint16).reshape(-1, 4).copy()
        else:
            self.slots = np.zeros((1 << max(2, int(capacity / 3).bit_length()), 4), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = mix(np.asarray(keys).astype(np.int64).view(np.uint64))
        prints = (mixed >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (mixed & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        step = mix(np.asarray(prints).astype(np.uint64)) & np.uint64(len(self.slots) - 1)
        return bucket ^ step.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for few others."""
        if not len(self.slots):
            return np.ones(len(keys), bool)
        prints, first, second = self._places(keys)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)

    def add(self, key: int) -> None:
        """Add a key that is not in the set."""
        if not len(self.slots):
            return
        prints, first, _ = self._places(np.array([key]))
        mark, bucket = prints[0], int(first[0])
        for turn in range(500):
            for place in (bucket, int(self._other(np.array([bucket]), np.array([mark]))[0])):
                free = np.flatnonzero(self.slots[place] == 0)
                if len(free):
                    self.slots[place, free[0]] = mark
                    return
            bucket = place
            self.slots[bucket, turn % 4], mark = mark, self.slots[bucket, turn % 4]
        self.slots = self.slots[:0]

    def remove(self, key: int) -> None:
        """Remove a key that is in the set."""
        if not len(self.slots):
            return
        prints, first, second = self._places(np.array([key]))
        for bucket in (int(first[0]), int(second[0])):
            held = np.flatnonzero(self.slots[bucket] == prints[0])
            if len(held):
                self.slots[bucket, held[0]] = 0
                return

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()


class LineIndex:
    """Lines by the documents that hold them, in Parquet tables below ``path``.

    ``references`` gets a row per document and distinct line key for every
    insertion (``change`` 1) and deletion (-1); ``filters`` gets all filters as they
    are after the load, and ``loads`` one row that commits it. A load that stops
    halfway leaves rows that no later step reads. Keys of fewer than ``min_length``
    code points are not held. Loads must not run side by side. A null id is one id
    like any other.
    """

    def __init__(self, spark: SparkSession, path: str, min_length: int = 20, min_documents: int = 3) -> None:
        self.spark, self.path = spark, path
        self.min_length, self.min_documents = min_length, min_documents

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _references(self) -> DataFrame:
        return self._table("references", "key long, more long, doc_id long, change int, load int")

    def _filters(self, load: int) -> DataFrame:
        return self._table("filters", "shard int, content binary, load int").filter(F.col("load") == load)

    def _loads(self) -> DataFrame:
        return self._table("loads", "load int, shards int")

    def live(self) -> DataFrame:
        """Documents and the line keys they hold now: ``key, more, doc_id``."""
        return (self._references().join(self._loads(), "load", "left_semi")
                .groupBy("key", "more", "doc_id").agg(F.sum("change").alias("held"))
                .filter("held > 0").drop("held"))

    def insert(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Add the lines of new documents. A document must not be inserted twice."""
        least = self.min_length

        def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(*key_digest(line), doc) for doc, content in zip(
                            batch.column(0).to_pylist(), batch.column(1), strict=True)
                        for line in set(line_keys(content.as_py())) if len(line) >= least and len(line.decode()) >= least]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "more", "doc_id"])

        self._load(docs.select(F.col(key).cast("long"), text).mapInArrow(
            refer, "key long, more long, doc_id long").withColumn("change", F.lit(1)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents out again; ``doc_ids`` has one column. Unknown ids change nothing."""
        gone = doc_ids.toDF("gone").distinct()
        live = self.live()
        self._load(live.join(gone, live["doc_id"].eqNullSafe(gone["gone"]), "left_semi")
                   .withColumn("change", F.lit(-1)))

    def _load(self, changes: DataFrame) -> None:
        last = self._loads().orderBy(F.desc("load")).first()
        load = 1 + (self._references().agg(F.max("load")).first()[0] or 0)
        changes.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{self.path}/references")
        # Which keys have crossed the number of documents that makes them common?
        new = self._references().filter(F.col("load") == load)
        if last:
            old = self._references().join(self._loads(), "load", "left_semi").join(
                new.select("key", "more").distinct(), ["key", "more"], "left_semi")
            new = old.unionByName(new, allowMissingColumns=True)
        before = F.when(F.col("load") != load, F.col("change")).otherwise(0)
        counts = new.groupBy("key", "more").agg(F.sum("change").alias("now"), F.sum(before).alias("before"))
        common = lambda name: (F.col(name) >= self.min_documents).cast("int")
        crossed = counts.select("key", (common("now") - common("before")).alias("turn")).filter("turn != 0")
        crossed = saved(crossed, "line-changes")
        shards = last["shards"] if last else 1 + crossed.count() // SHARD_KEYS

        def update(changed: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            own = CuckooFilter(len(changed), held["content"].iloc[0] if len(held) else None)
            for key, turn in zip(changed["key"], changed["turn"], strict=True):
                (own.add if turn > 0 else own.remove)(key)
            shard = (changed if len(changed) else held)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "content": [own.to_bytes()]})

        (crossed.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).groupBy("shard")
         .cogroup(self._filters(last["load"] if last else 0).groupBy("shard"))
         .applyInPandas(update, "shard int, content binary")
         .withColumn("load", F.lit(load)).write.mode("append").parquet(f"{self.path}/filters"))
        self.spark.range(1).select(F.lit(load).alias("load"), F.lit(shards).cast("int").alias("shards")).write.mode(
            "append").parquet(f"{self.path}/loads")

    def _possible(self, references: DataFrame) -> DataFrame:
        """References whose key a filter reports; all of them if the filters are too large to send."""
        last = self._loads().orderBy(F.desc("load")).first()
        filters = self._filters(last["load"] if last else 0)
        if (filters.agg(F.sum(F.octet_length("content"))).first()[0] or 0) > MOST_FILTER_BYTES:
            return references
        held = {row["shard"]: bytes(row["content"]) for row in filters.collect()}
        shards = last["shards"] if last else 1
        sent = self.spark.sparkContext.broadcast(held)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = {shard: CuckooFilter(content=content) for shard, content in sent.value.items()}
            for batch in batches:
                keys = batch.column("key").to_numpy()
                hit = np.zeros(len(keys), bool)
                for shard, cuckoo in own.items():
                    here = np.flatnonzero(keys % shards == shard)
                    hit[here] = cuckoo.contains(keys[here])
                yield batch.filter(pa.array(hit))

        return references.mapInArrow(probe, references.schema)

    def surplus(self) -> DataFrame:
        """Lines to drop, by document: ``doc_id`` and ``lines`` (key digests).

        A key that at least ``min_documents`` live documents hold stays only in
        the largest id of them.
        """
        hits = saved(self._possible(self.live()), "line-hits")
        common = hits.groupBy("key", "more").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        common = common.filter(F.col("n") >= self.min_documents)
        return (hits.join(common, ["key", "more"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
                .groupBy("doc_id").agg(F.collect_list(F.struct("key", "more")).alias("lines")))

    def dedup(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``docs``, whose lines the index holds, without their surplus lines.

        The text is replaced; ``n_lines`` (before) and ``n_dropped`` are added and
        replace columns so named. A null text is one empty line and becomes empty.
        """
        surplus = self.surplus().withColumnRenamed("doc_id", "__doc").withColumnRenamed("lines", "__lines")
        joined = docs.join(surplus, docs[key].eqNullSafe(surplus["__doc"]), "left")
        cut = F.arrow_udf(cut_lines, "text string, n_lines long, n_dropped long")
        return joined.withColumn("__cut", cut(F.col(text), F.col("__lines"))).withColumns({
            text: F.col("__cut.text"), "n_lines": F.col("__cut.n_lines"), "n_dropped": F.col("__cut.n_dropped"),
        }).drop("__doc", "__lines", "__cut")


def cut_lines(texts: pa.Array, surplus: pa.Array) -> pa.Array:
    """Each text without the lines whose key digest is listed, and its numbers of lines."""
    kept, before, dropped = [], [], []
    for text, digests in zip(texts, surplus, strict=True):
        text, digests = text.as_py() or "", digests.as_py()
        lines = text.split("\n")
        before.append(len(lines))
        if digests:
            gone = {(digest["key"], digest["more"]) for digest in digests}
            lines = [line for line, key in zip(lines, line_keys(text), strict=True) if key_digest(key) not in gone]
            text = "\n".join(lines)
        kept.append(text)
        dropped.append(before[-1] - len(lines))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Drop common lines within one table, through a new :class:`LineIndex`."""
    index = LineIndex(docs.sparkSession, run_folder(docs.sparkSession, "line-index"), **options)
    index.insert(docs, key, text)
    return index.dedup(docs, key, text)

"""Join documents whose sets of word shingles are alike, by chosen paths.

Every set is reduced to a signature of sampled tokens. A path is a row of tokens
that a set has at sampled places; sets that share a path meet in a bucket. Buckets
that are too large are split by one more token, as often as needed, and small ones
are compared pair by pair. Each run samples its own places, and enough runs are
made for the wanted recall. Each split can part a pair, so sets from buckets that
are split get more runs. Exact copies are merged first and compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import BlockedBloom
from tallyhouse.llm.components import components
from tallyhouse.llm.storage import saved
from tallyhouse.llm.words import RunHashes, WordNumbers, mix, split_words

#: Tokens of a signature.
PLACES = 64
#: Sets that are compared with each other at a time.
BUCKET = 2000
#: Up to so many sets with a common path are marked pair by pair, more of them by a product of matrices.
FEW = 100
#: After so many tokens a large bucket holds sets that are nearly all alike; it is compared in blocks.
DEEPEST = 6


def shingles(numbers: np.ndarray, runs: RunHashes, size: int) -> np.ndarray:
    """The distinct hashes of a text's shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(runs.of(numbers, min(size, len(numbers)))) if len(numbers) else np.empty(0, np.uint64)


def signature(tokens: np.ndarray) -> np.ndarray:
    """For each place the token that comes first in the place's own order, cut to 32 bits."""
    factors = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for k in range(0, len(tokens), 2048):
        least = np.minimum(least, (tokens[k:k + 2048, None] * factors[None, :]).min(axis=0))
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def draw(path: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The places that a path draws to become longer, with the number that each place has for it.

    A place is drawn with a chance that lets two sets of the given similarity
    share one longer path on average.
    """
    place = np.arange(PLACES, dtype=np.uint64)
    drawn = mix((np.array([path]).view(np.uint64) ^ (place * np.uint64(0x9E3779B97F4A7C15))) + np.uint64(1))
    chosen = np.flatnonzero(drawn < np.uint64(int(2 ** 64 / (similarity * PLACES))))
    return chosen, drawn[chosen]


def longer_paths(path: int, sampled: np.ndarray, similarity: float) -> np.ndarray:
    """A path, longer by the token that a set has there, for each place that the path draws.

    ``sampled`` holds one signature, or one per row.
    """
    chosen, drawn = draw(path, similarity)
    return mix(drawn ^ sampled[..., chosen].astype(np.uint64)).view(np.int64)


def runs_for(depth: int, similarity: float, recall: float) -> int:
    """Runs in which a pair at the bound meets with the wanted chance, by paths of ``depth`` tokens.

    Signatures agree in more or fewer places by chance. Pairs that agree in less
    than half of the expected places are left out; at high similarities there are none.
    """
    places = np.arange(math.ceil(similarity * PLACES / 2), PLACES + 1)
    chance = np.array([math.comb(PLACES, k) * similarity ** k * (1 - similarity) ** (PLACES - k) for k in places.tolist()])
    apart = np.zeros(len(places))
    for _ in range(depth):
        apart = (1 - (1 - apart) / (similarity * PLACES)) ** places
    runs = 1
    while (chance * apart ** runs).sum() > 1 - recall:
        runs += 1
    return runs


def _exploded(rows: DataFrame, longer: Column) -> DataFrame:
    """One row per path. For a plain ``explode``, Spark would compute the paths of all sets once more to filter them."""
    return rows.withColumn("longer", longer).select("key", F.explode_outer("longer").alias("path")).dropna(subset="path")


def _split(rows: DataFrame, similarity: float) -> DataFrame:
    """Rows of ``key, signature, path`` by paths that are longer by one token: ``key, path``."""
    def split(signatures: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([longer_paths(path, np.frombuffer(row.as_py(), np.uint32), similarity)
                         for row, path in zip(signatures, paths.to_pylist(), strict=True)], pa.list_(pa.int64()))

    return _exploded(rows, F.arrow_udf(split, "array<long>")("signature", "path"))


def _begin(sets: DataFrame, runs: range, depth: int, similarity: float) -> DataFrame:
    """The paths of ``depth`` tokens that each set of ``key, signature`` has in some runs: ``key, path``."""
    def begin(signatures: pa.Array) -> pa.Array:
        sampled = np.array([np.frombuffer(row.as_py(), np.uint32) for row in signatures]).reshape(-1, PLACES)
        first = np.concatenate([longer_paths(run, sampled, similarity) for run in runs], axis=1)
        found = []
        for row, paths in zip(sampled, first, strict=True):
            for _ in range(depth - 1):
                paths = np.concatenate([longer_paths(path, row, similarity) for path in paths.tolist()] or [paths])
            found.append(paths)
        return pa.array(found, pa.list_(pa.int64()))

    return _exploded(sets, F.arrow_udf(begin, "array<long>")("signature"))


def _buckets(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Buckets of two sets or more: ``path, blocks, key``; more than one block if it is too large."""
    ready, large, begun = [], None, 0
    for depth in range(1, DEEPEST + 1):
        runs = runs_for(depth, similarity, recall)
        # Runs that begin here go straight to paths of this depth.
        new = sets if large is None else sets.join(large, "key", "left_semi")
        rows, begun = _begin(new, range(begun, runs), depth, similarity), runs
        if large is not None:
            rows = rows.union(_split(large.join(sets, "key"), similarity))
        rows = saved(rows, "paths")
        sizes = rows.groupBy("path").count().filter("count > 1")
        blocks = F.ceil(F.col("count") / BUCKET).cast("int")
        sized = saved(rows.join(sizes.select("path", blocks.alias("blocks")), "path"), "buckets")
        done = sized if depth == DEEPEST else sized.filter("blocks = 1")
        ready.append(done.select("path", "blocks", "key"))
        large = sized.filter("blocks > 1").select("key", "path")
        if depth < DEEPEST and large.isEmpty():
            break
    found = ready[0]
    for more in ready[1:]:
        found = found.union(more)
    return found


def _dealt(buckets: DataFrame) -> DataFrame:
    """One row per task's share: each pair of blocks of a bucket is compared in one place."""
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return buckets.withColumn("block", own).withColumn("with", other).select(
        "*", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))


def _first_meeting(rows: list[dict]) -> np.ndarray:
    """Which pairs of a share are to be compared in it: those that no other share compares."""
    low, high = rows[0]["low"], rows[0]["high"]
    block = np.array([row["block"] for row in rows])
    here = (np.minimum.outer(block, block) == low) & (np.maximum.outer(block, block) == high)
    earlier: dict[int, list[int]] = {}
    for k, row in enumerate(rows):
        for other in row["paths"]:
            earlier.setdefault(other, []).append(k)
    shared = []
    for members in earlier.values():
        if len(members) > FEW:
            shared.append(members)
        elif len(members) > 1:
            here[np.ix_(members, members)] = False
    if shared:
        inside = np.zeros((len(rows), len(shared)), np.float32)
        for k, members in enumerate(shared):
            inside[members, k] = 1
        here &= inside @ inside.T == 0
    np.fill_diagonal(here, False)
    return here


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each share, from rows in the order of their share."""
    share: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if share and any(row[name] != share[0][name] for name in ("path", "low", "high")):
                yield share
                share = []
            share.append(row)
    if share:
        yield share


def _by_share(rows: DataFrame) -> DataFrame:
    return rows.repartition("path", "low", "high").sortWithinPartitions("path", "low", "high")


def common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two sets share."""
    tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row, total = row[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total


def find_links(docs: DataFrame, sets: DataFrame, size: int, similarity: float, recall: float) -> DataFrame:
    """Links between different texts: ``key, links, root``.

    For each share of a bucket: the links of a set that were first met in it, and
    the least set it is tied to there. The sum of ``links`` is a set's number of
    links, and the roots tie together what belongs together, without a row per pair.
    """
    buckets = saved(_buckets(sets, similarity, recall), "bucket-members")
    paths = buckets.groupBy("key").agg(F.collect_set("path").alias("paths"))
    earlier = F.filter("paths", lambda other: other < F.col("path"))
    dealt = _dealt(buckets.join(paths, "key").withColumn("paths", earlier)).join(sets.select("key", "marks"), "key")
    # Signatures differ from the true similarity by chance; five deviations are left for that.
    likely = (similarity - 5 * math.sqrt(similarity * (1 - similarity) / PLACES)) * PLACES

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share in _shares(batches):
            here = _first_meeting(share)
            if not here.any():
                continue
            marks = np.array([np.frombuffer(row["marks"], np.uint8) for row in share])
            alike = np.zeros(here.shape, np.int16)
            for place in marks.T:
                alike += place[:, None] == place[None, :]
            kept = [share[k] for k in np.flatnonzero((here & (alike >= likely)).any(axis=1)).tolist()]
            if kept:
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in names} for row in kept], schema)

    names = ["key", "path", "low", "high", "block", "paths"]
    schema = pa.schema([("key", pa.int64()), ("path", pa.int64()), ("low", pa.int32()), ("high", pa.int32()),
                        ("block", pa.int32()), ("paths", pa.list_(pa.int64()))])
    members = saved(_by_share(dealt.select(*names, "marks")).mapInArrow(
        sift, "key long, path long, low int, high int, block int, paths array<long>"), "likely-links")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, runs = WordNumbers(), RunHashes()
        for share in _shares(batches):
            share = list({row["key"]: row for row in share}.values())
            own = [shingles(numbers.of(split_words(row["text"])), runs, size) for row in share]
            both = common_tokens(own)
            lengths = np.array([len(tokens) for tokens in own])
            linked = _first_meeting(share) & (both >= similarity * (np.add.outer(lengths, lengths) - both) - 1e-6)
            keys = np.array([row["key"] for row in share])
            root, before = keys.copy(), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            held = linked.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[held]), pa.array(linked.sum(axis=1)[held]),
                                              pa.array(root[held])], ["key", "links", "root"])

    # Only texts that have a likely link move to be compared; the join drops the filter's few mistakes.
    listed = docs.sparkSession.sparkContext.broadcast(BlockedBloom.of(members.select("key").distinct()))
    passes = F.arrow_udf(lambda keys: pa.array(listed.value.passes(keys.to_numpy())), "boolean")
    return _by_share(members.join(docs.filter(passes("key")).select("key", "text"), "key")).mapInArrow(
        compare, "key long, links long, root long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Groups of documents that are copies or nearly so.

    Returns one row per document: ``key``; ``class_id``, the least key of its
    group; ``copy_of``, the least key with the same text; and ``n_links``, how many
    other texts have a Jaccard similarity of at least ``similarity`` to it, by
    shingles of ``size`` words. Groups are the connected components of these links
    and of equal texts. Null, empty and blank texts are linked to nothing.
    ``recall`` is the chance to find a pair at the bound; closer pairs are likelier.
    Keys should be unique; rows without a key get no result, and equal rows one each.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).dropna(subset="key")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, runs = WordNumbers(), RunHashes()
        for batch in batches:
            signed = []
            for content in batch.column("text"):
                tokens = shingles(numbers.of(split_words(content.as_py())), runs, size)
                signed.append(signature(tokens) if len(tokens) else None)
            # One byte a place tells unlike sets apart well enough.
            marks = [None if row is None else row.astype(np.uint8).tobytes() for row in signed]
            signed = [None if row is None else row.tobytes() for row in signed]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("digest"), pa.array(signed, pa.binary()),
                                              pa.array(marks, pa.binary())], ["key", "digest", "signature", "marks"])

    signed = saved(docs.withColumn("digest", F.unhex(F.md5("text"))).select("key", "digest", "text").mapInArrow(
        sign, "key long, digest binary, signature binary, marks binary"), "signatures")
    full = F.col("signature").isNotNull()
    sets = saved(signed.filter(full).groupBy("digest").agg(F.min(F.struct("key", "signature", "marks")).alias("least"))
                 .select("digest", "least.*"), "different-texts")
    links = saved(find_links(docs, sets.drop("digest"), size, similarity, recall), "similar-texts")
    counts = links.groupBy("key").agg(F.sum("links").alias("n_links"))
    groups = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    found = (sets.select("digest", F.col("key").alias("copy_of"))
             .join(groups, F.col("copy_of") == groups["node"], "left").drop("node")
             .join(counts, F.col("copy_of") == counts["key"], "left").drop("key"))
    return signed.withColumn("digest", F.when(full, F.col("digest"))).join(found, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("component", "copy_of", "key").alias("class_id"),
        F.coalesce("copy_of", "key").alias("copy_of"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))

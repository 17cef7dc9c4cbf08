"""A manifest that proves which rows a dataset holds: a hash tree over the digests of all rows.

The rows of each group form a tree of their own, and the roots of these trees form
another one. Eight neighbours are hashed into one node, level by level. A row is
proven by the digests that lie beside its path to the root. Rows are proven block by
block: a block works out which nodes all its paths need and cannot derive from its own
rows, fetches those once, derives the rest, and takes the single proofs from that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved

#: Neighbours that are hashed into one node.
WIDTH = 8
#: Levels of a tree that one block of rows covers, which so has at most 4,096 rows.
LEVELS = 4
BLOCK = WIDTH ** LEVELS
#: Number of the tree that the roots of all groups form.
TOP = -1


def row_digest(*columns: str) -> Column:
    """Digest of a row's values: each ``-`` if null, else its length in bytes, a colon and the value."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _numbered(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Rows with their ``position`` in their group, from 0, and the group's ``size``.

    Rows are sorted over many tasks, so that no group has to fit one.
    """
    order = [*groups, *order]
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("__at", F.monotonically_increasing_id()), "ordered-rows")
    rows = rows.withColumn("__part", F.shiftright("__at", 33))
    spans = rows.groupBy("__part", *groups).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(name).alias(f"__same_{name}") for name in ("__part", *groups)]
    spans = spans.select(*same, (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
                         F.sum("__n").over(group).alias("size"))
    matching = [F.col(name).eqNullSafe(F.col(f"__same_{name}")) for name in ("__part", *groups)]
    return rows.join(spans, matching).withColumn("position", F.col("__at") + F.col("__shift")).select(
        *[name for name in rows.columns if name not in ("__at", "__part")], "size", "position")


def _climb(rows: pa.Table) -> pa.Table:
    """The nodes above one block of a level, up to the block's own or the tree's root."""
    rows = rows.sort_by("index")
    tree, level, size = (rows[name][0].as_py() for name in ("tree", "level", "size"))
    index, digests, found = rows["index"].to_numpy(), rows["digest"].to_pylist(), []
    for step in range(1, LEVELS + 1):
        if size == 1:
            break
        index, starts = np.unique(index // WIDTH, return_index=True)
        ends = [*starts[1:].tolist(), len(digests)]
        digests = [joined(digests[start:end]) for start, end in zip(starts.tolist(), ends, strict=True)]
        size = -(-size // WIDTH)
        found += [(tree, level + step, at, digest, size) for at, digest in zip(index.tolist(), digests, strict=True)]
    return pa.Table.from_pylist([dict(zip(NODE.names, node, strict=True)) for node in found], NODE)


NODE = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("index", pa.int64()),
                  ("digest", pa.string()), ("size", pa.int64())])


def _nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of trees whose leaves are ``tree, index, digest, size``; ``size`` counts the nodes of a level."""
    level = found = leaves.select("tree", F.lit(0).alias("level"), "index", "digest", "size")
    top = 0
    while not (level := level.filter((F.col("level") == top) & (F.col("size") > 1))).isEmpty():
        block = F.floor(F.col("index") / BLOCK).alias("block")
        level = saved(level.groupBy("tree", block).applyInArrow(
            _climb, "tree long, level int, index long, digest string, size long"), "tree-nodes")
        found, top = found.union(level), top + LEVELS
    return found


@dataclass
class Manifest:
    """``leaves``: the rows with their place; ``nodes`` of all trees; ``trees``: how many; ``root``: None without rows."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def build_manifest(rows: DataFrame, group: str, key: str, digest: str = "digest") -> Manifest:
    """The hash tree over ``rows``, which have a ``digest`` and may have any other columns.

    Rows are ordered by ``group`` (null first), then ``key``; rows of equal keys by digest. Columns
    named ``tree``, ``size``, ``position`` or like those that ``prove`` adds are replaced.
    """
    rows = rows.drop("tree", "size", "position", "block", "subroot", "proof", "folded_root")
    leaves = _numbered(rows, [group], [key, digest])
    groups = _numbered(leaves.select(group, "size").distinct().withColumnRenamed("size", "rows"), [], [group])
    groups = groups.select(F.col(group).alias("__group"), F.col("position").alias("tree"))
    leaves = saved(leaves.join(groups, F.col(group).eqNullSafe(F.col("__group"))).drop("__group"), "manifest-rows")
    nodes = _nodes(leaves.select("tree", F.col("position").alias("index"), F.col(digest).alias("digest"), "size"))
    roots = nodes.filter("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), "digest")
    trees = groups.count()
    top = _nodes(roots.withColumn("size", F.lit(trees).cast("long")))
    root = top.filter("size = 1").first()
    return Manifest(leaves, nodes.union(top), trees, root and root["digest"])


def _levels(size: int) -> Iterator[tuple[int, int]]:
    """The levels of a tree below its root, with the number of their nodes."""
    level = 0
    while size > 1:
        yield level, size
        level, size = level + 1, -(-size // WIDTH)


def missing_nodes(known: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The least set of nodes (level, index) that leads from the known leaves of a tree to its root."""
    found = []
    for level, count in _levels(size):
        parents = np.unique(known // WIDTH)
        needed = (parents[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        needed = np.setdiff1d(needed[needed < count], known)
        found += [(level, index) for index in needed.tolist()]
        known = parents
    return found


def _paths(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[str, dict[int, list]]:
    """The root above some leaves, and each leaf's path: per level the digests left and right of it."""
    runs, known = [], leaves
    for level, count in _levels(size):
        above, beside = {}, {}
        for parent in {index // WIDTH for index in known}:
            places = range(parent * WIDTH, min((parent + 1) * WIDTH, count))
            run = beside[parent] = [known[k] if k in known else fetched[level, k] for k in places]
            above[parent] = joined(run)
        runs.append(beside)
        known = above
    (root,) = known.values()
    paths: dict[int, list] = {0: []}
    for beside in reversed(runs):
        paths = {parent * WIDTH + k: [(run[:k], run[k + 1:]), *paths[parent]]
                 for parent, run in beside.items() for k in range(len(run))}
    return root, {leaf: paths[leaf] for leaf in leaves}


def fold(digest: str, path: list[tuple[list[str], list[str]]]) -> str:
    """The root that a leaf's digest leads to, by the digests left and right of its path."""
    for left, right in path:
        digest = joined([*left, digest, *right])
    return digest


def prove(manifest: Manifest, rows: DataFrame, digest: str = "digest", claimed: str | None = None) -> DataFrame:
    """Prove ``rows``, which are any of the manifest's ``leaves``.

    Adds ``subroot``, the root of the row's group; ``proof``, the digests beside its path
    to the root, from below and left to right; and ``folded_root``, the root to which
    ``claimed`` leads (by default the row's own digest). It equals the manifest's root only if
    ``claimed`` is the digest that the manifest holds.
    """
    trees, claimed = manifest.trees, claimed or digest

    def missing(block: pa.Table) -> pa.Table:
        tree, at, size = (block[name][0].as_py() for name in ("tree", "block", "size"))
        own = missing_nodes(np.unique(block["position"].to_numpy()), size)
        top = missing_nodes(np.array([tree]), trees)
        nodes = [(tree, at, tree, *node) for node in own] + [(tree, at, TOP, *node) for node in top]
        return pa.Table.from_pylist([dict(zip(places.names, node, strict=True)) for node in nodes], places)

    def expand(block: pa.Table, nodes: pa.Table) -> pa.Table:
        tree, size = block["tree"][0].as_py(), block["size"][0].as_py()
        fetched: dict[bool, dict] = {True: {}, False: {}}
        for node in nodes.to_pylist():
            fetched[node["of"] == TOP][node["level"], node["index"]] = node["digest"]
        leaves = dict(zip(block["position"].to_pylist(), block[digest].to_pylist(), strict=True))
        subroot, paths = _paths(leaves, fetched[False], size)
        _, top = _paths({tree: subroot}, fetched[True], trees)
        proofs, folded = [], []
        for position, claim in zip(block["position"].to_pylist(), block[claimed].to_pylist(), strict=True):
            path = paths[position] + top[tree]
            proofs.append([beside for left, right in path for beside in (*left, *right)])
            folded.append(fold(claim, path) if claim is not None else None)
        for name, values in (("subroot", [subroot] * len(folded)), ("proof", proofs), ("folded_root", folded)):
            block = block.append_column(name, pa.array(values, pa.list_(pa.string()) if name == "proof" else pa.string()))
        return block

    places = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("of", pa.int64()),
                        ("level", pa.int32()), ("index", pa.int64())])
    rows = rows.withColumn("block", F.floor(F.col("position") / BLOCK))
    wanted = rows.select("tree", "block", "position", "size").groupBy("tree", "block").applyInArrow(
        missing, "tree long, block long, of long, level int, index long")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "index", "digest")
    fetched = wanted.join(nodes, ["of", "level", "index"])
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        expand, f"{schema}, subroot string, proof array<string>, folded_root string").drop("block")

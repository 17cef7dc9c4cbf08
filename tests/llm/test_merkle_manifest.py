"""The manifest's tree and proofs against one built by hand, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.merkle_manifest import build_manifest, joined, missing_nodes, prove, row_digest


def by_hand(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [joined(nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


def test_row_digest(spark):
    row = spark.createDataFrame([(7, "é|", None, "")], "a int, b string, c string, d string").select(
        row_digest("a", "b", "c", "d").alias("got"))
    assert row.first().got == joined(["1:73:é|-0:"])


@pytest.fixture(scope="module")
def manifest(spark):
    """A group larger than a block, one without a name, one with repeated rows and a missing key, and ten small ones."""
    rows = [(k, "large", f"{k:064d}") for k in range(9000)] + [(5, None, "n"), (1, "b", "x"), (1, "b", "x"), (None, "b", "y")]
    rows += [(k, f"c{k}", f"small {k}") for k in range(10)]
    table = spark.createDataFrame(rows, "id long, part string, digest string").withColumn("note", F.lit("kept"))
    table = table.withColumn("size", F.lit("replaced")).withColumn("proof", F.lit("replaced"))
    return build_manifest(table.repartition(7), "part", "id")


def test_root_equals_a_tree_built_by_hand(manifest):
    groups = [["n"], ["y", "x", "x"], *[[f"small {k}"] for k in range(10)], [f"{k:064d}" for k in range(9000)]]
    assert manifest.root == by_hand([by_hand(group) for group in groups])


def test_any_part_of_the_rows_can_be_proven(manifest):
    some = manifest.leaves.filter("part is null or part != 'large' or id % 700 = 3 or id = 8999").withColumn(
        "claimed", F.when(F.col("id") == 3, "wrong").when(F.col("id") != 8999, F.col("digest")))
    rows = prove(manifest, some, claimed="claimed").collect()
    assert len(rows) == 1 + 3 + 10 + 13 + 1
    for row in rows:
        assert row.note == "kept"
        if row.id == 8999:
            assert row.folded_root is None
        else:
            assert (row.folded_root == manifest.root) == (row.claimed == row.digest)


def test_a_block_needs_only_nodes_that_it_cannot_derive():
    assert missing_nodes(np.arange(4096), 9000) == [(4, 1), (4, 2)]
    assert missing_nodes(np.array([0, 1, 2, 3, 4, 5, 6, 7, 9]), 12) == [(0, 8), (0, 10), (0, 11)]
    assert missing_nodes(np.array([0]), 1) == []


def test_no_rows_and_a_single_row(spark):
    nothing = build_manifest(spark.createDataFrame([], "id long, part string, digest string"), "part", "id")
    assert nothing.root is None and prove(nothing, nothing.leaves).collect() == []
    one = build_manifest(spark.createDataFrame([(None, None, "d")], "id long, part string, digest string"), "part", "id")
    (row,) = prove(one, one.leaves).collect()
    assert (one.root, row.proof, row.folded_root) == ("d", [], "d")

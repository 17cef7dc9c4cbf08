"""Fingerprints of made-up texts: equal texts, shared passages, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import PLACES, fingerprint, fingerprints, likeness, phrase_names


def letters(seed: int, size: int) -> str:
    return "".join(np.random.default_rng(seed).choice(list("abcdefgh é東😀"), size))


def names_of(text: str) -> set[int]:
    return {name for names, _ in phrase_names([text]) for name in names.tolist()}


@pytest.mark.parametrize("passage", [letters(1, 2000), "la " * 700, letters(2, 50) * 40])
def test_a_passage_has_the_same_phrases_at_every_offset(passage):
    alone = names_of(passage)
    for before in (1, 2, 7, 100):
        moved = names_of(letters(9, before) + passage + letters(8, 30))
        assert len(alone - moved) <= 12 * (1 + np.log2(len(passage)))


def test_fingerprints_do_not_depend_on_the_other_texts():
    texts = ["", "a", "aa", "ab", letters(3, 10), letters(4, 5000), None, "x" * 3000, letters(5, 300_000), "a"]
    together = fingerprints(texts)
    assert together == [fingerprints([text])[0] for text in texts]
    assert together[0] == together[6] == "" and together[1] == together[9]
    assert len(set(together)) == 8 and all(len(found) == 4 * PLACES for found in together if found)


def test_likeness_follows_the_share_of_common_text(spark):
    text = letters(6, 4000)
    rows = [(0, text, text), (1, text, text[:3000] + letters(7, 1000)), (2, text, text[2000:] + letters(7, 2000)),
            (3, text, letters(7, 4000)), (4, "", None), (5, text, "")]
    table = spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", likeness(fingerprint("a"), fingerprint("b")).alias("alike"))
    alike = {row.id: row.alike for row in table.collect()}
    assert alike[0] == alike[4] == 1 and alike[5] == 0
    assert abs(alike[1] - 0.75) < 0.15 and abs(alike[2] - 0.5) < 0.17 and alike[3] < 0.05


def test_null_fingerprints_and_empty_tables(spark):
    nothing = spark.createDataFrame([], "text string").select(fingerprint("text").alias("a"))
    assert nothing.collect() == []
    null = spark.range(1).select(likeness(F.lit(None).cast("string"), F.lit("ab")).alias("alike"))
    assert null.first().alike is None

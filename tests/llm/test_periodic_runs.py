"""Periodic runs against a search of all periods, on small made-up rows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.periodic_runs import kept_words, periodic_runs, runs_of
from tallyhouse.llm.words import RunHashes


def by_hand(row: list[int]) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(row) // 4 + 1):
        start = 0
        while start + period < len(row):
            end = start + period
            while end < len(row) and row[end] == row[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def runs(row: list[int]) -> list[tuple[int, int, int]]:
    return runs_of(np.array(row, np.uint64), RunHashes())


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 9)), max_size=6))
def test_runs_equal_a_search_of_all_periods(parts):
    row = [word for part, times in parts for word in part * times]
    assert runs(row) == by_hand(row)


def test_long_periodic_texts():
    rng = np.random.default_rng(1)
    unit = rng.integers(1, 1 << 60, 5000).tolist()
    assert runs([1] * 50_000) == [(0, 50_000, 1)]
    assert runs([7, *unit * 5, 8]) == [(1, 25_000, 5000)]
    phrase = [word for left in rng.integers(9, 1 << 60, 20_000).tolist() for word in (left, 1, 2, 3, 4, 5)]
    assert runs(phrase) == []


def test_runs_keep_their_first_period():
    assert kept_words(9, [(1, 6, 1), (2, 7, 2)]).tolist() == [True, True] + [False] * 7
    assert kept_words(3, []).tolist() == [True] * 3


def test_odd_texts(spark):
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "la " * 5), (4, " la\u00a0la  " * 6), (5, "so it goes \n" * 4 + "Über"), (6, "one\x00two " * 7)]
    table = spark.createDataFrame(rows, "id int, text string").select("id", periodic_runs("text").alias("found"))
    found = {row.id: ([tuple(run) for run in row.found.runs], row.found.collapsed) for row in table.collect()}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "la la la la la"), 4: ([(0, 6, 1)], "la\u00a0la"),
                     5: ([(0, 12, 3)], "so it goes Über"), 6: ([(0, 7, 1)], "one\x00two")}

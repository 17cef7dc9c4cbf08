"""Repeated and missing ids, in made-up rows: every row is judged by itself."""

from corpus_pipeline import drop_leaks
from tallyhouse.llm.quality_rules import judge_quality
from tallyhouse.llm.substring_dedup import dedup_passages
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string"


def test_passages_with_repeated_and_missing_ids(spark):
    shared = prose(1, 40)
    rows = [(1, [*shared, *prose(2, 20)]), (1, prose(3, 60)), (2, [*prose(4, 5), *shared]),
            (None, prose(5, 50)), (None, prose(5, 50)), (None, prose(6, 50)), (4, prose(7, 45)), (4, prose(7, 45))]
    got = dedup_passages(spark.createDataFrame([(k, " ".join(words)) for k, words in rows], SCHEMA)).collect()
    seen = [tuple(words[k:k + 35]) for _, words in rows for k in range(len(words) - 34)]
    expected = []
    for doc, words in rows:
        gone = {k + i for k in range(len(words) - 34) if seen.count(tuple(words[k:k + 35])) > 1 for i in range(35)}
        expected.append((doc or 0, " ".join(word for k, word in enumerate(words) if k not in gone), len(gone)))
    assert sorted((row.doc_id or 0, row.text, row.n_removed) for row in got) == sorted(expected)


def test_leaks_with_repeated_and_missing_ids(spark, tmp_path):
    item = " ".join(prose(1, 20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, leak = " ".join(prose(2, 60)), " ".join(prose(3, 30)) + " " + item
    rows = spark.createDataFrame([(1, clean), (1, leak), (None, clean), (None, leak), (2, None)], SCHEMA)
    kept = drop_leaks(spark, rows, str(tmp_path)).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in kept) == [(0, clean), (1, clean), (2, "")]


def test_a_single_unusual_trait_does_not_drop_a_text(spark):
    def text(seed: int) -> str:
        return " ".join(" ".join(prose(100 * seed + k, 9)).capitalize() + "." for k in range(12))

    clean = [text(k) for k in range(60)]
    junk = [" ".join("#$ %& 12 |" if k % 2 else word for k, word in enumerate(prose(k, 100))) for k in range(900, 908)]
    rows = [*enumerate(clean), (100, text(70).upper()), (101, text(71).replace(".", "!")), *enumerate(junk, 200)]
    kept = {row.doc_id: row.kept for row in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [doc for doc in kept if not kept[doc]] == list(range(200, 208))

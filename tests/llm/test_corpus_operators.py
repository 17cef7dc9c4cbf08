"""Each corpus operator against a brute-force version or known answers, on small made-up rows."""

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_duplicates, mix
from tallyhouse.llm.bloom import BlockedBloom
from tallyhouse.llm.components import components
from tallyhouse.llm.decontamination import _blocks, find_leaks, template_windows, template_word
from tallyhouse.llm.fm_index import repeated_stretches
from tallyhouse.llm.html_extraction import main_text, minimum_cut, page_blocks
from tallyhouse.llm.line_dedup import CuckooFilter, LineIndex, dedup_lines
from tallyhouse.llm.quality_classifier import fit_rule_ensemble, with_features
from tallyhouse.llm.quality_rules import judge_quality, keep_good_documents
from tallyhouse.llm.similarity_join import near_duplicates
from tallyhouse.llm.source_mix import mix_sources
from tallyhouse.llm.statistics import with_statistics
from tallyhouse.llm.substring_dedup import dedup_passages
from tallyhouse.llm.token_counts import TextTokenizer, TokenCountCache
from tallyhouse.llm.url_filter import judge_urls
from tallyhouse.llm.words import RunHashes, split_words

SCHEMA = "doc_id long, text string, source string, digest string, n_words string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, all different in practice."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(words)]


SHARED = " ".join(prose(1, 50))
LINE = "a line that many pages have in common"
TEXTS = [
    None, "", "  \t ", "one two three", " ".join(prose(2, 120)), " ".join(prose(2, 120)),
    " ".join([*prose(2, 120)[:60], "changed", *prose(2, 120)[61:]]),
    " ".join(prose(3, 70)) + " " + SHARED, SHARED + "\n" + " ".join(prose(4, 70)),
    f"{LINE}\nfirst.", f" {LINE.upper()} \nsecond.", f"{LINE}\n{LINE}\nthird.",
    " ".join(prose(5, 30_000)), "la la la la la la", "Grüße, 東京! " * 20,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with extra columns whose names clash with results."""
    rows = [(k, text, ("a", "b", None)[k % 3], "x", "y") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_statistics(docs):
    for row in with_statistics(docs).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_quality_rules(spark, nothing):
    good = [" ".join(prose(k, 80)) + "." + " It is so. This was it." for k in range(30)]
    bad = [" ".join(word + "$$$ ***" for word in prose(k, 80)) for k in range(3)]
    rows = spark.createDataFrame(list(enumerate([*good, *bad, None, "short"])), "doc_id long, text string")
    kept = [row["kept"] for _, row in sorted(by_id(judge_quality(rows)).items())]
    assert kept == [True] * 30 + [False] * 5
    assert {row["doc_id"] for row in keep_good_documents(rows).collect()} == set(range(30))
    assert judge_quality(nothing).count() == 0


def test_quality_classifier(spark):
    texts = [(" ".join(prose(k, 60)) + ("!" * 90 if k % 4 == 0 else "."), int(k % 4 != 0)) for k in range(120)]
    rows = with_features(with_statistics(spark.createDataFrame(texts, "text string, label int")))
    model = fit_rule_ensemble(rows.limit(80), trees=4)
    assert all((row["score"] > 0.5) == row["label"] for row in rows.withColumn("score", model.score()).collect())
    constant = fit_rule_ensemble(rows.filter("label = 1"))
    assert rows.select(constant.score().alias("s")).first()["s"] > 0.9
    assert fit_rule_ensemble(rows.filter("label = 5")).intercept == 0


def test_line_dedup(docs, nothing):
    kept = by_id(dedup_lines(docs))
    assert [kept[k]["text"] for k in (0, 1, 9, 10, 11)] == ["", "", "first.", "second.", TEXTS[11]]
    assert (kept[9]["n_lines"], kept[9]["n_dropped"], kept[0]["n_lines"]) == (2, 1, 1)
    assert dedup_lines(nothing).count() == 0


def test_line_index_takes_deletions(spark, docs, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.insert(docs.filter("doc_id < 11"))
    assert index.surplus().count() == 0
    index.insert(docs.filter("doc_id >= 11"))
    assert {row["doc_id"] for row in index.surplus().collect()} == {9, 10}
    index.delete(spark.createDataFrame([(11,), (99,)], "doc_id long"))
    assert index.surplus().count() == 0


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 3000)
    cuckoo = CuckooFilter(2000)
    for key in keys[:2000]:
        cuckoo.add(key)
    assert cuckoo.contains(keys[:2000]).all() and cuckoo.contains(keys[2000:]).sum() < 10
    for key in keys[:1000]:
        cuckoo.remove(key)
    assert cuckoo.contains(keys[1000:2000]).all() and cuckoo.contains(keys[:1000]).sum() < 10


def test_bloom_filter(spark):
    bloom = BlockedBloom.of(spark.range(0, 5000))
    assert bloom.passes(np.arange(5000)).all() and bloom.passes(np.arange(5000, 15000)).mean() < 0.05


def test_url_filter(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x", "block"), ("b.a.com/x", "allow")], "rule string, verdict string")
    urls = ["http://A.com/xyz?q", "https://b.a.com/x", "http://a.com", "nowhere", None, "http://a.com/X", "http://aa.com/x"]
    pages = spark.createDataFrame([(url, "old") for url in urls + urls], "url string, verdict string")
    found = {row["url"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in judge_urls(pages, rules).collect()}
    assert found == {
        urls[0]: ("a.com", "/xyz", "a.com/x", "block"), urls[1]: ("b.a.com", "/x", "b.a.com/x", "allow"),
        urls[2]: ("a.com", "", None, "allow"), "nowhere": ("", "", None, "allow"), None: ("", "", None, "allow"),
        urls[5]: ("a.com", "/X", "com/", "allow"), urls[6]: ("aa.com", "/x", "com/", "allow")}


def test_decontamination(spark, nothing):
    item = "Anna buys 12 pens and 7 km of rope, then Anna sells 12 pens to a man who has no rope at all."
    changed = item.replace("Anna", "Olga").replace("12", "55").replace("7", "30")
    mixed = "Olga buys 1 pens and 2 km of rope, then Mia sells 3 pens to a man who has no rope at all."
    texts = [f"so {item} yes", f"so {changed} yes", f"so {mixed} yes", " ".join(prose(1, 99)), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["verbatim"] for row in find_leaks(rows, items).collect()}
    assert found == {(0, 1): True, (1, 1): False}
    assert find_leaks(nothing, items).count() == 0
    assert template_word("(5km)") == ("<quantity>", "5km")


def test_decontamination_in_another_letter_case(spark):
    item = "Anna Bell buys 12 pens in Rome, then Carl Dunn sells Anna Bell 7 km of rope."
    texts = [item.upper(), item.lower(), item.title(), item.upper().replace("12", "55"), item.upper().replace("BELL", "COOK")]
    rows = spark.createDataFrame([(k, f"so {text} yes") for k, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {row["doc_id"]: row["verbatim"] for row in find_leaks(rows, items).collect()} == {
        0: True, 1: True, 2: True, 3: False}


def test_decontamination_judges_each_occurrence(spark):
    item = "Anna buys 12 pens and 7 km of rope, then Anna sells 12 pens to a man who has no rope at all."
    versions = [item.replace("Anna", name).replace("12", pens).replace("7", rope)
                for name, pens, rope in (("Olga", "55", "30"), ("Mia", "8", "41"), ("Ines", "20", "16"))]
    edited = [version.replace("to a man", "to a very old man") for version in versions]
    pieces = "Mia buys 3 pens and 4 km of rope. Ines buys 5 pens and 6 km of rope."
    mixed = "Olga buys 1 pens and 2 km of rope, then Mia sells 3 pens to a man who has no rope at all."
    texts = [" ".join(versions), " ".join(edited), f"{pieces} {versions[0]}", f"{mixed} {mixed}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {row["doc_id"]: row["verbatim"] for row in find_leaks(rows, items, min_share=0.7).collect()} == {
        0: False, 1: False, 2: False}


def test_template_windows_of_many_texts_at_once(spark):
    texts = ["one two", None, "Anna buys one pen today", "", "three four five", "<name> buys one pen today Anna"]
    blocks = list(_blocks(pa.array(texts * 100)))
    assert len(blocks) == 1 and len(blocks[0][2]) == 1600
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(row["id"], row["place"], tuple(row["values"])): row["hash"]
             for row in template_windows(rows, "doc_id", "text", 5).collect()}
    none = (None,) * 4
    assert set(found) == {(2, 0, ("anna", *none)), (2, 0, (None, *none)), (5, 0, (None, *none)),
                          (5, 1, (*none, "anna")), (5, 1, (*none, None))}
    assert len(set(found.values())) == 5  # a word written like a placeholder is a word


def test_minimum_cut_is_least():
    rng = np.random.default_rng(3)
    for _ in range(40):
        scores = rng.normal(size=7).tolist()
        edges = [(a, b, float(rng.random())) for a in range(7) for b in range(a) if rng.random() < 0.5]
        cost = lambda label: sum(abs(s) for s, x in zip(scores, label, strict=True) if (s > 0) != x) + sum(
            c for a, b, c in edges if label[a] != label[b])
        every = [[bool(n >> k & 1) for k in range(7)] for n in range(128)]
        assert cost(minimum_cut(scores, edges)) == pytest.approx(min(map(cost, every)))


def test_html_extraction():
    page = """<title>T</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some  long
    text, with <b>marks</b>.<p>Yes.<div class="ad">Buy it now, it is cheap.</div><script>"</p>x"</script></article>
    <section id="comments"><p>I liked this very much, thank you.</p></section><footer>&copy; all</footer>"""
    assert main_text(page) == "A & B Some long text, with marks. Yes."
    assert [main_text(x) for x in (None, "", "<p", "<!-- x")] == ["", "", "", ""]


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "div class='content-sidebar-wrap'"])
def test_html_extraction_in_a_marked_wrapper(wrapper):
    text = " ".join(prose(1, 60)) + "."
    page = "<body><%s><nav>Home</nav>%s<div class='sidebar'>Buy it now.</div></%s></body>"
    for inner in ("<article><h1>News</h1><p>%s</p></article>", "<main><h1>News</h1><p>%s</p></main>",
                  "<div class='entry'><h1>News</h1><p>%s</p></div>"):
        assert main_text(page % (wrapper, inner % text, wrapper.split()[0])) == f"News {text}"


@pytest.mark.parametrize("markup", ["<a ", "<a", '<a ">" ', "<div>", "<div></p>", "<!-", "<script", "</", "<a '>", "<b><i"])
def test_html_parsing_time_grows_with_the_page(markup):
    def seconds(times):
        page, start = "<p>Some text.</p>" + markup * times, time.process_time()
        page_blocks(page)
        return time.process_time() - start
    assert seconds(200_000) < 4  # a quadratic search takes minutes


def test_html_markup_without_an_end():
    assert main_text("<article><p>Some words here.</p><!-- a > b") == "Some words here."
    assert main_text("<article><p>Some words here.</p><script>if (a > b) c") == "Some words here."
    assert main_text("<article><p>One < two, and <b>three > two</b>.</p>") == "One < two, and three > two."
    assert main_text("""<article><p title="a > b">Some words here.</p>""") == "Some words here."


@pytest.mark.parametrize("text", ["", " ", "a", " a b\tc\x0bd a ", "é ü é  x", "ab ba a b", "\x1c a\x1fb \x1c"])
def test_word_hashes_tell_words_apart(text):
    words, hashes = split_words(text), RunHashes().of_words(text.encode()).tolist()
    assert [words.index(word) for word in words] == [hashes.index(number) for number in hashes]


def test_repeated_stretches_cover_repeated_windows():
    rng = np.random.default_rng(5)
    runs = [rng.integers(0, 3, n).astype(np.uint64) for n in (40, 30, 5, 60)]
    covered = {(run, k) for run, start, end in repeated_stretches(runs, np.array([1, 2, 1, 1]), 6) for k in range(start, end)}
    windows = Counter(tuple(run[k:k + 6]) for run in [*runs, runs[1]] for k in range(len(run) - 5))
    assert covered == {(n, k + j) for n, run in enumerate(runs) for k in range(len(run) - 5)
                       if windows[tuple(run[k:k + 6])] > 1 for j in range(6)}


@pytest.mark.parametrize("most_spans", [4000, 0])
def test_passage_dedup(docs, nothing, monkeypatch, most_spans):
    monkeypatch.setattr("tallyhouse.llm.substring_dedup.MOST_SPANS", most_spans)
    kept = by_id(dedup_passages(docs))
    assert kept[7]["text"].split() == prose(3, 70) and kept[8]["text"].split() == prose(4, 70)
    assert kept[4]["text"] == "" and kept[4]["n_removed"] == 120 and kept[6]["text"] == "changed"
    assert kept[12]["n_removed"] == 0 and kept[0]["text"] == ""
    assert dedup_passages(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    found = by_id(near_duplicates(docs))
    assert [found[k]["class_id"] for k in range(15)] == [0, 1, 2, 3, 4, 4, 4, *range(7, 15)]
    assert [found[k]["n_links"] for k in (4, 5, 6, 7)] == [1, 1, 1, 0] and found[5]["copy_of"] == 4
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.similarity_join.BUCKET", 8)
    rng, texts = np.random.default_rng(7), []
    for k in range(40):
        words = prose(6, 200)
        for place in rng.choice(200, 2, replace=False):
            words[place] = f"changed{k}"
        texts.append(words)
    sets = [{tuple(words[k:k + 5]) for k in range(196)} for words in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    rows = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    assert [row["n_links"] for _, row in sorted(by_id(near_duplicates(rows)).items())] == links


def test_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(60, 50), (7, 7)], "a long, b long")
    assert {(row["node"], row["component"]) for row in components(edges).collect()} == {
        *((k, 1) for k in range(1, 41)), (60, 50), (50, 50)}


def test_source_mix(spark, docs, nothing):
    rows = spark.createDataFrame([(k, "w " * (k % 9 + 1), ("a", "b", "c", None)[min(3, k % 8)]) for k in range(800)],
                                 "doc_id long, text string, source string")
    first = mix_sources(rows).collect()
    taken, target = Counter(), {}
    for row in first:
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
        assert 0 <= row["taken"] <= 3 * row["size"] and row["target"] <= 3 * row["source_size"] + 1e-6
    assert all(taken[source] == pytest.approx(target[source], rel=0.02) for source in target)
    assert sum(target.values()) == pytest.approx(sum(row["size"] for row in first))
    assert {row["doc_id"]: row["taken"] for row in first} == {
        row["doc_id"]: row["taken"] for row in mix_sources(rows.repartition(7)).collect()}
    assert mix_sources(docs).count() == len(TEXTS) and mix_sources(nothing).count() == 0


def test_pipeline_stages_with_repeated_and_missing_ids(spark):
    copy, other = " ".join(prose(1, 90)), " ".join(prose(2, 60))
    texts = [(5, copy), (5, copy), (None, copy), (3, copy), (7, other), (7, other), (None, " ".join(prose(3, 80)))]
    rows = spark.createDataFrame([(*row, "a") for row in texts], "doc_id long, text string, source string")
    kept = drop_near_duplicates(spark, rows, "").collect()
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept) == sorted(
        [(3, copy), (7, other), (0, texts[-1][1])])
    rows = spark.createDataFrame([((None, 1)[k % 2], " ".join(prose(k, k % 9 + 1)), "abc"[k % 3]) for k in range(90)],
                                 "doc_id long, text string, source string")
    mixed = mix(spark, rows, "").collect()
    assert 0 < len(mixed) == len({row["text"] for row in mixed})


def test_token_counts(spark, docs, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    cache = TokenCountCache(spark, str(tmp_path / "counts"), TextTokenizer(path, separate_words=True))
    for _ in range(2):
        for row in cache.add_counts(docs).collect():
            text = row["text"] or ""
            assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len({" ".join((t or "").split()) for t in TEXTS}) + 1

"""Keyed upserts: insert, overwrite, keep, reject, rerun and resume.

Every row here is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.keys import KeyConflictError
from tallyhouse.operators.upsert import KeyedTable, PendingLoadError, merge_rows
from tallyhouse.schemas import schema_of

SCHEMA = schema_of("k string, day string, v int, note string")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def keyed(spark, tmp_path):
    def make(update_cols=None, null_keys="reject"):
        return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], ["day"],
                          update_cols=update_cols, null_keys=null_keys)
    return make


def test_merge_rows_replaces_whole_rows(spark):
    target = rows(spark, [("a", "1", 1, "x"), ("b", "1", 2, "y")])
    batch = rows(spark, [("b", "1", None, None), ("c", "2", 3, "z")])
    assert content(merge_rows(target, batch, ["k"])) == [
        ("a", "1", 1, "x"), ("b", "1", None, None), ("c", "2", 3, "z")]


def test_merge_rows_updates_named_columns(spark):
    target = rows(spark, [("a", "1", 1, "x"), ("b", "1", 2, "y")])
    batch = rows(spark, [("b", "1", 9, "ignored"), ("c", "2", 3, "ignored")])
    assert content(merge_rows(target, batch, ["k"], ["v"])) == [
        ("a", "1", 1, "x"), ("b", "1", 9, "y"), ("c", "2", 3, "ignored")]


def test_upsert_inserts_overwrites_and_keeps(spark, keyed):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x"), ("b", "2", 2, "y")]))
    table.upsert(rows(spark, [("b", "2", None, "new"), ("c", "3", 3, "z")]))
    assert content(table.read()) == [
        ("a", "1", 1, "x"), ("b", "2", None, "new"), ("c", "3", 3, "z")]


def test_untouched_partitions_are_not_rewritten(spark, keyed, tmp_path):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x"), ("b", "2", 2, "y")]))
    before = sorted(p.name for p in (tmp_path / "table" / "day=1").iterdir())
    table.upsert(rows(spark, [("b", "2", 5, "y")]))
    after = sorted(p.name for p in (tmp_path / "table" / "day=1").iterdir())
    assert before == after


def test_reloading_the_same_batch_changes_nothing(spark, keyed):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x")]))
    batch = rows(spark, [("a", "1", 7, "x"), ("b", "2", 2, None)])
    table.upsert(batch)
    once = content(table.read())
    table.upsert(batch)
    assert content(table.read()) == once


@pytest.mark.parametrize("bad", [
    [("a", "1", 1, "x"), ("a", "1", 2, "y")],
    [(None, "1", 1, "x")]])
def test_bad_batch_is_rejected_and_table_unchanged(spark, keyed, bad):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x"), ("b", "2", 2, "y")]))
    before = content(table.read())
    with pytest.raises(KeyConflictError):
        table.upsert(rows(spark, bad))
    assert content(table.read()) == before
    assert table.pending_loads() == []


def test_null_keys_can_be_distinct(spark, keyed):
    table = keyed(null_keys="distinct")
    table.create(rows(spark, [("a", "1", 1, "x")]))
    table.upsert(rows(spark, [(None, "1", 1, "x")]))
    table.upsert(rows(spark, [(None, "1", 1, "x")]))
    assert len(content(table.read())) == 3  # "a" plus the NULL-key row appended twice


def test_stopped_load_resumes_to_the_uninterrupted_result(spark, tmp_path):
    initial = rows(spark, [(f"k{i}", str(i % 5), i, "old") for i in range(20)])
    batch = rows(spark, [(f"k{i}", str(i % 5), -i, "new") for i in range(10, 30)])
    reference = KeyedTable(spark, str(tmp_path / "reference"), SCHEMA, ["k"], ["day"])
    reference.create(initial)
    reference.upsert(batch)

    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], ["day"])
    table.create(initial)
    staged = table.stage(batch, "first")
    table.replace_partitions(staged.where(F.col("day") < "2"))  # stopped after two of five days
    assert table.pending_loads() == ["first"]
    with pytest.raises(PendingLoadError):
        table.read()
    assert table.upsert(batch, load_id="first").resumed
    assert content(table.read()) == content(reference.read())


def test_incomplete_staging_is_ignored(spark, keyed, tmp_path):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x")]))
    batch = rows(spark, [("a", "1", 5, "x")])
    staged = tmp_path / "table" / "_staged" / "first" / "attempt"
    rows(spark, [("a", "1", 99, "half written")]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(staged))
    assert table.pending_loads() == []
    assert not table.upsert(batch, load_id="first").resumed
    assert content(table.read()) == [("a", "1", 5, "x")]


def test_next_load_finishes_a_pending_one_first(spark, keyed):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x"), ("b", "2", 2, "y")]))
    table.stage(rows(spark, [("a", "1", 5, "x"), ("b", "2", 6, "y")]), "earlier")
    table.upsert(rows(spark, [("a", "1", 7, "x"), ("c", "3", 3, "z")]))
    assert content(table.read()) == [("a", "1", 7, "x"), ("b", "2", 6, "y"), ("c", "3", 3, "z")]


def test_older_versions_do_not_replace_newer_ones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], ["day"], newest_by="v")
    table.create(rows(spark, [("a", "1", 5, "x"), ("b", "1", 5, "x"), ("c", "1", None, "x"),
                              ("d", "1", 5, "x")]))
    table.upsert(rows(spark, [("a", "1", 4, "older"), ("b", "1", 5, "same"), ("c", "1", 1, "known"),
                              ("d", "1", None, "unknown"), ("e", "1", 1, "new")]))
    assert content(table.read()) == [
        ("a", "1", 5, "x"), ("b", "1", 5, "same"), ("c", "1", 1, "known"),
        ("d", "1", None, "unknown"), ("e", "1", 1, "new")]


def test_unpartitioned_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "flat"), SCHEMA, ["k"], [])
    table.create(rows(spark, [("a", "1", 1, "x")]))
    table.upsert(rows(spark, [("a", "2", 2, "y"), ("b", "1", 3, "z")]))
    table.upsert(rows(spark, [("a", "2", 2, "y"), ("b", "1", 3, "z")]))
    assert content(table.read()) == [("a", "2", 2, "y"), ("b", "1", 3, "z")]


def test_null_keys_can_match(spark, keyed):
    table = keyed(null_keys="equal")
    table.create(rows(spark, [(None, "1", 1, "x")]))
    table.upsert(rows(spark, [(None, "1", 2, "y")]))
    assert content(table.read()) == [(None, "1", 2, "y")]
    with pytest.raises(KeyConflictError):
        table.upsert(rows(spark, [(None, "1", 2, "y"), (None, "1", 3, "z")]))


def test_null_partition_value_is_merged(spark, keyed):
    table = keyed(null_keys="equal")
    table.create(rows(spark, [("a", None, 1, "x"), ("b", "1", 2, "y")]))
    table.upsert(rows(spark, [("a", None, 5, "z")]))
    assert content(table.read()) == [("a", None, 5, "z"), ("b", "1", 2, "y")]


def test_daily_refresh_rewrites_only_that_day(spark, data_root, tmp_path):
    from tallyhouse.plans.loads import refresh_sales_day, sales_fact_table
    from tallyhouse.plans.sales import sales_fact_from
    from tallyhouse.sources import SourceTables
    raw = f"{data_root}/sf0.001"
    path = tmp_path / "fact"
    table = sales_fact_table(spark, str(path))
    table.create(sales_fact_from(SourceTables(spark, raw), since="20240610", until="20240620"))
    before = {p.name: sorted(f.name for f in p.iterdir()) for p in path.glob("date=*")}
    report = refresh_sales_day(spark, str(path), raw, "2024-06-15")
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in path.glob("date=*")}
    assert report.partitions == ["date=2024-06-14"]
    changed = {name for name in before if before[name] != after[name]}
    assert changed <= {"date=2024-06-14"} and set(after) == set(before)


def test_outputs_are_not_overwritten_unless_asked(spark, data_root, tmp_path):
    from tallyhouse.plans.feedback import feedback_dedup_job
    raw = f"{data_root}/sf0.001"
    out = str(tmp_path / "clean")
    first = feedback_dedup_job(spark, raw, out).count()
    with pytest.raises(Exception):
        feedback_dedup_job(spark, raw, out)
    assert feedback_dedup_job(spark, raw, out, mode="overwrite").count() == first


def test_create_refuses_an_existing_table(spark, keyed):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x")]))
    with pytest.raises(FileExistsError):
        table.create(rows(spark, [("b", "1", 1, "x")]))


def test_resume_finishes_a_stopped_load(spark, keyed):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x"), ("b", "2", 2, "y")]))
    table.stage(rows(spark, [("a", "1", 5, "x"), ("b", "2", 6, "y")]), "nightly")
    assert table.resume() == ["nightly"]
    assert table.pending_loads() == []
    assert content(table.read()) == [("a", "1", 5, "x"), ("b", "2", 6, "y")]
    assert table.upsert(rows(spark, [("z", "9", 0, "q")]), load_id="nightly").resumed
    assert content(table.read()) == [("a", "1", 5, "x"), ("b", "2", 6, "y")]


def test_a_finished_load_is_not_loaded_again(spark, keyed, tmp_path):
    table = keyed()
    table.create(rows(spark, [("a", "1", 0, "x")]))
    for n in range(3):
        table.upsert(rows(spark, [("a", "1", n, "x")]), load_id=f"load-{n}")
    assert list((tmp_path / "table" / "_staged").glob("*/*")) == []
    assert table.upsert(rows(spark, [("a", "1", 9, "x")]), load_id="load-1").resumed
    assert content(table.read()) == [("a", "1", 2, "x")]


def test_batches_are_cast_to_the_table_types(spark, keyed):
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x")]))
    wider = spark.createDataFrame([("a", "1", 7, "y")], "k string, day string, v bigint, note string")
    table.upsert(wider)
    assert table.read().schema.simpleString() == SCHEMA.simpleString()
    assert content(table.read()) == [("a", "1", 7, "y")]


def test_only_changed_rows_are_loaded(spark, keyed, tmp_path):
    from tallyhouse.plans.nightly import upsert_changes
    table = keyed()
    assert upsert_changes(table, rows(spark, [("a", "1", 1, None), ("b", "2", 2, "y"), ("c", "3", 3, "z")])) == (3, 0, 0)
    kept = sorted(f.name for f in (tmp_path / "table" / "day=1").iterdir())
    now = rows(spark, [("a", "1", 1, None), ("b", "2", 2, None), ("d", "2", 4, "w")])
    assert upsert_changes(table, now) == (1, 1, 2)
    assert sorted(f.name for f in (tmp_path / "table" / "day=1").iterdir()) == kept
    assert upsert_changes(table, now) == (0, 0, 4)
    assert content(table.read()) == [("a", "1", 1, None), ("b", "2", 2, None), ("c", "3", 3, "z"), ("d", "2", 4, "w")]


def test_changes_are_counted_after_finishing_a_stopped_load(spark, keyed):
    from tallyhouse.plans.nightly import upsert_changes
    table = keyed()
    table.create(rows(spark, [("a", "1", 1, "x")]))
    batch = rows(spark, [("a", "1", 5, "x"), ("b", "2", 2, "y")])
    table.stage(batch, "nightly")
    assert upsert_changes(table, batch) == (0, 0, 2)

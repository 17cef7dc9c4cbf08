"""Properties: merges agree with a dictionary model, loads are idempotent, the
fact has one row per kept check and star counts never exceed their group.

Inputs are generated for the test.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.upsert import merge_rows
from tallyhouse.plans.feedback import STAR_COLUMNS, partner_scores_job, scored_feedback
from tallyhouse.plans.sales import sales_fact_from
from tallyhouse.schemas import schema_of
from tallyhouse.sources import SourceTables, read_source

SCHEMA = schema_of("k string, v int, note string")
keys = st.sampled_from(["a", "b", "c", "d", "e"])
rows = st.dictionaries(keys, st.tuples(st.none() | st.integers(-5, 5),
                                       st.none() | st.sampled_from(["x", "y", ""])),
                       max_size=5)


def frame(spark, data):
    return spark.createDataFrame([(k, v, n) for k, (v, n) in data.items()], SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=rows, batch=rows)
def test_merge_matches_a_dictionary_update(spark, target, batch):
    merged = merge_rows(frame(spark, target), frame(spark, batch), ["k"])
    expected = {**target, **batch}
    got = {r["k"]: (r["v"], r["note"]) for r in merged.collect()}
    assert got == expected
    again = merge_rows(merged, frame(spark, batch), ["k"])
    assert {r["k"]: (r["v"], r["note"]) for r in again.collect()} == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=rows, batch=rows)
def test_named_column_merge_keeps_other_columns(spark, target, batch):
    merged = merge_rows(frame(spark, target), frame(spark, batch), ["k"], ["v"])
    expected = dict(target)
    for k, (v, n) in batch.items():
        expected[k] = (v, target[k][1]) if k in target else (v, n)
    assert {r["k"]: (r["v"], r["note"]) for r in merged.collect()} == expected


def test_fact_has_one_row_per_kept_check(spark, source_folder):
    odd = source_folder("odd")
    fact = sales_fact_from(SourceTables(spark, odd))
    kept = read_source(spark, odd, "pos_checks").where("date >= '20240101'")
    assert fact.count() == kept.count() == fact.select("id").distinct().count()


def test_star_counts_never_exceed_the_group(spark, source_folder):
    source_dir = source_folder("odd")
    scored = scored_feedback(read_source(spark, source_dir, "feedback"))
    sizes = scored.groupBy("result_month", "result_year", "store_code", "partner_code").count()
    scores = partner_scores_job(spark, source_dir).withColumn(
        "stars", sum(F.col(c) for c in STAR_COLUMNS))
    assert scores.agg(F.sum("stars")).first()[0] <= sizes.agg(F.sum("count")).first()[0]
    assert scores.where(F.col("stars") < 0).isEmpty()

"""Incremental refreshes re-derive exactly the days or months that changed."""

from pyspark.sql import functions as F

from tallyhouse.plans.feedback import partner_scores
from tallyhouse.plans.loads import (
    partner_scores_table, refresh_partner_scores, refresh_sales_updated_since,
    sales_fact_table)
from tallyhouse.plans.sales import sales_fact_from
from tallyhouse.sources import SourceTables, read_source

UPDATED_SINCE = "2024-10-01 00:00:00"


def rows_by(df, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


def test_sales_refresh_rewrites_the_days_of_changed_checks(spark, data_root, tmp_path):
    raw = f"{data_root}/sf0.001"
    fact = sales_fact_from(SourceTables(spark, raw))
    stale = fact.withColumn("totalamount", F.lit(0).cast("decimal(18,2)"))
    table = sales_fact_table(spark, str(tmp_path / "fact"))
    table.create(stale)
    checks = read_source(spark, raw, "pos_checks")
    touched = {r[0] for r in checks.where(
        (F.col("update") >= UPDATED_SINCE) & (F.col("date") >= "20240101"))
        .select(F.to_date("date", "yyyyMMdd")).distinct().collect()}
    assert touched
    report = refresh_sales_updated_since(spark, str(tmp_path / "fact"), raw, UPDATED_SINCE)
    assert {p.split("=")[1] for p in report.partitions} == {d.isoformat() for d in touched}
    truth, stale_rows = rows_by(fact, ["id"]), rows_by(stale, ["id"])
    loaded = {(r["id"],): (tuple(r), r["date"]) for r in table.read().collect()}
    assert set(loaded) == set(truth)
    for key, (row, day) in loaded.items():
        assert row == (truth[key] if day in touched else stale_rows[key])


def test_score_refresh_recomputes_the_months_that_received_feedback(spark, data_root, tmp_path):
    raw = f"{data_root}/sf0.001"
    scores = partner_scores(read_source(spark, raw, "feedback"), merge_partner_variants=True)
    stale = scores.withColumn("p_score", F.lit(0).cast("decimal(5,2)"))
    table = partner_scores_table(spark, str(tmp_path / "scores"))
    table.create(stale)
    received_since = "2024-11-01 00:00:00"
    feedback = read_source(spark, raw, "feedback")
    touched = {(str(r[0].month), str(r[0].year)) for r in feedback.where(
        F.col("received_at") >= received_since).select(
        F.trunc(F.to_date(F.col("date") + F.expr("INTERVAL 7 HOURS")), "month")).distinct()
        .collect()}
    refresh_partner_scores(spark, str(tmp_path / "scores"), raw, received_since)
    key = ["result_month", "result_year", "store_code", "partner_code"]
    truth, stale_rows = rows_by(scores, key), rows_by(stale, key)
    loaded = rows_by(table.read(), key)
    assert set(loaded) == set(truth)
    for k, row in loaded.items():
        assert row == (truth[k] if (k[0], k[1]) in touched else stale_rows[k])

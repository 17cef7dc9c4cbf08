"""Keyed loads of the sales fact and the partner score table.

The sales fact is partitioned by business date and keyed by ``id`` (which
contains the date), the score table by result year and month and keyed by
month, year, store and partner. Loads use :class:`KeyedTable`, so they
reject repeated or NULL keys before touching the table, rewrite only the
partitions a batch touches, and resume after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.filters import (
    DEFAULT_SALES_SINCE, LOCAL_OFFSET_HOURS, completed_dine_in, feedback_since, local_time, timestamp_literal)
from tallyhouse.operators.upsert import LoadReport
from tallyhouse.plans.feedback import partner_scores
from tallyhouse.plans.sales import sales_fact, sales_fact_from
from tallyhouse.plans.sales_quality import quarantine_checks
from tallyhouse.plans.tables import partner_scores_table, sales_fact_table
from tallyhouse.sources import SourceTables


def refreshed_day(run_date: str | date) -> str:
    """The business day a daily run refreshes: the day before the run, as yyyyMMdd."""
    run = date.fromisoformat(str(run_date)[:10])
    return (run - timedelta(days=1)).strftime("%Y%m%d")


def refresh_sales_day(spark: SparkSession, table_path: str, source_dir: str,
                      run_date: str | date, load_id: str | None = None) -> LoadReport:
    """Recompute the fact of the day before ``run_date`` and upsert it.

    The date bound reaches every source scan, so only that day is read, and
    only that day's partition of the table is rewritten.
    """
    day = refreshed_day(run_date)
    batch = sales_fact_from(SourceTables(spark, source_dir), since=day, until=day)
    return sales_fact_table(spark, table_path).upsert(batch, load_id=load_id)


def load_clean_checks(spark: SparkSession, table_path: str, quarantine_path: str, checks: DataFrame,
                      src: SourceTables, since: str = DEFAULT_SALES_SINCE,
                      load_id: str | None = None) -> LoadReport:
    """Load the fact from the ``checks`` that pass all rules; the others never stop it.

    Each failed rule of a check becomes a row of the side table at
    ``quarantine_path``, which is written first and extended by later loads.
    """
    clean = quarantine_checks(checks, src.stores, quarantine_path, mode="append")
    batch = sales_fact(clean, src.check_lines, src.order_lines, src.stores, src.guest_attributes,
                       src.seats, since=since)
    table = sales_fact_table(spark, table_path)
    return table.upsert(batch, load_id=load_id)


def change_log(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify each batch row as ``insert``, ``update`` or ``same``.

    ``changed_columns`` lists the non-key columns whose values differ (NULL
    equals NULL), in ascending name order; it is empty for inserts.
    """
    keys = list(keys)
    others = sorted(c for c in batch.columns if c not in keys)
    old = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in others],
                        F.lit(True).alias("_in_target"))
    joined = batch.join(old, keys, "left")
    diffs = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in others]),
        lambda x: x.isNotNull())
    in_target = F.col("_in_target").isNotNull()
    return joined.select(
        *keys,
        F.when(~in_target, F.lit("insert"))
        .when(F.size(diffs) > 0, F.lit("update")).otherwise(F.lit("same")).alias("change"),
        F.when(in_target, diffs).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))


def changed_values(df: DataFrame, column: str) -> list:
    """Distinct values of ``column`` (a short list: days or months touched)."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def refresh_sales_updated_since(spark: SparkSession, table_path: str, source_dir: str,
                                updated_since: str, since: str = "20240101",
                                load_id: str | None = None) -> LoadReport:
    """Re-derive the fact for every business day with a check changed since
    ``updated_since`` (local time) and upsert those days.

    Checks edited weeks after their day land in their own day's partition;
    only the touched days are read (the list of days becomes a pushed
    filter) and rewritten.
    """
    src = SourceTables(spark, source_dir)
    changed = src.pos_checks.where(
        (F.col("update") >= F.to_timestamp_ntz(F.lit(updated_since)))
        & (F.col("date") >= F.lit(since)))
    days = changed_values(changed, "date")
    table = sales_fact_table(spark, table_path)
    if not days:
        return LoadReport(load_id or "", [])
    checks = src.pos_checks.where(F.col("date").isin(days))
    lines = src.check_lines.where(F.col("date").isin(days))
    orders = src.order_lines.where(F.col("date").isin(days))
    batch = sales_fact(checks, lines, orders, src.stores, src.guest_attributes, src.seats,
                       since=since)
    return table.upsert(batch, load_id=load_id)


def refresh_partner_scores(spark: SparkSession, table_path: str, source_dir: str,
                           received_since: str, load_id: str | None = None) -> LoadReport:
    """Recompute the merged-partner scores of every local month that received
    scored feedback since ``received_since`` and upsert them.

    Feedback can land weeks after it was given, so the months are found from
    ``received_at``; each touched month is then recomputed from all of its
    feedback, read through a pushed range on the stored ``date``.
    """
    feedback = SourceTables(spark, source_dir).feedback
    landed = feedback_since(completed_dine_in(feedback)).where(
        F.col("store_code").isNotNull() & (F.col("received_at") >= F.to_timestamp_ntz(F.lit(received_since))))
    local = local_time(F.col("date"))
    months = changed_values(landed.select(F.trunc(F.to_date(local), "month").alias("m")), "m")
    if not months:
        return LoadReport(load_id or "", [])
    # stored time runs LOCAL_OFFSET_HOURS behind local time
    shift = timedelta(hours=LOCAL_OFFSET_HOURS)
    first, last = min(months), max(months)
    next_month = (last.replace(day=28) + timedelta(days=4)).replace(day=1)
    stored_from = datetime.combine(first, datetime.min.time()) - shift
    stored_to = datetime.combine(next_month, datetime.min.time()) - shift
    in_range = feedback.where((F.col("date") >= timestamp_literal(stored_from))
                              & (F.col("date") < timestamp_literal(stored_to)))
    in_months = in_range.where(F.trunc(F.to_date(local), "month").isin(months))
    scores = partner_scores(in_months, merge_partner_variants=True)
    return partner_scores_table(spark, table_path).upsert(scores, load_id=load_id)

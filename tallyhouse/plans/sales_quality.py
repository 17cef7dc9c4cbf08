"""Data-quality jobs over the raw sales tables.

They find what the sales fact cannot process or would silently mis-enrich:
orders split over checks, item lines without a check, checks without lines,
net totals that disagree with their lines, unknown stores, unmapped codes,
late edits and malformed rows. Each is one scan per table and at most one
shuffle on the check key; the large tables are aggregated map-side before
they are joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import business_date, is_business_date, is_time_of_day
from tallyhouse.functions.codes import ORDER_CHANNELS, REGION_BY_CITY, TABLE_TYPES
from tallyhouse.operators.filters import (
    DEFAULT_SALES_SINCE, first_order_lines, is_live, live_checks, sales_since)
from tallyhouse.operators.quarantine import clean_rows, rule_violations
from tallyhouse.plans.sales import CHECK_KEY, ORDER_KEY
from tallyhouse.session import new_run_folder
from tallyhouse.sources import SourceTables

TOTAL = "decimal(38,2)"


def split_order_checks(checks: DataFrame) -> DataFrame:
    """Orders (storecode, date, orderno) shared by two or more checks."""
    grouped = checks.where(F.col("orderno").isNotNull()).groupBy(
        "storecode", "date", "orderno").agg(
        F.count(F.lit(1)).alias("checks"),
        F.sort_array(F.collect_list("checkno")).alias("checknos"))
    return grouped.where(F.col("checks") >= 2)


def orphan_check_lines(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Item lines whose check key matches no check header, per check key.

    Lines are combined per key before the anti-join, so only one row per
    check key crosses the shuffle; the anti-join reuses that partitioning.
    """
    per_check = lines.groupBy(*CHECK_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalwithoutvat").cast(TOTAL).alias("totalwithoutvat"))
    return per_check.join(checks.select(*CHECK_KEY), CHECK_KEY, "left_anti")


def checks_without_lines(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Check headers with no item line of the same check key."""
    line_keys = lines.select(*CHECK_KEY).distinct()
    return checks.join(line_keys, CHECK_KEY, "left_anti").select(
        *CHECK_KEY, "orderno", "isdelete", "totalamount")


def header_line_reconciliation(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Checks whose net total differs from the sum of their item lines."""
    per_check = lines.groupBy(*CHECK_KEY).agg(
        F.coalesce(F.sum("totalwithoutvat"), F.lit(0)).cast(TOTAL).alias("lines_amount"))
    joined = checks.select(*CHECK_KEY, F.col("totalwithoutvat").alias("header_amount")) \
        .join(per_check, CHECK_KEY, "inner")
    differs = F.col("header_amount").isNull() | (F.col("header_amount") != F.col("lines_amount"))
    return joined.where(differs).select(
        *CHECK_KEY, "header_amount", "lines_amount",
        (F.col("header_amount") - F.col("lines_amount")).cast(TOTAL).alias("difference"))


def unknown_store_checks(checks: DataFrame, stores: DataFrame) -> DataFrame:
    """Store codes on checks that the store master lacks, with their volume."""
    unknown = checks.join(stores.select("storecode"), "storecode", "left_anti")
    day = business_date(F.col("date"))
    return unknown.groupBy("storecode").agg(
        F.count(F.lit(1)).alias("checks"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"))


def unmapped_code_counts(stores: DataFrame, order_lines: DataFrame,
                         seats: DataFrame) -> DataFrame:
    """Raw code values the fact's mappings do not recognise, per mapping."""
    def counts(df: DataFrame, kind: str, column: str, known, skip_null: bool) -> DataFrame:
        code = F.col(column)
        unmapped = ~F.coalesce(code.isin(*known), F.lit(False))
        if skip_null:
            unmapped = unmapped & code.isNotNull()
        return df.where(unmapped).groupBy(code.alias("value")).agg(
            F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), "value", "n")

    return (counts(stores, "city", "city", list(REGION_BY_CITY), False)
            .unionByName(counts(first_order_lines(order_lines), "orderby", "orderby",
                                list(ORDER_CHANNELS), True))
            .unionByName(counts(seats, "tabletype", "tabletype", list(TABLE_TYPES), False)))


TENDER_COLUMNS = ["cash", "credit", "emoney", "voucher", "accountreceivable", "other"]


def payment_reconciliation(checks: DataFrame) -> DataFrame:
    """Checks whose tenders do not add up to their total, a till-control signal.

    The tender total adds cash, credit, e-money, voucher, account receivable
    and other payments, a missing tender counting 0. A check is reported when
    that total differs from ``totalamount`` or the total itself is missing;
    ``difference`` is total minus tenders. One narrow pass, no shuffle.
    """
    tenders = sum((F.coalesce(F.col(c), F.lit(0)) for c in TENDER_COLUMNS[1:]),
                  F.coalesce(F.col(TENDER_COLUMNS[0]), F.lit(0))).cast(TOTAL)
    total = F.col("totalamount")
    return checks.select(*CHECK_KEY, "isdelete", tenders.alias("tender_total"), "totalamount",
                         (total - tenders).cast(TOTAL).alias("difference")) \
        .where(F.col("totalamount").isNull() | (F.col("difference") != 0))


def unbilled_kitchen_items(order_lines: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Dishes that the kitchen was asked to make in a greater number than was charged.

    A deleted check charges nothing; a line whose check is missing does. Both
    sides are summed per order and item before they are joined.
    """
    key = [*ORDER_KEY, "itemcode"]

    def summed(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("orderno").isNotNull() & F.col("itemcode").isNotNull()).groupBy(*key).agg(
            F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias(name))

    deleted = checks.where(~is_live()).select(*CHECK_KEY)
    billed = summed(lines.join(deleted, CHECK_KEY, "left_anti"), "billed")
    both = summed(order_lines, "ordered").join(billed, key, "left").fillna(0, ["billed"])
    return both.where("ordered > billed").select(
        *key, "ordered", "billed", (F.col("ordered") - F.col("billed")).alias("missing"))


def unusual_store_days(checks: DataFrame, since: str = DEFAULT_SALES_SINCE, weeks: int = 8) -> DataFrame:
    """Store days with at most half or at least twice the usual takings.

    Usual is the median of the same weekday in the ``weeks`` weeks before (an
    even number). Days without a check count 0 and are judged too, since they
    hint at a missing upload. The windows run over one row per store and day.
    """
    daily = live_checks(sales_since(checks, since)).groupBy(
        "storecode", business_date(F.col("date")).alias("date")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum(F.coalesce(F.col("totalamount"), F.lit(0))).cast(TOTAL).alias("takings"))
    stores = daily.groupBy("storecode").agg(F.min("date").alias("first"), F.max("date").alias("last")) \
        .withColumn("last", F.max("last").over(Window.partitionBy()))
    days = stores.select("storecode", "first", F.explode(F.sequence("first", "last")).alias("date"))
    filled = days.join(daily, ["storecode", "date"], "left").fillna(0, ["checks"]).withColumn(
        "takings", F.coalesce(F.col("takings"), F.lit(0)).cast(TOTAL))
    by_day = Window.partitionBy("storecode").orderBy("date")
    earlier = F.sort_array(F.array(*[F.lag("takings", 7 * (w + 1)).over(by_day) for w in range(weeks)]))
    middle = F.get(earlier, F.lit(weeks // 2 - 1)) + F.get(earlier, F.lit(weeks // 2))
    judged = filled.withColumn("usual", (middle * F.lit(Decimal("0.5"))).cast("decimal(38,3)")).where(
        F.col("date") >= F.date_add("first", 7 * weeks))
    takings, usual = F.col("takings"), F.col("usual")
    return judged.where((usual > 0) & ((takings * 2 <= usual) | (takings >= usual * 2))).select(
        "storecode", "date", "checks", "takings", "usual",
        (takings.cast("double") / usual.cast("double")).alias("ratio"))


def late_check_updates(checks: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Checks last changed ``min_lag_days`` or more days after their business day."""
    day = business_date(F.col("date"))
    lag = F.datediff(F.to_date(F.col("update")), day)
    return checks.select(
        "storecode", day.alias("date"), "checkno", "update", lag.alias("lag_days")
    ).where(F.col("lag_days") >= min_lag_days)


def check_rules(checks: DataFrame, stores: DataFrame) -> tuple[DataFrame, dict]:
    """Checks with a store-existence flag, and the quarantine rules for them."""
    known = stores.select("storecode", F.lit(True).alias("_known_store"))
    flagged = checks.join(known, "storecode", "left")

    def bad_time(c: str):
        return F.col(c).isNotNull() & ~is_time_of_day(F.col(c))

    rules = {
        "bad_date": ~F.coalesce(is_business_date(F.col("date")), F.lit(False)),
        "unknown_store": F.col("_known_store").isNull(),
        "bad_time": bad_time("tablestarttime") | bad_time("systemtime"),
    }
    return flagged, rules


def raw_checks_validation(checks: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per check and failed rule (bad_date, unknown_store, bad_time)."""
    flagged, rules = check_rules(checks, stores)
    return rule_violations(flagged, rules, CHECK_KEY)


def valid_checks(checks: DataFrame, stores: DataFrame) -> DataFrame:
    """Checks that pass every rule, with their original columns."""
    flagged, rules = check_rules(checks, stores)
    return clean_rows(flagged, rules).select(*checks.columns)


def quarantine_checks(checks: DataFrame, stores: DataFrame, quarantine_path: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Write rule violations to a side table and return the clean checks.

    ``mode`` is the write mode; an existing side table is kept unless the
    caller asks for ``"overwrite"`` or ``"append"``.
    """
    raw_checks_validation(checks, stores).write.mode(mode).parquet(quarantine_path)
    return valid_checks(checks, stores)


# Jobs over a source folder.

def split_order_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_order_checks(SourceTables(spark, source_dir).pos_checks)


def orphan_check_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return orphan_check_lines(src.check_lines, src.pos_checks)


def checks_without_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return checks_without_lines(src.pos_checks, src.check_lines)


def header_line_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return header_line_reconciliation(src.pos_checks, src.check_lines)


def unknown_store_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return unknown_store_checks(src.pos_checks, src.stores)


def unmapped_code_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return unmapped_code_counts(src.stores, src.order_lines, src.seats)


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_reconciliation(SourceTables(spark, source_dir).pos_checks)


def unbilled_kitchen_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return unbilled_kitchen_items(src.order_lines, src.check_lines, src.pos_checks)


def unusual_store_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_store_days(SourceTables(spark, source_dir).pos_checks)


def late_check_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_check_updates(SourceTables(spark, source_dir).pos_checks)


def raw_checks_validation_job(spark: SparkSession, source_dir: str,
                              quarantine_path: str | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """Write the rule violations of the raw checks to a side table (default:
    a new folder below the shared folder) and return it; :func:`valid_checks`
    passes the clean rows on."""
    src = SourceTables(spark, source_dir)
    violations = raw_checks_validation(src.pos_checks, src.stores)
    quarantine_path = quarantine_path or new_run_folder(spark, "checks_quarantine")
    violations.write.mode(mode).parquet(quarantine_path)
    return spark.read.schema(violations.schema).parquet(quarantine_path)

"""Sales reports over the sales fact.

Most reports read the *live* fact rows (checks not flagged deleted) since
the cutoff and aggregate them per store, region, service type, channel or
nationality and per day or month. Every aggregate is a hash aggregation with
a map-side partial step, so a store holding a large share of the checks is
combined on each map task before the shuffle. Windows (ranks, rolling and
month-to-date sums) run on the already aggregated rows, whose count is
bounded by stores x days, never on raw checks.

Sums skip NULLs and are NULL when every value is NULL, as SQL sums are;
totals are ``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import business_date, is_time_of_day, month_start
from tallyhouse.operators.filters import DEFAULT_SALES_SINCE, live_checks, sales_since
from tallyhouse.operators.ranking import competition_rank, top_n
from tallyhouse.plans.tables import sales_fact_table
from tallyhouse.plans.sales import sales_fact_from
from tallyhouse.sources import SourceTables

TOTAL = "decimal(38,2)"


def total(column: str) -> Column:
    """SQL sum of a money column as ``decimal(38,2)``."""
    return F.sum(column).cast(TOTAL).alias(column)


def total_or_zero(column: str) -> Column:
    """Sum of a money column where an all-NULL group counts 0."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL).alias(column)


def checks_count() -> Column:
    return F.count(F.lit(1)).alias("checks")


def guests_sum() -> Column:
    return F.sum("guest").cast("bigint").alias("guests")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is NULL or 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def rounded_quotient(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded once to ``scale`` places, halves away from zero.

    The operands are narrowed so that the division keeps twelve decimal
    places before the final rounding, which makes a rounding error from an
    earlier, coarser step impossible for any realistic count.
    """
    quotient = numerator.cast("decimal(28,2)") / denominator.cast("decimal(10,0)")
    return F.round(quotient, scale).cast(TOTAL)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start(F.col("date")))


def table_occupancy_hourly(checks: DataFrame, seats: DataFrame,
                           since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """How full each store's dine-in tables are in every clock hour with a guest.

    A check occupies its table from its start to the time it was paid, which may
    be on the next day. Its minutes within one hour are the bits of a number, so
    checks that share a table are merged by a plain aggregation.
    """
    tables = seats.where(F.col("tabletype") == "0").select("storecode", "tableno").distinct()
    minute = lambda c: F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 3, 2).cast("int")
    timed = live_checks(sales_since(checks, since)).where(
        is_time_of_day(F.col("tablestarttime")) & is_time_of_day(F.col("systemtime"))
        & (F.col("tablestarttime") != F.col("systemtime"))).select(
        "storecode", "tableno", business_date(F.col("date")).cast("timestamp_ntz").alias("day"),
        minute("tablestarttime").alias("start"), minute("systemtime").alias("end")).withColumn(
        "end", F.col("end") + F.when(F.col("end") < F.col("start"), 1440).otherwise(0))
    hours = timed.join(tables, ["storecode", "tableno"]).withColumn("hour", F.explode(F.sequence(
        F.floor(F.col("start") / 60).cast("int"), F.floor((F.col("end") - 1) / 60).cast("int"))))
    bits_below = lambda m: F.call_function("shiftleft", F.lit(1).cast("long"), m)
    minutes = (bits_below(F.least(F.col("end") - F.col("hour") * 60, F.lit(60)))
               - bits_below(F.greatest(F.col("start") - F.col("hour") * 60, F.lit(0))))
    per_table = hours.groupBy("storecode", "tableno", (
        F.col("day") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("hour_start")).agg(
        F.bit_count(F.bit_or(minutes)).cast("long").alias("minutes"))
    per_hour = per_table.groupBy("storecode", "hour_start").agg(
        F.count(F.lit(1)).alias("tables_used"), F.sum("minutes").alias("occupied_minutes"))
    return per_hour.join(tables.groupBy("storecode").count(), "storecode").select(
        "storecode", "hour_start", "tables_used", "occupied_minutes",
        (F.col("occupied_minutes") / (60 * F.col("count"))).alias("occupancy"))


def daily_store_sales(live: DataFrame) -> DataFrame:
    return live.groupBy("storecode", "date").agg(
        checks_count(), guests_sum(), total("totalamount"), total("totalwithoutvat"))


def sales_subtotals(live: DataFrame) -> DataFrame:
    """Monthly takings by region and store, with the subtotals of both and of each month.

    ``level`` tells a subtotal from stores without a region, as both have a NULL
    city. Checks are summed per store and month first; the totals are formed
    from those few rows.
    """
    by_store = with_month(live).groupBy("city", "storecode", "month").agg(
        checks_count(), guests_sum(), total("totalamount"))
    keys = ["city", "storecode", "month"]
    levels = {"store_month": keys, "store": keys[:2], "region_month": ["city", "month"],
              "region": ["city"], "month": ["month"], "total": []}
    level = F.lit(None)
    for name, columns in levels.items():
        rolled_up = sum(1 << (2 - place) for place, key in enumerate(keys) if key not in columns)
        level = F.when(F.grouping_id() == rolled_up, name).otherwise(level)
    return by_store.groupingSets([[F.col(key) for key in columns] for columns in levels.values()], *keys).agg(
        level.alias("level"), F.sum("checks").alias("checks"), F.sum("guests").alias("guests"), total("totalamount")).select(
        "level", *keys, "checks", "guests", "totalamount")


def region_daily_sales(live: DataFrame) -> DataFrame:
    return live.groupBy("city", "date").agg(
        checks_count(), F.countDistinct("storecode").alias("stores"), total("totalamount"))


def service_type_monthly_sales(live: DataFrame) -> DataFrame:
    monthly = with_month(live).groupBy("servicetype", "month").agg(
        checks_count(), guests_sum(), total("totalamount"))
    return monthly.withColumn(
        "avg_check", rounded_quotient(F.col("totalamount"), F.col("checks")))


def channel_mix_monthly(live: DataFrame) -> DataFrame:
    counted = with_month(live).groupBy("storecode", "month", "orderbyfirstturn").agg(
        checks_count())
    store_month = Window.partitionBy("storecode", "month")
    return counted.withColumn(
        "share", F.col("checks") / F.sum("checks").over(store_month))


def nationality_mix_monthly(live: DataFrame) -> DataFrame:
    return with_month(live).groupBy("storecode", "month", "nationality").agg(
        checks_count(), guests_sum())


def weekday_sales_profile(live: DataFrame) -> DataFrame:
    profile = live.groupBy("storecode", F.rtrim("weekday").alias("weekday")).agg(
        F.countDistinct("date").alias("days"), total("totalamount"))
    return profile.withColumn("avg_daily", ratio(F.col("totalamount"), F.col("days")))


def voucher_share_monthly(live: DataFrame) -> DataFrame:
    monthly = with_month(live).groupBy("storecode", "month").agg(
        total("vouchersale"), total("totalwithoutvat"))
    return monthly.withColumn(
        "share", ratio(F.col("vouchersale"), F.col("totalwithoutvat")))


def hourly_check_counts(live: DataFrame) -> DataFrame:
    start = F.col("tablestarttime")
    timed = live.where(is_time_of_day(start)).withColumn(
        "hour", F.substring(start, 1, 2).cast("int"))
    return timed.groupBy("storecode", "hour").agg(checks_count(), guests_sum())


def guest_spend_monthly(live: DataFrame) -> DataFrame:
    monthly = with_month(live).groupBy("storecode", "month").agg(
        guests_sum(), total("totalamount"))
    return monthly.withColumn(
        "spend_per_guest", ratio(F.col("totalamount"), F.col("guests")))


def discount_ratio_monthly(live: DataFrame) -> DataFrame:
    monthly = with_month(live).groupBy("storecode", "month").agg(
        F.sum("itemdiscountbyprice").cast(TOTAL).alias("itemdiscount"),
        F.sum("billdiscountbyprice").cast(TOTAL).alias("billdiscount"),
        total("totalbyprice"))
    discounts = (F.coalesce(F.col("itemdiscount"), F.lit(0))
                 + F.coalesce(F.col("billdiscount"), F.lit(0)))
    return monthly.withColumn("ratio", ratio(discounts, F.col("totalbyprice")))


PAYMENT_COLUMNS = ["cash", "credit", "emoney", "voucher", "accountreceivable", "other",
                   "totalamount"]


def payment_mix_monthly(live: DataFrame) -> DataFrame:
    return with_month(live).groupBy("storecode", "month").agg(
        *[total(c) for c in PAYMENT_COLUMNS])


def table_type_mix(live: DataFrame) -> DataFrame:
    return live.groupBy("storecode", "tabletype").agg(checks_count(), guests_sum())


def deleted_check_rate(fact: DataFrame) -> DataFrame:
    rates = fact.groupBy("storecode", "date").agg(
        checks_count(),
        F.count_if(F.col("isdelete") == "1").alias("deleted"))
    return rates.withColumn("rate", F.col("deleted") / F.col("checks"))


def store_month_takings(live: DataFrame, regional: bool = False) -> DataFrame:
    """Takings per store and month (an all-NULL store-month counts 0)."""
    keys = ["city", "month", "storecode"] if regional else ["storecode", "month"]
    df = with_month(live)
    if regional:
        df = df.where(F.col("city").isNotNull())
    return df.groupBy(*keys).agg(total_or_zero("totalamount"))


def top_stores_per_region_month(live: DataFrame, n: int = 5) -> DataFrame:
    takings = store_month_takings(live, regional=True)
    ranked = top_n(takings, ["city", "month"],
                   [F.col("totalamount").desc(), F.col("storecode").asc()], n)
    return ranked.select("city", "month", "rank", "storecode", "totalamount")


def store_rank_in_region(live: DataFrame) -> DataFrame:
    takings = store_month_takings(live, regional=True)
    return competition_rank(takings, ["city", "month"], [F.col("totalamount").desc()])


def store_sales_month_over_month(live: DataFrame) -> DataFrame:
    takings = store_month_takings(live)
    previous = takings.select(
        "storecode",
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("totalamount").alias("prev_totalamount"))
    joined = takings.join(previous, ["storecode", "month"], "left")
    change = ratio(F.col("totalamount") - F.col("prev_totalamount"),
                   F.col("prev_totalamount"))
    return joined.select("storecode", "month", "totalamount", "prev_totalamount",
                         change.alias("change"))


def daily_takings(live: DataFrame) -> DataFrame:
    return live.groupBy("storecode", "date").agg(total_or_zero("totalamount"))


def rolling_7day_store_sales(live: DataFrame, days: int = 7) -> DataFrame:
    """Takings of each trading day and of the ``days`` calendar days ending on it.

    A range frame over the day number makes days without checks count 0
    without generating them.
    """
    daily = daily_takings(live).withColumn("_day", F.unix_date(F.col("date")))
    frame = Window.partitionBy("storecode").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("storecode", "date", "totalamount",
                        F.sum("totalamount").over(frame).cast(TOTAL).alias("rolling_7d"))


def month_to_date_sales(live: DataFrame) -> DataFrame:
    daily = with_month(daily_takings(live))
    frame = (Window.partitionBy("storecode", "month").orderBy("date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("storecode", "date", "totalamount",
                        F.sum("totalamount").over(frame).cast(TOTAL).alias("mtd"))


def item_lines_since(lines: DataFrame, since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    return lines.where((F.col("date") >= F.lit(since)) & F.col("itemcode").isNotNull())


def top_items_monthly(lines: DataFrame, since: str = DEFAULT_SALES_SINCE,
                      n: int = 20) -> DataFrame:
    monthly = item_lines_since(lines, since).withColumn(
        "month", month_start(business_date(F.col("date")))).groupBy("month", "itemcode").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        F.coalesce(F.sum("totalbyprice"), F.lit(0)).cast(TOTAL).alias("revenue"))
    ranked = top_n(monthly, ["month"], [F.col("revenue").desc(), F.col("itemcode").asc()], n)
    return ranked.select("month", "rank", "itemcode", "qty", "revenue")


# Item code of a gift-voucher redemption line (vouchers sold start with "9988").
VOUCHER_REDEMPTION_CODE = "99000060"


def voucher_flow_monthly(lines: DataFrame, since: str = DEFAULT_SALES_SINCE,
                         sale_prefix: str = "9988",
                         redemption_code: str = VOUCHER_REDEMPTION_CODE) -> DataFrame:
    """Gift vouchers sold and redeemed per store and month, net of VAT.

    Sold sums the lines whose item code starts with ``sale_prefix``,
    redeemed the lines with ``redemption_code``; net = sold - redeemed, with
    a missing side counting 0. Every line counts, repeats included. The item
    filter reaches the scan, so only voucher lines are read.
    """
    code = F.col("itemcode")
    is_sale = code.startswith(sale_prefix)
    is_redemption = code == redemption_code
    voucher = lines.where((F.col("date") >= F.lit(since)) & (is_sale | is_redemption))
    monthly = voucher.groupBy(
        "storecode", month_start(business_date(F.col("date"))).alias("month")).agg(
        F.sum(F.when(is_sale, F.col("totalwithoutvat"))).cast(TOTAL).alias("sold"),
        F.sum(F.when(is_redemption, F.col("totalwithoutvat"))).cast(TOTAL).alias("redeemed"))
    net = F.coalesce(F.col("sold"), F.lit(0)) - F.coalesce(F.col("redeemed"), F.lit(0))
    return monthly.withColumn("net", net.cast(TOTAL))


def item_daily_sales(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("itemcode").isNotNull()).groupBy(
        "storecode", business_date(F.col("date")).alias("date"), "itemcode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("totalbyprice").cast(TOTAL).alias("revenue"))


# Jobs over a source folder. With ``fact_path`` they read the loaded sales
# fact table instead of recomputing the fact.

def fact_rows(spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
              fact_path: str | None = None) -> DataFrame:
    """Fact rows since the cutoff: from the loaded fact table at ``fact_path``
    (pruned to the dates needed) or, without it, computed from the raw tables."""
    if fact_path is None:
        return sales_fact_from(SourceTables(spark, source_dir), since)
    first_day = F.to_date(F.lit(since), "yyyyMMdd")
    return sales_fact_table(spark, fact_path).read().where(F.col("date") >= first_day)


def _live(spark: SparkSession, source_dir: str, since: str,
          fact_path: str | None = None) -> DataFrame:
    return live_checks(fact_rows(spark, source_dir, since, fact_path))


def daily_store_sales_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return daily_store_sales(_live(spark, source_dir, since, fact_path))


def sales_subtotals_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return sales_subtotals(_live(spark, source_dir, since, fact_path))


def region_daily_sales_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return region_daily_sales(_live(spark, source_dir, since, fact_path))


def service_type_monthly_sales_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return service_type_monthly_sales(_live(spark, source_dir, since, fact_path))


def channel_mix_monthly_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return channel_mix_monthly(_live(spark, source_dir, since, fact_path))


def nationality_mix_monthly_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return nationality_mix_monthly(_live(spark, source_dir, since, fact_path))


def weekday_sales_profile_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return weekday_sales_profile(_live(spark, source_dir, since, fact_path))


def voucher_share_monthly_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return voucher_share_monthly(_live(spark, source_dir, since, fact_path))


def hourly_check_counts_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return hourly_check_counts(_live(spark, source_dir, since, fact_path))


def guest_spend_monthly_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return guest_spend_monthly(_live(spark, source_dir, since, fact_path))


def discount_ratio_monthly_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return discount_ratio_monthly(_live(spark, source_dir, since, fact_path))


def payment_mix_monthly_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return payment_mix_monthly(_live(spark, source_dir, since, fact_path))


def table_type_mix_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return table_type_mix(_live(spark, source_dir, since, fact_path))


def deleted_check_rate_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return deleted_check_rate(fact_rows(spark, source_dir, since, fact_path))


def top_stores_per_region_month_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return top_stores_per_region_month(_live(spark, source_dir, since, fact_path))


def store_rank_in_region_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return store_rank_in_region(_live(spark, source_dir, since, fact_path))


def store_sales_month_over_month_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return store_sales_month_over_month(_live(spark, source_dir, since, fact_path))


def rolling_7day_store_sales_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return rolling_7day_store_sales(_live(spark, source_dir, since, fact_path))


def month_to_date_sales_job(
        spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
        fact_path: str | None = None) -> DataFrame:
    return month_to_date_sales(_live(spark, source_dir, since, fact_path))


def top_items_monthly_job(
        spark: SparkSession, source_dir: str,
        since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    return top_items_monthly(SourceTables(spark, source_dir).check_lines, since)


def voucher_flow_monthly_job(
        spark: SparkSession, source_dir: str,
        since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    return voucher_flow_monthly(SourceTables(spark, source_dir).check_lines, since)


def item_daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_daily_sales(SourceTables(spark, source_dir).check_lines)


def table_occupancy_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return table_occupancy_hourly(src.pos_checks, src.seats)

"""Reports on kitchen order lines: what they are worth, and which dishes follow each other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources import SourceTables

ORDER_KEY = ["storecode", "date", "orderno"]


def kitchen_line_values(order_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Every kitchen order line at the price its store last charged for the dish on an earlier day.

    Both sides are first reduced to one row per store, dish and day. The latest
    earlier price is looked up among those, so the rows of one window are bounded by
    the calendar however often a dish sells.
    """
    dish_day = ["storecode", "itemcode", "date"]
    prices = lines.where(F.col("itemcode").isNotNull() & F.col("unitprice").isNotNull()).groupBy(*dish_day).agg(
        F.max("unitprice").alias("charged"))
    ordered = order_lines.where(F.col("itemcode").isNotNull()).select(*dish_day).distinct()
    earlier = Window.partitionBy("storecode", "itemcode").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(F.col("charged").isNotNull(), F.struct(F.col("date").alias("priced_on"), F.col("charged").alias("unitprice")))
    latest = ordered.join(prices, dish_day, "full").withColumn("price", F.last(price, ignorenulls=True).over(earlier))
    return order_lines.join(latest.select(*dish_day, "price"), dish_day, "left").select(
        *ORDER_KEY, "orderturn", "orderline", "itemcode", "qty", "price.priced_on", "price.unitprice",
        (F.col("qty") * F.col("price.unitprice")).cast("decimal(38,2)").alias("value"))


def dish_sequences(order_lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Dishes that guests order one after another in later turns.

    ``support`` is the share of the orders with two turns or more that hold the
    sequence; ``followed`` is how many of those that hold it up to its last dish also go on to that.
    """
    turns = order_lines.withColumn("turn", F.col("orderturn").try_cast("int")).where(
        F.col("itemcode").isNotNull() & F.col("turn").isNotNull()).groupBy(*ORDER_KEY, "turn").agg(
        F.array_sort(F.collect_set("itemcode")).alias("items"))
    orders = turns.groupBy(*ORDER_KEY).agg(F.array_sort(F.collect_list(F.struct("turn", "items"))).alias("turns")).where(
        F.size("turns") > 1).select(F.col("turns.items").alias("sequence")).persist()
    n = orders.count()
    least = max(2.0, min_support * n)
    # Half an order less keeps the bound clear of rounding; counts are compared exactly below.
    found = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(n, 1)), maxPatternLength=2 ** 31 - 1).findFrequentSequentialPatterns(orders)
    single = found.where(F.forall("sequence", lambda turn: F.size(turn) == 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("dishes"), F.col("freq").alias("orders"))
    begun = single.select(F.col("dishes").alias("before"), F.col("orders").alias("begun"))
    return single.where(F.size("dishes") > 1).join(
        begun, F.slice("dishes", F.lit(1), F.size("dishes") - 1) == F.col("before")).select(
        F.array_join("dishes", ">").alias("items"), F.size("dishes").alias("n_items"), "orders",
        (F.col("orders") / n).alias("support"), (F.col("orders") / F.col("begun")).alias("followed"))


def kitchen_line_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return kitchen_line_values(src.order_lines, src.check_lines)


def dish_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dish_sequences(SourceTables(spark, source_dir).order_lines)

"""Approximate and sampled reports.

Distinct orders are counted exactly by default (a sketch can miss by one on
small groups; see :func:`approx_distinct_orders`); quantiles use Spark's
mergeable percentile sketch (``percentile_approx``).
Item popularity is counted exactly: the (month, item) key space is bounded
by the catalogue, so a partial aggregation is already as cheap as a sketch
and gives exact counts. The audit sample orders each store's responses by a
seeded hash of the response id, which is a uniformly random order that is
the same on every re-execution (a lost task recomputes the same sample).

Orders that combine item groups are estimated from theta sketches, stored per
business date and group: they can be united over any period and intersected, and
are exact up to ``2 ** SKETCH_SIZE`` orders.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import business_date, month_start
from tallyhouse.operators.filters import DEFAULT_SALES_SINCE, live_checks
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans.feedback import unique_responses
from tallyhouse.plans.sales_reports import fact_rows, item_lines_since
from tallyhouse.session import new_run_folder
from tallyhouse.sources import SourceTables

#: Words in an item's name that put it into a group.
ITEM_GROUPS = {
    "dessert": ["gelato", "tiramisu"],
    "drink": ["latte", "brew", "soda", "beer", "smoothie", "tea"],
    "pasta": ["pasta", "risotto"],
    "pizza": ["pizza"],
}
#: Binary logarithm of the values a sketch keeps; the standard error is about 0.8%.
SKETCH_SIZE = 14


def approx_distinct_orders(checks: DataFrame, since: str = DEFAULT_SALES_SINCE,
                           method: str = "exact", relative_error: float = 0.01) -> DataFrame:
    """Distinct order numbers per store and business month.

    ``method="exact"`` (the default) removes repeated (store, month, order)
    tuples map-side and counts the rest after one shuffle of narrow keys.
    ``method="sketch"`` merges HyperLogLog++ sketches instead, which moves
    only the sketches; but a sketch can be off by one on small groups
    (register collisions), which is more than 5% below twenty orders, so it
    suits only stores with many orders per month.
    """
    kept = checks.where((F.col("date") >= F.lit(since)) & F.col("orderno").isNotNull()) \
        .select("storecode", month_start(business_date(F.col("date"))).alias("month"),
                "orderno")
    if method == "sketch":
        return kept.groupBy("storecode", "month").agg(
            F.approx_count_distinct("orderno", relative_error).alias("orders"))
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    return kept.distinct().groupBy("storecode", "month").agg(
        F.count(F.lit(1)).alias("orders"))


def approx_check_amount_quantiles(live: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact check count and approximate median and 90th percentile of check totals."""
    kept = live.where(F.col("totalamount").isNotNull())
    quantiles = F.percentile_approx("totalamount", [0.5, 0.9], accuracy)
    return kept.groupBy("storecode", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("_q")).select(
        "storecode", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_items_by_lines(lines: DataFrame, since: str = DEFAULT_SALES_SINCE,
                       n: int = 20) -> DataFrame:
    """The ``n`` items with most lines per month (ties broken by item code)."""
    counted = item_lines_since(lines, since).groupBy(
        month_start(business_date(F.col("date"))).alias("month"), "itemcode").agg(
        F.count(F.lit(1)).alias("lines"))
    ranked = top_n(counted, ["month"], [F.col("lines").desc(), F.col("itemcode").asc()], n)
    return ranked.select("month", "itemcode", "lines")


def sampled_feedback_audit(feedback: DataFrame, seed: int = 0, per_store: int = 20,
                           status: str = "Completed") -> DataFrame:
    """A uniform random sample of ``per_store`` responses per store (all if fewer)."""
    kept = unique_responses(feedback.where(
        (F.col("status") == status) & F.col("store_code").isNotNull()))
    ordered = kept.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("response_id")))
    sample = top_n(ordered, ["store_code"], [F.col("_draw"), F.col("response_id")], per_store,
                   rank_col="_pick")
    return sample.select(*feedback.columns)


def item_group_summaries(lines: DataFrame, since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """One sketch of the orders per business date and item group they hold."""
    groups = F.array_compact(F.array(*[
        F.when(F.col("itemname").rlike(rf"(?i)\b(?:{'|'.join(words)})\b"), F.lit(group))
        for group, words in ITEM_GROUPS.items()]))
    kept = lines.where((F.col("date") >= F.lit(since)) & F.col("orderno").isNotNull())
    return kept.select(
        business_date(F.col("date")).alias("date"), F.explode(groups).alias("item_group"),
        F.xxhash64("storecode", "date", "orderno").alias("order")).groupBy("date", "item_group").agg(
        F.theta_sketch_agg("order", SKETCH_SIZE).alias("orders"))


def item_group_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated orders per month that hold both, and either, of two item groups."""
    names = sorted(ITEM_GROUPS)
    months = summaries.groupBy(month_start(F.col("date")).alias("month")).agg(*[
        F.theta_union_agg(F.when(F.col("item_group") == name, F.col("orders")), SKETCH_SIZE).alias(name)
        for name in names])
    pairs = F.array(*[F.struct(
        F.lit(a).alias("group_a"), F.lit(b).alias("group_b"),
        F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("both_groups"),
        F.theta_sketch_estimate(F.theta_union(a, b, SKETCH_SIZE)).alias("either_group"))
        for a, b in combinations(names, 2)])
    return months.select("month", F.inline(pairs)).where(F.col("either_group") > 0)


# Jobs over a source folder.

def item_group_overlap_job(spark: SparkSession, source_dir: str, since: str = DEFAULT_SALES_SINCE,
                           summaries_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the daily summaries to ``summaries_path`` (default: a new folder below
    the shared folder) and answer from them."""
    summaries = item_group_summaries(SourceTables(spark, source_dir).check_lines, since)
    summaries_path = summaries_path or new_run_folder(spark, "item_group_summaries")
    summaries.write.mode(mode).parquet(summaries_path)
    return item_group_overlap(spark.read.schema(summaries.schema).parquet(summaries_path))


def approx_distinct_orders_job(spark: SparkSession, source_dir: str,
                               since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    return approx_distinct_orders(SourceTables(spark, source_dir).pos_checks, since)


def approx_check_amount_quantiles_job(spark: SparkSession, source_dir: str,
                                      since: str = DEFAULT_SALES_SINCE,
                                      fact_path: str | None = None) -> DataFrame:
    live = live_checks(fact_rows(spark, source_dir, since, fact_path))
    return approx_check_amount_quantiles(live)


def approx_top_items_job(spark: SparkSession, source_dir: str,
                         since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    return top_items_by_lines(SourceTables(spark, source_dir).check_lines, since)


def sampled_feedback_audit_job(spark: SparkSession, source_dir: str,
                               seed: int = 0) -> DataFrame:
    return sampled_feedback_audit(SourceTables(spark, source_dir).feedback, seed)

"""Item pairs bought on the same check: support, confidence and lift.

A basket is the set of distinct item codes on a live check. Pairs are
counted A-priori style: a pair can reach the minimum support only if both
of its items do, so baskets are first cut down to the frequent items, and
only pairs of frequent items are formed (a self-join on the check key with
``item_a < item_b``). This bounds the pairs per basket by the frequent
items it holds instead of by its size; a skewed basket join is split by
adaptive execution. The baskets are computed once (checkpointed) for the
three counts. Every count is a partial aggregation; the only value
collected to the driver is the basket count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.filters import DEFAULT_SALES_SINCE, live_checks
from tallyhouse.plans.sales import CHECK_KEY
from tallyhouse.plans.sales_reports import fact_rows
from tallyhouse.session import ensure_checkpoint_dir
from tallyhouse.sources import SourceTables


def baskets(live: DataFrame, lines: DataFrame) -> DataFrame:
    """(check key, item) pairs: the distinct non-NULL items of each live check."""
    items = lines.where(F.col("itemcode").isNotNull()).select(*CHECK_KEY, "itemcode").distinct()
    checks = live.select(*CHECK_KEY, F.date_format("date", "yyyyMMdd").alias("_raw_date")) \
        .select(*[c for c in CHECK_KEY if c != "date"], F.col("_raw_date").alias("date"))
    return items.join(checks, CHECK_KEY, "left_semi")


def item_pair_affinity(basket_items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of items on at least ``min_support`` of the baskets."""
    check = F.concat_ws("|", *[F.col(c) for c in CHECK_KEY]).alias("check")
    # The baskets feed three aggregations; they are computed once and kept in
    # the shared checkpoint folder, which also cuts the lineage.
    ensure_checkpoint_dir(basket_items.sparkSession)
    items = basket_items.select(check, "itemcode").checkpoint()
    n_baskets = items.select("check").distinct().count()
    threshold = max(1, math.ceil(min_support * n_baskets - 1e-9))
    item_counts = items.groupBy("itemcode").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.where(F.col("n") >= threshold)
    pruned = items.join(frequent.select("itemcode"), "itemcode", "left_semi")
    left = pruned.select("check", F.col("itemcode").alias("item_a"))
    right = pruned.select("check", F.col("itemcode").alias("item_b"))
    pairs = left.join(right, "check").where(F.col("item_a") < F.col("item_b")) \
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_ab")) \
        .where(F.col("n_ab") >= F.lit(min_support) * F.lit(n_baskets))
    counts_a = frequent.select(F.col("itemcode").alias("item_a"), F.col("n").alias("n_a"))
    counts_b = frequent.select(F.col("itemcode").alias("item_b"), F.col("n").alias("n_b"))
    total = F.lit(float(n_baskets))
    return pairs.join(counts_a, "item_a").join(counts_b, "item_b").select(
        "item_a", "item_b", "n_ab",
        (F.col("n_ab") / total).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence"),
        (F.col("n_ab") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def item_pair_affinity_job(spark: SparkSession, source_dir: str,
                           since: str = DEFAULT_SALES_SINCE, min_support: float = 0.001,
                           fact_path: str | None = None) -> DataFrame:
    live = live_checks(fact_rows(spark, source_dir, since, fact_path))
    return item_pair_affinity(baskets(live, SourceTables(spark, source_dir).check_lines),
                              min_support)

"""The approximate distinct count: exact by default, sketches on request."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.approx import approx_distinct_orders
from tallyhouse.sources import read_source


def test_sketch_is_close_on_large_groups_and_exact_is_exact(spark, data_root):
    checks = read_source(spark, f"{data_root}/sf0.1", "pos_checks")
    exact = approx_distinct_orders(checks)
    sketch = approx_distinct_orders(checks, method="sketch")
    truth = checks.where("date >= '20240101' AND orderno IS NOT NULL").groupBy(
        "storecode", F.trunc(F.to_date("date", "yyyyMMdd"), "month").alias("month")).agg(
        F.countDistinct("orderno").alias("truth"))
    joined = truth.join(exact, ["storecode", "month"]).join(
        sketch.withColumnRenamed("orders", "estimate"), ["storecode", "month"])
    assert joined.count() == truth.count()
    assert joined.where(F.col("orders") != F.col("truth")).isEmpty()
    large = joined.where(F.col("truth") >= 100)
    assert not large.isEmpty()
    worst = large.agg(F.max(F.abs(F.col("estimate") - F.col("truth")) / F.col("truth"))).first()[0]
    assert worst <= 0.05


def test_unknown_method_is_rejected(spark, data_root):
    checks = read_source(spark, f"{data_root}/sf0.001", "pos_checks")
    with pytest.raises(ValueError):
        approx_distinct_orders(checks, method="guess")


def test_item_groups_by_whole_words_and_repeated_lines(spark):
    from tallyhouse.plans.approx import item_group_overlap, item_group_summaries
    from tests.builders import table
    names = [("1", "Pizza Verde"), ("1", "Iced TEA"), ("1", "Iced TEA"), ("2", "Steak"), ("2", "pizza"),
             ("3", "Pasta-Salad"), (None, "Gelato"), ("4", None)]
    lines = table(spark, "check_lines", [
        {"storecode": "001001", "date": "20240105", "orderno": order, "itemname": name} for order, name in names])
    found = {(r.group_a, r.group_b): (r.both_groups, r.either_group)
             for r in item_group_overlap(item_group_summaries(lines)).collect()}
    assert found == {("dessert", "drink"): (0, 1), ("dessert", "pasta"): (0, 1), ("dessert", "pizza"): (0, 2),
                     ("drink", "pasta"): (0, 2), ("drink", "pizza"): (1, 2), ("pasta", "pizza"): (0, 3)}
    assert item_group_overlap(item_group_summaries(lines.limit(0))).collect() == []


def test_item_group_estimates_beyond_the_exact_size(spark):
    from tallyhouse.plans.approx import item_group_overlap, item_group_summaries
    from tallyhouse.schemas import SOURCE_SCHEMAS
    # 60,000 made-up orders of pizza on two days; every third also has a tea
    orders = spark.range(60_000).selectExpr(
        "'001001' AS storecode", "if(id % 2 = 0, '20240105', '20240106') AS date", "string(id) AS orderno",
        "explode(if(id % 3 = 0, array('Pizza', 'Tea'), array('Pizza'))) AS itemname")
    lines = orders.select(*[F.col(f.name) if f.name in orders.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in SOURCE_SCHEMAS["check_lines"]])
    pair = item_group_overlap(item_group_summaries(lines)).where("group_a = 'drink' AND group_b = 'pizza'").first()
    assert abs(pair.both_groups - 20_000) < 3_000 and abs(pair.either_group - 60_000) < 3_000

"""Column expressions on small hand-made rows, including the dialect traps."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import (
    business_date, concat_text, exact_mean, order_channel, padded_weekday,
    parse_iso_timestamp, parse_rating, region, service_type, table_type)
from tallyhouse.plans.employees import split_name


def one(spark, expr, value=None, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_concat_text_skips_nulls(spark):
    assert one(spark, concat_text(F.col("v"), "-", F.lit(None)), "001024") == "001024-"


def test_weekday_is_padded_to_nine(spark):
    day = business_date(F.col("v"))
    assert one(spark, padded_weekday(day), "20240101") == "Monday   "
    assert one(spark, padded_weekday(day), "20240103") == "Wednesday"


def test_impossible_business_date_fails(spark):
    with pytest.raises(Exception, match="invalid business date"):
        one(spark, business_date(F.col("v")), "20240230")


@pytest.mark.parametrize("code,label", [
    (None, "POS"), ("0", "POS"), ("5", "Handy"), ("6", "TTO"), ("8", "Own Delivery"),
    ("9", "Own Delivery"), ("B", "Capichi BYOD"), ("D", "Capichi Delivery"),
    ("O", "Own BYOD"), ("Z", "Unknown"), ("b", "Unknown"), ("01", "Unknown")])
def test_order_channel(spark, code, label):
    assert one(spark, order_channel(F.col("v")), code) == label


def test_code_tables_compare_exactly(spark):
    assert one(spark, region(F.col("v")), "SGN") == "(VN)SOUTH"
    assert one(spark, region(F.col("v")), "SGN ") is None
    assert one(spark, region(F.col("v")), "sgn") is None
    assert one(spark, table_type(F.col("v")), "3") is None
    assert one(spark, table_type(F.col("v")), "1") == "Take-away"


@pytest.mark.parametrize("store,till,label", [
    ("005001", "003", "Delivery Hub"), ("002017", "003", "Cafe"),
    ("001023", "003", "Pizza Land"), ("001017", "003", "Bar"),
    ("001017", "001", "Restaurant"), ("003001", None, "Restaurant")])
def test_service_type_rules_in_order(spark, store, till, label):
    df = spark.createDataFrame([(store, till)], "s string, p string")
    assert df.select(service_type(F.col("s"), F.col("p"))).first()[0] == label


def mean_of(spark, ratings):
    df = spark.createDataFrame([(r,) for r in ratings], "rating string")
    return df.agg(exact_mean(parse_rating(F.col("rating")))).first()[0]


def test_mean_rounds_once(spark):
    # 9,951 fours and 50 fives: an intermediate rounding would give 4.01
    assert mean_of(spark, ["4"] * 9951 + ["5"] * 50) == Decimal("4.00")
    assert mean_of(spark, ["1"] * 199 + ["2"]) == Decimal("1.01")
    assert mean_of(spark, ["5", "4.5", None]) == Decimal("4.75")
    assert mean_of(spark, [None, None]) is None


def test_non_numeric_rating_fails(spark):
    with pytest.raises(Exception, match="rating is not a number"):
        mean_of(spark, ["4", ""])


@pytest.mark.parametrize("name,last,first", [
    ("A B C", "A", "C"), ("A", "A", ""), (" A", "", "A"), ("A ", "A", ""),
    ("", "", ""), (None, "", ""), ("A  B", "A", "B")])
def test_split_name(spark, name, last, first):
    last_col, first_col = split_name(F.col("v"))
    row = spark.createDataFrame([(name,)], "v string").select(last_col, first_col).first()
    assert (row[0], row[1]) == (last, first)


def test_iso_timestamps(spark):
    parse = parse_iso_timestamp(F.col("v"))
    assert one(spark, parse, "2024-06-01") == dt.datetime(2024, 6, 1)
    assert one(spark, parse, "2024-01-15T10:11:12") == dt.datetime(2024, 1, 15, 10, 11, 12)
    assert one(spark, parse, "") is None
    assert one(spark, parse, None) is None
    with pytest.raises(Exception, match="invalid"):
        one(spark, parse, "15/01/2024")

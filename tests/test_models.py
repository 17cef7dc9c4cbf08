"""Quality bars of the clustering, forecast and rating prediction jobs."""

import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.models import (
    rating_prediction_job, sales_forecast_job, store_clustering, store_clustering_job, store_profiles)
from tallyhouse.plans.sales import live_sales
from tallyhouse.sources import SourceTables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def source_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_clusters_are_a_fixed_point(spark, source_dir):
    profiles = {r["storecode"]: [r[c] for c in r.asDict() if c != "storecode"]
                for r in store_profiles(live_sales(SourceTables(spark, source_dir))).collect()}
    labels = {r["storecode"]: r["cluster"] for r in store_clustering_job(spark, source_dir).collect()}
    assert set(labels) == set(profiles)
    assert set(labels.values()) == set(range(6))
    centroids = {}
    for c in set(labels.values()):
        members = [profiles[s] for s, x in labels.items() if x == c]
        centroids[c] = [sum(v) / len(members) for v in zip(*members)]
    for store, cluster in labels.items():
        own = math.dist(profiles[store], centroids[cluster])
        assert all(own <= math.dist(profiles[store], centre) * (1 + 1e-9) + 1e-12
                   for centre in centroids.values())


def test_forecast_beats_same_weekday_last_week(spark, source_dir):
    live = live_sales(SourceTables(spark, source_dir))
    daily = live.groupBy("storecode", "date").agg(
        F.coalesce(F.sum("totalamount"), F.lit(0)).cast("double").alias("amount"))
    forecast = sales_forecast_job(spark, source_dir)
    actual = forecast.join(daily, ["storecode", "date"], "left").withColumn(
        "actual", F.coalesce("amount", F.lit(0.0)))
    last_week = daily.where(F.col("date").between("2024-11-24", "2024-11-30")).select(
        "storecode", F.dayofweek("date").alias("dow"), F.col("amount").alias("naive"))
    scored = actual.withColumn("dow", F.dayofweek("date")).join(
        last_week, ["storecode", "dow"], "left").withColumn(
        "naive", F.coalesce("naive", F.lit(0.0)))
    model_error, naive_error = scored.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))),
        F.sum(F.abs(F.col("naive") - F.col("actual")))).first()
    assert forecast.where(F.col("forecast") < 0).isEmpty()
    assert model_error <= naive_error


def rating_frames(spark, source_dir):
    fb = spark.read.parquet(f"{source_dir}/feedback.parquet").dropDuplicates(["response_id"]) \
        .withColumn("label", F.col("rating").try_cast("double")) \
        .withColumn("local", F.col("date") + F.expr("INTERVAL 7 HOURS"))
    train = fb.where((F.col("local") < "2024-10-01") & F.col("label").isNotNull())
    test = fb.where((F.col("local") >= "2024-10-01") & F.col("label").isNotNull())
    return fb, train, test


def test_rating_prediction_beats_store_means(spark, source_dir):
    fb, train, test = rating_frames(spark, source_dir)
    overall = train.agg(F.avg("label")).first()[0]
    store_means = train.groupBy("store_code").agg(F.avg("label").alias("m"))
    baseline = test.join(store_means, test.store_code.eqNullSafe(store_means.store_code), "left") \
        .agg(F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("label")))).first()[0]
    predicted = rating_prediction_job(spark, source_dir)
    assert predicted.where(~F.col("predicted").between(1, 5)).isEmpty()
    assert predicted.count() == fb.where(F.col("local") >= "2024-10-01").count()
    error = test.join(predicted, "response_id").agg(
        F.avg(F.abs(F.col("predicted") - F.col("label")))).first()[0]
    assert error <= 0.8 * baseline


@pytest.mark.parametrize("seed", [1, 3, 5])
def test_no_cluster_is_empty(spark, seed):
    # thirteen made-up stores with six different profiles
    rows = [(f"s{i}", (i % 6) / 10, 1 - (i % 6) / 10) for i in range(13)]
    profiles = spark.createDataFrame(rows, "storecode string, day_0 double, type_0 double")
    labels = {r["storecode"]: r["cluster"] for r in store_clustering(profiles, k=6, seed=seed).collect()}
    assert set(labels.values()) == set(range(6))


def test_few_stores_give_fewer_clusters(spark):
    # three made-up store profiles, two of them equal
    rows = [("s1", 0.5, 0.5), ("s2", 0.5, 0.5), ("s3", 0.9, 0.1)]
    profiles = spark.createDataFrame(rows, "storecode string, day_0 double, type_0 double")
    labels = {r["storecode"]: r["cluster"] for r in store_clustering(profiles, k=6).collect()}
    assert labels["s1"] == labels["s2"] != labels["s3"]

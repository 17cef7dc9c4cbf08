"""Store clustering, takings forecast and rating prediction.

All three keep the heavy work in Spark: profiles, histories and medians are
aggregations over the fact, and only model parameters that are bounded by
construction (k centroids of 11 numbers, the trees of a forest) reach the
driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.filters import (
    LOCAL_OFFSET_HOURS, live_checks, local_time, timestamp_literal)
from tallyhouse.plans.feedback import unique_responses
from tallyhouse.plans.sales_reports import fact_rows
from tallyhouse.session import ensure_checkpoint_dir
from tallyhouse.sources import SourceTables

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
TABLE_TYPE_LABELS = ["Dine-in", "Take-away", "Delivery", None]


# Store clustering.

def store_profiles(live: DataFrame, min_checks: int = 20) -> DataFrame:
    """Per store with ``min_checks`` live checks or more: the shares of its checks
    on each weekday (Monday first) and per table type (Dine-in, Take-away,
    Delivery, none)."""
    day = F.rtrim(F.col("weekday"))
    counts = [F.count_if(day == d).alias(f"day_{i}") for i, d in enumerate(WEEKDAYS)]
    counts += [F.count_if(F.col("tabletype").isNull() if t is None else F.col("tabletype") == t)
               .alias(f"type_{i}") for i, t in enumerate(TABLE_TYPE_LABELS)]
    grouped = live.groupBy("storecode").agg(F.count(F.lit(1)).alias("n"), *counts)
    features = [f"day_{i}" for i in range(len(WEEKDAYS))] + \
        [f"type_{i}" for i in range(len(TABLE_TYPE_LABELS))]
    return grouped.where(F.col("n") >= min_checks).select(
        "storecode", *[(F.col(c) / F.col("n")).alias(c) for c in features])


def store_clustering(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster store profiles with k-means (k-means|| start, then Lloyd steps).

    The steps go on until every store is as close to its own cluster's mean
    profile as to any other's. A store moves only to a strictly closer mean,
    and a cluster that runs empty takes the store farthest from its mean; both
    lower the total distance, so the steps end. With fewer distinct profiles
    than ``k`` there are as many clusters as distinct profiles.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    # One row per store, built from a scan of the whole fact: computed once
    # and kept in the shared checkpoint folder for the passes below.
    profiles = profiles.checkpoint()
    features = [c for c in profiles.columns if c != "storecode"]
    k = min(k, profiles.select(*features).distinct().count())
    if k < 2:
        return profiles.select("storecode", F.lit(0).alias("cluster"))
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(profiles)
    start = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(vectors)
    assigned = start.transform(vectors).select("storecode", *features, "cluster").checkpoint()
    while True:
        means = {row["cluster"]: [row[f] for f in features] for row in assigned.groupBy("cluster").agg(
            *[F.avg(f).alias(f) for f in features]).collect()}
        distances = {c: sum((F.col(f) - F.lit(x)) ** 2 for f, x in zip(features, mean))
                     for c, mean in sorted(means.items())}
        judged = assigned.withColumns({
            "_own": F.coalesce(*[F.when(F.col("cluster") == c, d) for c, d in distances.items()]),
            "_best": F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(c).alias("cluster"))
                                           for c, d in distances.items()]))})
        empty = sorted(set(range(k)) - set(means))
        if empty:
            farthest = judged.orderBy(F.col("_own").desc(), "storecode").first()["storecode"]
            moves, target = F.col("storecode") == farthest, F.lit(empty[0])
        else:
            # Differences within rounding errors are ties.
            moves = F.col("_best.distance") < F.col("_own") * (1 - 1e-9)
            target = F.col("_best.cluster")
            if judged.where(moves).isEmpty():
                return assigned.select("storecode", F.col("cluster").cast("int").alias("cluster"))
        assigned = judged.select("storecode", *features, F.when(moves, target).otherwise(
            F.col("cluster")).alias("cluster")).checkpoint()


# Takings forecast.

def daily_takings_history(live: DataFrame, end: date) -> DataFrame:
    """Takings of every store on every day from its first to ``end``, 0 when none.

    The calendar is generated per store (a ``sequence`` of days), so the
    grid grows with stores x days, never with a cross join.
    """
    takings = live.groupBy("storecode", "date").agg(F.sum("totalamount").alias("_amount"))
    days = takings.groupBy("storecode").agg(F.min("date").alias("_first")).select(
        "storecode", F.explode(F.sequence("_first", F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.join(takings, ["storecode", "date"], "left").select(
        "storecode", "date", F.coalesce(F.col("_amount"), F.lit(0)).cast("double").alias("amount"))


def sales_forecast(live: DataFrame, first_day: str = "2024-12-01",
                   last_day: str = "2024-12-31", half_life_weeks: float = 8) -> DataFrame:
    """Forecast each store's daily takings from ``first_day`` to ``last_day``.

    Stores that traded in the month before ``first_day`` are forecast; the
    forecast of a day is the weighted median of the store's takings on the
    same weekday in its whole history (days without checks count 0). A day's
    weight halves with every ``half_life_weeks`` of age, so recent trade
    counts most. Only rows dated before ``first_day`` are read.
    """
    start = date.fromisoformat(first_day)
    end = date.fromisoformat(last_day)
    month_before = (start.replace(day=1) - timedelta(days=1)).replace(day=1)
    trained_on = live.where(F.col("date") < F.lit(start))
    stores = trained_on.where(F.col("date") >= F.lit(month_before)).select("storecode").distinct()
    age = F.datediff(F.lit(start), F.col("date"))
    weight = F.ceil(1_000_000 * F.pow(F.lit(0.5), age / (7 * half_life_weeks))).cast("long")
    profile = daily_takings_history(trained_on, start - timedelta(days=1)).groupBy(
        "storecode", F.dayofweek("date").alias("_dow")).agg(
        F.percentile("amount", F.lit(0.5), weight).alias("_median"))
    days = stores.select("storecode", F.explode(F.sequence(
        F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    joined = days.withColumn("_dow", F.dayofweek("date")).join(profile, ["storecode", "_dow"], "left")
    return joined.select("storecode", "date", F.greatest(
        F.coalesce(F.col("_median"), F.lit(0.0)), F.lit(0.0)).alias("forecast"))


# Rating prediction.

VISIT_MEASURES = ["greet_minutes", "food_minutes", "bill_minutes", "staff_calls", "remade_dishes"]
ZONES = ["indoor", "terrace", "counter", "private"]
# Written when the kitchen's timer was never stopped.
TIMER_NOT_STOPPED = 999


def rating_features(feedback: DataFrame, visits: DataFrame) -> DataFrame:
    """Each response once, with its rating as a number (``label``) and the service
    measures of its visit; a measure that is not known is -1."""
    responses = unique_responses(feedback.select("response_id", "date", "rating")).select(
        "response_id", "date", F.col("rating").try_cast("double").alias("label"))
    known = {name: F.when(F.col(name) != TIMER_NOT_STOPPED, F.col(name)) for name in VISIT_MEASURES}
    zone = F.lower(F.trim("zone"))
    return responses.join(visits, "response_id", "left").select(
        "response_id", "date", "label",
        *[F.coalesce(value, F.lit(-1)).cast("double").alias(name) for name, value in known.items()],
        *[F.coalesce(zone == name, F.lit(False)).cast("double").alias(f"zone_{name}") for name in ZONES])


def rating_prediction(feedback: DataFrame, visits: DataFrame, cutoff_local: str = "2024-10-01 00:00:00",
                      trees: int = 40, depth: int = 6, seed: int = 7,
                      offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Predict the rating of every response given at or after ``cutoff_local``.

    A random forest learns from all earlier rated responses how likely each
    half-star step is after a visit with such service. The prediction is the
    median of these chances, which has the least expected absolute error.
    """
    ensure_checkpoint_dir(feedback.sparkSession)
    rows = rating_features(feedback, visits)
    names = [c for c in rows.columns if c not in ("response_id", "date", "label")]
    # The forest reads its rows many times: keep them in the shared checkpoint folder.
    rows = VectorAssembler(inputCols=names, outputCol="_features").transform(rows).select(
        "response_id", (local_time(F.col("date"), offset_hours) >= timestamp_literal(cutoff_local)).alias("_later"),
        F.round(F.col("label") * 2).alias("_steps"), "_features").checkpoint()
    train = rows.where(~F.col("_later") & F.col("_steps").between(2, 10))
    targets = rows.where("_later")
    if train.isEmpty():
        return targets.select("response_id", F.lit(3.0).alias("predicted"))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_steps", numTrees=trees,
                                    maxDepth=depth, seed=seed).fit(train)
    chances = vector_to_array(F.col("probability"))
    up_to = F.transform(F.sequence(F.lit(1), F.size(chances)), lambda n: F.aggregate(
        F.slice(chances, 1, n), F.lit(0.0), lambda total, chance: total + chance))
    median = F.size(F.filter(up_to, lambda chance: chance < 0.5)) / 2
    return forest.transform(targets).select(
        "response_id", F.least(F.greatest(median, F.lit(1.0)), F.lit(5.0)).alias("predicted"))


# Jobs over a source folder.

def store_clustering_job(spark: SparkSession, source_dir: str, k: int = 6,
                         fact_path: str | None = None) -> DataFrame:
    live = live_checks(fact_rows(spark, source_dir, fact_path=fact_path))
    return store_clustering(store_profiles(live), k)


def sales_forecast_job(spark: SparkSession, source_dir: str,
                       fact_path: str | None = None) -> DataFrame:
    return sales_forecast(live_checks(fact_rows(spark, source_dir, fact_path=fact_path)))


def rating_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return rating_prediction(src.feedback, src.visits)

"""Streaming partner scores and hourly feedback counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import parse_rating
from tallyhouse.operators.filters import (
    DEFAULT_FEEDBACK_SINCE, LOCAL_OFFSET_HOURS, completed_dine_in, feedback_since, local_time)
from tallyhouse.operators.upsert import KeyedTable
from tallyhouse.plans.feedback import STAR_COLUMNS, clean_partner_code
from tallyhouse.plans.loads import partner_scores_table
from tallyhouse.schemas import PARTNER_SCORES_KEY, schema_of
from tallyhouse.streaming.common import floor_to_minutes, start_upsert_stream, utc_instant


def partner_score_totals(feedback: DataFrame, since_local: str = DEFAULT_FEEDBACK_SINCE,
                         offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Running sums behind the partner scores, one row per score key.

    Each response counts once however late a copy arrives: the ids of
    counted responses stay in the (RocksDB) state. The state keeps the exact
    sum and count of ratings, so every update recomputes the rounded mean
    from exact totals.
    """
    kept = feedback_since(completed_dine_in(feedback), since_local, offset_hours) \
        .where(F.col("store_code").isNotNull()).dropDuplicates(["response_id"])
    local = local_time(F.col("date"), offset_hours)
    rating = F.col("rating")
    return kept.groupBy(
        F.month(local).cast("string").alias("result_month"),
        F.year(local).cast("string").alias("result_year"),
        "store_code",
        clean_partner_code(F.col("partner_code")).alias("partner_code"),
    ).agg(
        F.sum(parse_rating(rating)).alias("rating_sum"),
        F.count(rating).alias("rated"),
        *[F.count_if(rating == str(5 - i)).alias(name) for i, name in enumerate(STAR_COLUMNS)])


def scores_from_totals(totals: DataFrame) -> DataFrame:
    """Score rows from running totals: the mean is rounded once, halves up."""
    p_score = F.try_divide(F.col("rating_sum"), F.col("rated")).cast("decimal(5,2)")
    return totals.select(*PARTNER_SCORES_KEY, p_score.alias("p_score"), *STAR_COLUMNS)


def start_partner_scores_stream(feedback_stream: DataFrame, table_path: str,
                                checkpoint_path: str, trigger: dict | None = None,
                                since_local: str = DEFAULT_FEEDBACK_SINCE) -> StreamingQuery:
    """Keep the keyed score table current as responses land."""
    spark = feedback_stream.sparkSession
    table = partner_scores_table(spark, table_path)
    return start_upsert_stream(partner_score_totals(feedback_stream, since_local), table,
                               "partner_scores", checkpoint_path, scores_from_totals,
                               trigger=trigger)


HOURLY = schema_of("store_code string, hour_start timestamp_ntz, responses bigint, "
                 "rated bigint, month date")


def store_feedback_hourly(feedback: DataFrame, max_delay_hours: int = 48,
                          offset_hours: int = LOCAL_OFFSET_HOURS,
                          watermark: str | None = None) -> DataFrame:
    """Responses per store and local hour, counting those that landed within
    ``max_delay_hours`` of being given, each response once.

    With ``watermark`` (for example ``"48 hours"``) on a source that lands
    rows in arrival order, Spark drops rows and state older than that; the
    default keeps all state so that no out-of-order row is lost.
    """
    on_time = feedback.where(
        F.col("received_at") <= F.col("date") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS"))
    hour_start = floor_to_minutes(local_time(F.col("date"), offset_hours), 60)
    keyed = on_time.withColumn("hour_start", hour_start)
    if watermark:
        keyed = keyed.withColumn("_event", utc_instant(F.col("hour_start"))) \
            .withWatermark("_event", watermark).dropDuplicatesWithinWatermark(["response_id"])
        group = ["store_code", "_event", "hour_start"]
    else:
        keyed = keyed.dropDuplicates(["response_id"])
        group = ["store_code", "hour_start"]
    counts = keyed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("responses"), F.count("rating").alias("rated"))
    return counts.select("store_code", "hour_start", "responses", "rated",
                         F.trunc(F.to_date(F.col("hour_start")), "month").alias("month"))


def start_store_feedback_hourly_stream(feedback_stream: DataFrame, table_path: str,
                                       checkpoint_path: str, trigger: dict | None = None,
                                       watermark: str | None = None) -> StreamingQuery:
    spark = feedback_stream.sparkSession
    table = KeyedTable(spark, table_path, HOURLY, ["store_code", "hour_start"], ["month"],
                       null_keys="equal")
    return start_upsert_stream(store_feedback_hourly(feedback_stream, watermark=watermark),
                               table, "store_feedback_hourly", checkpoint_path,
                               trigger=trigger)

"""Guest feedback: partner scores and feedback reports.

The partner score is the mean rating and the five star counts of completed
dine-in feedback per local month, store and partner. Feedback timestamps are
stored seven hours behind local time, so the month is taken from the shifted
time while the cutoff is applied to the stored column (the literal is
shifted instead), which keeps it a pushed Parquet filter.

The grouping is one hash aggregation with a map-side partial step; a store
or partner holding a large share of the responses is combined per map task
before the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import exact_mean, month_start, parse_rating
from tallyhouse.operators.filters import (
    DEFAULT_FEEDBACK_SINCE, DEFAULT_SALES_SINCE, LOCAL_OFFSET_HOURS, completed_dine_in,
    feedback_since, is_live, local_time)
from tallyhouse.operators.keys import duplicate_keys, one_row_per_key
from tallyhouse.operators.quarantine import rule_violations
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans.tables import partner_scores_table
from tallyhouse.plans.sales_reports import fact_rows
from tallyhouse.schemas import PARTNER_SCORES_KEY
from tallyhouse.session import new_run_folder
from tallyhouse.sources import SourceTables

STAR_COLUMNS = ["five_star", "four_star", "three_star", "two_star", "one_star"]
UNKNOWN_PARTNER = "Unknown"


def clean_partner_code(code: Column) -> Column:
    """Partner code trimmed of spaces; NULL becomes ``Unknown``, ``''`` stays."""
    return F.coalesce(F.trim(code), F.lit(UNKNOWN_PARTNER))


def score_measures(rating: Column) -> list[Column]:
    """p_score (exact mean, rounded once) and the five star counts.

    The mean reads ratings as decimals (``'4.5'`` counts); the stars compare
    the text, so ``'4.5'`` and ``'5.0'`` count toward no star. Counts are
    never NULL.
    """
    stars = [F.count_if(rating == str(5 - i)).alias(name)
             for i, name in enumerate(STAR_COLUMNS)]
    return [exact_mean(parse_rating(rating)).alias("p_score"), *stars]


def scored_feedback(feedback: DataFrame, since_local: str = DEFAULT_FEEDBACK_SINCE,
                    offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Completed dine-in feedback since the local cutoff, with local month and year."""
    kept = feedback_since(completed_dine_in(feedback), since_local, offset_hours)
    local = local_time(F.col("date"), offset_hours)
    return kept.select(
        F.month(local).cast("string").alias("result_month"),
        F.year(local).cast("string").alias("result_year"),
        "store_code", "partner_code", "rating")


def partner_scores(feedback: DataFrame, since_local: str = DEFAULT_FEEDBACK_SINCE,
                   offset_hours: int = LOCAL_OFFSET_HOURS,
                   merge_partner_variants: bool = False) -> DataFrame:
    """Monthly partner scores.

    By default the groups are the raw partner codes, and the output code is
    cleaned afterwards, so ``'P1'`` and ``' P1 '`` give two rows with one
    output key (which a keyed load rejects). With ``merge_partner_variants``
    the code is cleaned before grouping and rows without a store are left
    out, so every output key occurs once.
    """
    scored = scored_feedback(feedback, since_local, offset_hours)
    if merge_partner_variants:
        scored = scored.where(F.col("store_code").isNotNull()).withColumn(
            "partner_code", clean_partner_code(F.col("partner_code")))
    grouped = scored.groupBy("result_month", "result_year", "store_code", "partner_code") \
        .agg(*score_measures(F.col("rating")))
    return grouped.select(
        "result_month", "result_year", "store_code",
        clean_partner_code(F.col("partner_code")).alias("partner_code"),
        "p_score", *STAR_COLUMNS)


def partner_scores_key_check(scores: DataFrame) -> DataFrame:
    """Output keys produced by several raw groups (they would abort the load)."""
    return duplicate_keys(scores.select(*PARTNER_SCORES_KEY), PARTNER_SCORES_KEY)


def unique_responses(feedback: DataFrame) -> DataFrame:
    """Each response once; repeated rows of a response are exact copies."""
    return one_row_per_key(feedback, ["response_id"])


def feedback_rules(feedback: DataFrame, stores: DataFrame) -> tuple[DataFrame, dict]:
    """Per response: its row count, store match and rating, with the rules."""
    per_response = feedback.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.any_value("store_code").alias("store_code"),
        F.any_value("rating").alias("rating"))
    known = stores.select(F.col("storecode").alias("store_code"),
                          F.lit(True).alias("_known_store"))
    flagged = per_response.join(known, "store_code", "left")
    rating = F.col("rating")
    readable = rating.rlike(r"^[0-9]+(\.[0-9]+)?$") & rating.try_cast("double").between(1, 5)
    rules = {
        "repeat": F.col("_rows") > 1,
        "no_store": F.col("store_code").isNull(),
        "unknown_store": F.col("store_code").isNotNull() & F.col("_known_store").isNull(),
        "bad_rating": rating.isNotNull() & ~F.coalesce(readable, F.lit(False)),
    }
    return flagged, rules


def feedback_validation(feedback: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per response and failed rule (repeat, no_store, unknown_store,
    bad_rating)."""
    flagged, rules = feedback_rules(feedback, stores)
    return rule_violations(flagged, rules, ["response_id"])


def late_feedback(feedback: DataFrame, min_days: int = 7) -> DataFrame:
    """Responses that landed ``min_days`` or more after they were given."""
    lag = F.col("received_at") - F.col("date")
    # Copies are equal in all columns, so they can be filtered before they are merged.
    late = unique_responses(feedback.where(
        F.col("received_at") >= F.col("date") + F.expr(f"INTERVAL {int(min_days)} DAYS")))
    return late.select("response_id", "store_code", "date", "received_at",
                       F.extract(F.lit("DAY"), lag).cast("int").alias("lag_days"))


def score_month(df: DataFrame) -> DataFrame:
    """First day of the score's local month."""
    return df.withColumn("month", F.make_date(
        F.col("result_year").cast("int"), F.col("result_month").cast("int"), F.lit(1)))


def partner_score_trend(merged_scores: DataFrame) -> DataFrame:
    """Each partner's score with the previous calendar month's and the change."""
    scores = score_month(merged_scores).select("store_code", "partner_code", "month", "p_score")
    previous = scores.select(
        "store_code", "partner_code", F.add_months(F.col("month"), 1).alias("month"),
        F.col("p_score").alias("prev_p_score"))
    joined = scores.join(previous, ["store_code", "partner_code", "month"], "left")
    return joined.withColumn(
        "delta", (F.col("p_score") - F.col("prev_p_score")).cast("decimal(6,2)"))


def store_feedback_monthly(feedback: DataFrame, since_local: str = DEFAULT_FEEDBACK_SINCE,
                           offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    kept = unique_responses(feedback_since(completed_dine_in(feedback), since_local,
                                           offset_hours).where(F.col("store_code").isNotNull()))
    rating = parse_rating(F.col("rating")).cast("double")
    monthly = kept.withColumn("month", month_start(local_time(F.col("date"), offset_hours)))
    return monthly.groupBy("store_code", "month").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("rating").alias("rated"),
        F.avg(rating).alias("avg_rating"),
        F.count_if(rating <= 2).alias("low"))


def low_rating_words(feedback: DataFrame) -> DataFrame:
    """Per word of the comments: how many responses hold it, how many of them rate
    2 or less, and how much more often than among all responses (``lift``).

    Letter case never matters, accents do. The words are counted with a map-side
    partial step, so a word in most comments is combined before the shuffle.
    """
    rated = unique_responses(feedback.select("response_id", "comment", "rating").where(
        F.col("comment").isNotNull() & F.col("rating").try_cast("double").isNotNull())).select(
        "comment", (F.col("rating").try_cast("double") <= 2).alias("low"))
    everything = rated.agg(F.count(F.lit(1)).alias("n"), F.count_if("low").alias("low")).first()
    words = F.regexp_extract_all("comment", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    counted = rated.select("low", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("responses"), F.count_if("low").alias("low"))
    usual = F.lit(everything["low"] / everything["n"] if everything["low"] else None).cast("double")
    return counted.select("word", "responses", "low",
                          (F.col("low") / F.col("responses") / usual).alias("lift"))


def partner_leaderboard(merged_scores: DataFrame, n: int = 10,
                        min_ratings: int = 5) -> DataFrame:
    rated = score_month(merged_scores).withColumn(
        "ratings", sum(F.col(c) for c in STAR_COLUMNS).cast("bigint")
    ).where(F.col("ratings") >= min_ratings)
    order = [F.col("p_score").desc_nulls_last(), F.col("ratings").desc(),
             F.col("store_code").asc(), F.col("partner_code").asc()]
    return top_n(rated, ["month"], order, n).select(
        "month", "rank", "store_code", "partner_code", "p_score", "ratings")


def feedback_status_channel_mix(feedback: DataFrame,
                                offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    responses = unique_responses(feedback).withColumn(
        "month", month_start(local_time(F.col("date"), offset_hours)))
    return responses.groupBy("month", "status", "channel").agg(
        F.count(F.lit(1)).alias("responses"))


def checks_by_feedback_id(fact: DataFrame) -> DataFrame:
    """Fact rows per feedback id: number of checks and their takings."""
    return fact.where(F.col("feedback_id").isNotNull()).groupBy("feedback_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum("totalamount").cast("decimal(38,2)").alias("totalamount"))


def feedback_check_link(feedback: DataFrame, fact: DataFrame) -> DataFrame:
    """Each response with an order reference and the checks of that order."""
    refs = unique_responses(feedback.where(F.col("order_ref").isNotNull())).select(
        "response_id", "order_ref")
    linked = refs.join(checks_by_feedback_id(fact).withColumnRenamed("feedback_id", "order_ref"),
                       "order_ref", "left")
    return linked.select("response_id", "order_ref",
                         F.coalesce(F.col("checks"), F.lit(0)).alias("checks"),
                         "totalamount")


def response_references(feedback: DataFrame) -> DataFrame:
    """Distinct (order_ref, response_id) pairs of responses with a reference."""
    return feedback.where(F.col("order_ref").isNotNull()).select(
        "order_ref", "response_id").distinct()


def response_rate_by_store(feedback: DataFrame, live: DataFrame) -> DataFrame:
    monthly = live.withColumn("month", month_start(F.col("date")))
    checks = monthly.groupBy("storecode", "month").agg(F.count(F.lit(1)).alias("checks"))
    ids = monthly.where(F.col("feedback_id").isNotNull()).select(
        "storecode", "month", F.col("feedback_id").alias("order_ref")).distinct()
    responses = ids.join(response_references(feedback), "order_ref").groupBy(
        "storecode", "month").agg(F.countDistinct("response_id").alias("responses"))
    joined = checks.join(responses, ["storecode", "month"], "left")
    responses_col = F.coalesce(F.col("responses"), F.lit(0))
    return joined.select("storecode", "month", "checks", responses_col.alias("responses"),
                         (responses_col / F.col("checks")).alias("rate"))


def rating_by_nationality(feedback: DataFrame, live: DataFrame) -> DataFrame:
    ids = live.where(F.col("feedback_id").isNotNull()).select(
        F.col("feedback_id").alias("order_ref"), "nationality").distinct()
    ratings = unique_responses(feedback.where(F.col("order_ref").isNotNull())).select(
        "order_ref", "response_id", F.col("rating").try_cast("double").alias("rating"))
    linked = ids.join(ratings, "order_ref").select(
        "nationality", "response_id", "rating").dropDuplicates(["nationality", "response_id"])
    return linked.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("rating").alias("avg_rating"))


# Jobs over a source folder.

def partner_scores_job(spark: SparkSession, source_dir: str,
                       since_local: str = DEFAULT_FEEDBACK_SINCE) -> DataFrame:
    return partner_scores(SourceTables(spark, source_dir).feedback, since_local)


def partner_scores_merged_partners_job(spark: SparkSession, source_dir: str,
                                       since_local: str = DEFAULT_FEEDBACK_SINCE,
                                       table_path: str | None = None) -> DataFrame:
    """Merged-partner scores, upserted into the keyed score table at
    ``table_path`` (default: a new table below the shared folder); returns
    the table."""
    scores = merged_partner_scores(spark, source_dir, since_local)
    table = partner_scores_table(spark, table_path or new_run_folder(spark, "partner_scores"))
    table.upsert(scores)
    return table.read()


def merged_partner_scores(spark: SparkSession, source_dir: str,
                          since_local: str = DEFAULT_FEEDBACK_SINCE) -> DataFrame:
    """Merged-partner scores over a source folder, without loading them."""
    return partner_scores(SourceTables(spark, source_dir).feedback, since_local,
                          merge_partner_variants=True)


def partner_scores_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return partner_scores_key_check(partner_scores_job(spark, source_dir))


def feedback_dedup_job(spark: SparkSession, source_dir: str,
                       output_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write each response once to ``output_path`` (default: a new folder
    below the shared folder) and return the written table. An existing table
    is kept unless ``mode`` says otherwise."""
    clean = unique_responses(SourceTables(spark, source_dir).feedback)
    output_path = output_path or new_run_folder(spark, "feedback_clean")
    clean.write.mode(mode).parquet(output_path)
    return spark.read.schema(clean.schema).parquet(output_path)


def feedback_validation_job(spark: SparkSession, source_dir: str,
                            quarantine_path: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Write the quarantined responses (one row per response and failed rule)
    to a side table (default: a new folder below the shared folder) and
    return it."""
    src = SourceTables(spark, source_dir)
    violations = feedback_validation(src.feedback, src.stores)
    quarantine_path = quarantine_path or new_run_folder(spark, "feedback_quarantine")
    violations.write.mode(mode).parquet(quarantine_path)
    return spark.read.schema(violations.schema).parquet(quarantine_path)


def late_feedback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_feedback(SourceTables(spark, source_dir).feedback)


def partner_score_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return partner_score_trend(merged_partner_scores(spark, source_dir))


def store_feedback_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_feedback_monthly(SourceTables(spark, source_dir).feedback)


def partner_leaderboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return partner_leaderboard(merged_partner_scores(spark, source_dir))


def feedback_status_channel_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedback_status_channel_mix(SourceTables(spark, source_dir).feedback)


def feedback_check_link_job(spark: SparkSession, source_dir: str,
                            since: str = DEFAULT_SALES_SINCE,
                            fact_path: str | None = None) -> DataFrame:
    fact = fact_rows(spark, source_dir, since, fact_path)
    return feedback_check_link(SourceTables(spark, source_dir).feedback, fact)


def response_rate_by_store_job(spark: SparkSession, source_dir: str,
                               since: str = DEFAULT_SALES_SINCE,
                               fact_path: str | None = None) -> DataFrame:
    live = fact_rows(spark, source_dir, since, fact_path).where(is_live())
    return response_rate_by_store(SourceTables(spark, source_dir).feedback, live)


def rating_by_nationality_job(spark: SparkSession, source_dir: str,
                              since: str = DEFAULT_SALES_SINCE,
                              fact_path: str | None = None) -> DataFrame:
    live = fact_rows(spark, source_dir, since, fact_path).where(is_live())
    return rating_by_nationality(SourceTables(spark, source_dir).feedback, live)


def low_rating_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return low_rating_words(SourceTables(spark, source_dir).feedback)

"""Streaming sales fact and fifteen-minute check windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.filters import DEFAULT_SALES_SINCE, sales_since
from tallyhouse.operators.keys import latest_per_key
from tallyhouse.operators.upsert import KeyedTable
from tallyhouse.plans.loads import sales_fact_table
from tallyhouse.plans.sales import CHECK_KEY, sales_fact
from tallyhouse.schemas import schema_of
from tallyhouse.sources import SourceTables
from tallyhouse.streaming.common import floor_to_minutes, start_upsert_stream


def fact_of_checks(checks: DataFrame, src: SourceTables,
                   since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Sales fact rows of one micro-batch of checks.

    A check delivered twice keeps its latest version; only the days that hold
    such a check are searched for it, so that other rows are not shuffled
    whole. The large lookups (item lines, order lines) are read only for the
    business dates present in the batch: the short list of dates becomes a
    pushed-down filter, so a micro-batch costs in proportion to its days, not
    to the whole history.
    """
    recent = sales_since(checks, since)
    copies = recent.groupBy(*CHECK_KEY).count().groupBy("date").agg(F.max("count")).collect()
    days, repeated = [r[0] for r in copies], [r[0] for r in copies if r[1] > 1]
    batch = recent
    if repeated:
        has_copies = F.col("date").isin(repeated)
        batch = recent.where(~has_copies).unionByName(
            latest_per_key(recent.where(has_copies), CHECK_KEY, ["update"]))

    def same_days(df: DataFrame) -> DataFrame:
        return df.where(F.col("date").isin(days))

    return sales_fact(batch, same_days(src.check_lines), same_days(src.order_lines),
                      src.stores, src.guest_attributes, src.seats, since=since)


def start_sales_fact_stream(checks_stream: DataFrame, source_dir: str, table_path: str,
                            checkpoint_path: str, trigger: dict | None = None,
                            since: str = DEFAULT_SALES_SINCE) -> StreamingQuery:
    """Maintain the sales fact table as checks land, late checks included.

    Every micro-batch is upserted by id, so a late or re-sent check replaces
    only its own row, and only if the table holds no newer version of it.
    """
    spark = checks_stream.sparkSession
    src = SourceTables(spark, source_dir)
    table = sales_fact_table(spark, table_path, newest_by="updated_at")
    return start_upsert_stream(checks_stream, table, "sales_fact", checkpoint_path,
                               lambda batch: fact_of_checks(batch, src, since),
                               output_mode="append", trigger=trigger)


CHECK_WINDOWS = schema_of("storecode string, window_start timestamp_ntz, checks bigint, "
                        "totalamount decimal(38,2), month date")


def check_windows(checks: DataFrame, minutes: int = 15) -> DataFrame:
    """Checks and takings per store and ``minutes``-long window of last update.

    Every check counts however late it arrives, so no watermark is set and
    the running totals of all windows stay in the state store. A check
    without an update time counts in a window of its own (NULL).
    """
    start = floor_to_minutes(F.col("update"), minutes)
    counts = checks.groupBy("storecode", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum("totalamount").cast("decimal(38,2)").alias("totalamount"))
    return counts.withColumn("month", F.trunc(F.to_date(F.col("window_start")), "month"))


def start_check_windows_stream(checks_stream: DataFrame, table_path: str,
                               checkpoint_path: str, trigger: dict | None = None,
                               minutes: int = 15) -> StreamingQuery:
    spark = checks_stream.sparkSession
    # A month of fifteen-minute windows is a few million rows even for a
    # large chain, so the table is partitioned by month.
    table = KeyedTable(spark, table_path, CHECK_WINDOWS, ["storecode", "window_start"],
                       ["month"], null_keys="equal")
    return start_upsert_stream(check_windows(checks_stream, minutes), table,
                               "check_windows", checkpoint_path, trigger=trigger)

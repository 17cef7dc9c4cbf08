"""Days on which a store's usual takings changed for good, such as after a refit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.filters import DEFAULT_SALES_SINCE, live_checks, sales_since
from tallyhouse.sources import SourceTables


def best_cuts(takings: np.ndarray, shortest: int = 28, penalty: float = 40.0) -> list[int]:
    """The first days of all periods but the first, in the cheapest division of a row of days.

    A period costs the squared differences from its mean for each weekday, a cut
    ``penalty`` times half the mean squared change from week to week. The cheapest
    division up to each day is built from those up to earlier days.
    """
    days = len(takings)
    if days < 2 * shortest:
        return []
    price = penalty * np.mean((takings[7:] - takings[:-7]) ** 2) / 2
    values = takings - takings.mean()
    weekday = np.arange(days)[:, None] % 7 == np.arange(7)
    sums, squares, counts = (np.vstack([np.zeros(7), np.cumsum(weekday * column[:, None], axis=0)])
                             for column in (values, values ** 2, np.ones(days)))
    cost, last = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    cost[0] = -price
    for end in range(shortest, days + 1):
        start = np.arange(end - shortest + 1)
        each = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(counts[end] - counts[start], 1)
        whole = cost[start] + each.sum(axis=1) + price
        last[end] = whole.argmin()
        cost[end] = whole[last[end]]
    cuts = [last[days]]
    while cuts[-1]:
        cuts.append(last[cuts[-1]])
    return [int(cut) for cut in cuts[-2::-1]]


def daily_takings(checks: DataFrame, since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Takings of every store on every day from its first live check to the chain's last; 0 without checks."""
    sold = live_checks(sales_since(checks, since)).groupBy("storecode", F.to_date("date", "yyyyMMdd").alias("day")).agg(
        F.coalesce(F.sum("totalamount"), F.lit(0)).cast("double").alias("takings"))
    end = sold.agg(F.max("day")).first()[0]
    days = sold.groupBy("storecode").agg(F.min("day").alias("first")).select(
        "storecode", F.explode(F.sequence("first", F.lit(end).cast("date"))).alias("day"))
    return days.join(sold, ["storecode", "day"], "left").fillna(0.0, "takings")


def store_level_shifts(takings: DataFrame) -> DataFrame:
    """One row per shift, with the mean daily takings of the periods before and after it.

    A store's days are one group, which the calendar bounds.
    """
    def shifts(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("day", ignore_index=True)
        cuts = best_cuts(store["takings"].to_numpy())
        means = [part.mean() for part in np.split(store["takings"].to_numpy(), cuts)]
        return pd.DataFrame({"storecode": store["storecode"][cuts], "shifted_on": store["day"][cuts],
                             "usual_before": means[:-1], "usual_after": means[1:]})

    return takings.groupBy("storecode").applyInPandas(
        shifts, "storecode string, shifted_on date, usual_before double, usual_after double")


def store_level_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_level_shifts(daily_takings(SourceTables(spark, source_dir).pos_checks))

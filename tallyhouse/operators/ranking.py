"""Top-k and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of every group by ``order``, numbered 1..n.

    The filter on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``n`` rows per
    group.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def competition_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                     rank_col: str = "rank") -> DataFrame:
    """Rank 1 + number of rows of the group ordered strictly before (ties share)."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window).cast("int"))

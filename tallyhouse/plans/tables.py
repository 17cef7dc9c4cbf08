"""The keyed tables the loads write: the sales fact, the partner scores and the latest roster."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.operators.upsert import KeyedTable
from tallyhouse.schemas import (
    LATEST_ROSTER, PARTNER_SCORES, PARTNER_SCORES_KEY, PARTNER_SCORES_MEASURES, SALES_FACT, SALES_FACT_KEY)


def sales_fact_table(spark: SparkSession, path: str, newest_by: str | None = None) -> KeyedTable:
    """The sales fact table: keyed by id, partitioned by business date."""
    return KeyedTable(spark, path, SALES_FACT, SALES_FACT_KEY, ["date"], newest_by=newest_by)


def partner_scores_table(spark: SparkSession, path: str,
                         null_keys: str = "reject") -> KeyedTable:
    """The score table: the six measures are updated per four-column key."""
    return KeyedTable(spark, path, PARTNER_SCORES, PARTNER_SCORES_KEY,
                      ["result_year", "result_month"],
                      update_cols=PARTNER_SCORES_MEASURES, null_keys=null_keys)


def latest_roster_table(spark: SparkSession, path: str) -> KeyedTable:
    """The latest record of every employee, keyed by code; too small to partition."""
    return KeyedTable(spark, path, LATEST_ROSTER, ["EmployeeCode"], [])

"""Streaming roster: the latest record of every employee as export pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.employees import DEFAULT_AS_OF, ROSTER_FIELDS, employee_roster
from tallyhouse.plans.tables import latest_roster_table
from tallyhouse.sources import employee_records
from tallyhouse.streaming.common import start_upsert_stream

def latest_records(pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest record per employee (by exported_at, page_id, ord), kept in state.

    Failed pages carry no records and drop out in the parse. A page that
    lands late with an older export time never replaces a newer record.
    """
    roster = employee_roster(employee_records(pages), as_of).where(
        F.col("EmployeeCode").isNotNull())
    others = [c for c in roster.columns if c != "EmployeeCode"]
    latest = roster.groupBy("EmployeeCode").agg(
        F.max_by(F.struct(*others), F.struct("exported_at", "page_id", "ord")).alias("r"))
    return latest.select("r.export_id", "EmployeeCode",
                         *[f"r.{c}" for c in ROSTER_FIELDS if c != "EmployeeCode"],
                         "r.exported_at")


def start_roster_stream(pages_stream: DataFrame, table_path: str, checkpoint_path: str,
                        trigger: dict | None = None, as_of: str = DEFAULT_AS_OF) -> StreamingQuery:
    """Upsert the latest version of every employee into a table keyed by code."""
    table = latest_roster_table(pages_stream.sparkSession, table_path)
    return start_upsert_stream(latest_records(pages_stream, as_of), table, "roster",
                               checkpoint_path, trigger=trigger)

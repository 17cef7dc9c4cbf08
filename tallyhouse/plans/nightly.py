"""One nightly run that brings the three loaded tables up to date and reports what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.filters import DEFAULT_SALES_SINCE
from tallyhouse.operators.upsert import KeyedTable
from tallyhouse.plans.employees import employee_latest_version, roster_from
from tallyhouse.plans.feedback import partner_scores
from tallyhouse.plans.sales import sales_fact_from
from tallyhouse.plans.tables import latest_roster_table, partner_scores_table, sales_fact_table
from tallyhouse.sources import SourceTables


def upsert_changes(table: KeyedTable, rows: DataFrame) -> tuple[int, int, int]:
    """Upsert only those ``rows`` that are new or differ from the table's.

    Returns how many keys were inserted, updated and left unchanged; keys of the
    table that ``rows`` lack count as unchanged. Partitions without a change are
    not rewritten. A load that stopped earlier is finished first.
    """
    table.resume()
    held = table.read()
    others = F.struct(*[c for c in held.columns if c not in table.keys])
    compared = table.conform(rows).join(held.select(*table.keys, others.alias("_held")), table.keys, "left")
    changed = compared.where(F.col("_held").isNull() | ~F.col("_held").eqNullSafe(others)) \
        .withColumn("_new", F.col("_held").isNull()).drop("_held").persist()
    try:
        inserted, updated = changed.agg(
            F.count_if("_new"), F.count_if(~F.col("_new"))).first()
        unchanged = held.count() - updated
        if inserted or updated:
            table.upsert(changed.drop("_new"))
    finally:
        changed.unpersist()
    return inserted, updated, unchanged


def nightly_refresh(spark: SparkSession, tables_path: str, src: SourceTables,
                    since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Refresh the sales fact, partner scores and employee roster below ``tables_path``.

    Returns one row per table with its ``inserted``, ``updated`` and ``unchanged``
    keys. A run that broke off can be repeated: tables it had finished report no
    change, the others are completed. ``since`` limits the business days whose
    checks are derived again.
    """
    batches = {
        "sales_fact": (sales_fact_table, sales_fact_from(src, since)),
        "partner_scores": (partner_scores_table, partner_scores(src.feedback, merge_partner_variants=True)),
        "employee_roster": (latest_roster_table, employee_latest_version(roster_from(src))),
    }
    report = [(name, *upsert_changes(open_table(spark, f"{tables_path}/{name}"), rows))
              for name, (open_table, rows) in batches.items()]
    return spark.createDataFrame(
        report, "table_name string, inserted bigint, updated bigint, unchanged bigint")

"""Employee roster from HR export pages (or landed export files).

Each monthly export lands as pages whose payload is a JSON array of
employee objects. The roster splits the alternative-language name into last
name (first piece) and first name (last piece), parses the resignation date
and flags who is active as of a given time. Everything up to the roster is
a narrow projection of the pages (no shuffle); the "latest" views keep one
row per employee with a partial aggregation (``max_by``), and the history
uses windows over one employee's exports, which are few.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import parse_iso_timestamp
from tallyhouse.operators.filters import timestamp_literal
from tallyhouse.operators.keys import latest_per_key
from tallyhouse.schemas import EMPLOYEE_FIELDS
from tallyhouse.sources import SourceTables, employee_records, successful_pages

DEFAULT_AS_OF = "2025-01-01 00:00:00"

ROSTER_FIELDS = [
    "EmployeeCode", "AltLangName", "FirstName", "LastName", "CreateOn", "UpdateOn",
    "AddressLine1", "Age", "BirthDate", "BirthPlace", "DateJoin", "DateResign",
    "DepartmentCode", "DesignationCode", "Email", "NationalityCode", "TelephoneNo",
    "Gender", "OFR10", "Active",
]


def split_name(name: Column) -> tuple[Column, Column]:
    """(LastName, FirstName): first and last piece of the name split at every
    single space, empty pieces kept and nothing trimmed. One piece leaves the
    first name empty; NULL leaves both empty."""
    pieces = F.split(F.coalesce(name, F.lit("")), " ", -1)
    last_name = F.element_at(pieces, 1)
    first_name = F.when(F.size(pieces) >= 2, F.element_at(pieces, -1)).otherwise(F.lit(""))
    return last_name, first_name


def active_flag(resigned: Column, as_of: str | datetime) -> Column:
    """``No`` when the resignation is at or before ``as_of``, else ``Yes``."""
    return F.when(resigned <= timestamp_literal(as_of), F.lit("No")).otherwise(F.lit("Yes"))


def employee_roster(records: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every parsed record with split names, parsed DateResign and Active.

    No record is dropped. DateJoin plays no part in the flag.
    """
    last_name, first_name = split_name(F.col("AltLangName"))
    resigned = parse_iso_timestamp(F.col("DateResign"), "DateResign")
    # records from export pages carry their page context; records read from
    # landed files do not
    context = [c for c in ("export_id", "page_id", "ord") if c in records.columns]
    extra = [c for c in ("exported_at",) if c in records.columns]
    enriched = records.withColumns({
        "FirstName": first_name, "LastName": last_name, "DateResign": resigned})
    enriched = enriched.withColumn("Active", active_flag(F.col("DateResign"), as_of))
    return enriched.select(*context, *ROSTER_FIELDS, *extra)


def latest_export_date(pages: DataFrame) -> DataFrame:
    """One row: the latest calendar date of a successful page."""
    return successful_pages(pages).agg(
        F.max(F.to_date(F.col("exported_at"))).alias("_export_date"))


def employee_roster_latest(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """Employees of the most recent export, one row each (largest page_id, ord)."""
    latest = latest_export_date(pages)
    current = roster.where(F.col("EmployeeCode").isNotNull()).withColumn(
        "_export_date", F.to_date(F.col("exported_at"))).join(
        F.broadcast(latest), "_export_date")
    chosen = latest_per_key(current.drop("_export_date", "exported_at"),
                            ["EmployeeCode"], ["page_id", "ord"])
    return chosen.select("export_id", *ROSTER_FIELDS)


def employee_latest_version(roster: DataFrame) -> DataFrame:
    """Latest record of every employee ever exported (by exported_at, page_id, ord)."""
    chosen = latest_per_key(roster.where(F.col("EmployeeCode").isNotNull()),
                            ["EmployeeCode"], ["exported_at", "page_id", "ord"])
    return chosen.select("export_id", *ROSTER_FIELDS, "exported_at")


def export_dates(pages: DataFrame) -> DataFrame:
    """Date of each export: the calendar date of its earliest successful page."""
    return successful_pages(pages).groupBy("export_id").agg(
        F.to_date(F.min("exported_at")).alias("export_date"))


def employee_history(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Department and designation validity periods per employee.

    Consecutive exports with equal codes (NULL equal to NULL) form one run;
    a run is valid from its first export's date to the date of the export
    starting the next run.
    """
    per_export = latest_per_key(
        records.where(F.col("EmployeeCode").isNotNull()).select(
            "EmployeeCode", "export_id", "page_id", "ord", "DepartmentCode",
            "DesignationCode"),
        ["EmployeeCode", "export_id"], ["page_id", "ord"])
    dated = per_export.join(export_dates(pages), "export_id")
    by_date = Window.partitionBy("EmployeeCode").orderBy("export_date", "export_id")
    changed = ~(F.lag("DepartmentCode").over(by_date).eqNullSafe(F.col("DepartmentCode"))
                & F.lag("DesignationCode").over(by_date).eqNullSafe(F.col("DesignationCode")))
    first = F.row_number().over(by_date) == 1
    runs = dated.withColumn("_starts", (first | changed).cast("int")).withColumn(
        "_run", F.sum("_starts").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy("EmployeeCode", "_run").agg(
        F.min_by("DepartmentCode", "export_date").alias("DepartmentCode"),
        F.min_by("DesignationCode", "export_date").alias("DesignationCode"),
        F.min("export_date").alias("valid_from"))
    next_run = Window.partitionBy("EmployeeCode").orderBy("valid_from")
    return periods.select(
        "EmployeeCode", "DepartmentCode", "DesignationCode", "valid_from",
        F.lead("valid_from").over(next_run).alias("valid_to"))


def roster_quality_report(records: DataFrame) -> DataFrame:
    """Record counts, repeats and malformed names or contacts per export."""
    name = F.col("AltLangName")
    return records.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("EmployeeCode").alias("employees"),
        F.count_if(name.isNull() | (name == "")).alias("no_name"),
        F.count_if((name != "") & ~name.contains(" ")).alias("one_token"),
        F.count_if(name.startswith(" ") | name.endswith(" ") | name.contains("  "))
        .alias("bad_spacing"),
        F.count_if(F.col("Email").isNull()).alias("no_email"),
        F.count_if(F.col("DateResign") == "").alias("no_resign_date_text"),
    ).select("export_id", "records", "employees",
             (F.col("records") - F.col("employees")).alias("repeated"),
             "no_name", "one_token", "bad_spacing", "no_email", "no_resign_date_text")


def headcount_by_department(current: DataFrame) -> DataFrame:
    return current.groupBy("DepartmentCode").agg(
        F.count_if(F.col("Active") == "Yes").alias("active"),
        F.count_if(F.col("Active") == "No").alias("inactive")).withColumn(
        "total", F.col("active") + F.col("inactive"))


def resignations_by_month(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("DateResign").isNotNull()).groupBy(
        F.trunc(F.to_date(F.col("DateResign")), "month").alias("month"),
        "DepartmentCode").agg(F.count(F.lit(1)).alias("resignations"))


def employee_tenure(latest: DataFrame, as_of: str | date = "2025-01-01") -> DataFrame:
    """Tenure in days from the join date to resignation (if by ``as_of``) or ``as_of``."""
    as_of_date = F.to_date(F.lit(str(as_of)[:10]))
    join_date = F.try_to_date(F.substring(F.col("DateJoin"), 1, 10), "yyyy-MM-dd")
    resigned = F.to_date(F.col("DateResign"))
    end_date = F.when(resigned.isNotNull() & (resigned <= as_of_date), resigned) \
        .otherwise(as_of_date)
    return latest.select(
        "EmployeeCode", join_date.alias("join_date"), end_date.alias("end_date"),
        F.datediff(end_date, join_date).alias("tenure_days"))


def employee_retention_curve(latest: DataFrame, pages: DataFrame,
                             as_of: str | date = "2025-01-01") -> DataFrame:
    """Share of employees still employed by months since joining (Kaplan-Meier).

    People still employed count for as long as they have been observed. Exports
    leave out whoever left before the first of them, so an employee's months
    count only from that date on.
    """
    first_export = successful_pages(pages).agg(F.to_date(F.min("exported_at"))).first()[0]
    end = F.to_date(F.lit(str(as_of)[:10]))
    resigned = F.to_date("DateResign")
    staff = employee_tenure(latest, as_of).join(
        latest.select("EmployeeCode", F.when(resigned <= end, resigned).alias("left_on")), "EmployeeCode")
    staff = staff.where(F.col("join_date").isNotNull() & (F.col("left_on").isNull() | (F.col("left_on") >= F.col("join_date"))))
    months = staff.where(F.col("join_date") <= end).withColumn("month_no", F.explode(F.sequence(
        F.lit(0), F.floor(F.months_between(end, "join_date")).cast("int")))).withColumns({
            "starts": F.add_months("join_date", F.col("month_no")),
            "ends": F.add_months("join_date", F.col("month_no") + 1)})
    seen = months.where((F.col("starts") >= F.lit(first_export)) & (F.col("ends") <= end)
                        & (F.col("left_on").isNull() | (F.col("left_on") >= F.col("starts"))))
    counts = seen.groupBy("month_no").agg(
        F.count(F.lit(1)).alias("at_risk"), F.count_if(F.col("left_on") < F.col("ends")).alias("leavers"))
    # One row per month of the longest employment, so a single ordered window is small.
    so_far = Window.orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("retained", F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far))


# Jobs over a source folder.

def hr_export_parse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_records(SourceTables(spark, source_dir).hr_exports)


def roster_from(src: SourceTables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return employee_roster(employee_records(src.hr_exports), as_of)


def employee_roster_job(spark: SparkSession, source_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return roster_from(SourceTables(spark, source_dir), as_of).drop("exported_at")


def employee_roster_latest_job(spark: SparkSession, source_dir: str,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return employee_roster_latest(roster_from(src, as_of), src.hr_exports)


def employee_latest_version_job(spark: SparkSession, source_dir: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return employee_latest_version(roster_from(SourceTables(spark, source_dir), as_of))


def employee_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return employee_history(employee_records(src.hr_exports), src.hr_exports)


def roster_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster_quality_report(employee_records(SourceTables(spark, source_dir).hr_exports))


def headcount_by_department_job(spark: SparkSession, source_dir: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return headcount_by_department(employee_roster_latest_job(spark, source_dir, as_of))


def resignations_by_month_job(spark: SparkSession, source_dir: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return resignations_by_month(employee_latest_version_job(spark, source_dir, as_of))


def employee_tenure_job(spark: SparkSession, source_dir: str,
                        as_of: str = "2025-01-01") -> DataFrame:
    latest = employee_latest_version_job(spark, source_dir, f"{as_of} 00:00:00")
    return employee_tenure(latest, as_of)


__all__ = ["EMPLOYEE_FIELDS", "employee_roster", "split_name"]


def employee_retention_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return employee_retention_curve(employee_latest_version(roster_from(src)), src.hr_exports)

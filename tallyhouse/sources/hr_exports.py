"""HR export pages: one row per fetched page holding a JSON array of employees.

An export is fetched page by page. A failed fetch is landed with its HTTP
status and no payload and the page is fetched again, so only successful
pages carry records. Payloads are parsed with a declared schema in FAILFAST
mode: a payload that is not a JSON array of objects fails the job instead of
silently losing employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import EMPLOYEE_FIELDS, EMPLOYEE_RECORD

PAGE_COLUMNS = ["page_id", "export_id", "exported_at"]


def successful_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with HTTP 200 that carry a payload."""
    return pages.where((F.col("http_status") == 200) & F.col("payload").isNotNull())


def employee_records(pages: DataFrame,
                     record_schema: T.StructType = EMPLOYEE_RECORD) -> DataFrame:
    """One row per employee object of the successful pages.

    Columns: page_id, export_id, exported_at, ``ord`` (1-based position of
    the object in its page) and the record fields, taken exactly as written.
    A missing key or JSON null gives NULL; unknown keys are ignored. The parse
    is a narrow, per-row projection: no shuffle, whatever the export size.
    """
    payload = F.col("payload")
    # from_json would wrap a lone object into a one-element array; demand the
    # array explicitly so that such a payload fails like any malformed one.
    is_array = F.ltrim(payload, F.lit(" \t\n\r")).startswith("[")
    checked = F.when(is_array, payload).otherwise(F.raise_error(F.concat(
        F.lit("HR export payload is not a JSON array (page_id "),
        F.col("page_id").cast("string"), F.lit(")"))))
    parsed = F.from_json(checked, T.ArrayType(record_schema), {"mode": "FAILFAST"})
    # a JSON null element is not an employee object either
    objects_only = F.when(F.exists(parsed, lambda record: record.isNull()), F.raise_error(
        F.concat(F.lit("HR export payload holds a non-object element (page_id "),
                 F.col("page_id").cast("string"), F.lit(")")))).otherwise(parsed)
    exploded = successful_pages(pages).select(
        *PAGE_COLUMNS, F.posexplode(objects_only).alias("pos", "record"))
    fields = [c for c in record_schema.fieldNames()]
    return exploded.select(
        *PAGE_COLUMNS,
        (F.col("pos") + 1).cast("int").alias("ord"),
        *[F.col("record")[name].alias(name) for name in fields])


def employee_records_from_files(spark, path: str,
                                record_schema: T.StructType = EMPLOYEE_RECORD):
    """One row per employee object of landed export files.

    Each file holds one JSON array of employee objects (an export as
    fetched); Spark splits the files across tasks, so any number of exports
    can be read at once. A malformed file fails the job.
    """
    return (spark.read.schema(record_schema).option("multiLine", True)
            .option("mode", "FAILFAST").json(path))


__all__ = ["EMPLOYEE_FIELDS", "PAGE_COLUMNS", "employee_records",
           "employee_records_from_files", "successful_pages"]

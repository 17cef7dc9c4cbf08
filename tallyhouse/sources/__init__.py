"""Readers for the raw tables and the HR export payloads."""

from tallyhouse.sources.hr_exports import (
    employee_records, employee_records_from_files, successful_pages)
from tallyhouse.sources.tables import SourceTables, read_source, table_path

__all__ = ["SourceTables", "employee_records", "employee_records_from_files", "read_source",
           "successful_pages", "table_path"]

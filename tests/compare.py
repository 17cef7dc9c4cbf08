"""Helpers to compare a Spark result with a DuckDB result as unordered bags."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["stores", "guest_attributes", "seats", "pos_checks", "check_lines",
                 "order_lines", "feedback", "hr_exports"]


def duckdb_with_tables(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{source_dir}/{table}.parquet')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 6) if isinstance(v, float) else v) if isinstance(v, (int, float))
                 else (2, repr(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare_bags(spark_rows, duck_rows, columns):
    """Return None when equal, else a short description of the first difference."""
    left = sorted((tuple(_canon(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_canon(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return f"row count {len(left)} (spark) != {len(right)} (duckdb)"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            diffs = [f"{c}: {x!r} != {y!r}" for c, x, y in zip(columns, a, b) if not _close(x, y)]
            return f"row {i}: " + "; ".join(diffs[:5])
    return None

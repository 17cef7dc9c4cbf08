"""Row filters of the jobs.

Each filter compares a raw column with a literal, so Catalyst can push it
into the Parquet scan (``PushedFilters``) and skip row groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALES_SINCE = "20240101"
DEFAULT_FEEDBACK_SINCE = "2023-09-01 00:00:00"
LOCAL_OFFSET_HOURS = 7


def sales_since(checks: DataFrame, since: str = DEFAULT_SALES_SINCE) -> DataFrame:
    """Checks whose ``yyyyMMdd`` business date is on or after ``since``.

    The comparison is on the raw text, which orders like the date for
    well-formed values and reaches the Parquet scan as a pushed filter.
    Deleted checks stay in.
    """
    return checks.where(F.col("date") >= F.lit(since))


def first_order_lines(order_lines: DataFrame) -> DataFrame:
    """Kitchen order lines of turn ``'1'``, line ``'1'`` (exact text)."""
    return order_lines.where((F.col("orderturn") == "1") & (F.col("orderline") == "1"))


def voucher_lines(lines: DataFrame, prefix: str = "9988") -> DataFrame:
    """Item lines selling gift vouchers: item code starting with ``prefix``."""
    return lines.where(F.col("itemcode").startswith(prefix))


def by_guest_code(checks: DataFrame, sentinel: str = "00", match: bool = True) -> DataFrame:
    """Checks whose guest code (first two characters of the guest attribute)
    is the sentinel (``match=True``) or is not; a NULL attribute is in neither."""
    code = F.substring(F.col("guestattribute"), 1, 2)
    return checks.where(code == sentinel if match else code != sentinel)


def is_live(isdelete: Column | None = None) -> Column:
    """True unless the check is flagged deleted (``'1'``); NULL counts as live."""
    flag = F.col("isdelete") if isdelete is None else isdelete
    return ~F.coalesce(flag == "1", F.lit(False))


def live_checks(df: DataFrame) -> DataFrame:
    """Rows whose ``isdelete`` is not ``'1'``."""
    return df.where(is_live())


def completed_dine_in(feedback: DataFrame, status: str = "Completed",
                      channel: str = "dine-in") -> DataFrame:
    """Feedback with status exactly ``status`` and channel equal to
    ``channel`` ignoring letter case (not spaces)."""
    return feedback.where((F.col("status") == status)
                          & (F.lower(F.col("channel")) == channel.lower()))


def local_time(stored: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local wall-clock time of a stored feedback timestamp."""
    return stored + F.expr(f"INTERVAL {int(offset_hours)} HOURS")


def timestamp_literal(value: str | datetime) -> Column:
    """A timestamp_ntz literal, folded to a constant by the optimizer."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def feedback_since(feedback: DataFrame, since_local: str = DEFAULT_FEEDBACK_SINCE,
                   offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Feedback given at or after ``since_local`` in local time.

    The shift is applied to the literal, not to the column, so the bound
    (stored time ``since_local - offset``) is pushed into the scan.
    """
    bound = datetime.fromisoformat(since_local) - timedelta(hours=offset_hours)
    return feedback.where(F.col("date") >= timestamp_literal(bound))

"""Business dates, times of day and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_DATE_FORMAT = "yyyyMMdd"


def business_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` text into a date; an impossible date fails the job."""
    parsed = F.try_to_date(text, BUSINESS_DATE_FORMAT)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        is_business_date(text), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid business date: "), text)).cast("date"))


def is_business_date(text: Column) -> Column:
    """True when the text is eight digits forming a real calendar date."""
    return text.rlike("^[0-9]{8}$") & F.try_to_date(
        text, BUSINESS_DATE_FORMAT).isNotNull()


def is_time_of_day(text: Column) -> Column:
    """True when the text is ``HHmm`` with hour 00-23 and minute 00-59."""
    return text.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$")


def padded_weekday(day: Column) -> Column:
    """English day name blank-padded to nine characters (``'Monday   '``)."""
    return F.rpad(F.date_format(day, "EEEE"), 9, " ")


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(day), "month")


def parse_iso_timestamp(text: Column, what: str = "timestamp") -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss`` into timestamp_ntz.

    NULL and ``''`` give NULL. A date alone is midnight. Any other text, or an
    impossible date, fails the job rather than turning into NULL. The parts
    are assembled directly, so the session time zone plays no part.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    has_time = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    date_only = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                      hour, minute, second.cast("decimal(8,6)"))
    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: '"), text, F.lit("'")))
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz"))
        .when((has_time | date_only) & parsed.isNotNull(), parsed)
        .otherwise(failure.cast("timestamp_ntz"))
    )

"""Numeric expressions: checked rating parsing and exactly rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_rating(text: Column, precision: int = 5, scale: int = 2) -> Column:
    """Read a rating text as a decimal; a non-numeric rating fails the job.

    NULL stays NULL. The check does not depend on the session's ANSI setting.
    """
    target = f"decimal({precision},{scale})"
    parsed = text.try_cast(target)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit("rating is not a number: '"), text, F.lit("'"))
    ).cast(target)).otherwise(parsed)


def exact_mean(value: Column, precision: int = 5, scale: int = 2) -> Column:
    """Aggregate: mean of the non-NULL decimals, rounded once, halves up.

    ``avg`` of a decimal first rounds to six places, which can move a result
    that sits just below a half (9,951 fours and 50 fives would give 4.01
    instead of 4.00). Dividing the exact sum by the count and casting rounds
    only once. NULL when there is no value.
    """
    return F.try_divide(F.sum(value), F.count(value)).cast(
        f"decimal({precision},{scale})")

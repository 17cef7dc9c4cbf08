"""Key checks and de-duplication.

A keyed load may write each key once. These operators find the keys a batch
would write more than once, fail a job before it writes anything, and keep
one copy of rows that are exact repeats. All of them are hash aggregations
with a map-side partial step, so a hot key is combined on every map task
before the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConflictError(ValueError):
    """A batch holds a key more than once, or a NULL key part."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n",
                   report_null_keys: bool = False) -> DataFrame:
    """One row per key held by two or more rows, with its row count.

    NULL key parts group together. With ``report_null_keys`` a key with a NULL
    part is reported even when it occurs once, since it cannot be loaded.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    bad = F.col(count_col) > 1
    if report_null_keys:
        for key in keys:
            bad = bad | F.col(key).isNull()
    return counted.where(bad)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "batch",
                  allow_null_keys: bool = False, examples: int = 5) -> None:
    """Raise :class:`KeyConflictError` if a key repeats (or has a NULL part).

    Only the key columns are read: Catalyst prunes everything else, and at
    most ``examples`` offending keys reach the driver for the message.
    """
    found = duplicate_keys(df.select(*keys), keys,
                           report_null_keys=not allow_null_keys).limit(examples).collect()
    if found:
        shown = "; ".join(
            ", ".join(f"{k}={row[k]!r}" for k in keys) + f" (x{row['n']})"
            for row in found)
        raise KeyConflictError(
            f"{what}: key ({', '.join(keys)}) is repeated or NULL: {shown}")


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key where repeated rows are exact copies."""
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple for every key.

    ``max_by`` over a struct is a partial aggregation, so the work per key is
    combined map-side, unlike a window that sorts every row of the key in
    one task.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_latest"))
    return ranked.select(*keys, "_latest.*").select(*df.columns)

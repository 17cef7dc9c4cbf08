"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column | str) -> Column:
    """Concatenate, treating NULL parts as empty text.

    Spark's ``concat`` returns NULL as soon as one part is NULL; this keeps
    the other parts, so ``concat_text(code, '-', NULL)`` gives ``'code-'``.
    Plain strings are literals.
    """
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("", *cols)

"""Scalar column functions used by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passed as ``default`` to :func:`recode` to keep unmatched values.
KEEP = object()


def recode(column: Column, mapping: dict, default=None) -> Column:
    """Map values to labels, NULL-safely (a ``None`` key matches NULL, which
    ``CASE x WHEN NULL`` never does).  Unmatched values become ``default``:
    NULL, a constant, or the value itself with :data:`KEEP`."""
    out = None
    for key, label in mapping.items():
        test = column.isNull() if key is None else column.eqNullSafe(F.lit(key))
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    fallback = column if default is KEEP else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def presence_flag(column: Column, present: str, absent: str) -> Column:
    """``present`` when the value is not NULL, else ``absent``."""
    return F.when(column.isNull(), F.lit(absent)).otherwise(F.lit(present))

"""Value cleaning and flag arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(c: str) -> Column:
    """The column with NaN replaced by null (other values unchanged)."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def missing(c: str, is_double: bool) -> Column:
    """True when a value is null, or NaN for floating-point columns."""
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def flag_sum(flags: Iterable[str], nulls_as_zero: bool = True) -> Column:
    """Sum of room flags as delivered (a 2 adds 2); nulls count as 0."""
    terms = [F.coalesce(F.col(f), F.lit(0)) if nulls_as_zero else F.col(f) for f in flags]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def any_null(cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond

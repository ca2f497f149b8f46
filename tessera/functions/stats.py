"""Null-safe statistical aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both inputs are non-null.

    Returns null (instead of raising under ANSI mode, or NaN) when fewer than
    two rows qualify or either input is constant over them. One pass, built-in
    moment aggregates only.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc)
    ys = F.when(both, yc)
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False)))

"""Vector arithmetic on ``array<double>`` columns with built-in higher-order functions.

These stay in the JVM (no Python round trip) and work row by row, so they
scale with the table like any projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two equal-length arrays; null if either is null."""
    prod = F.zip_with(_c(a), _c(b), lambda x, y: x * y)
    return F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v)


def sq_norm(a: str | Column) -> Column:
    """Squared Euclidean norm."""
    return F.aggregate(_c(a), F.lit(0.0), lambda acc, v: acc + v * v)


def l1_norm(a: str | Column) -> Column:
    return F.aggregate(_c(a), F.lit(0.0), lambda acc, v: acc + F.abs(v))


def add(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x + y)


def sub(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x - y)


def scale(a: str | Column, k: float | Column) -> Column:
    kc = k if isinstance(k, Column) else F.lit(float(k))
    return F.transform(_c(a), lambda x: x * kc)


def soft_threshold(a: str | Column, kappa: float | Column) -> Column:
    """Elementwise ``max(0, a - kappa) - max(0, -a - kappa)``; |a| <= kappa becomes 0."""
    k = kappa if isinstance(kappa, Column) else F.lit(float(kappa))
    return F.transform(
        _c(a), lambda x: F.greatest(x - k, F.lit(0.0)) - F.greatest(-x - k, F.lit(0.0))
    )


def literal_vector(values) -> Column:
    """A small constant vector (such as a fitted coefficient vector) as an array literal."""
    return F.array(*[F.lit(float(v)) for v in values])

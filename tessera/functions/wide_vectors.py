"""Inner products of wide ``array<double>`` columns in Arrow batches.

Spark evaluates ``zip_with`` / ``aggregate`` element by element without code
generation, which is fine for a handful of features but dominates scoring
when vectors hold hundreds or thousands of entries. Here each Arrow batch
becomes one ``rows x D`` NumPy matrix and the products are one vectorised
call per batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vectors at least this wide are scored in Arrow batches.
WIDE = 64


def _matrix(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    ok = values.notna().to_numpy()
    if not ok.any():
        return np.zeros((0, 0)), ok
    return np.stack(values[ok].to_numpy()).astype(float), ok


@F.pandas_udf(T.DoubleType())
def _pair_dot(a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.full(len(a), np.nan)
    ok = (a.notna() & b.notna()).to_numpy()
    if ok.any():
        A = np.stack(a[ok].to_numpy()).astype(float)
        B = np.stack(b[ok].to_numpy()).astype(float)
        if A.shape != B.shape:
            raise ValueError("vectors differ in width")
        out[ok] = np.einsum("ij,ij->i", A, B)
    return pd.Series(out).where(ok, None)


def dot_with_vector(col: str | Column, vector) -> Column:
    """``col . vector`` for a fixed vector (a model of D coefficients); null for null rows."""
    v = np.asarray(vector, dtype=float)

    @F.pandas_udf(T.DoubleType())
    def _fixed_dot(a: pd.Series) -> pd.Series:
        A, ok = _matrix(a)
        out = np.full(len(a), np.nan)
        if ok.any():
            if A.shape[1] != v.shape[0]:
                raise ValueError("vectors differ in width")
            out[ok] = A @ v
        return pd.Series(out).where(ok, None)

    return _fixed_dot(F.col(col) if isinstance(col, str) else col)


def pair_dot(a: str | Column, b: str | Column) -> Column:
    """Row-wise ``a . b`` of two array columns; null if either is null."""
    return _pair_dot(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)

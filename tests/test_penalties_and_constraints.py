"""Fits over penalties and under constraints: optimality conditions, laws, and errors recomputed row by row."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.operators import linear_kernels as K
from tessera.plans import regression_queries as rq

from .conftest import scale_dir


def _arrays(spark, data, *more):
    rows = rq._rows(spark, data).filter("features is not null and label is not null").collect()
    out = {}
    for g in {r.grp for r in rows}:
        own = [r for r in rows if r.grp == g]
        out[g] = (np.array([r.features for r in own]), np.array([r.label for r in own]), np.array([r.row_id for r in own]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_path_meets_optimality(spark, scale):
    data = scale_dir(scale)
    arrays, rows = _arrays(spark, data), rq.lasso_path(spark, data).collect()
    assert len(rows) == 52 * len(arrays)
    for r in rows:
        A, b, _ = arrays[r.grp]
        x, c = np.array(r.coef), A.T @ b
        top = max(np.abs(c).max(), 0.01)
        assert r.alpha == pytest.approx(0.01 if r.step == 51 else top / 1000 ** (r.step / 50))
        assert K.lasso_kkt_ok(A.T @ A, c, r.alpha, x, rel=1e-6)
        assert r.objective == pytest.approx(0.5 * ((A @ x - b) ** 2).sum() + r.alpha * np.abs(x).sum(), rel=1e-8, abs=1e-8)
        assert r.step or np.abs(x).max() <= 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cross_validation_matches_separate_fits(spark, scale):
    data = scale_dir(scale)
    arrays, rows = _arrays(spark, data), rq.lasso_cross_validation(spark, data).collect()
    assert len(rows) == 51 * len(arrays)
    for g, (A, b, ids) in arrays.items():
        own = sorted((r for r in rows if r.grp == g), key=lambda r: r.step)
        assert [r.step for r in own if r.chosen] == [int(np.argmin([r.cv_mse for r in own]))]
        for r in own[::10]:
            errors = []
            for fold in range(5):
                out = ids % 5 == fold
                x, _, _ = K.lasso(A[~out].T @ A[~out], A[~out].T @ b[~out], r.alpha)
                errors += list((A[out] @ x - b[out]) ** 2)
            assert r.cv_mse == pytest.approx(np.mean(errors), rel=1e-6)


def _certificate_gap(G, c, x, le, bound, eq):
    """How far the gradient is from what the constraints that hold with equality can balance."""
    tight = le @ x > bound - 1e-6 * np.maximum(1, np.linalg.norm(le, axis=1))
    M = np.vstack([le[tight], eq, -eq]).T
    if not M.size:
        return np.abs(G @ x - c).max()
    M = M / np.linalg.norm(M, axis=0)
    lam, grad = np.zeros(M.shape[1]), G @ x - c
    free = np.zeros(len(lam), dtype=bool)
    for _ in range(10 * len(lam)):  # non-negative least squares by an active set
        pull = -M.T @ (M @ lam + grad)
        if free.all() or pull[~free].max() < 1e-9 * np.abs(c).max():
            break
        free[np.flatnonzero(~free)[np.argmax(pull[~free])]] = True
        while True:
            new = np.zeros(len(lam))
            new[free] = np.linalg.lstsq(M[:, free], -grad, rcond=None)[0]
            bad = free & (new <= 0)
            if not bad.any():
                break
            step = (lam[bad] / (lam[bad] - new[bad])).min()
            lam = lam + step * (new - lam)
            free &= lam > 1e-12
        lam = new
    return np.abs(M @ lam + grad).max()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_constrained_fit_is_feasible_and_optimal(spark, scale):
    data = scale_dir(scale)
    arrays = _arrays(spark, data)
    limits = spark.read.parquet(f"{data}/fit_constraints.parquet").collect()
    rows = rq.linear_constrained_fit(spark, data).collect()
    assert {r.grp for r in rows} == set(arrays) and [r.feasible for r in rows].count(False) == 1
    for r in rows:
        if not r.feasible:
            assert r.coef is None and r.objective is None
            continue
        A, b, _ = arrays[r.grp]
        G, c, x = A.T @ A, A.T @ b, np.array(r.coef)
        own = {k: [(q.coeffs, q.bound) for q in limits if q.grp == r.grp and q.kind == k] for k in ("le", "eq")}
        (le, bound), (eq, total) = ((np.array([q[0] for q in v]).reshape(-1, 100), np.array([q[1] for q in v])) for v in own.values())
        assert np.all(le @ x <= bound + 1e-6) and np.all(np.abs(eq @ x - total) <= 1e-6)
        assert r.objective == pytest.approx(0.5 * x @ G @ x - c @ x)
        assert _certificate_gap(G, c, x, le, bound, eq) < 1e-5 * np.abs(c).max()

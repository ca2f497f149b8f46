"""Basis pursuit: closed-form optimum on a two-row dictionary, the iteration history, and the laws."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import sparse_coding as sc
from tessera.plans import sparse_queries as sp

from .conftest import scale_dir

SMALL = np.array([[1.0, 0.0, 1.0], [0.0, 1.0, 1.0]])


@pytest.fixture(scope="module")
def small_signals(spark):
    rows = [(1, [1.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0, -1.0]), (4, None), (5, [0.3, -2.5])]
    return spark.createDataFrame(rows, "signal_id long, b array<double>")


def test_closed_form_codes(small_signals):
    got = {r.signal_id: r for r in sc.sparse_code(small_signals, SMALL).collect()}
    assert 4 not in got
    for sid, (b0, b1) in {1: (1, 1), 2: (2, 1), 3: (1, -1), 5: (0.3, -2.5)}.items():
        t = float(np.median([0.0, b0, b1]))
        assert got[sid].code == pytest.approx([b0 - t, b1 - t, t], abs=1e-9)
        assert got[sid].l1_norm == pytest.approx(abs(b0 - t) + abs(b1 - t) + abs(t))


def test_history_first_row(small_signals):
    hist = {(r.signal_id, r.iter): r for r in sc.sparse_code_history(small_signals, SMALL).collect()}
    first = hist[(1, 1)]
    assert first.objval == pytest.approx(4 / 3, abs=1e-6)
    assert first.r_norm == pytest.approx(0.816497, abs=1e-6)
    assert first.s_norm == pytest.approx(0.0)
    assert first.eps_pri == pytest.approx(0.008338, abs=1e-6)
    assert first.eps_dual == pytest.approx(0.008338, abs=1e-6)
    # Iterations run from 1 without gaps and stop at the count the code reports.
    codes = {r.signal_id: r for r in sc.sparse_code(small_signals, SMALL).collect()}
    for sid, c in codes.items():
        iters = sorted(i for s, i in hist if s == sid)
        assert iters == list(range(1, c.n_iter + 1))


def test_exact_codes_match_linear_program():
    rng = np.random.default_rng(3)
    A = rng.normal(size=(10, 30))
    P, Q = sc.projector(A)
    X = np.zeros((200, 30))
    for i in range(200):
        X[i, rng.choice(30, rng.integers(1, 5), replace=False)] = rng.normal(size=1)
    B = X @ A.T + 0.01 * rng.normal(size=(200, 10))
    Z, _, _, _ = sc.basis_pursuit_batch(B, P, Q)
    E = sc.exact_codes(Z, B, A)
    tight, _, _, _ = sc.basis_pursuit_batch(B, P, Q, abstol=1e-10, reltol=1e-10, max_iter=100000)
    assert np.max(np.linalg.norm(E @ A.T - B, axis=1)) < 1e-9
    l1, l1_tight = np.abs(E).sum(1), np.abs(tight).sum(1)
    assert np.all(np.abs(l1 - l1_tight) <= 0.01 * l1_tight)


def test_reconstruction_laws(spark):
    data = scale_dir("sf0.01")
    sig = {r.signal_id: np.array(r.b) for r in spark.read.parquet(f"{data}/signals.parquet").dropna().collect()}
    A = sc.dictionary_matrix(spark.read.parquet(f"{data}/atoms.parquet"))
    rows = sp.reconstruct_signals(spark, data).collect()
    assert len(rows) == len(sig)
    for r in rows:
        code, b_hat, b = np.array(r.code), np.array(r.b_hat), sig[r.signal_id]
        np.testing.assert_allclose(b_hat, A @ code, rtol=1e-9, atol=1e-12)
        assert r.residual_norm == pytest.approx(np.linalg.norm(b_hat - b), abs=1e-12)
        assert r.residual_norm <= 0.01 * np.linalg.norm(b) + 1e-3


def test_codes_are_as_small_as_the_linear_program_gives():
    # Invented signals of very different sizes, among them a zero signal and one that is a single atom.
    rng = np.random.default_rng(3)
    A = rng.normal(size=(6, 15))
    B = np.vstack([rng.normal(size=(40, 6)) * 10.0 ** rng.integers(-3, 4, size=(40, 1)), np.zeros(6), 5.0 * A[:, 2]])
    P, Q = sc.projector(A)
    start, *_ = sc.basis_pursuit_batch(B, P, Q)
    codes = sc.exact_codes(start, B, A)
    for code, b in zip(codes, B):
        assert np.allclose(A @ code, b, atol=1e-8 * max(1.0, np.abs(b).max()))
        assert np.abs(code).sum() == pytest.approx(np.abs(sc._simplex_l1(A, b)).sum(), rel=1e-6, abs=1e-9)
    assert sc.exact_codes(start[:0], B[:0], A).shape == (0, 15)

"""Basis pursuit (``min |x|_1`` subject to ``A x = b``) for every signal in a table.

The dictionary ``A`` (m x n, a small fixed-size table) is read once; the
projector ``P = I - A'(AA')^-1 A`` and ``Q = A'(AA')^-1`` are computed on the
driver and travel with the task closure, their size checked against a limit.
Each task then runs ADMM on a whole Arrow batch of signals at once as matrix
products, freezing each signal when its own stopping test passes:

    x = P(z - u) + Q b;  h = alpha x + (1 - alpha) z;  z = S(h + u, 1/rho);  u += h - z
    r = |x - z|,  s = rho |z - z_old|,
    eps_pri = sqrt(n) abstol + reltol max(|x|, |z|),  eps_dual = sqrt(n) abstol + reltol |rho u|

and stopping at the first iteration with ``r < eps_pri`` and ``s < eps_dual``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import dot, sub, sq_norm
from tessera.operators.partitioning import spread

# Largest dictionary accepted (rows x columns), since it is shipped to every task.
MAX_DICTIONARY_CELLS = 4_000_000

# Further steps for codes that are not exact yet: optimality is tested after every ROUND_STEPS.
EXACT_ROUNDS = 20
ROUND_STEPS = 100


def dictionary_matrix(atoms: DataFrame, row: str = "atom_row", col: str = "coeffs") -> np.ndarray:
    """The dictionary as a NumPy matrix, row ``r`` from the table row with ``row == r``."""
    rows = atoms.select(row, col).orderBy(row).limit(MAX_DICTIONARY_CELLS + 1).collect()
    if not rows:
        raise ValueError("empty dictionary")
    A = np.array([r[col] for r in rows], dtype=float)
    if A.size > MAX_DICTIONARY_CELLS:
        raise ValueError("dictionary too large to ship to tasks")
    return A


def projector(A: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``P = I - A'(AA')^-1 A`` and ``Q = A'(AA')^-1``; A must have full row rank."""
    AAt_inv = np.linalg.inv(A @ A.T)
    Q = A.T @ AAt_inv
    P = np.eye(A.shape[1]) - Q @ A
    return P, Q


def _soft(a, t):
    return np.maximum(0.0, a - t) - np.maximum(0.0, -a - t)


def basis_pursuit_batch(B, P, Q, rho=1.0, relax=1.0, abstol=1e-4, reltol=1e-2, max_iter=1000, history=False):
    """Run the iteration for every row of ``B`` (signals); returns codes, counts, flags, history."""
    k, n = B.shape[0], P.shape[0]
    q = B @ Q.T
    X = np.zeros((k, n))
    Z = np.zeros((k, n))
    U = np.zeros((k, n))
    n_iter = np.zeros(k, dtype=np.int32)
    converged = np.zeros(k, dtype=bool)
    active = np.arange(k)
    hist = []
    root_n = np.sqrt(n)
    for it in range(1, max_iter + 1):
        if active.size == 0:
            break
        z, u = Z[active], U[active]
        x = (z - u) @ P.T + q[active]
        h = relax * x + (1 - relax) * z
        z_new = _soft(h + u, 1.0 / rho)
        u = u + h - z_new
        r_norm = np.linalg.norm(x - z_new, axis=1)
        s_norm = rho * np.linalg.norm(z_new - z, axis=1)
        eps_pri = root_n * abstol + reltol * np.maximum(np.linalg.norm(x, axis=1), np.linalg.norm(z_new, axis=1))
        eps_dual = root_n * abstol + reltol * np.linalg.norm(rho * u, axis=1)
        X[active], Z[active], U[active] = x, z_new, u
        n_iter[active] = it
        if history:
            hist.append((active.copy(), it, np.abs(x).sum(axis=1), r_norm, s_norm, eps_pri, eps_dual))
        done = (r_norm < eps_pri) & (s_norm < eps_dual)
        converged[active[done]] = True
        active = active[~done]
    return Z, n_iter, converged, hist


def corrected_codes(Z: np.ndarray, B: np.ndarray, A: np.ndarray, tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Move every code onto ``A x = b`` within its own support, and say which are then proven optimal.

    The proof for ``min |x|_1, Ax = b`` is a feasible x and a y with ``A_S' y = sign(x_S)`` and ``|A' y| <= 1``. With
    ``W`` the pseudo-inverse of ``A_S A_S'``, both the correction and y are products with W, so the
    whole batch is done at once.
    """
    support = (Z != 0).astype(float)
    W = np.linalg.pinv((support[:, None, :] * A) @ A.T, rcond=1e-12, hermitian=True)
    missing = B - Z @ A.T
    X = Z + support * ((W @ missing[:, :, None])[:, :, 0] @ A)
    signs = np.sign(X)
    y = (W @ (signs @ A.T)[:, :, None])[:, :, 0]
    corr = y @ A
    feasible = np.linalg.norm(B - X @ A.T, axis=1) <= tol * np.maximum(1.0, np.abs(B).max(axis=1))
    matches = np.all((signs == 0) | (np.abs(corr - signs) < 1e-7), axis=1)
    return X, feasible & matches & np.all(np.abs(corr) <= 1 + 1e-7, axis=1)


def _simplex_l1(A: np.ndarray, b: np.ndarray, max_pivots: int = 5000) -> np.ndarray:
    """Exact basis pursuit as the LP ``min 1'(p + q)``, ``A(p - q) = b``, ``p, q >= 0``.

    Two-phase tableau simplex with Bland's rule (no cycling); the problem is
    m x 2n, with m and n the dictionary's size, so each pivot is tiny.
    """
    m, n = A.shape
    M = np.hstack([A, -A])
    rhs = b.astype(float).copy()
    flip = rhs < 0
    M[flip] *= -1
    rhs[flip] *= -1
    cols = 2 * n
    # Tableau: constraint rows, then the phase-1 objective row.
    T_ = np.zeros((m + 1, cols + m + 1))
    T_[:m, :cols] = M
    T_[:m, cols:cols + m] = np.eye(m)
    T_[:m, -1] = rhs
    basis = list(range(cols, cols + m))

    def pivot(row, col):
        T_[row] /= T_[row, col]
        factors = T_[:, col].copy()
        factors[row] = 0.0
        T_[:] -= np.outer(factors, T_[row])
        basis[row] = col

    def run(obj_row, allowed):
        for _ in range(max_pivots):
            reduced = T_[obj_row, :allowed]
            ok = (reduced < -1e-9) & np.any(T_[:m, :allowed] > 1e-9, axis=0)
            if not ok.any():
                return
            entering = int(np.argmax(ok))
            col = T_[:m, entering]
            pos = col > 1e-9
            ratios = np.where(pos, np.maximum(T_[:m, -1], 0.0) / np.where(pos, col, 1.0), np.inf)
            best = ratios.min()
            ties = np.where(ratios <= best + 1e-12)[0]
            leave = int(min(ties, key=lambda i: basis[i]))
            pivot(leave, entering)

    # Phase 1: minimise the artificials.
    T_[m, :] = 0
    T_[m, cols:cols + m] = 1.0
    for i in range(m):
        T_[m] -= T_[i]
    run(m, cols + m)
    # Drive zero-level artificials out of the basis before phase 2.
    for i in range(m):
        if basis[i] >= cols:
            nz = np.where(np.abs(T_[i, :cols]) > 1e-9)[0]
            if nz.size:
                pivot(i, int(nz[0]))
    # Phase 2: costs 1 on every p and q; price out the basis.
    T_[m, :] = 0
    T_[m, :cols] = 1.0
    for i, j in enumerate(basis):
        if T_[m, j] != 0:
            T_[m] -= T_[m, j] * T_[i]
    run(m, cols)
    w = np.zeros(cols + m)
    for i, j in enumerate(basis):
        w[j] = T_[i, -1]
    return w[:n] - w[n:cols]


def exact_codes(Z: np.ndarray, B: np.ndarray, A: np.ndarray) -> np.ndarray:
    """The exact L1-minimal code of each signal, starting from the iteration's codes.

    The iteration stops at a loose tolerance, where ``z`` is sparse but only
    approximately feasible. All codes go on together, with a step in proportion to
    each signal, and leave once :func:`corrected_codes` proves them optimal. The few
    that are left after ``EXACT_ROUNDS`` have their small linear program solved one by one.
    """
    out, proven = corrected_codes(Z, B, A)
    P, Q = projector(A)
    left = np.flatnonzero(~proven)
    z, q = Z[left], B[left] @ Q.T
    u, step = np.zeros_like(z), 0.05 * np.abs(q).max(axis=1, keepdims=True, initial=0.0)
    for _ in range(EXACT_ROUNDS):
        if not left.size:
            break
        for _ in range(ROUND_STEPS):
            v = 1.6 * ((z - u) @ P + q) - 0.6 * z + u
            u = np.clip(v, -step, step)
            z = v - u
        fixed, proven = corrected_codes(z, B[left], A)
        out[left[proven]] = fixed[proven]
        left, z, u, q, step = (part[~proven] for part in (left, z, u, q, step))
    for i in left:
        out[i] = _simplex_l1(A, B[i])
    return out


def _signal_matrix(rb: pa.RecordBatch, col: str, m: int) -> np.ndarray:
    lists = rb.column(col)
    widths = np.diff(lists.offsets.to_numpy())
    if np.any(widths != m):
        raise ValueError(f"signals must have {m} values")
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, m)


def sparse_code(
    signals: DataFrame, A: np.ndarray, key: str = "signal_id", col: str = "b",
    rho: float = 1.0, relax: float = 1.0, abstol: float = 1e-4, reltol: float = 1e-2, max_iter: int = 1000,
) -> DataFrame:
    """``(key, code, l1_norm, n_iter, converged)`` per non-null signal.

    ``n_iter`` and ``converged`` describe the iteration at the given
    tolerances; the returned code is the exact optimum found from it
    (see :func:`exact_codes`).
    """
    P, Q = projector(A)
    m = A.shape[0]
    key_field = signals.schema[key]

    def run(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            B = _signal_matrix(rb, col, m)
            Z, n_iter, ok, _ = basis_pursuit_batch(B, P, Q, rho, relax, abstol, reltol, max_iter)
            Z = exact_codes(Z, B, A)
            yield pa.RecordBatch.from_pydict({
                key: rb.column(key),
                "code": pa.array(list(Z), type=pa.list_(pa.float64())),
                "l1_norm": pa.array(np.abs(Z).sum(axis=1)),
                "n_iter": pa.array(n_iter, type=pa.int32()),
                "converged": pa.array(ok),
            })

    schema = T.StructType([
        key_field, T.StructField("code", T.ArrayType(T.DoubleType())), T.StructField("l1_norm", T.DoubleType()),
        T.StructField("n_iter", T.IntegerType()), T.StructField("converged", T.BooleanType()),
    ])
    rows = signals.filter(F.col(col).isNotNull()).select(key, F.col(col).cast("array<double>").alias(col))
    return spread(rows).mapInArrow(run, schema)


def sparse_code_history(
    signals: DataFrame, A: np.ndarray, key: str = "signal_id", col: str = "b",
    rho: float = 1.0, relax: float = 1.0, abstol: float = 1e-4, reltol: float = 1e-2, max_iter: int = 1000,
) -> DataFrame:
    """``(key, iter, objval, r_norm, s_norm, eps_pri, eps_dual)`` for every iteration run."""
    P, Q = projector(A)
    m = A.shape[0]
    key_field = signals.schema[key]

    def run(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            B = _signal_matrix(rb, col, m)
            _, _, _, hist = basis_pursuit_batch(B, P, Q, rho, relax, abstol, reltol, max_iter, history=True)
            keys = np.asarray(rb.column(key).to_pylist(), dtype=object)
            for active, it, obj, r, s, ep, ed in hist:
                yield pa.RecordBatch.from_pydict({
                    key: pa.array(keys[active].tolist(), type=rb.schema.field(key).type),
                    "iter": pa.array(np.full(active.size, it, dtype=np.int32)),
                    "objval": pa.array(obj), "r_norm": pa.array(r), "s_norm": pa.array(s),
                    "eps_pri": pa.array(ep), "eps_dual": pa.array(ed),
                })

    schema = T.StructType([key_field, T.StructField("iter", T.IntegerType())] + [
        T.StructField(c, T.DoubleType()) for c in ("objval", "r_norm", "s_norm", "eps_pri", "eps_dual")
    ])
    rows = signals.filter(F.col(col).isNotNull()).select(key, F.col(col).cast("array<double>").alias(col))
    return spread(rows).mapInArrow(run, schema)


def measure_signals(df: DataFrame, A: np.ndarray, col: str = "code", out: str = "b_hat") -> DataFrame:
    """``out = A @ col`` per row with built-in array functions (the dictionary as a literal)."""
    rows = F.array(*[F.array(*[F.lit(float(v)) for v in r]) for r in A])
    return df.withColumn(out, F.transform(rows, lambda arow: dot(arow, F.col(col))))


def reconstruct_signals(signals: DataFrame, A: np.ndarray, key: str = "signal_id", col: str = "b", **kw) -> DataFrame:
    """``(key, code, b_hat, residual_norm)``: rebuild each signal from its code."""
    codes = sparse_code(signals, A, key, col, **kw).select(key, "code")
    originals = signals.filter(F.col(col).isNotNull()).select(key, F.col(col).cast("array<double>").alias("_b"))
    joined = codes.join(originals, key)
    rebuilt = measure_signals(joined, A, "code", "b_hat")
    return rebuilt.select(key, "code", "b_hat", F.sqrt(sq_norm(sub("b_hat", "_b"))).alias("residual_norm"))

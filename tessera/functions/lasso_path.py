"""The lasso for many penalties at once: its solution is linear in the penalty between breakpoints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.operators import linear_kernels as K


def breakpoints(G: np.ndarray, c: np.ndarray, least: float) -> Iterator[tuple[float, np.ndarray]]:
    """``(penalty, solution)`` at every change of the support of ``0.5 x'Gx - c'x + penalty |x|_1``.

    Starts where the solution leaves zero and ends at the penalty ``least``.
    """
    d = len(c)
    x, level = np.zeros(d), float(np.abs(c).max(initial=0))
    yield level, x
    signs = np.zeros(d)
    signs[np.argmax(np.abs(c))] = np.sign(c[np.argmax(np.abs(c))])
    dropped = -1
    for _ in range(20 * d):
        active = np.flatnonzero(signs)
        if level <= least or not len(active):
            return
        direction = np.zeros(d)
        direction[active] = np.linalg.lstsq(G[np.ix_(active, active)], signs[active], rcond=1e-12)[0]
        slope, rest = G @ direction, c - G @ x
        # How far the penalty can fall until a correlation outside the support reaches it, or a coefficient is zero again.
        with np.errstate(divide="ignore", invalid="ignore"):
            up, down, zero = (level - rest) / (1 - slope), (level + rest) / (1 + slope), -x / direction
        joins = np.minimum(np.where(slope < 1 - 1e-10, up, np.inf), np.where(slope > -1 + 1e-10, down, np.inf))
        joins[active] = np.inf
        if dropped >= 0:
            joins[dropped] = np.inf
        zero[(signs == 0) | ~(zero > 1e-12 * level)] = np.inf
        joins = np.maximum(joins, 0)
        j, k = int(np.argmin(joins)), int(np.argmin(zero))
        step = min(joins[j], zero[k], level - least)
        x, level = x + step * direction, level - step
        dropped = -1
        if step == zero[k]:
            x[k], signs[k], dropped = 0.0, 0.0, k
        elif step == joins[j]:
            signs[j] = np.sign((c - G @ x)[j])
        yield level, x


def lasso_path(G: np.ndarray, c: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Lasso coefficients for each penalty, one row each, from a single walk along the path.

    Each row is checked against the optimality conditions; one that fails them, which only happens on
    degenerate data, is solved on its own.
    """
    levels, points = zip(*breakpoints(G, c, float(penalties.min())))
    levels, points = np.array(levels), np.array(points)
    out = np.zeros((len(penalties), len(c)))
    for row, penalty in zip(out, penalties):
        if penalty >= levels[0]:
            continue
        k = min(int(np.searchsorted(-levels, -penalty)), len(levels) - 1)
        width = levels[k - 1] - levels[k]
        share = (levels[k - 1] - penalty) / width if width > 0 else 1.0
        row[:] = points[k - 1] + min(share, 1.0) * (points[k] - points[k - 1])
        row[np.abs(row) < 1e-13 * np.abs(row).max(initial=0)] = 0.0
        if not K.lasso_kkt_ok(G, c, penalty, row):
            row[:], _, converged = K.lasso(G, c, penalty)
            if not converged:
                raise ArithmeticError(f"lasso did not converge at penalty {penalty}")
    return out

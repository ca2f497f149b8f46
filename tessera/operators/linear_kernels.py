"""Small dense solvers that run inside Spark tasks on one group's statistics.

Every function here works on D x D (or smaller) NumPy arrays that summarise
all rows of a group (Gram matrix ``G = A^T A`` and cross products
``c = A^T b``), so its cost does not depend on the number of rows.
"""

from __future__ import annotations

import numpy as np


def soft(a: np.ndarray, kappa: float) -> np.ndarray:
    """Soft thresholding ``max(0, a - k) - max(0, -a - k)``."""
    return np.maximum(0.0, a - kappa) - np.maximum(0.0, -a - kappa)


def _chol_solver(m: np.ndarray):
    """A function that solves ``m x = rhs``: the matrix is factorised once, each call only multiplies."""
    try:
        inverse = np.linalg.inv(np.linalg.cholesky(m))
        return lambda rhs: inverse.T @ (inverse @ rhs)
    except np.linalg.LinAlgError:
        return lambda rhs: np.linalg.lstsq(m, rhs, rcond=None)[0]


def ridge(G: np.ndarray, c: np.ndarray, rho: float = 1.0) -> np.ndarray:
    """Solve ``(G + rho I) x = c``."""
    d = G.shape[0]
    return _chol_solver(G + rho * np.eye(d))(c)


def sign_steps(G: np.ndarray, c: np.ndarray, steps: int, alpha: float = 0.01, rho: float = 1.0):
    """The sign-based recurrence from ``z = nu = 0``; yields ``(x, z, nu)`` after each step.

    x = (G + rho I)^-1 (c + rho z - nu); z_new = x + nu / rho - (alpha / rho) sign(z_old);
    nu = nu + rho (x - z_new). This is a fixed recurrence, not a converged fit.
    """
    d = G.shape[0]
    solve = _chol_solver(G + rho * np.eye(d))
    z = np.zeros(d)
    nu = np.zeros(d)
    out = []
    for _ in range(steps):
        x = solve(c + rho * z - nu)
        z_new = x + nu / rho - (alpha / rho) * np.sign(z)
        nu = nu + rho * (x - z_new)
        z = z_new
        out.append((x.copy(), z.copy(), nu.copy()))
    return out


def lasso_objective(G, c, btb, x, alpha):
    """``0.5 ||Ax - b||^2 + alpha ||x||_1`` from the statistics."""
    return 0.5 * (x @ G @ x) - c @ x + 0.5 * btb + alpha * np.abs(x).sum()


def lasso_admm(G, c, alpha, rho=None, tol=1e-10, max_iter=5000, x0=None):
    """Lasso ``0.5 x'Gx - c'x + alpha |x|_1`` by ADMM with soft-thresholded z.

    ``rho=None`` uses the mean diagonal of G, which keeps convergence fast when
    G grows with the number of rows. Returns ``(z, n_iter, converged)``.
    """
    d = G.shape[0]
    if rho is None:
        rho = float(np.mean(np.diag(G))) or 1.0
    solve = _chol_solver(G + rho * np.eye(d))
    z = np.zeros(d) if x0 is None else x0.copy()
    u = np.zeros(d)
    for it in range(1, max_iter + 1):
        x = solve(c + rho * (z - u))
        z_old = z
        z = soft(x + u, alpha / rho)
        u = u + x - z
        r = np.linalg.norm(x - z)
        s = rho * np.linalg.norm(z - z_old)
        eps_pri = np.sqrt(d) * tol + tol * max(np.linalg.norm(x), np.linalg.norm(z))
        eps_dual = np.sqrt(d) * tol + tol * rho * np.linalg.norm(u)
        if r < eps_pri and s < eps_dual:
            return z, it, True
    return z, max_iter, False


def lasso_cd(G, c, alpha, x0=None, tol=1e-12, max_sweeps=2000):
    """Cyclic coordinate descent on the statistics (warm start ``x0``)."""
    d = G.shape[0]
    x = np.zeros(d) if x0 is None else x0.astype(float).copy()
    diag = np.diag(G).astype(float)
    grad = G @ x - c
    scale = max(1.0, float(np.max(np.abs(c)))) if d else 1.0
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(d):
            gjj = diag[j]
            old = x[j]
            if gjj <= 0.0:
                new = 0.0
            else:
                v = old * gjj - grad[j]
                new = (max(0.0, v - alpha) - max(0.0, -v - alpha)) / gjj
            if new != old:
                grad += G[:, j] * (new - old)
                x[j] = new
                biggest = max(biggest, abs(new - old) * max(gjj, 1.0))
        if biggest <= tol * scale:
            break
    return x


def lasso_exact(G, c, alpha, x):
    """Polish a near-optimal lasso point by solving its KKT system on the support.

    On the support S with signs s: ``G_SS x_S = c_S - alpha s``. The polished
    point is kept only when its signs agree and every off-support coordinate
    meets ``|(Gx - c)_j| <= alpha``; otherwise ``x`` is returned unchanged.
    """
    d = G.shape[0]
    scale = max(1.0, float(np.max(np.abs(x)))) if d else 1.0
    support = np.abs(x) > 1e-9 * scale
    if not support.any():
        return x
    s = np.sign(x[support])
    sub = G[np.ix_(support, support)]
    try:
        xs = np.linalg.solve(sub, c[support] - alpha * s)
    except np.linalg.LinAlgError:
        return x
    if np.any(np.sign(xs) != s):
        return x
    y = np.zeros(d)
    y[support] = xs
    grad = G @ y - c
    slack = alpha * (1 + 1e-7) + 1e-9 * max(1.0, float(np.max(np.abs(c))))
    if np.any(np.abs(grad[~support]) > slack):
        return x
    return y


def lasso_homotopy(G, c, alpha, max_steps=None):
    """Exact lasso by the homotopy (LARS with drops) path from ``x = 0`` down to ``alpha``.

    Works on the statistics only. Along the path the active correlations
    ``c - Gx`` all equal the current level in absolute value; a variable joins
    when its correlation reaches the level and leaves when its coefficient
    crosses zero. Returns ``x`` at level ``alpha``.
    """
    d = G.shape[0]
    x = np.zeros(d)
    corr = c.astype(float).copy()
    level = float(np.max(np.abs(corr))) if d else 0.0
    if level <= alpha:
        return x
    active = [int(np.argmax(np.abs(corr)))]
    signs = {active[0]: float(np.sign(corr[active[0]]))}
    max_steps = max_steps or 8 * d + 16
    eps = 1e-12
    for _ in range(max_steps):
        idx = np.array(active)
        s = np.array([signs[j] for j in active])
        sub = G[np.ix_(idx, idx)]
        try:
            direction = np.linalg.solve(sub, s)
        except np.linalg.LinAlgError:
            direction = np.linalg.lstsq(sub, s, rcond=None)[0]
        a = G[:, idx] @ direction
        gamma = level - alpha
        event, who = "end", -1
        inactive = np.setdiff1d(np.arange(d), idx)
        for j in inactive:
            for num, den in ((level - corr[j], 1.0 - a[j]), (level + corr[j], 1.0 + a[j])):
                if den > eps:
                    g = num / den
                    if eps < g < gamma:
                        gamma, event, who = g, "add", int(j)
        for pos, j in enumerate(active):
            if direction[pos] != 0:
                g = -x[j] / direction[pos]
                if eps < g < gamma:
                    gamma, event, who = g, "drop", j
        x[idx] += gamma * direction
        level -= gamma
        corr = c - G @ x
        if event == "end":
            break
        if event == "add":
            active.append(who)
            signs[who] = float(np.sign(corr[who])) or 1.0
        else:
            active.remove(who)
            x[who] = 0.0
            signs.pop(who, None)
        if not active:
            break
    return x


def lasso(G, c, alpha, rho=None, tol=1e-10, max_iter=5000):
    """Lasso optimum ``argmin 0.5 x'Gx - c'x + alpha |x|_1``.

    The homotopy path gives the exact support; an exact KKT solve on that
    support polishes it. If that point fails the optimality test (for example
    on a degenerate path), ADMM with soft thresholding followed by coordinate
    descent takes over. Returns ``(x, n_iter, converged)``; ``n_iter`` is 0
    when no iterative fallback was needed.
    """
    x = lasso_exact(G, c, alpha, lasso_homotopy(G, c, alpha))
    if lasso_kkt_ok(G, c, alpha, x):
        return x, 0, True
    z, n_iter, _ = lasso_admm(G, c, alpha, rho=rho, tol=tol, max_iter=max_iter)
    z = lasso_exact(G, c, alpha, lasso_cd(G, c, alpha, x0=z))
    best = min((x, z), key=lambda v: 0.5 * v @ G @ v - c @ v + alpha * np.abs(v).sum())
    return best, n_iter, lasso_kkt_ok(G, c, alpha, best)


def lasso_kkt_ok(G, c, alpha, x, rel=1e-7):
    """Optimality test: ``grad_j = -alpha sign(x_j)`` on the support, ``|grad_j| <= alpha`` off it."""
    grad = G @ x - c
    tol = rel * max(1.0, alpha, float(np.abs(c).max()) if len(c) else 1.0)
    on = x != 0
    on_ok = np.all(np.abs(grad[on] + alpha * np.sign(x[on])) <= tol)
    off_ok = np.all(np.abs(grad[~on]) <= alpha + tol)
    return bool(on_ok and off_ok)


def simplex_projection(v: np.ndarray) -> np.ndarray:
    """Euclidean projection onto ``{x >= 0, sum x = 1}``."""
    n = v.shape[0]
    u = np.sort(v)[::-1]
    css = np.cumsum(u) - 1.0
    idx = np.arange(1, n + 1)
    cond = u - css / idx > 0
    r = idx[cond][-1]
    theta = css[r - 1] / r
    return np.maximum(v - theta, 0.0)


def simplex_least_squares(G, c, max_iter=None):
    """Minimise ``0.5 x'Gx - c'x`` subject to ``x >= 0`` and ``sum x = 1``.

    Primal active-set method. Each step solves the equality-constrained
    problem on the free set through its KKT system
    ``[G_FF 1; 1' 0][x_F; -lam] = [c_F; 1]``; an infeasible step is cut at
    the first bound it crosses (that coordinate becomes fixed at 0), and a
    feasible one frees the fixed coordinate with the most negative multiplier
    ``grad_j + lam``. Returns ``(x, objective, converged)``.
    """
    d = G.shape[0]
    x = np.full(d, 1.0 / d)
    free = np.ones(d, dtype=bool)
    max_iter = max_iter or 20 * d + 50
    scale = max(1.0, float(np.abs(c).max()), float(np.abs(G).max()))
    converged = False
    for _ in range(max_iter):
        idx = np.where(free)[0]
        k = len(idx)
        kkt = np.zeros((k + 1, k + 1))
        kkt[:k, :k] = G[np.ix_(idx, idx)]
        kkt[:k, k] = 1.0
        kkt[k, :k] = 1.0
        rhs = np.concatenate([c[idx], [1.0]])
        try:
            sol = np.linalg.solve(kkt, rhs)
        except np.linalg.LinAlgError:
            sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
        target = np.zeros(d)
        target[idx] = sol[:k]
        step = target - x
        neg = free & (step < 0) & (target < 0)
        if neg.any():
            ratios = np.where(neg, -x / np.where(step < 0, step, -1.0), np.inf)
            j = int(np.argmin(ratios))
            t = max(0.0, float(ratios[j]))
            x = x + t * step
            x[j] = 0.0
            free[j] = False
            x = np.maximum(x, 0.0)
            x /= x.sum()
            continue
        x = np.maximum(target, 0.0)
        grad = G @ x - c
        lam = -float(np.mean(grad[free])) if free.any() else 0.0
        mult = np.where(free, np.inf, grad + lam)
        j = int(np.argmin(mult))
        if mult[j] >= -1e-12 * scale:
            converged = True
            break
        free[j] = True
    obj = 0.5 * x @ G @ x - c @ x
    return x, float(obj), converged and _simplex_kkt_ok(G, c, x)


def _simplex_kkt_ok(G, c, x, rel=1e-7):
    grad = G @ x - c
    on = x > 0
    if not on.any():
        return False
    lam = -np.mean(grad[on])
    scale = max(1.0, float(np.abs(c).max()), float(np.abs(grad).max()))
    return bool(
        abs(x.sum() - 1) < 1e-9
        and np.all(x >= 0)
        and np.all(np.abs(grad[on] + lam) <= rel * scale)
        and np.all(grad[~on] + lam >= -rel * scale)
    )

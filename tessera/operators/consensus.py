"""Consensus forms of the lasso, each from one scan of the rows.

* :func:`lasso_row_consensus` gives every row its own estimate and dual
  vector. Both are fixed functions of the row and of the consensus points
  so far, so their means follow from a few sums over the rows: no state is
  kept beside the rows, and no step reads them again.
* :func:`lasso_block_consensus` splits the rows into hashed blocks and reduces
  each to its statistics. The rounds then only use those: K matrices of the
  features' width, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import linear_kernels as K
from tessera.operators.normal_equations import gram_statistics, usable_rows

MODEL = "coef array<double>, intercept double, n_iter int, converged boolean"


def _weighted_sums(steps: int, rho: float):
    """Per task, for j below ``steps``: the sums of ``u v^j a b`` and of ``u v^j``, and the row count.

    ``u = rho / (|a|^2 + rho)`` and ``v = 1 - u`` are numbers of a row.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            a = batch.column("a").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            b = batch.column("b").to_numpy(zero_copy_only=False)
            u = rho / (np.einsum("ij,ij->i", a, a) + rho)
            weights = u * (1.0 - u) ** np.arange(steps)[:, None]
            total = total + np.column_stack([(weights * b) @ a, weights.sum(axis=1)])
            n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_pydict({
                "step": pa.array(range(steps), type=pa.int32()), "n": pa.array([n] * steps, type=pa.int64()),
                "sums": pa.array(total.tolist(), type=pa.list_(pa.float64()))})

    return fold


def lasso_row_consensus(
    df: DataFrame, steps: int = 3, alpha: float = 0.01, rho: float = 1.0,
    features: str = "features", label: str = "label",
) -> DataFrame:
    """Row-wise consensus steps; returns ``(step, feature, x, z)`` with ``x`` the row mean.

    Per row: ``x_i = (a_i b_i + rho z - nu_i) / (|a_i|^2 + rho)`` (a scalar
    divisor); ``z = mean(x) + mean(nu) / rho - (alpha / rho) sign(z_old)``;
    then ``nu_i += rho (x_i - z)``. The recurrence defines the result.

    Written out with u and v of :func:`_weighted_sums`, a row's dual vector after t steps is the sum over j < t of
    ``v^j (u a b + rho u z[t-1-j] - rho z[t-j])``, so the means need only ``steps`` sums of vectors over the rows.
    """
    rows = usable_rows(df, features, label).select(
        F.col(features).cast("array<double>").alias("a"), F.col(label).cast("double").alias("b"))
    parts = rows.mapInArrow(_weighted_sums(steps, float(rho)), "step int, n bigint, sums array<double>")
    # steps x (features + 1) sums reach the driver, however many rows there are.
    found = parts.select("step", "n", F.posexplode("sums").alias("pos", "v")).groupBy("step", "pos").agg(
        F.sum("v").alias("v"), F.sum("n").alias("n")).collect()
    schema = "step int, feature int, x double, z double"
    if not found:
        return df.sparkSession.createDataFrame([], schema)
    means = np.zeros((steps, 1 + max(r.pos for r in found)))
    for r in found:
        means[r.step, r.pos] = r.v / r.n
    ab, u = means[:, :-1], means[:, -1]
    # Means of v^j: the first is 1, and u v^j = v^j - v^(j+1).
    v = 1.0 - np.concatenate([[0.0], np.cumsum(u)])

    z = [np.zeros(ab.shape[1])]
    records = []
    for t in range(1, steps + 1):
        x = ab[t - 1] / rho + u[0] * z[t - 1]
        nu = ab[:t - 1].sum(axis=0)
        for j in range(t - 1):
            x = x + u[j] * z[t - 1 - j] - (u[j] - u[j + 1]) * z[t - 2 - j]
            nu = nu + rho * (u[j] * z[t - 2 - j] - v[j] * z[t - 1 - j])
        z.append(x + nu / rho - (alpha / rho) * np.sign(z[t - 1]))
        records += [(t, j, float(x[j]), float(z[t][j])) for j in range(len(x))]
    return df.sparkSession.createDataFrame(records, schema)


def consensus_rounds(
    grams: np.ndarray, cross: np.ndarray, alpha: float, rho: float | None, relax: float, tol: float, max_rounds: int
) -> tuple[np.ndarray, int, bool]:
    """Consensus ADMM over K blocks' statistics (K x D x D and K x D): the common point, rounds, converged."""
    k, d = cross.shape
    if rho is None:
        rho = max(float(np.trace(grams, axis1=1, axis2=2).sum()) / (k * d), 1e-12)
    values, vectors = np.linalg.eigh(grams)
    # Each block's inverse of (G_k + rho I), found once.
    inverse = (vectors / (values + rho)[:, None, :]) @ vectors.transpose(0, 2, 1)
    z, nu = np.zeros(d), np.zeros((k, d))
    for rounds in range(1, max_rounds + 1):
        x = (inverse @ (cross + rho * z - nu)[:, :, None])[:, :, 0]
        # Over-relaxation (Boyd et al. 2011, 3.4.3) mixes the point before into each block's update.
        mixed = relax * x + (1.0 - relax) * z
        before, z = z, K.soft((mixed + nu / rho).mean(axis=0), alpha / (k * rho))
        nu = nu + rho * (mixed - z)
        apart, moved = np.abs(x - z).max(), np.abs(z - before).max()
        if max(apart, moved) <= tol * max(1.0, np.abs(z).max()):
            return z, rounds, True
    return z, max_rounds, False


def lasso_block_consensus(
    df: DataFrame, blocks: int = 8, alpha: float = 0.01, rho: float | None = None,
    max_rounds: int = 2000, tol: float = 1e-12, features: str = "features", label: str = "label",
    key: str = "row_id", relax: float = 1.6,
) -> DataFrame:
    """Consensus ADMM over ``blocks`` hashed row blocks; returns the model row.

    Rounds: ``x_k = (G_k + rho I)^-1 (c_k + rho z - nu_k)`` for every block,
    ``z = S_{alpha/(K rho)}(mean x + mean nu / rho)``, ``nu_k += rho (x_k - z)``,
    until the blocks agree. Their common point is the answer. Where there are fewer
    rows than features, many points are nearly as good and blocks can take very long to agree: after
    ``max_rounds`` the exact path on their summed statistics settles it. One task does
    all this: it holds ``blocks`` matrices of D x D numbers, and no rows.
    """
    rows = usable_rows(df, features, label).withColumn("block", F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)))
    stats = gram_statistics(rows, ["block"], features, label).select("block", "dim", "gram_flat", "atb")

    def agree(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        d = table.column("dim")[0].as_py()
        grams = np.stack([g.values.to_numpy() for g in table.column("gram_flat")]).reshape(-1, d, d)
        cross = np.stack([c.values.to_numpy() for c in table.column("atb")])
        z, rounds, converged = consensus_rounds(grams, cross, alpha, rho, relax, tol, max_rounds)
        if not converged:
            z, _, converged = K.lasso(grams.sum(axis=0), cross.sum(axis=0), alpha)
        return pa.table({
            "coef": pa.array([z.tolist()], type=pa.list_(pa.float64())), "intercept": pa.array([0.0]),
            "n_iter": pa.array([rounds], type=pa.int32()), "converged": pa.array([converged])})

    return stats.groupBy().applyInArrow(agree, MODEL)

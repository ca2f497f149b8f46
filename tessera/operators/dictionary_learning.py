"""Learn a dictionary in which signals have sparse codes, from the signals alone.

Sparse signals often consist of little more than one atom, so atoms are directions near which many signals
lie. A bounded sample gives the densest directions to start from. Each pass over all signals then finds
their codes for the present dictionary, task by task, and adds up two small products of codes and signals; every
atom is updated from these sums alone, whatever the number of signals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.partitioning import spread

#: Signals that the start is found from, chosen by a hash of their values. All signals take part in every pass.
START_SAMPLE = 4_000
#: Absolute cosine above which a signal counts as lying near a direction.
_NEAR = 0.95


def lasso_codes(signals: np.ndarray, atoms: np.ndarray, penalty: float, sweeps: int = 400) -> np.ndarray:
    """Rows ``x`` minimising ``0.5 |b - x D|^2 + penalty |x|_1`` for the signals ``b``; ``atoms`` are the unit rows of ``D``."""
    gram, pull = atoms @ atoms.T, signals @ atoms.T
    codes = np.zeros_like(pull)
    moving = np.arange(len(signals))
    for _ in range(sweeps):
        target, now = np.ascontiguousarray(pull[moving].T), np.ascontiguousarray(codes[moving].T)
        change = np.zeros(len(moving))
        for j in range(len(atoms)):
            best = target[j] - gram[j] @ now + now[j]
            new = np.sign(best) * np.maximum(np.abs(best) - penalty, 0)
            np.maximum(change, np.abs(new - now[j]), out=change)
            now[j] = new
        codes[moving] = now.T
        moving = moving[change >= 1e-5]  # the others are done
        if not len(moving):
            break
    return codes


def dense_directions(signals: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors that many signals lie near, each picked after what the ones before explain is discounted."""
    length = np.linalg.norm(signals, axis=1)
    units = signals[length > 1e-9] / length[length > 1e-9, None]
    closeness = np.minimum(np.abs(units @ units.T), 1)
    weight = np.maximum(closeness - _NEAR, 0)
    left, taken = np.ones(len(units)), np.zeros(len(units))
    picked = []
    for _ in range(min(count, len(units))):
        k = int(np.argmax((weight @ left) * np.sqrt(1 - taken)))
        picked.append(k)
        left *= 1 - np.sqrt(weight[k] / (1 - _NEAR))
        taken = np.maximum(taken, closeness[k] ** 8)
    extra = np.random.default_rng(0).normal(size=(count - len(picked), signals.shape[1]))
    return np.vstack([units[picked], extra / np.linalg.norm(extra, axis=1)[:, None]])


def _updated(atoms: np.ndarray, codes: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Atoms in turn set to the unit vector that fits best, from ``X'X`` and ``X'B``; an unused atom stays."""
    atoms = atoms.copy()
    for _ in range(5):
        for j in np.flatnonzero(np.diag(codes) > 1e-9):
            best = atoms[j] + (products[j] - codes[j] @ atoms) / codes[j, j]
            if (length := np.linalg.norm(best)) > 1e-9:
                atoms[j] = best / length
    return atoms


def _sums(signals: DataFrame, atoms: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, float]:
    """``X'X``, ``X'B`` and the mean cost of all signals, in one pass."""
    k, d = atoms.shape

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * k + k * d + 2)
        for batch in batches:
            b = batch["signal"].flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            x = lasso_codes(b, atoms, penalty)
            cost = 0.5 * ((b - x @ atoms) ** 2).sum() + penalty * np.abs(x).sum()
            total += np.concatenate([(x.T @ x).ravel(), (x.T @ b).ravel(), [cost, len(b)]])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    rows = spread(signals).mapInArrow(fold, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.array([r.value for r in sorted(rows)])
    return total[: k * k].reshape(k, k), total[k * k : -2].reshape(k, d), total[-2] / total[-1]


def learn_dictionary(df: DataFrame, col: str, atoms: int = 30, penalty: float = 0.1, passes: int = 6) -> DataFrame:
    """``atom, coeffs``: unit vectors that make ``0.5 |b - x D|^2 + penalty |x|_1`` small on average.

    Null signals are left out; the others must be of one length. The best dictionary of up to ``passes`` passes over
    all signals is returned; they end early once the cost no longer falls. Repeated signals count each time. Without any
    signal there are no atoms; with fewer signals than atoms the rest are random directions.
    """
    signals = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("array<double>").alias("signal"))
    sample = signals.orderBy(F.xxhash64("signal"), "signal").limit(START_SAMPLE).collect()
    schema = "atom int, coeffs array<double>"
    if not sample:
        return df.sparkSession.createDataFrame([], schema)
    now = dense_directions(np.array([r.signal for r in sample]), atoms)
    best, least = now, np.inf
    for _ in range(passes):
        codes, products, cost = _sums(signals, now, penalty)
        if cost >= least:
            break
        best, least = now, cost
        now = _updated(now, codes, products)
    return df.sparkSession.createDataFrame([(i, a.tolist()) for i, a in enumerate(best)], schema)

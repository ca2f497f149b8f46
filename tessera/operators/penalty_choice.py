"""Lasso fits over a grid of penalties, and the choice among them by held-out error.

Both start from Gram statistics, one scan of the rows. The statistics of a fold serve twice: summed over the
other folds they give its fit, and on their own they give the squared error of that fit on the fold's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.lasso_path import lasso_path as _path
from tessera.operators.linear_kernels import lasso_objective
from tessera.operators.normal_equations import gram_statistics, usable_rows

#: The usual penalty, which the grid ends with, and the least that it starts from.
USUAL_PENALTY = 0.01


def penalty_grid(c: np.ndarray, steps: int = 50, span: float = 1000.0) -> np.ndarray:
    """Penalties from the one that zeroes every coefficient down to its ``span``-th part, evenly in the logarithm."""
    top = max(float(np.abs(c).max(initial=0)), USUAL_PENALTY)
    return top / span ** (np.arange(steps + 1) / steps)


def _keys(batch: pa.RecordBatch, by: list[str], row: int, times: int) -> list[pa.Array]:
    return [batch[k].take(pa.array([row] * times)) for k in by]


def lasso_path(df: DataFrame, by: list[str], features: str = "features", label: str = "label") -> DataFrame:
    """Per group and step: ``alpha``, the lasso coefficients ``coef`` for it, and the ``objective`` they reach.

    Steps 0 to 50 are those of :func:`penalty_grid`, step 51 is the usual penalty. Minimises
    ``0.5 sum (a.x - b)^2 + alpha |x|_1``, without intercept, over rows whose features and label are not null;
    a group without such rows has no result. Repeated rows count each time.
    """
    stats = gram_statistics(usable_rows(df, features, label), by, features, label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (c, gram, btb) in enumerate(zip(*(batch[n].to_pylist() for n in ("atb", "gram_flat", "btb")))):
                c = np.array(c)
                G = np.array(gram).reshape(len(c), -1)
                penalties = np.append(penalty_grid(c), USUAL_PENALTY)
                fits = _path(G, c, penalties)
                values = [float(lasso_objective(G, c, btb, x, a)) for x, a in zip(fits, penalties)]
                columns = [*_keys(batch, by, k, len(fits)), pa.array(np.arange(len(fits), dtype=np.int32)),
                           pa.array(penalties), pa.array(list(fits)), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, names=[*by, "step", "alpha", "coef", "objective"])

    schema = T.StructType([stats.schema[k] for k in by]).add("step", "integer").add("alpha", "double").add(
        "coef", T.ArrayType(T.DoubleType())).add("objective", "double")
    return stats.repartition(*by).mapInArrow(run, schema)


def lasso_cross_validation(
    df: DataFrame, by: list[str], fold: Column, features: str = "features", label: str = "label"
) -> DataFrame:
    """Per group and step of :func:`penalty_grid`: ``alpha``, ``cv_mse``, and whether it is the ``chosen`` one.

    ``cv_mse`` is the mean squared error over the group's usable rows, each predicted by the fit on the rows of
    all other folds (by zero if there are none). The smallest one is chosen, of equal ones the first. Rows are
    read once, for the statistics of each fold.
    """
    folds = gram_statistics(usable_rows(df, features, label).withColumn("_fold", fold), [*by, "_fold"], features, label)
    held = F.struct("_fold", "n", "atb", "gram_flat", "btb")
    groups = folds.groupBy(*by).agg(F.collect_list(held).alias("all"))  # one entry for each fold
    tasks = groups.select(*by, "all", F.explode("all._fold").alias("held")).repartition(*by, "held")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                parts, out = batch["all"][k].as_py(), batch["held"][k].as_py()
                width = len(parts[0]["atb"])
                inside, outside = ([p for p in parts if (p["_fold"] == out) is side] for side in (True, False))

                def total(of: list[dict], name: str) -> np.ndarray:
                    return np.sum([p[name] for p in of], axis=0) if of else np.zeros(width * (width if name == "gram_flat" else 1))

                penalties = penalty_grid(total(parts, "atb"))
                fits = _path(total(outside, "gram_flat").reshape(width, width), total(outside, "atb"), penalties)
                G, c, btb = total(inside, "gram_flat").reshape(width, width), total(inside, "atb"), inside[0]["btb"]
                errors = np.einsum("ij,jk,ik->i", fits, G, fits) - 2 * fits @ c + btb
                columns = [*_keys(batch, by, k, len(fits)), pa.array(np.arange(len(fits), dtype=np.int32)),
                           pa.array(penalties), pa.array(errors), pa.array([inside[0]["n"]] * len(fits), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*by, "step", "alpha", "error", "n"])

    schema = T.StructType([folds.schema[k] for k in by]).add("step", "integer").add("alpha", "double").add(
        "error", "double").add("n", "long")
    scores = tasks.mapInArrow(run, schema).groupBy(*by, "step").agg(
        F.max("alpha").alias("alpha"), (F.sum("error") / F.sum("n")).alias("cv_mse"))
    best = F.row_number().over(Window.partitionBy(*by).orderBy("cv_mse", "step")) == 1  # one row for each step
    return scores.select(*by, "step", "alpha", "cv_mse", best.alias("chosen"))

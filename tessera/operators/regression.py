"""Linear model fitting and scoring over tables of ``(features array<double>, label)``.

Fitting is two stages. :func:`gram_statistics` makes one distributed pass
over the rows; the per-group statistics (D x D, independent of the row
count) are then solved in a ``mapInPandas`` over the statistics table, one
group per row, so many groups solve in parallel. Scoring attaches the model
to the rows and evaluates ``a . x`` with built-in array functions.

A model table has the grouping columns plus ``coef array<double>``,
``intercept double``, ``n_iter int`` and ``converged boolean``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import dot, l1_norm, literal_vector, sq_norm
from tessera.functions.wide_vectors import WIDE, dot_with_vector, pair_dot
from tessera.operators import linear_kernels as K
from tessera.operators.joins import sized_side
from tessera.operators.normal_equations import gram_statistics, usable_rows

MODEL_FIELDS = [
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("n_iter", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
]


def _unpack(row) -> tuple[np.ndarray, np.ndarray, dict]:
    d = int(row["dim"])
    G = np.asarray(row["gram_flat"], dtype=float).reshape(d, d)
    c = np.asarray(row["atb"], dtype=float)
    extra = {
        "n": float(row["n"]),
        "sum_a": np.asarray(row["sum_a"], dtype=float),
        "sum_b": float(row["sum_b"]),
        "btb": float(row["btb"]),
    }
    return G, c, extra


def solve_groups(
    stats: DataFrame,
    by: list[str],
    solver: Callable[[np.ndarray, np.ndarray, dict], tuple[np.ndarray, float, int, bool]],
) -> DataFrame:
    """Apply ``solver(G, c, extra) -> (coef, intercept, n_iter, converged)`` to every group."""
    key_fields = [stats.schema[c] for c in by]
    schema = T.StructType(key_fields + MODEL_FIELDS)

    def run(batches):
        for pdf in batches:
            out = {c: [] for c in by}
            out.update(coef=[], intercept=[], n_iter=[], converged=[])
            for _, row in pdf.iterrows():
                G, c, extra = _unpack(row)
                coef, icpt, n_iter, ok = solver(G, c, extra)
                for k in by:
                    out[k].append(row[k])
                out["coef"].append([float(v) for v in coef])
                out["intercept"].append(float(icpt))
                out["n_iter"].append(int(n_iter))
                out["converged"].append(bool(ok))
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return stats.mapInPandas(run, schema)


def _stats(df: DataFrame, by, features: str, label: str) -> DataFrame:
    return gram_statistics(usable_rows(df, features, label), list(by), features, label)


def ridge_fit(
    df: DataFrame, rho: float = 1.0, by: list[str] | tuple[str, ...] = (),
    features: str = "features", label: str = "label",
) -> DataFrame:
    """Per group, ``x`` solving ``(G + rho I) x = c`` (no intercept, no 1/n)."""
    def solver(G, c, extra):
        return K.ridge(G, c, rho), 0.0, 1, True

    return solve_groups(_stats(df, by, features, label), list(by), solver)


def lasso_fit(
    df: DataFrame, alpha: float = 0.01, rho: float | None = None, by: list[str] | tuple[str, ...] = (),
    features: str = "features", label: str = "label",
) -> DataFrame:
    """Per group, the minimiser of ``0.5 sum (a.x - b)^2 + alpha |x|_1`` (no intercept)."""
    def solver(G, c, extra):
        x, n_iter, ok = K.lasso(G, c, alpha, rho=rho)
        return x, 0.0, n_iter, ok

    return solve_groups(_stats(df, by, features, label), list(by), solver)


def centred(G: np.ndarray, c: np.ndarray, extra: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Gram and cross products of the mean-centred columns, from raw sums."""
    n = extra["n"]
    mean_a = extra["sum_a"] / n
    mean_b = extra["sum_b"] / n
    Gc = G - n * np.outer(mean_a, mean_a)
    cc = c - n * mean_a * mean_b
    return Gc, cc, mean_a, mean_b


def lasso_intercept_fit(
    df: DataFrame, alpha: float = 1.0, by: list[str] | tuple[str, ...] = (),
    features: str = "features", label: str = "label",
) -> DataFrame:
    """Per group, ``(w, w0)`` minimising ``(1/2n) sum (b - a.w - w0)^2 + alpha |w|_1``.

    The unpenalised intercept is profiled out: on centred statistics the
    problem is a plain lasso with penalty ``n * alpha``, and
    ``w0 = mean(b) - mean(a) . w``.
    """
    def solver(G, c, extra):
        Gc, cc, mean_a, mean_b = centred(G, c, extra)
        w, n_iter, ok = K.lasso(Gc, cc, extra["n"] * alpha)
        return w, mean_b - mean_a @ w, n_iter, ok

    return solve_groups(_stats(df, by, features, label), list(by), solver)


def simplex_fit(
    df: DataFrame, by: list[str] | tuple[str, ...] = (), features: str = "features", label: str = "label",
) -> DataFrame:
    """Least squares with coefficients ``>= 0`` summing to one, plus the objective.

    Minimises ``0.5 x'Gx - c'x`` per group (the squared-error loss without its
    constant); the model gains an ``objective`` column.
    """
    def solver(G, c, extra):
        x, obj, ok = K.simplex_least_squares(G, c)
        return x, obj, 0, ok

    model = solve_groups(_stats(df, by, features, label), list(by), solver)
    # The solver hands the objective back in the intercept slot (the fit has none).
    return model.withColumnRenamed("intercept", "objective").withColumn("intercept", F.lit(0.0))


def sign_steps(
    df: DataFrame, steps: int = 3, alpha: float = 0.01, rho: float = 1.0,
    by: list[str] | tuple[str, ...] = (), features: str = "features", label: str = "label",
) -> DataFrame:
    """Per group, the state ``(x, z, nu)`` after each of ``steps`` sign-based steps, long format."""
    by = list(by)
    stats = _stats(df, by, features, label)
    key_fields = [stats.schema[c] for c in by]
    schema = T.StructType(
        key_fields
        + [T.StructField("step", T.IntegerType()), T.StructField("feature", T.IntegerType())]
        + [T.StructField(n, T.DoubleType()) for n in ("x", "z", "nu")]
    )

    def run(batches):
        for pdf in batches:
            parts = []
            for _, row in pdf.iterrows():
                G, c, _ = _unpack(row)
                d = G.shape[0]
                for s, (x, z, nu) in enumerate(K.sign_steps(G, c, steps, alpha, rho), start=1):
                    part = {k: [row[k]] * d for k in by}
                    part.update(step=[s] * d, feature=list(range(d)), x=x, z=z, nu=nu)
                    parts.append(pd.DataFrame(part))
            if parts:
                yield pd.concat(parts, ignore_index=True)[[f.name for f in schema.fields]]

    return stats.mapInPandas(run, schema)


def coefficients_long(model: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(by..., feature, coef)``: one row per group and coefficient."""
    return model.select(*by, F.posexplode("coef").alias("feature", "coef")).select(
        *by, F.col("feature").cast("int"), "coef"
    )


def attach_model(
    df: DataFrame, model: DataFrame, by: list[str] | tuple[str, ...] = (), more: tuple[str, ...] = ()
) -> DataFrame:
    """Add the group's ``coef``, ``intercept`` and ``more`` numbers to every row (left join on ``by``).

    A single global model (D numbers) is inlined as a literal. Per-group
    models are broadcast only when their measured row count allows; a large
    model table joins by shuffle instead.
    """
    by = list(by)
    if not by:
        row = model.select("coef", "intercept", *more).first()
        coef = F.lit(None).cast("array<double>") if row is None else literal_vector(row.coef)
        numbers = {c: F.lit(None if row is None else row[c]).cast("double") for c in ("intercept", *more)}
        return df.withColumns({"coef": coef} | numbers)
    side, _ = sized_side(model.select(*by, "coef", "intercept", *more))
    return df.join(side, on=by, how="left")


def predict(
    df: DataFrame, model: DataFrame, by: list[str] | tuple[str, ...] = (), features: str = "features"
) -> DataFrame:
    """``prediction = a . coef + intercept``; null for null features or a group without a model.

    Narrow models are scored with built-in array functions; models of at
    least ``WIDE`` coefficients in Arrow batches (one matrix product per batch).
    """
    by = list(by)
    if not by:
        row = model.select("coef", "intercept").first()
        if row is not None and row.coef is not None and len(row.coef) >= WIDE:
            return df.withColumn(
                "prediction", dot_with_vector(features, row.coef) + F.lit(float(row.intercept))
            )
    scored = attach_model(df, model, by)
    # Features are as wide as the coefficients; reading one row of them does not fit the model again.
    wide = df.filter(F.col(features).isNotNull()).select(F.size(features).alias("n")).first() if by else None
    product = pair_dot(features, "coef") if wide is not None and wide.n >= WIDE else dot(features, "coef")
    return scored.withColumn("prediction", product + F.col("intercept")).drop("coef", "intercept")


def mean_squared_error(
    df: DataFrame, model: DataFrame, by: list[str] | tuple[str, ...] = (),
    features: str = "features", label: str = "label",
) -> DataFrame:
    """``(by..., n_rows, mse)`` over usable rows."""
    scored = predict(usable_rows(df, features, label), model, by, features)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.pow(F.col("prediction") - F.col(label), 2)).alias("mse"),
    )


def objective(
    df: DataFrame, model: DataFrame, alpha: float, kind: str = "lasso",
    by: list[str] | tuple[str, ...] = (), features: str = "features", label: str = "label",
) -> DataFrame:
    """``0.5 sum (a.x - b)^2`` plus ``alpha |x|_1`` (lasso) or ``0.5 alpha |x|^2`` (ridge)."""
    by = list(by)
    penalty = l1_norm("coef") * alpha if kind == "lasso" else sq_norm("coef") * (0.5 * alpha)
    scored = attach_model(usable_rows(df, features, label), model.withColumn("penalty", penalty), by, ("penalty",))
    resid = dot(features, "coef") - F.col(label)
    # A number per row, not the coefficients, goes into the aggregate, which then needs no sort.
    return scored.groupBy(*by).agg((0.5 * F.sum(resid * resid) + F.max("penalty")).alias("objective"))

"""Composite modelling jobs: a per-ticker price model and a fit comparison by sample size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import linear_kernels as K
from tessera.operators.features import (
    drop_calendar_columns,
    features_and_label,
    standardize,
    train_test_split,
)
from tessera.operators.normal_equations import gram_statistics, usable_rows
from tessera.operators.regression import _unpack, attach_model, solve_groups
from tessera.functions.vectors import dot

def price_regression(
    prices: DataFrame, group: str = "ticker", date: str = "Date",
    alpha: float = 0.01, test_size: float = 0.2, seed: int = 42,
) -> DataFrame:
    """Per ticker: split, scale on training rows, fit the lasso with a mean intercept, score both splits.

    Identical repeated rows count once; the calendar columns are dropped and
    the remaining value columns become features and label (the last one).
    Rows with a null feature or label are left out. The split hashes
    (ticker, date) with a seed. The model minimises
    ``0.5 sum_train (scaled . x + m - label)^2 + alpha |x|_1`` with ``m`` the
    training label mean. Returns ``(ticker, split, n_rows, mse)``.
    """
    distinct = prices.dropDuplicates()
    keyed = distinct.withColumn("_day", F.col(date))
    vec = features_and_label(drop_calendar_columns(keyed), keep=(group, "_day"))
    complete = vec.filter(
        F.col("label").isNotNull() & ~F.exists("features", lambda v: v.isNull())
    )
    split = train_test_split(complete, [group, "_day"], test_size, seed)
    train = split.filter(F.col("split") == "train")
    scaled = standardize(train, split, "features", "scaled", by=[group]).persist(StorageLevel.MEMORY_AND_DISK)
    stats = gram_statistics(scaled.filter(F.col("split") == "train"), [group], "scaled", "label")

    def solver(G, c, extra):
        m = extra["sum_b"] / extra["n"]
        x, n_iter, ok = K.lasso(G, c - m * extra["sum_a"], alpha)
        return x, m, n_iter, ok

    model = solve_groups(stats, [group], solver)
    scored = attach_model(scaled, model, [group]).withColumn(
        "prediction", dot("scaled", "coef") + F.col("intercept")
    )
    return scored.groupBy(group, "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.pow(F.col("prediction") - F.col("label"), 2)).alias("mse"),
    )


def sample_sizes(n_rows: int, base: int = 1000) -> list[int]:
    """``base * 2^k`` below the row count, then the row count itself."""
    sizes = []
    n = base
    while n < n_rows:
        sizes.append(n)
        n *= 2
    if n_rows > 0:
        sizes.append(n_rows)
    return sizes


def rank_boundaries(df: DataFrame, order_col: str, ranks: list[int]) -> list:
    """The ``order_col`` values at the given 1-based ranks, without a global sort on one task.

    The key column alone is range-partitioned and sorted within partitions
    (checkpointed so both passes see the same partitions); per-partition
    counts give the offsets, and a second pass picks the wanted positions.
    """
    keys = (
        df.select(order_col)
        .repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .checkpoint(eager=True)
    )
    counts = {
        r.pid: r.n
        for r in keys.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    wanted: dict[int, list[int]] = {}
    for r in ranks:
        for pid in sorted(counts):
            if offsets[pid] < r <= offsets[pid] + counts[pid]:
                wanted.setdefault(pid, []).append(r - offsets[pid] - 1)
                break
    field = keys.schema[order_col]

    def pick(batches):
        pid = TaskContext.get().partitionId()
        want = sorted(wanted.get(pid, []))
        seen = 0
        for pdf in batches:
            hits = [w - seen for w in want if seen <= w < seen + len(pdf)]
            seen += len(pdf)
            if hits:
                yield pdf.iloc[hits][[order_col]]

    picked = keys.mapInPandas(pick, T.StructType([field])).collect()
    return sorted(r[0] for r in picked)


def compare_fits(
    df: DataFrame, key: str = "row_id", base: int = 1000, features: str = "features", label: str = "label",
) -> DataFrame:
    """Training MSE of four fits on nested prefixes (by ``key``) of growing size.

    Sizes are ``base * 2^k`` below the usable row count, plus the count. Each
    row goes to the bucket of the smallest size that contains it; bucket
    statistics are accumulated over sizes, so the rows are scanned once and
    every fit and its error come from the statistics of its prefix:
    ``sum (a.x + w0 - b)^2 = x'Gx - 2c'x + b'b + 2 w0 (sum_a . x - sum_b) + n w0^2``.

    Methods: ``ridge`` (rho = 1), ``sign_steps_2`` (x after two sign-based
    steps), ``lasso`` (alpha = 0.01), ``lasso_intercept`` (alpha = 1, mean loss).
    """
    spark = df.sparkSession
    rows = usable_rows(df, features, label)
    n_rows = rows.count()
    sizes = sample_sizes(n_rows, base)
    if not sizes:
        return spark.createDataFrame([], "n_samples bigint, method string, mse double")
    bounds = rank_boundaries(rows, key, sizes)
    size_of = F.element_at(
        F.array(*[F.lit(int(s)) for s in sizes]),
        F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(key))) + 1,
    )
    bucketed = rows.withColumn("n_samples", size_of.cast("bigint"))
    stats = gram_statistics(bucketed, ["n_samples"], features, label)
    prefix = _accumulate_over(stats, "n_samples")
    schema = T.StructType([
        T.StructField("n_samples", T.LongType()), T.StructField("method", T.StringType()),
        T.StructField("mse", T.DoubleType()),
    ])

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                G, c, extra = _unpack(row)
                n, btb, sa, sb = extra["n"], extra["btb"], extra["sum_a"], extra["sum_b"]

                def mse(x, w0=0.0):
                    sse = x @ G @ x - 2 * c @ x + btb + 2 * w0 * (sa @ x - sb) + n * w0 * w0
                    return max(sse, 0.0) / n

                ridge = K.ridge(G, c, 1.0)
                steps = K.sign_steps(G, c, 2, 0.01, 1.0)[1][0]
                lasso, _, _ = K.lasso(G, c, 0.01)
                mean_a, mean_b = sa / n, sb / n
                w, _, _ = K.lasso(G - n * np.outer(mean_a, mean_a), c - n * mean_a * mean_b, n * 1.0)
                w0 = mean_b - mean_a @ w
                ns = int(row["n_samples"])
                out += [
                    (ns, "ridge", mse(ridge)), (ns, "sign_steps_2", mse(steps)),
                    (ns, "lasso", mse(lasso)), (ns, "lasso_intercept", mse(w, w0)),
                ]
            yield pd.DataFrame(out, columns=["n_samples", "method", "mse"])

    return prefix.mapInPandas(run, schema)


def _accumulate_over(stats: DataFrame, order: str) -> DataFrame:
    """Running sums of every statistic over increasing ``order`` (prefix statistics)."""
    from pyspark.sql import Window

    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per size (a handful, logarithmic in the row count): a single-partition window is fine.
    arrays = ["sum_a", "atb", "gram_flat"]
    exploded = stats.select(order, "n", "sum_b", "btb", "dim", *arrays)
    scalars = exploded.select(
        order, "dim",
        F.sum("n").over(w).alias("n"), F.sum("sum_b").over(w).alias("sum_b"), F.sum("btb").over(w).alias("btb"),
    )
    out = scalars
    for a in arrays:
        part = stats.select(order, F.posexplode(a).alias("pos", "v"))
        pw = Window.partitionBy("pos").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        summed = part.withColumn("v", F.sum("v").over(pw)).groupBy(order).agg(
            F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("kv")
        ).select(order, F.transform("kv", lambda e: e["v"]).alias(a))
        out = out.join(summed, order)
    return out

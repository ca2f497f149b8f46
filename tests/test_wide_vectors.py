"""Arrow-batched scoring of wide models agrees with the built-in array functions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.functions.wide_vectors import WIDE, dot_with_vector, pair_dot
from tessera.operators import regression


@pytest.fixture(scope="module")
def wide_rows(spark):
    rng = np.random.default_rng(5)
    d = WIDE + 36
    rows = [(i, i % 3, [float(v) for v in rng.normal(size=d)], float(rng.normal())) for i in range(300)]
    rows.append((300, 0, None, 1.0))
    return spark.createDataFrame(rows, "row_id long, grp int, features array<double>, label double"), d


def test_fixed_and_pair_dot_match_builtin(spark, wide_rows):
    df, d = wide_rows
    coef = [float(v) for v in np.linspace(-1, 1, d)]
    got = df.select(
        "row_id",
        dot_with_vector("features", coef).alias("fast"),
        pair_dot("features", F.array(*[F.lit(c) for c in coef])).alias("pair"),
        dot("features", F.array(*[F.lit(c) for c in coef])).alias("slow"),
    ).collect()
    for r in got:
        if r.row_id == 300:
            assert r.fast is None and r.pair is None and r.slow is None
        else:
            assert r.fast == pytest.approx(r.slow, rel=1e-12, abs=1e-12)
            assert r.pair == pytest.approx(r.slow, rel=1e-12, abs=1e-12)


def test_wide_models_score_like_narrow_path(spark, wide_rows):
    df, d = wide_rows
    for by in ([], ["grp"]):
        model = regression.ridge_fit(df, 1.0, by)
        fast = {r.row_id: r.prediction for r in regression.predict(df, model, by).collect()}
        slow_scored = regression.attach_model(df, model, by).withColumn(
            "prediction", dot("features", "coef") + F.col("intercept")
        )
        for r in slow_scored.collect():
            if r.prediction is None:
                assert fast[r.row_id] is None
            else:
                assert fast[r.row_id] == pytest.approx(r.prediction, rel=1e-10, abs=1e-10)

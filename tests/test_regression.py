"""Linear modelling: hand cases, optimality conditions, SQL statistics and partition invariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import consensus, features, linear_kernels as K, model_selection, regression
from tessera.operators.normal_equations import gram_statistics, normal_equations
from tessera.plans import regression_queries as rq

from .conftest import assert_rows_close, duck, duck_rows, scale_dir, spark_rows

HAND = [(1, "g", [1.0, 0.0], 3.0), (2, "g", [0.0, 1.0], 0.005)]
SCHEMA = "row_id bigint, grp string, features array<double>, label double"


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND, SCHEMA)


def test_hand_ridge_and_steps(hand):
    coef = regression.ridge_fit(hand, 1.0, ["grp"]).first().coef
    assert coef == pytest.approx([1.5, 0.0025])
    steps = {(r.step, r.feature): r for r in regression.sign_steps(hand, 3, 0.01, 1.0, ["grp"]).collect()}
    assert (steps[(2, 0)].x, steps[(2, 1)].x) == pytest.approx((2.25, 0.00375))
    assert (steps[(2, 0)].z, steps[(2, 1)].z) == pytest.approx((2.24, -0.00625))
    assert (steps[(2, 0)].nu, steps[(2, 1)].nu) == pytest.approx((0.01, 0.01))
    assert (steps[(3, 0)].x, steps[(3, 1)].x) == pytest.approx((2.615, -0.005625))


def test_hand_lasso_and_scores(hand):
    model = regression.lasso_fit(hand, 0.01, None, ["grp"])
    assert model.first().coef == pytest.approx([2.99, 0.0], abs=1e-12)
    mse = regression.mean_squared_error(hand, model, ["grp"]).first().mse
    assert mse == pytest.approx(0.0000625)
    lo = regression.objective(hand, model, 0.01, "lasso", ["grp"]).first().objective
    ro = regression.objective(hand, model, 0.01, "ridge", ["grp"]).first().objective
    assert (lo, ro) == pytest.approx((0.0299625, 0.044763), rel=1e-5)


def test_hand_row_consensus_first_step(hand):
    got = {(r.step, r.feature): r.x for r in consensus.lasso_row_consensus(hand, 1).collect()}
    assert (got[(1, 0)], got[(1, 1)]) == pytest.approx((0.75, 0.00125))


@pytest.mark.parametrize("rho", [1.0, 2.5])
def test_row_consensus_follows_the_recurrence(spark, rho):
    rows = spark.read.parquet(f"{scale_dir('odd')}/regression_rows.parquet")
    a, b = (np.array(v) for v in zip(*rows.select("features", "label").dropna().collect()))
    x, z, nu = np.zeros_like(a), np.zeros(a.shape[1]), np.zeros_like(a)
    want = {}
    for step in range(1, 6):
        x = (a * b[:, None] + rho * z - nu) / ((a ** 2).sum(axis=1) + rho)[:, None]
        new = x.mean(axis=0) + nu.mean(axis=0) / rho - 0.3 / rho * np.sign(z)
        nu, z = nu + rho * (x - new), new
        want |= {(step, j): (x[:, j].mean(), z[j]) for j in range(len(z))}
    got = {(r.step, r.feature): (r.x, r.z) for r in consensus.lasso_row_consensus(rows, 5, 0.3, rho).collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)
    assert consensus.lasso_row_consensus(rows.limit(0)).collect() == []


def test_block_consensus_agrees_with_fewer_rows_than_features(spark):
    rows = spark.read.parquet(f"{scale_dir('sf0.001')}/regression_rows.parquet").select("row_id", "features", "label").dropna()
    a, b = (np.array(v) for v in zip(*rows.select("features", "label").collect()))
    model = consensus.lasso_block_consensus(rows).first()
    best, _, _ = K.lasso(a.T @ a, a.T @ b, 0.01)

    def objective(x):
        return 0.5 * ((a @ x - b) ** 2).sum() + 0.01 * np.abs(x).sum()

    assert len(a) < a.shape[1] and model.converged
    assert objective(np.array(model.coef)) == pytest.approx(objective(best), rel=1e-7)


def test_hand_block_consensus(hand):
    coef = consensus.lasso_block_consensus(hand, blocks=2).first().coef
    assert coef == pytest.approx([2.99, 0.0], abs=1e-9)


def test_intercept_lasso_closed_form(spark):
    pts = [(i, "g", [x0, x1], 3 * x0 + 0.1 * x1 + 7) for i, (x0, x1) in enumerate([(2, 2), (2, -2), (-2, 2), (-2, -2)])]
    df = spark.createDataFrame([(a, b, [float(v) for v in c], float(d)) for a, b, c, d in pts], SCHEMA)
    m = regression.lasso_intercept_fit(df, 1.0, ["grp"]).first()
    assert m.coef == pytest.approx([2.75, 0.0], abs=1e-12)
    assert m.intercept == pytest.approx(7.0)


def test_simplex_fit_matches_two_variable_case(spark):
    rows = [([1.0, 1.0], 0.0), ([1.0, 0.0], -1.0), ([1.0, 0.0], 0.0), ([1.0, 0.0], 0.0), ([0.0, 1.0], -1.0)]
    df = spark.createDataFrame([(i, "g", a, b) for i, (a, b) in enumerate(rows)], SCHEMA)
    m = regression.simplex_fit(df, ["grp"]).first()
    assert m.coef == pytest.approx([0.25, 0.75])
    assert m.objective == pytest.approx(1.875)


def _group_arrays(spark, data):
    rows = spark.read.parquet(f"{data}/regression_rows.parquet").filter("features is not null and label is not null")
    out = {}
    for r in rows.collect():
        out.setdefault(r.grp, ([], []))
        out[r.grp][0].append(r.features)
        out[r.grp][1].append(r.label)
    return {g: (np.array(a), np.array(b)) for g, (a, b) in out.items()}


def test_fits_meet_optimality(spark):
    data = scale_dir("sf0.1")
    arrays = _group_arrays(spark, data)
    lasso = {r.grp: np.array(r.coef) for r in regression.lasso_fit(rq._rows(spark, data), 0.01, None, ["grp"]).collect()}
    ridge = {r.grp: np.array(r.coef) for r in regression.ridge_fit(rq._rows(spark, data), 1.0, ["grp"]).collect()}
    for g, (A, b) in arrays.items():
        G, c = A.T @ A, A.T @ b
        assert K.lasso_kkt_ok(G, c, 0.01, lasso[g]), g
        np.testing.assert_allclose(ridge[g], np.linalg.solve(G + np.eye(G.shape[0]), c), rtol=1e-8, atol=1e-10)


def test_intercept_fit_meets_optimality(spark):
    data = scale_dir("sf0.1")
    arrays = _group_arrays(spark, data)
    for m in regression.lasso_intercept_fit(rq._rows(spark, data), 1.0, ["grp"]).collect():
        A, b = arrays[m.grp]
        n = len(b)
        w = np.array(m.coef)
        resid = b - A @ w - m.intercept
        assert abs(resid.mean()) < 1e-8
        grad = -(A.T @ resid) / n
        on = w != 0
        assert np.all(np.abs(grad[on] + np.sign(w[on])) < 1e-6)
        assert np.all(np.abs(grad[~on]) <= 1 + 1e-6)


def test_block_consensus_equals_whole_table_lasso(spark):
    data = scale_dir("sf0.01")
    rows = rq._rows(spark, data)
    arrays = _group_arrays(spark, data)
    A = np.vstack([a for a, _ in arrays.values()])
    b = np.concatenate([v for _, v in arrays.values()])
    for blocks in (3, 8):
        coef = np.array(consensus.lasso_block_consensus(rows, blocks=blocks).first().coef)
        assert K.lasso_kkt_ok(A.T @ A, A.T @ b, 0.01, coef)


def test_statistics_survive_repartitioning(spark):
    rows = rq._rows(spark, scale_dir("sf0.01"))
    a = {r.grp: np.array(r.gram_flat) for r in gram_statistics(rows.dropna(), ["grp"]).collect()}
    b = {r.grp: np.array(r.gram_flat) for r in gram_statistics(rows.dropna().repartition(13), ["grp"]).collect()}
    for g in a:
        np.testing.assert_allclose(a[g], b[g], rtol=1e-10, atol=1e-10)


@pytest.mark.parametrize("name,sql", [
    ("normal_equations", rq.NORMAL_EQUATIONS_SQL),
    ("soft_threshold", rq.SOFT_THRESHOLD_SQL),
    ("standardize", rq.STANDARDIZE_SQL),
    ("drop_calendar_columns", rq.DROP_CALENDAR_COLUMNS_SQL),
    ("features_and_label", rq.FEATURES_AND_LABEL_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, scale):
    data = scale_dir(scale)
    got = spark_rows(getattr(rq, name)(spark, data))
    want = duck_rows(duck(data), sql)
    assert_rows_close(got, want, rel=1e-9, abs_=1e-9)


def test_split_is_stable_and_near_twenty_percent(spark):
    big = spark.range(200_000).withColumnRenamed("id", "row_id")
    a = features.train_test_split(big, "row_id")
    share = a.filter(F.col("split") == "test").count() / 200_000
    assert abs(share - 0.2) < 0.01
    b = features.train_test_split(big.repartition(7), "row_id")
    assert a.join(b, "row_id").filter(a.split != b.split).count() == 0


def test_standardize_law(spark):
    out = rq.standardize(spark, scale_dir("sf0.01")).filter(F.col("scaled").isNotNull())
    ex = out.select(F.posexplode("scaled").alias("p", "v")).groupBy("p").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")
    )
    for r in ex.collect():
        assert abs(r.m) < 1e-9
        assert abs(r.s - 1) < 1e-9 or r.s < 1e-12


def test_price_regression_rows_add_up(spark):
    data = scale_dir("sf0.01")
    got = rq.price_regression(spark, data).collect()
    con = duck(data)
    usable = dict(duck_rows(con, """
        SELECT ticker, count(*) FROM (SELECT DISTINCT * FROM prices)
        WHERE Open IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL AND Close IS NOT NULL
          AND Adj_Close IS NOT NULL AND Volume IS NOT NULL AND Target IS NOT NULL GROUP BY 1"""))
    per = {}
    for r in got:
        per[r.ticker] = per.get(r.ticker, 0) + r.n_rows
        assert r.mse >= 0
    assert per == usable


def test_compare_fits_matches_row_level_errors(spark):
    data = scale_dir("sf0.1")
    rows = rq._rows(spark, data)
    got = {(r.n_samples, r.method): r.mse for r in model_selection.compare_fits(rows).collect()}
    usable = sorted(
        ((r.row_id, r.features, r.label) for r in rows.filter("features is not null and label is not null").collect())
    )
    assert sorted({n for n, _ in got}) == model_selection.sample_sizes(len(usable))
    for n in {n for n, _ in got}:
        A = np.array([f for _, f, _ in usable[:n]])
        b = np.array([lab for _, _, lab in usable[:n]])
        x = np.linalg.solve(A.T @ A + np.eye(A.shape[1]), A.T @ b)
        assert got[(n, "ridge")] == pytest.approx(np.mean((A @ x - b) ** 2), rel=1e-7)


def test_prices_round_trip(spark):
    data = scale_dir("sf0.01")
    back = rq.prices_csv_roundtrip(spark, data)
    orig = spark.read.parquet(f"{data}/prices.parquet")
    assert back.columns == orig.columns
    assert dict(back.dtypes)["Date"] == "date" and dict(back.dtypes)["Is_leap_year"] == "boolean"
    cols = [c for c in orig.columns if c != "Date"]
    left = back.select(F.col("Date").cast("string").alias("Date"), *cols)
    assert left.exceptAll(orig.select("Date", *cols)).count() == 0
    assert orig.select("Date", *cols).exceptAll(left).count() == 0


def test_normal_equations_shape(spark):
    ne = normal_equations(rq._rows(spark, scale_dir("sf0.001")), ["grp"]).first()
    assert len(ne.gram) == 100 and len(ne.gram[0]) == 100 and len(ne.atb) == 100


def test_statistics_of_wide_rows_and_null_groups_arrive_whole(spark):
    # 2,100 features fill several hundred shuffled arrays; the groups are null, a third of the rows, and the rest.
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(12, 2100)), rng.normal(size=12)
    groups = [None if i % 3 == 0 else "x" if i % 3 == 1 else "y" for i in range(12)]
    df = spark.createDataFrame(
        [(i, g, x.tolist(), float(y)) for i, (g, x, y) in enumerate(zip(groups, a, b))], SCHEMA
    ).repartition(4)
    got = {r.grp: r for r in gram_statistics(df, ["grp"]).collect()}
    assert set(got) == {None, "x", "y"}
    for g, r in got.items():
        mine = np.array([h == g for h in groups])
        assert (r.n, r.dim) == (4, 2100)
        assert np.allclose(np.reshape(r.gram_flat, (2100, 2100)), a[mine].T @ a[mine])
        assert np.allclose(r.atb, a[mine].T @ b[mine]) and np.allclose(r.sum_a, a[mine].sum(axis=0))
        assert (r.sum_b, r.btb) == pytest.approx((b[mine].sum(), (b[mine] ** 2).sum()))


def test_statistics_refuse_mixed_widths_and_take_no_rows(spark):
    mixed = spark.createDataFrame([(1, "g", [1.0, 2.0], 1.0), (2, "g", [1.0], 1.0)], SCHEMA)
    for parts in (1, 2):
        with pytest.raises(Exception, match="differ in width"):
            gram_statistics(mixed.repartition(parts, "row_id"), ["grp"]).collect()
    assert gram_statistics(mixed.limit(0)).collect() == []

"""Ready-made modelling jobs over ``regression_rows`` and ``prices``.

``regression_rows`` holds ``(row_id, grp, features array<double>, label)``;
models are fitted per ``grp`` on the usable rows (features and label both
present). ``prices`` holds daily bars with calendar columns and a ``Target``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import consensus, constrained_fit as constrained, features, model_selection, penalty_choice, regression
from tessera.operators.normal_equations import normal_equations as _normal_equations
from tessera.session import shared_dir, stable_path
from tessera.sources.csv import read_csv_inferred, write_csv
from tessera.sources.tables import read_table

BY = ["grp"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regression_rows")


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normal_equations(_rows(spark, data_dir), BY)


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.coefficients_long(regression.ridge_fit(_rows(spark, data_dir), 1.0, BY), BY)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    model = regression.ridge_fit(rows, 1.0, BY)
    return regression.predict(rows, model, BY).select("row_id", "grp", "prediction")


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return regression.mean_squared_error(rows, regression.ridge_fit(rows, 1.0, BY), BY)


def lasso_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return regression.objective(rows, regression.ridge_fit(rows, 1.0, BY), 0.01, "lasso", BY)


def ridge_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return regression.objective(rows, regression.ridge_fit(rows, 1.0, BY), 0.01, "ridge", BY)


def lasso_sign_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.sign_steps(_rows(spark, data_dir), 3, 0.01, 1.0, BY)


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.coefficients_long(regression.lasso_fit(_rows(spark, data_dir), 0.01, None, BY), BY)


def lasso_intercept_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = regression.lasso_intercept_fit(_rows(spark, data_dir), 1.0, BY)
    return model.select("grp", "intercept", "coef")


def constrained_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = regression.simplex_fit(_rows(spark, data_dir), BY)
    return model.select("grp", F.posexplode("coef").alias("feature", "coef"), "objective").select(
        "grp", F.col("feature").cast("int"), "coef", "objective"
    )


def linear_constrained_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares per group under the limits, totals and orderings stored for its coefficients."""
    return constrained.linear_constrained_fit(_rows(spark, data_dir), read_table(spark, data_dir, "fit_constraints"), "grp")


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients per group for 52 penalties."""
    return penalty_choice.lasso_path(_rows(spark, data_dir), BY)


def lasso_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per group and penalty, by five folds of the row ids."""
    return penalty_choice.lasso_cross_validation(_rows(spark, data_dir), BY, F.expr("pmod(row_id, 5)"))


def lasso_row_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus.lasso_row_consensus(_rows(spark, data_dir), steps=3, alpha=0.01, rho=1.0)


def lasso_block_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients over the whole table; an unfinished fit is an error, not a result."""
    model = consensus.lasso_block_consensus(_rows(spark, data_dir), blocks=8, alpha=0.01)
    coef = F.when(F.col("converged"), F.col("coef")).otherwise(F.raise_error(F.lit("the fit did not converge")))
    return model.select(F.posexplode(coef).alias("feature", "coef")).select(
        F.col("feature").cast("int"), "coef"
    )


def soft_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.soft_threshold(_rows(spark, data_dir), "features", 1.0).select("row_id", "shrunk")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return features.standardize(rows, rows, "features", "scaled").select("row_id", "scaled")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.train_test_split(_rows(spark, data_dir), "row_id", 0.2, 42).select("row_id", "split")


def drop_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.drop_calendar_columns(_prices(spark, data_dir))


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _prices(spark, data_dir).withColumn("_day", F.col("Date"))
    out = features.features_and_label(features.drop_calendar_columns(prices), keep=("ticker", "_day"))
    return out.select("ticker", F.col("_day").alias("Date"), "features", "label")


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_selection.price_regression(_prices(spark, data_dir))


def compare_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit comparison by sample size, written as a headed CSV folder and read back."""
    shared_dir(spark)
    result = model_selection.compare_fits(_rows(spark, data_dir))
    path = stable_path(spark, "compare_fits")
    write_csv(result, path)
    return spark.read.csv(path, header=True, schema="n_samples bigint, method string, mse double")


def prices_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price table as a headed CSV folder (replacing it) and read it back with inferred types."""
    path = stable_path(spark, "prices_csv")
    write_csv(_prices(spark, data_dir), path)
    return read_csv_inferred(spark, path)


# Plain SQL for the statistics and the row-wise transforms (DuckDB dialect).
NORMAL_EQUATIONS_SQL = """
WITH u AS (SELECT row_id, grp, features, label FROM regression_rows WHERE features IS NOT NULL AND label IS NOT NULL),
e AS (SELECT u.row_id, u.grp, i.i AS i, u.features[i.i + 1] AS v, u.label FROM u, range(100) AS i(i)),
g AS (SELECT a.grp, a.i, b.i AS j, sum(a.v * b.v) AS s FROM e a JOIN e b ON a.row_id = b.row_id GROUP BY 1, 2, 3),
r AS (SELECT grp, i, list(s ORDER BY j) AS gram_row FROM g GROUP BY 1, 2),
gm AS (SELECT grp, list(gram_row ORDER BY i) AS gram FROM r GROUP BY 1),
c AS (SELECT grp, list(s ORDER BY i) AS atb FROM (SELECT grp, i, sum(v * label) AS s FROM e GROUP BY 1, 2) GROUP BY 1),
n AS (SELECT grp, count(*) AS n, sum(label * label) AS btb FROM u GROUP BY 1)
SELECT n.grp, n.n, gm.gram, c.atb, n.btb FROM n JOIN gm USING (grp) JOIN c USING (grp)
"""

SOFT_THRESHOLD_SQL = """
SELECT row_id, CASE WHEN features IS NULL THEN NULL ELSE
  list_transform(features, lambda a: greatest(a - 1.0, 0.0) - greatest(-a - 1.0, 0.0)) END AS shrunk
FROM regression_rows
"""

STANDARDIZE_SQL = """
WITH e AS (SELECT i.i AS i, r.features[i.i + 1] AS v FROM regression_rows r, range(100) AS i(i) WHERE r.features IS NOT NULL),
m AS (SELECT i, avg(v) AS mu, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sd FROM e GROUP BY i),
s AS (SELECT list(mu ORDER BY i) AS mus, list(sd ORDER BY i) AS sds FROM m)
SELECT row_id, CASE WHEN features IS NULL THEN NULL ELSE
  list_transform(range(100), lambda i: (features[i + 1] - mus[i + 1]) / sds[i + 1]) END AS scaled
FROM regression_rows, s
"""

DROP_CALENDAR_COLUMNS_SQL = "SELECT ticker, Open, High, Low, Close, Adj_Close, Volume, Target FROM prices"

FEATURES_AND_LABEL_SQL = """
SELECT ticker, Date, [CAST(Open AS DOUBLE), High, Low, Close, Adj_Close, CAST(Volume AS DOUBLE)] AS features,
       Target AS label FROM prices
"""

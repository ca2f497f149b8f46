"""Connections and inherited delay: SQL over the same tables, and small cases counted by hand."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.functions.range_counts import weight_below
from tessera.operators import connections
from tessera.plans import flight_queries as fq

from .conftest import assert_rows_close, duck, duck_rows, scale_dir, spark_rows


@pytest.mark.parametrize("name, sql", [
    ("missed_connections", fq.MISSED_CONNECTIONS_SQL), ("delay_propagation", fq.DELAY_PROPAGATION_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, name, sql, scale):
    data = scale_dir(scale)
    assert_rows_close(spark_rows(getattr(fq, name)(spark, data)), duck_rows(duck(data), sql))


def test_counts_do_not_depend_on_how_much_is_counted_at_once(spark, monkeypatch):
    data = scale_dir("sf0.01")
    want = spark_rows(fq.missed_connections(spark, data))
    monkeypatch.setattr(connections, "_ROWS_AT_ONCE", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        assert_rows_close(spark_rows(fq.missed_connections(spark, data)), want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    none = spark.read.parquet(f"{scale_dir('sf0.01')}/flights.parquet").limit(0)
    assert connections.missed_connections(none).collect() == connections.delay_propagation(none).collect() == []


def test_weight_below():
    rng = np.random.default_rng(0)
    values, weights = rng.integers(0, 9, 77).astype(float), rng.integers(1, 5, 77)
    ends, bounds = rng.integers(0, 78, 200), rng.integers(-1, 11, 200)
    want = [weights[:e][values[:e] < b].sum() for e, b in zip(ends, bounds)]
    assert weight_below(values, weights, ends, bounds).tolist() == want

"""Learned dictionaries: their cost against the dictionary that the signals were made from."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.dictionary_learning import lasso_codes, learn_dictionary
from tessera.plans import sparse_queries as sp

from .conftest import scale_dir


def _cost(signals, atoms):
    codes = lasso_codes(signals, atoms, 0.1, sweeps=2000)
    return (0.5 * ((signals - codes @ atoms) ** 2).sum(axis=1) + 0.1 * np.abs(codes).sum(axis=1)).mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_cost_is_close_to_that_of_the_true_dictionary(spark, scale):
    data = scale_dir(scale)
    rows = spark.read.parquet(f"{data}/signals.parquet").filter("b is not null").collect()
    signals = np.array([r.b for r in rows])
    true = np.array([r.coeffs for r in sorted(spark.read.parquet(f"{data}/atoms.parquet").collect())]).T
    learned = sorted(sp.dictionary_learning(spark, data).collect())
    assert [r.atom for r in learned] == list(range(30))
    atoms = np.array([r.coeffs for r in learned])
    assert np.linalg.norm(atoms, axis=1) == pytest.approx(np.ones(30), abs=1e-9)
    assert _cost(signals, atoms) <= 1.05 * _cost(signals, true / np.linalg.norm(true, axis=1)[:, None])


def test_few_and_no_signals(spark):
    schema = "b array<double>"
    assert learn_dictionary(spark.createDataFrame([(None,)], schema), "b").collect() == []
    two = spark.createDataFrame([([1.0, 0.0],), ([0.0, 0.0],), (None,)], schema)
    assert len(learn_dictionary(two, "b", atoms=4).collect()) == 4

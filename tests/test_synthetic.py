"""Seeded synthetic tables: partition-independent draws and the right distributions."""

from __future__ import annotations

import numpy as np

from tessera.sources import synthetic as syn


def test_regression_table_is_partition_independent(spark):
    a = syn.regression_table(spark, 400, 5, seed=7, partitions=1).orderBy("row_id").collect()
    b = syn.regression_table(spark, 400, 5, seed=7, partitions=7).orderBy("row_id").collect()
    assert [tuple(r.features) + (r.label,) for r in a] == [tuple(r.features) + (r.label,) for r in b]
    other = syn.regression_table(spark, 400, 5, seed=8).orderBy("row_id").first()
    assert tuple(other.features) != tuple(a[0].features)


def test_regression_table_distribution(spark):
    rows = syn.regression_table(spark, 4000, 4, seed=1).collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    assert abs(X.mean()) < 0.05 and abs(X.std() - 1.0) < 0.05
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.all(np.abs(beta) <= 5.2)
    resid = y - X @ beta
    assert abs(resid.std() - 1.0) < 0.1


def test_sequence_pairs(spark):
    rows = syn.sequence_pair_table(spark, [0, 1, 10, 5000], seed=3).orderBy("pair_id").collect()
    assert [len(r.source) for r in rows] == [0, 1, 10, 5000]
    assert [len(r.target) for r in rows] == [0, 1, 10, 5000]
    assert set("".join(r.source + r.target for r in rows)) <= set("atcg")
    long = rows[-1]
    assert long.source != long.target
    counts = [long.source.count(c) / 5000 for c in "atcg"]
    assert all(abs(c - 0.25) < 0.03 for c in counts)
    again = syn.sequence_pair_table(spark, [0, 1, 10, 5000], seed=3).orderBy("pair_id").collect()
    assert again == rows

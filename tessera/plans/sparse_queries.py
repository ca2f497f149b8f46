"""Ready-made sparse coding jobs over ``signals`` and the ``atoms`` dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import dictionary_learning as dl, sparse_coding as sc
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "signals"), sc.dictionary_matrix(read_table(spark, data_dir, "atoms"))


def sparse_code(spark: SparkSession, data_dir: str) -> DataFrame:
    signals, A = _inputs(spark, data_dir)
    return sc.sparse_code(signals, A)


def sparse_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    signals, A = _inputs(spark, data_dir)
    return sc.sparse_code_history(signals, A)


def reconstruct_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    signals, A = _inputs(spark, data_dir)
    return sc.reconstruct_signals(signals, A)


def dictionary_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty atoms learned from the signals alone."""
    return dl.learn_dictionary(read_table(spark, data_dir, "signals"), "b", atoms=30, penalty=0.1)

"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``{data_dir}/{name}.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

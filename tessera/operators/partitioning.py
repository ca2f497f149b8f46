"""Partitioning helpers for work that costs far more CPU than it has bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame) -> DataFrame:
    """Give CPU-heavy rows at least one task per shuffle partition.

    Small inputs often arrive as one or two files, which Spark reads as one
    or two tasks; expanding or solving per row there would leave the other
    cores idle. A round-robin repartition evens them out. Inputs that
    already have enough partitions are left as they are, so no shuffle is
    added at scale.
    """
    want = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    if rows.rdd.getNumPartitions() < want:
        return rows.repartition(want)
    return rows

"""Top-k helpers shared by the ranking reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measures: list[str], key: str | list[str], k: int) -> DataFrame:
    """Keep the ``k`` rows with the largest ``measures`` and add ``rank`` 1..k.

    Nulls rank after every number; ties break by ascending ``key``. The sort
    sits next to the limit, so Spark plans a single ``TakeOrderedAndProject``
    (per-partition heaps of k rows, one small exchange) instead of a full sort.
    The window that numbers the rows then sees at most k rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order: list[Column] = [F.col(m).desc_nulls_last() for m in measures]
    order += [F.col(c).asc_nulls_last() for c in keys]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: str | list[str], measures: list[str], key: str, k: int
) -> DataFrame:
    """Keep the ``k`` best rows of every group, with ``rank`` 1..k inside it."""
    groups = [group] if isinstance(group, str) else list(group)
    order = [F.col(m).desc_nulls_last() for m in measures] + [F.col(key).asc_nulls_last()]
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)

"""Join helpers whose broadcast decisions rest on measured sizes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a small side that is ever broadcast.
BROADCAST_MAX_ROWS = 100_000


def sized_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, int]:
    """Persist a side that is expected to be small, count it, and hint a broadcast
    only when the count is within ``max_rows``; otherwise leave the join to a
    shuffle (sort-merge, with adaptive skew splitting)."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    return (F.broadcast(kept) if n <= max_rows else kept), n

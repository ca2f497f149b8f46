"""How delays spread: connections that passengers miss, and delay that an aircraft carries into its next flight.

Times are minutes since the start of the month, so that they run on past midnight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.flight_columns import FLIGHT_FIELDS, is_delayed
from tessera.functions.range_counts import weight_below

#: Rows that a task counts at once, if no single block of an airport has more.
_ROWS_AT_ONCE = 500_000


def scheduled_departure() -> Column:
    """Scheduled departure from the day of the month and the clock (1455 is 14:55)."""
    clock = F.col("crsdeptime")
    return (F.col("dofM").cast("int") - 1) * 1440 + F.floor(clock / 100) * 60 + clock % 100


def scheduled_arrival() -> Column:
    return scheduled_departure() + F.col("crselapsedtime")


def distinct_flights(flights: DataFrame) -> DataFrame:
    """Records equal in all seventeen fields (null equals null) once, with their smallest ``row_id``."""
    return flights.groupBy(*FLIGHT_FIELDS).agg(F.min("row_id").alias("row_id"))


def _count_block(rows: pa.Table, least: int, most: int) -> pa.RecordBatch:
    """Connections and missed ones of whole blocks, by airport."""
    arrives, planned, actual, n = (rows[c].to_numpy() for c in ("arrives", "planned", "actual", "n"))
    # Number the blocks, so that one sorted array of departures holds them all.
    names, blocks = rows["airport"].combine_chunks().dictionary_encode(), rows["block"].to_numpy()
    code = names.indices.to_numpy().astype(np.int64)
    group = np.concatenate(([0], np.cumsum((np.diff(code) != 0) | (np.diff(blocks) != 0))))
    start = blocks.astype(np.float64) * most
    span = most + 1.0
    key = group * span + planned - start  # within its block a departure lies in [0, most)
    departs = ~arrives
    order = np.argsort(key[departs], kind="stable")
    sorted_keys, leaves, weight = key[departs][order], actual[departs][order], n[departs][order]
    low = group * span + np.clip(planned + least - start, 0, most)
    high = group * span + np.clip(planned + most - start, -0.5, most)
    first, last = np.searchsorted(sorted_keys, low[arrives]), np.searchsorted(sorted_keys, high[arrives], "right")
    sums = np.concatenate(([0], np.cumsum(weight)))
    missed = weight_below(leaves, weight, last, actual[arrives]) - weight_below(leaves, weight, first, actual[arrives])
    totals = np.zeros((2, len(names.dictionary)), dtype=np.int64)
    np.add.at(totals[0], code[arrives], (sums[last] - sums[first]) * n[arrives])
    np.add.at(totals[1], code[arrives], missed * n[arrives])
    return pa.RecordBatch.from_arrays([names.dictionary, *map(pa.array, totals)], names=["airport", "n_connections", "n_missed"])


def missed_connections(flights: DataFrame, least: int = 45, most: int = 180) -> DataFrame:
    """Per airport: ``n_connections``, how many are missed (``n_missed``), and their share ``missed_pct``.

    A connection is an arrival and a departure from the same airport scheduled ``least`` to ``most`` minutes
    later. It is missed if the departure in fact leaves before the arrival is in. An arrival needs an arrival
    delay and an elapsed time above 0, a departure its delay. Repeated records count once; airports without
    connections have no row.

    Pairs are counted, never listed. Equal times of an airport are added up first, and departures are cut in blocks of
    ``most`` minutes, so a hub is spread over many tasks and an arrival looks into two blocks at most.
    """
    records = distinct_flights(flights)
    arrivals = records.filter("arrdelay is not null and crselapsedtime > 0 and dest is not null").select(
        F.col("dest").alias("airport"), F.lit(True).alias("arrives"), scheduled_arrival().alias("planned"),
        (scheduled_arrival() + F.col("arrdelay")).alias("actual"))
    departures = records.filter("depdelaymins is not null and origin is not null").select(
        F.col("origin").alias("airport"), F.lit(False).alias("arrives"), scheduled_departure().alias("planned"),
        (scheduled_departure() + F.col("depdelaymins")).alias("actual"))
    times = arrivals.unionByName(departures).filter("planned is not null").groupBy(
        "airport", "arrives", "planned", "actual").agg(F.count(F.lit(1)).alias("n"))

    def block(minutes: Column) -> Column:
        return F.floor(minutes / most)

    planned = F.col("planned")
    placed = times.withColumn("block", F.explode(F.when(
        F.col("arrives"), F.sequence(block(planned + least), block(planned + most))).otherwise(F.array(block(planned)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by airport and block; whole blocks are counted together."""
        kept: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            airports, blocks = batch["airport"].to_pylist(), batch["block"].to_numpy()
            rows += len(batch)
            if kept and rows > _ROWS_AT_ONCE:
                now = (kept[-1]["airport"][-1].as_py(), kept[-1]["block"][-1].as_py())
                cut = next((k for k in range(len(batch)) if (airports[k], blocks[k]) != now), None)
                if cut is not None:
                    yield _count_block(pa.Table.from_batches([*kept, batch.slice(0, cut)]), least, most)
                    kept, batch, rows = [], batch.slice(cut), len(batch) - cut
            if len(batch):
                kept.append(batch)
        if kept:
            yield _count_block(pa.Table.from_batches(kept), least, most)

    counted = placed.repartition("airport", "block").sortWithinPartitions("airport", "block").mapInArrow(
        count, "airport string, n_connections long, n_missed long")
    return counted.groupBy("airport").agg(
        F.sum("n_connections").alias("n_connections"), F.sum("n_missed").alias("n_missed"),
    ).filter("n_connections > 0").withColumn("missed_pct", 100 * F.col("n_missed") / F.col("n_connections"))


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Per carrier: late flights, their delay, and how much of it the aircraft brought from its flight before.

    A late flight inherits the minutes from its own scheduled departure to the arrival of the same aircraft's
    flight before it, if that one came to its origin: at least 0 and at most its own delay. It inherits nothing without
    such a flight or without its times. Flights are in order of scheduled departure, then ``row_id``; repeated
    records count once, and flights without a departure delay (cancelled ones) are left out.
    """
    records = distinct_flights(flights).filter("depdelaymins is not null").select(
        "carrier", "tailnum", "origin", "depdelaymins", "row_id", scheduled_departure().alias("planned"),
        F.struct("dest", F.when(F.col("crselapsedtime") != 0, scheduled_arrival() + F.col("arrdelay")).alias("arrival")).alias("leg"))
    # Flights without an aircraft would all be one group of the window; they inherit nothing.
    known = records.filter("tailnum is not null").withColumn(
        "before", F.lag("leg").over(Window.partitionBy("tailnum").orderBy("planned", "row_id")))
    unknown = records.filter("tailnum is null").withColumn("before", F.lit(None).cast(records.schema["leg"].dataType))
    brought = F.when(F.col("before.dest") == F.col("origin"), F.col("before.arrival") - F.col("planned"))
    inherited = F.greatest(F.lit(0.0), F.least(F.coalesce(brought, F.lit(0.0)), F.col("depdelaymins")))
    return known.unionByName(unknown).filter(is_delayed()).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_late"), F.sum("depdelaymins").alias("delay_mins"), F.sum(inherited).alias("inherited_mins"),
    ).withColumn("inherited_pct", 100 * F.col("inherited_mins") / F.col("delay_mins"))

"""Continuous feed loading with Structured Streaming.

Delivered feed files land in a folder; a file-source stream picks them up in
arrival order, a bounded number per micro-batch. Each micro-batch is one run
of the line ledger (:mod:`tessera.operators.feed_ingest`), numbered by its
batch id:

* the stream's checkpoint folder records which files each batch holds, so
  after a stop the stream resumes at the first unfinished batch and a
  replayed batch reads exactly the same files;
* a run writes only its own ``run=<batch id>`` partitions with dynamic
  partition overwrite and compares against earlier runs only, so a replay
  replaces the broken attempt and nothing is lost or counted twice;
* there is no watermark: a delivery is merged however late it arrives, and
  an earlier delivery that shows up after a later one supersedes it.

The same runs also write per-day changes of the record table, so the daily
delay rate stays current for late deliveries without rescanning records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import feed_ingest as fi
from tessera.plans.feed_queries import FLIGHT_FEED_INGEST_SQL

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame over Parquet feed files landing in ``landing``, oldest first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def start_feed_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start loading landed feed files into the ledger at ``target``.

    With ``available_now`` the query works through every file present at
    start, in as many micro-batches as ``files_per_batch`` asks for, and then
    stops; otherwise it keeps polling the folder.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        fi.load_run(batch.sparkSession, target, batch, int(batch_id))

    writer = (
        feed_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def records(spark: SparkSession, target: str) -> DataFrame:
    """The flight record table the stream has loaded so far."""
    return fi.records(spark, target)


def daily_delay_rate(spark: SparkSession, target: str) -> DataFrame:
    """Per-day flights and late departures of everything the stream has loaded so far."""
    return fi.daily_delay_rate(spark, target)


def late_arrivals(spark: SparkSession, target: str, month: str) -> DataFrame:
    """How many records of each flight day arrived how many days after it, and how many later still.

    Shows how long state for a flight day has to stay open: ``n_later`` records would be lost if it closed
    ``days_after`` days after the flight.
    """
    return fi.late_arrivals(spark, target, month)


# Once the whole feed has landed, the streamed record table equals the batch load.
FLIGHT_FEED_STREAM_INGEST_SQL = FLIGHT_FEED_INGEST_SQL

# Per flight day of the accepted records: flights, late departures and their share.
DAILY_DELAY_RATE_STREAM_SQL = f"""
SELECT dofM, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE depdelaymins > 0) AS BIGINT) AS n_delayed,
       100.0 * count(*) FILTER (WHERE depdelaymins > 0) / count(*) AS delayed_pct
FROM ({FLIGHT_FEED_INGEST_SQL}) r GROUP BY dofM
"""

# Arrivals per flight day of March 2031 and number of days after it.
FEED_STREAM_LATE_ARRIVALS_SQL = f"""
SELECT dofM, days_after, CAST(count(*) AS BIGINT) AS n_records, CASE WHEN days_after IS NOT NULL THEN CAST(coalesce(
       sum(count(*)) OVER (PARTITION BY dofM ORDER BY days_after DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
       AS BIGINT) END AS n_later
FROM (SELECT dofM, CASE WHEN regexp_full_match(dofM, '[1-9]|[12][0-9]|3[01]')
      THEN CAST(date_diff('day', DATE '2031-03-01', CAST(received_at AS DATE)) - CAST(dofM AS INTEGER) + 1 AS INTEGER) END AS days_after
      FROM ({FLIGHT_FEED_INGEST_SQL}) r) a
GROUP BY dofM, days_after
"""

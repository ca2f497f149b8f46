"""Each carrier's share of all delayed flights, kept current while flight records stream in.

The stream counts delayed rows per carrier in Spark's state store (one row
of state per carrier, checkpointed with the stream's progress). Every
micro-batch writes the complete counts as its own ``run=<batch id>``
snapshot with dynamic partition overwrite, so a replayed batch replaces its
snapshot instead of adding to it. Readers take the newest snapshot and turn
counts into shares; the total is taken over the snapshot's rows, which are
few (one per carrier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.flight_columns import is_delayed
from tessera.sources.fs import exists, list_partition_values

_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("n_delayed", T.LongType()),
    T.StructField("run", T.LongType()),
])


def delayed_counts(flights: DataFrame) -> DataFrame:
    """Delayed rows per carrier; works on a batch or a streaming DataFrame."""
    return (
        flights.select("carrier", "depdelaymins")
        .filter(is_delayed())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n_delayed"))
    )


def start_carrier_delay_share(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting delayed flights per carrier over Parquet flight files landing in ``landing``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        # One action only: each would update the state of every partition again.
        (
            batch.withColumn("run", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run")
            .parquet(out)
        )

    writer = (
        delayed_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def shares(spark: SparkSession, out: str) -> DataFrame:
    """``carrier, n_delayed, share_pct`` from the newest snapshot, every carrier with a delayed row."""
    runs = [int(v) for v in list_partition_values(spark, out, "run")]
    if not runs or not exists(spark, out):
        return spark.createDataFrame([], "carrier string, n_delayed bigint, share_pct double")
    latest = (
        spark.read.schema(_SNAPSHOT_SCHEMA).option("basePath", out).parquet(out)
        .filter(F.col("run") == max(runs))
    )
    total = F.sum("n_delayed").over(Window.partitionBy())
    return latest.select(
        "carrier", "n_delayed", (F.lit(100.0) * F.col("n_delayed") / total).alias("share_pct")
    )


# Every carrier's share of all delayed flights over the whole flight table.
CARRIER_DELAY_SHARE_STREAM_SQL = """
SELECT carrier, CAST(count(*) AS BIGINT) AS n_delayed, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM flights WHERE depdelaymins > 0 GROUP BY carrier
"""

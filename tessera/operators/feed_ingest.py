"""Loading delivered flight lines into a keyed record table.

A feed delivers files of comma-delimited flight lines; a file may be
delivered several times, and a line is identified by ``(file_name, line_no)``.
For each key the earliest delivery counts: it is classified once (header,
blank, accepted or rejected), accepted lines become typed flight records and
rejected ones go to quarantine with a reason.

The loaded state lives in one *line ledger* under a target folder::

    {target}/lines/run=<n>/status=<accepted|rejected|header|blank>/
    {target}/superseded/run=<n>/
    {target}/committed/run=<n>/

Each load (a batch job, or one micro-batch of a stream) is a numbered run
that writes only its own ``run=<n>`` partitions, with dynamic partition
overwrite. Replaying run ``n`` after a failure therefore replaces what a
broken attempt left behind instead of adding to it, and a run only looks
at runs before it, so a replay sees exactly what the first attempt saw.

A run's ``committed`` marker is written last. Readers and later runs see
committed runs only, so a batch load that stopped half-way leaves nothing
behind that counts, and loading the batch again gives each key once.

A run keeps a line only if no earlier run holds the same key with an
earlier or equal delivery time. When a run brings an earlier delivery of a
key already loaded, the old row is listed in ``superseded`` and readers
leave it out; nothing already written is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import flight_text as ft
from tessera.sources.fs import create_marker, exists, list_partition_values

KEY = ["file_name", "line_no"]
RECORD_COLUMNS = ["file_name", "line_no", "received_at", *ft.FIELD_NAMES]
LEDGER_COLUMNS = [*RECORD_COLUMNS, "line", "reason", "status"]
#: What a line knows of the later delivery that it replaces.
_REPLACED = T.StructType([
    T.StructField("old_received_at", T.TimestampNTZType()),
    T.StructField("old_run", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("old_dofM", T.StringType()),
    T.StructField("old_depdelaymins", T.DoubleType()),
])


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: its earliest delivery and how many rows carried it.

    Copies collapse in the map-side partial aggregate, so a key delivered
    many times costs one row per task before the shuffle.
    """
    return feed.groupBy(*KEY).agg(
        F.min("received_at").alias("received_at"),
        F.min_by("line", "received_at").alias("line"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def classified_lines(feed: DataFrame) -> DataFrame:
    """Earliest delivery of every key with its ``status``, ``reason`` and typed fields."""
    return ft.classify_lines(earliest_deliveries(feed))


def accepted_records(classified: DataFrame) -> DataFrame:
    """The typed flight records of the accepted lines."""
    return classified.filter(F.col("status") == ft.ACCEPTED).select(*RECORD_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine view: every rejected line with its key, delivery time and reason."""
    return classified.filter(F.col("status") == ft.REJECTED).select(
        "file_name", "line_no", "received_at", "reason", "line"
    )


def ingest(feed: DataFrame) -> DataFrame:
    """Typed records of a whole feed table in one pass (no ledger)."""
    return accepted_records(classified_lines(feed))


# --------------------------------------------------------------------------
# The line ledger


def _lines_path(target: str) -> str:
    return f"{target.rstrip('/')}/lines"


def _changes_path(target: str) -> str:
    return f"{target.rstrip('/')}/daily_changes"


def _committed_path(target: str) -> str:
    return f"{target.rstrip('/')}/committed"


def _superseded_path(target: str) -> str:
    return f"{target.rstrip('/')}/superseded"


def _ledger_schema() -> T.StructType:
    fields = [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *ft.record_schema().fields,
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("run", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
    return T.StructType(fields)


def _superseded_schema() -> T.StructType:
    return T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("old_run", T.LongType()),
        T.StructField("run", T.LongType()),
    ])


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not exists(spark, path):
        # Empty by its plan, so that joins with it are dropped and no task starts for it.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def committed_runs(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the runs that were loaded completely."""
    return [int(v) for v in list_partition_values(spark, _committed_path(target), "run")]


def ledger(spark: SparkSession, target: str, before_run: int | None = None) -> DataFrame:
    """Current rows of the line ledger (superseded rows left out), optionally only runs ``< before_run``."""
    complete = F.col("run").isin(committed_runs(spark, target))
    lines = _read_partitioned(spark, _lines_path(target), _ledger_schema()).filter(complete)
    gone = _read_partitioned(spark, _superseded_path(target), _superseded_schema()).filter(complete)
    if before_run is not None:
        lines = lines.filter(F.col("run") < before_run)
        gone = gone.filter(F.col("run") < before_run)
    gone = gone.select(*KEY, F.col("old_run").alias("run"))
    return lines.join(gone, on=[*KEY, "run"], how="left_anti")


def records(spark: SparkSession, target: str) -> DataFrame:
    """The flight record table: accepted lines, one per key."""
    return ledger(spark, target).filter(F.col("status") == ft.ACCEPTED).select(*RECORD_COLUMNS)


def quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines with key, delivery time, reason and the raw text."""
    return ledger(spark, target).filter(F.col("status") == ft.REJECTED).select(
        "file_name", "line_no", "received_at", "reason", "line"
    )


def next_run(spark: SparkSession, target: str) -> int:
    """One past the highest run number in the ledger, unfinished runs included (0 for an empty one)."""
    paths = (_lines_path(target), _superseded_path(target), _changes_path(target), _committed_path(target))
    return 1 + max((int(v) for path in paths for v in list_partition_values(spark, path, "run")), default=-1)


def _write_run(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def load_run(spark: SparkSession, target: str, feed: DataFrame, run: int) -> DataFrame:
    """Merge one batch of feed rows into the ledger at ``target`` as run ``run``.

    Returns the per-run change of the record table as ``(sign, dofM,
    depdelaymins)`` rows (``+1`` for a record added, ``-1`` for one it
    replaced), which incremental aggregates such as per-day counts fold in.
    The change table is read back from the ledger, so it is cheap and stays
    consistent with what was written.

    The batch is compared with earlier runs once. Its lines are written with
    what they replace, and everything else is derived from these files. A
    cached comparison would not do: Spark computes it anew after each write
    to the ledger that it reads.
    """
    batch = classified_lines(feed).withColumn("run", F.lit(run).cast("long"))
    before = ledger(spark, target, before_run=run).select(
        *KEY, *[F.col(f.name.removeprefix("old_")).alias(f.name) for f in _REPLACED])
    wins = F.col("old_received_at").isNull() | (F.col("received_at") < F.col("old_received_at"))
    winners = batch.join(before, on=KEY, how="left").filter(wins).select(
        *RECORD_COLUMNS,
        F.when(F.col("status") != ft.ACCEPTED, F.col("line")).alias("line"),
        "reason", "run", "status", *_REPLACED.names,
    )
    _write_run(winners, _lines_path(target), ["run", "status"])
    written = _read_partitioned(
        spark, _lines_path(target), T.StructType([*_ledger_schema(), *_REPLACED])).filter(F.col("run") == run)
    displaced = written.filter(F.col("old_received_at").isNotNull())
    _write_run(displaced.select(*KEY, "old_run", "run"), _superseded_path(target), ["run"])
    added = written.filter(F.col("status") == ft.ACCEPTED).select(
        F.lit(1).alias("sign"), "dofM", "depdelaymins", F.to_date("received_at").alias("arrived_on")
    )
    removed = displaced.filter(F.col("old_status") == ft.ACCEPTED).select(
        F.lit(-1).alias("sign"),
        F.col("old_dofM").alias("dofM"),
        F.col("old_depdelaymins").alias("depdelaymins"),
        F.to_date("old_received_at").alias("arrived_on"),
    )
    changes = _changes(spark, target, run, added, removed)
    create_marker(spark, f"{_committed_path(target)}/run={run}/done")
    return changes


def _changes(spark: SparkSession, target: str, run: int, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Deltas of this run per flight day and day of arrival, written beside the ledger and read back."""
    delta = (
        added.unionByName(removed)
        .groupBy("dofM", "arrived_on")
        .agg(
            F.sum("sign").cast("long").alias("n_flights"),
            F.sum(F.when(F.col("depdelaymins") > 0, F.col("sign")).otherwise(0)).cast("long").alias("n_delayed"),
        )
        .withColumn("run", F.lit(run).cast("long"))
    )
    path = _changes_path(target)
    _write_run(delta, path, ["run"])
    return _read_partitioned(spark, path, _daily_schema()).filter(F.col("run") == run)


def _daily_schema() -> T.StructType:
    return T.StructType([
        T.StructField("dofM", T.StringType()),
        T.StructField("arrived_on", T.DateType()),
        T.StructField("n_flights", T.LongType()),
        T.StructField("n_delayed", T.LongType()),
        T.StructField("run", T.LongType()),
    ])


def daily_delay_rate(spark: SparkSession, target: str) -> DataFrame:
    """Per flight day of the loaded records: flights, late departures and their share.

    Folds the per-run changes (a few rows per run and day), so it never
    rescans the record table.
    """
    changes = _read_partitioned(spark, _changes_path(target), _daily_schema()).filter(
        F.col("run").isin(committed_runs(spark, target)))
    totals = changes.groupBy("dofM").agg(
        F.sum("n_flights").cast("long").alias("n_flights"),
        F.sum("n_delayed").cast("long").alias("n_delayed"),
    )
    return totals.filter(F.col("n_flights") > 0).select(
        "dofM", "n_flights", "n_delayed",
        (F.lit(100.0) * F.col("n_delayed") / F.col("n_flights")).alias("delayed_pct"),
    )


def late_arrivals(spark: SparkSession, target: str, month: str) -> DataFrame:
    """Per flight day and ``days_after`` it: records that arrived then (``n_records``) and later still (``n_later``).

    ``month`` is the first day of the flights' month, such as ``2031-03-01``. A record that an earlier
    delivery replaced counts on the day of that delivery only. Records whose ``dofM`` is no day of the month are
    counted together, with null for the other numbers. Folds the per-run changes, like :func:`daily_delay_rate`.
    """
    changes = _read_partitioned(spark, _changes_path(target), _daily_schema()).filter(
        F.col("run").isin(committed_runs(spark, target)))
    first = F.lit(month).cast("date")
    is_day = F.col("dofM").rlike("^([1-9]|[12][0-9]|3[01])$") & (F.col("dofM").try_cast("int") <= F.dayofmonth(F.last_day(first)))
    days = F.when(is_day, F.datediff("arrived_on", first) - F.col("dofM").try_cast("int") + 1)
    totals = changes.withColumn("days_after", days).groupBy("dofM", "days_after").agg(
        F.sum("n_flights").cast("long").alias("n_records")).filter("n_records > 0")
    later = Window.partitionBy("dofM").orderBy(F.desc("days_after")).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(
        "n_later", F.when(F.col("days_after").isNotNull(), F.coalesce(F.sum("n_records").over(later), F.lit(0))))


def merge(spark: SparkSession, target: str, feed: DataFrame) -> int:
    """Upsert a batch of feed rows into the ledger at ``target`` as the next run; returns its number."""
    run = next_run(spark, target)
    load_run(spark, target, feed, run)
    return run


# --------------------------------------------------------------------------
# Data quality


def quality_report(feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, deliveries, and the class counts of its distinct lines.

    Lines are classified on their earliest delivery, so
    ``n_header + n_blank + n_accepted + n_rejected`` is the number of
    distinct ``line_no`` values of the file. Both inputs of the final join
    hold one row per file.
    """
    per_line = classified_lines(feed)
    counts = per_line.groupBy("file_name").agg(
        F.sum("n_copies").cast("long").alias("n_rows"),
        *[
            F.count_if(F.col("status") == s).cast("long").alias(f"n_{s}")
            for s in (ft.HEADER_LINE, ft.BLANK, ft.ACCEPTED, ft.REJECTED)
        ],
        F.min("received_at").alias("first_received"),
    )
    deliveries = (
        feed.select("file_name", "received_at").distinct()
        .groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("n_deliveries"))
    )
    return counts.join(deliveries, "file_name").select(
        "file_name", "n_rows", "n_deliveries", "n_header", "n_blank", "n_accepted", "n_rejected",
        "first_received",
    )

"""Ready-made feed jobs over the ``flight_feed`` table of a data folder.

``flight_feed`` holds raw delivered lines ``(file_name, line_no, received_at,
line)``. The load jobs write their ledger (records, quarantine) to a fresh
folder under the session's shared folder and return the record table read
back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import feed_ingest as fi
from tessera.session import scratch_path
from tessera.sources import flight_text as ft
from tessera.sources.tables import read_table

# Deliveries before this instant form the first load of the merge job.
MERGE_SPLIT = "2031-03-15 00:00:00"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_feed")


def flight_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed in one run; the flight table and quarantine land in the ledger."""
    target = scratch_path(spark, "flight_feed_ingest")
    fi.merge(spark, target, _feed(spark, data_dir))
    return fi.records(spark, target)


def flight_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries before ``MERGE_SPLIT``, then upsert the rest as a second run."""
    feed = _feed(spark, data_dir)
    split = F.lit(MERGE_SPLIT).cast("timestamp_ntz")
    target = scratch_path(spark, "flight_feed_merge")
    fi.merge(spark, target, feed.filter(F.col("received_at") < split))
    fi.merge(spark, target, feed.filter(~(F.col("received_at") < split)))
    return fi.records(spark, target)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fi.quality_report(_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed and return its quarantine: rejected lines with the first failed check."""
    target = scratch_path(spark, "feed_quarantine")
    fi.merge(spark, target, _feed(spark, data_dir))
    return fi.quarantine(spark, target)


_D = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_I = "'[+-]?[0-9]+'"


def _classified_sql() -> str:
    def t(i: int) -> str:
        return f"trim(f[{i}], ' ')"

    optional = " AND ".join(f"({t(i)} = '' OR regexp_full_match({t(i)}, {_D}))" for i in (11, 12, 14, 15, 16))
    ok = (
        f"len(f) >= 17 AND regexp_full_match(f[5], {_I}) AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL "
        f"AND regexp_full_match(f[17], {_I}) AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL "
        f"AND regexp_full_match({t(10)}, {_D}) AND regexp_full_match({t(13)}, {_D}) AND {optional}"
    )
    return f"""
WITH e AS (
  SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line,
         count(*) AS n_copies
  FROM flight_feed GROUP BY file_name, line_no
), b AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body FROM e
), s AS (
  SELECT *, string_split(body, ',') AS f FROM b
)
SELECT *, CASE WHEN body = '' THEN 'blank' WHEN body = '{ft.HEADER}' THEN 'header'
               WHEN {ok} THEN 'accepted' ELSE 'rejected' END AS status
FROM s
"""


def _typed_sql() -> str:
    cols = []
    for i, (name, kind) in enumerate(ft.FIELDS, start=1):
        if kind == "string":
            cols.append(f"f[{i}] AS {name}")
        elif kind == "int":
            cols.append(f"CAST(f[{i}] AS INTEGER) AS {name}")
        else:
            cols.append(f"CAST(NULLIF(trim(f[{i}], ' '), '') AS DOUBLE) AS {name}")
    return ", ".join(cols)


# The typed record table of the whole feed, in plain SQL.
FLIGHT_FEED_INGEST_SQL = f"""
SELECT file_name, line_no, received_at, {_typed_sql()}
FROM ({_classified_sql()}) c WHERE status = 'accepted'
"""
FLIGHT_FEED_MERGE_SQL = FLIGHT_FEED_INGEST_SQL

FEED_QUALITY_REPORT_SQL = f"""
WITH c AS ({_classified_sql()}),
d AS (SELECT file_name, count(DISTINCT received_at) AS n_deliveries FROM flight_feed GROUP BY file_name)
SELECT c.file_name, CAST(sum(n_copies) AS BIGINT) AS n_rows, CAST(any_value(d.n_deliveries) AS BIGINT) AS n_deliveries,
       CAST(count(*) FILTER (WHERE status = 'header') AS BIGINT) AS n_header,
       CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS n_accepted,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS n_rejected,
       min(received_at) AS first_received
FROM c JOIN d USING (file_name) GROUP BY c.file_name
"""

def _reason_sql() -> str:
    def t(i: int) -> str:
        return f"trim(f[{i}], ' ')"

    cases = ["WHEN len(f) < 17 THEN 'fewer than 17 fields'"]
    for i, name in ((5, "flnum"), (17, "dist")):
        cases.append(
            f"WHEN NOT (regexp_full_match(f[{i}], {_I}) AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL) "
            f"THEN '{name} is not an integer'"
        )
    for i, name in ((10, "crsdeptime"), (13, "crsarrtime")):
        cases.append(f"WHEN NOT regexp_full_match({t(i)}, {_D}) THEN '{name} is not a number'")
    for i, name in ((11, "deptime"), (12, "depdelaymins"), (14, "arrtime"), (15, "arrdelay"), (16, "crselapsedtime")):
        cases.append(
            f"WHEN NOT ({t(i)} = '' OR regexp_full_match({t(i)}, {_D})) THEN '{name} is not a number or empty'"
        )
    return "CASE " + " ".join(cases) + " END"


# Rejected lines of the whole feed with the first check they fail.
FEED_QUARANTINE_SQL = f"""
SELECT file_name, line_no, received_at, {_reason_sql()} AS reason, line
FROM ({_classified_sql()}) c WHERE status = 'rejected'
"""

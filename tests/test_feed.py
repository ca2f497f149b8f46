"""Feed loading: SQL equivalence, hand-made odd lines, merge laws, stream restarts and the report."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import feed_ingest as fi
from tessera.operators import flight_report as report
from tessera.plans import feed_queries as feq
from tessera.sources import flight_text as ft
from tessera.streaming import delay_share_stream as dss
from tessera.streaming import feed_stream as fst

from .conftest import assert_rows_close, duck, scale_dir

GOOD = "3,1,QZ,N0000011XV,253,10123,BUD,11601,PHB,1040,1122,42,1453,1552,59,253,1608"


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2031, 3, day, hour)


@pytest.fixture(scope="module")
def odd_feed(spark):
    # Made-up feed lines for the test, covering every acceptance rule.
    rows = [
        ("a.csv", 1, _t(2), ft.HEADER),
        ("a.csv", 2, _t(2), GOOD),
        ("a.csv", 2, _t(2), GOOD),  # copy in the same delivery
        ("a.csv", 2, _t(5), GOOD.replace("1608", "9999")),  # later redelivery, ignored
        ("a.csv", 3, _t(2), GOOD + "\r"),
        ("a.csv", 4, _t(2), ""),
        ("a.csv", 5, _t(2), "\r"),
        ("a.csv", 6, _t(2), GOOD + ",X,Y"),
        ("a.csv", 7, _t(2), GOOD.replace(",1040,", ", 1040.00 ,")),
        ("a.csv", 8, _t(2), GOOD.replace(",1122,42,", ",,,")),
        ("a.csv", 9, _t(2), GOOD.replace(",QZ,", ',"QZ",')),
        ("a.csv", 10, _t(2), GOOD.replace(",253,10123,", ",+253,10123,")),
        ("a.csv", 11, _t(2), "3,1,QZ,N0000011XV,253"),
        ("a.csv", 12, _t(2), GOOD.replace(",1122,", ",NA,")),
        ("a.csv", 13, _t(2), GOOD.replace(",253,10123,", ",25.3,10123,")),
        ("a.csv", 14, _t(2), GOOD.replace(",1040,", ",,")),
        ("a.csv", 15, _t(2), GOOD.replace(",1608", ", 1608")),
        ("a.csv", 16, _t(2), GOOD.replace(",253,10123,", ",99999999999,10123,")),
        ("b.csv", 1, _t(9), ft.HEADER + "\r"),
        ("b.csv", 2, _t(9), GOOD.replace(",42,", ",-3,")),
        ("b.csv", 2, _t(3), GOOD.replace(",42,", ",17,")),  # earlier delivery wins
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, line string")


def test_odd_lines_classified(odd_feed):
    by_key = {(r.file_name, r.line_no): r for r in fi.classified_lines(odd_feed).collect()}
    status = {k: r.status for k, r in by_key.items()}
    assert status[("a.csv", 1)] == "header" and status[("b.csv", 1)] == "header"
    assert status[("a.csv", 4)] == "blank" and status[("a.csv", 5)] == "blank"
    accepted = {k for k, s in status.items() if s == "accepted"}
    assert accepted == {("a.csv", n) for n in (2, 3, 6, 7, 8, 9, 10)} | {("b.csv", 2)}
    for n in (11, 12, 13, 14, 15, 16):
        assert status[("a.csv", n)] == "rejected" and by_key[("a.csv", n)].reason
    assert by_key[("a.csv", 2)].n_copies == 3
    recs = {(r.file_name, r.line_no): r for r in fi.ingest(odd_feed).collect()}
    assert recs[("a.csv", 2)].dist == 1608 and recs[("a.csv", 2)].received_at == _t(2)
    assert recs[("a.csv", 7)].crsdeptime == 1040.0
    assert recs[("a.csv", 8)].deptime is None and recs[("a.csv", 8)].depdelaymins is None
    assert recs[("a.csv", 9)].carrier == '"QZ"'
    assert recs[("a.csv", 10)].flnum == 253
    assert recs[("b.csv", 2)].depdelaymins == 17.0 and recs[("b.csv", 2)].received_at == _t(3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, scale):
    data = scale_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(scale_dir()), "odd")
    expected = duck(data).execute(feq.FLIGHT_FEED_INGEST_SQL).fetchall()
    assert_rows_close(feq.flight_feed_ingest(spark, data).collect(), expected)
    assert_rows_close(feq.flight_feed_merge(spark, data).collect(), expected)
    rejected = duck(data).execute(feq.FEED_QUARANTINE_SQL).fetchall()
    assert_rows_close(feq.feed_quarantine(spark, data).collect(), rejected)
    quality = duck(data).execute(feq.FEED_QUALITY_REPORT_SQL).fetchall()
    got = feq.feed_quality_report(spark, data).collect()
    assert_rows_close(got, quality)
    for r in got:
        assert r.n_header + r.n_blank + r.n_accepted + r.n_rejected >= 1


def test_merge_laws(spark, odd_feed):
    target = tempfile.mkdtemp(prefix="merge-", dir=spark.conf.get("spark.checkpoint.dir"))
    whole = fi.ingest(odd_feed)
    late = odd_feed.filter(F.col("received_at") >= F.lit(_t(4)))
    early = odd_feed.filter(F.col("received_at") < F.lit(_t(4)))
    # Load the late rows first so that the early ones must supersede them.
    assert fi.merge(spark, target, late) == 0
    assert fi.merge(spark, target, early) == 1
    got = fi.records(spark, target)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    fi.merge(spark, target, early)
    fi.merge(spark, target, late)
    again = fi.records(spark, target)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    assert {r.line_no for r in fi.quarantine(spark, target).collect()} == {11, 12, 13, 14, 15, 16}
    daily = {r.dofM: (r.n_flights, r.n_delayed) for r in fi.daily_delay_rate(spark, target).collect()}
    assert daily == {"3": (8, 7)}
    arrived = whole.groupBy(F.to_date("received_at").alias("day")).count().collect()
    late = {r.days_after: (r.n_records, r.n_later) for r in fi.late_arrivals(spark, target, "2031-03-01").collect()}
    days = {(r.day - dt.date(2031, 3, 3)).days: r["count"] for r in arrived}
    assert late == {d: (n, sum(m for e, m in days.items() if e > d)) for d, n in days.items()}


@pytest.mark.parametrize("writes_done", [0, 1, 2])
def test_stopped_merge_can_be_repeated(spark, odd_feed, monkeypatch, writes_done):
    target = tempfile.mkdtemp(prefix="stopped-", dir=spark.conf.get("spark.checkpoint.dir"))
    early = F.col("received_at") < F.lit(_t(4))
    fi.merge(spark, target, odd_feed.filter(~early))
    before = fi.records(spark, target).collect()
    write, calls = fi._write_run, []

    def stops(df, path, partition_by):
        if len(calls) == writes_done:
            raise RuntimeError("stopped")
        calls.append(path)
        write(df, path, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(fi, "_write_run", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            fi.merge(spark, target, odd_feed.filter(early))
    assert sorted(map(str, fi.records(spark, target).collect())) == sorted(map(str, before))
    fi.merge(spark, target, odd_feed.filter(early))
    assert sorted(map(str, fi.records(spark, target).collect())) == sorted(map(str, fi.ingest(odd_feed).collect()))
    assert {r.dofM: r.n_flights for r in fi.daily_delay_rate(spark, target).collect()} == {"3": 8}


@pytest.fixture
def many_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def _parquet_files(folder: str) -> int:
    return sum(f.endswith(".parquet") for _, _, files in os.walk(folder) for f in files)


def test_ledger_files_do_not_follow_shuffle_partitions(spark, many_partitions):
    target = tempfile.mkdtemp(prefix="files-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up lines for the test; the second batch delivers half of them earlier.
    feed = spark.range(2000).select(
        F.lit("a.csv").alias("file_name"), F.col("id").cast("int").alias("line_no"),
        F.lit(_t(5)).cast("timestamp_ntz").alias("received_at"), F.lit(GOOD).alias("line"))
    fi.merge(spark, target, feed)
    fi.merge(spark, target, feed.filter("line_no < 1000").withColumn("received_at", F.lit(_t(4)).cast("timestamp_ntz")))
    assert fi.records(spark, target).groupBy("received_at").count().count() == 2
    assert fi.records(spark, target).count() == 2000
    assert _parquet_files(f"{target}/lines") <= 16


def _land(df, folder: str, pieces: list) -> None:
    for cond in pieces:
        df.filter(cond).write.mode("append").parquet(folder)


def test_stream_survives_restart_and_replay(spark, odd_feed):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, target, ckpt = (os.path.join(root, p) for p in ("landing", "target", "ckpt"))
    at = F.col("received_at")
    _land(odd_feed, landing, [at < F.lit(_t(3)), (at >= F.lit(_t(3))) & (at < F.lit(_t(5)))])
    fst.start_feed_load(spark, landing, target, ckpt).awaitTermination()
    # Forget that the last batch finished, as if the job died before committing it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(root, f"forgotten{name}"))
    _land(odd_feed, landing, [(at >= F.lit(_t(5))) & (at < F.lit(_t(9))), at >= F.lit(_t(9))])
    fst.start_feed_load(spark, landing, target, ckpt).awaitTermination()
    got = fst.records(spark, target)
    whole = fi.ingest(odd_feed)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    daily = {r.dofM: (r.n_flights, r.n_delayed) for r in fst.daily_delay_rate(spark, target).collect()}
    assert daily == {"3": (8, 7)}


def test_carrier_share_stream_restart(spark):
    data = scale_dir("sf0.01")
    flights = spark.read.parquet(f"{data}/flights.parquet")
    root = tempfile.mkdtemp(prefix="share-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    rid = F.col("row_id")
    mid = flights.agg(F.percentile_approx("row_id", 0.5)).first()[0]
    _land(flights, landing, [rid <= mid])
    dss.start_carrier_delay_share(spark, landing, flights.schema, out, ckpt).awaitTermination()
    _land(flights, landing, [rid > mid])
    dss.start_carrier_delay_share(spark, landing, flights.schema, out, ckpt).awaitTermination()
    expected = duck(data).execute(dss.CARRIER_DELAY_SHARE_STREAM_SQL).fetchall()
    assert_rows_close(dss.shares(spark, out).collect(), expected)


@pytest.mark.parametrize("delay, expected", [(5.0, {"A": 50.0, "B": 50.0}), (0.0, {})])
def test_carrier_share_updates_state_once(spark, tmp_path, delay, expected):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    flights = spark.createDataFrame([("A", delay), ("B", delay)], "carrier string, depdelaymins double")
    flights.coalesce(1).write.parquet(landing)
    query = dss.start_carrier_delay_share(spark, landing, flights.schema, out, ckpt)
    query.awaitTermination()
    assert sum(o["numRowsUpdated"] for p in query.recentProgress for o in p["stateOperators"]) == len(expected)
    assert {r.carrier: r.share_pct for r in dss.shares(spark, out).collect()} == expected


def test_report_sections(spark):
    data = scale_dir("sf0.01")
    lines = report.report_lines(spark.read.parquet(f"{data}/flights.parquet")).collect()
    sections = {r.section for r in lines}
    assert sections == set(range(1, 21))
    for s in sections:
        nums = sorted(r.line_no for r in lines if r.section == s)
        assert nums == list(range(1, len(nums) + 1)) and len(nums) >= 3
    parts = [r.line for r in lines if r.section == 15 and r.line_no >= 3]
    assert [p.split("\t")[0] for p in parts] == ["Morning", "Afternoon", "Evening", "Late Night"]
    assert all(len(v.split(".")[1]) == 2 for p in parts for v in p.split("\t")[1:] if v != "NULL")


def test_read_flight_text_files(spark, tmp_path):
    # Made-up delivered files for the test: each starts with the header, one has \r endings.
    (tmp_path / "day1.csv").write_text("\n".join([ft.HEADER, GOOD, GOOD.replace("1608", "77")]) + "\n")
    (tmp_path / "day2.csv").write_text(
        "\r\n".join([ft.HEADER, GOOD.replace(",42,", ",-5,"), "3,1,QZ,short", ""]) + "\r\n"
    )
    got = ft.read_flight_text(spark, str(tmp_path)).collect()
    assert sorted(r.dist for r in got) == [77, 1608, 1608]
    assert sorted(r.depdelaymins for r in got) == [-5.0, 42.0, 42.0]
    order = sorted(got, key=lambda r: (r.row_id._path, r.row_id._block, r.row_id._pos))
    assert [r.dist for r in order if r.row_id._path.endswith("day1.csv")] == [1608, 77]

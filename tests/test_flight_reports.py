"""Flight reports against plain SQL in DuckDB, plus hand-computed edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import flight_report as report, flight_reports as fr
from tessera.plans import flight_queries as fq

from .conftest import assert_rows_close, duck, duck_rows, scale_dir, spark_rows

CASES = [
    ("delayed_flights", fq.DELAYED_FLIGHTS_SQL),
    ("flights_for", fq.FLIGHTS_FOR_SQL),
    ("with_speed", fq.WITH_SPEED_SQL),
    ("with_route", fq.WITH_ROUTE_SQL),
    ("with_haul", fq.WITH_HAUL_SQL),
    ("with_day_part", fq.WITH_DAY_PART_SQL),
    ("flight_count", fq.FLIGHT_COUNT_SQL),
    ("overall_delay_rate", fq.OVERALL_DELAY_RATE_SQL),
    ("flights_by_weekday", fq.FLIGHTS_BY_WEEKDAY_SQL),
    ("delay_hours_by_weekday", fq.DELAY_HOURS_BY_WEEKDAY_SQL),
    ("distance_speed_corr", fq.DISTANCE_SPEED_CORR_SQL),
    ("arrival_departure_corr", fq.ARRIVAL_DEPARTURE_CORR_SQL),
    ("delay_correlation_by_carrier", fq.DELAY_CORRELATION_BY_CARRIER_SQL),
    ("delay_by_haul", fq.DELAY_BY_HAUL_SQL),
    ("delay_by_day_part", fq.DELAY_BY_DAY_PART_SQL),
    ("speed_dispersion", fq.SPEED_DISPERSION_SQL),
    ("carrier_haul_delay", fq.CARRIER_HAUL_DELAY_SQL),
    ("airport_traffic", fq.AIRPORT_TRAFFIC_SQL),
    ("carrier_delay_share", fq.CARRIER_DELAY_SHARE_SQL),
    ("carrier_delay_shares", fq.CARRIER_DELAY_SHARES_SQL),
    ("top_carriers_by_flights", fq.TOP_CARRIERS_BY_FLIGHTS_SQL),
    ("top_carriers_by_delay", fq.TOP_CARRIERS_BY_DELAY_SQL),
    ("top_carriers_by_speed", fq.TOP_CARRIERS_BY_SPEED_SQL),
    ("top_carriers_by_distance", fq.TOP_CARRIERS_BY_DISTANCE_SQL),
    ("top_arrival_airports", fq.TOP_ARRIVAL_AIRPORTS_SQL),
    ("top_departure_airports", fq.TOP_DEPARTURE_AIRPORTS_SQL),
    ("top_airports_by_arrival_delay", fq.TOP_AIRPORTS_BY_ARRIVAL_DELAY_SQL),
    ("top_aircraft_speed", fq.TOP_AIRCRAFT_SPEED_SQL),
    ("top_aircraft_delay", fq.TOP_AIRCRAFT_DELAY_SQL),
    ("top_routes", fq.TOP_ROUTES_SQL),
    ("top_routes_per_carrier", fq.TOP_ROUTES_PER_CARRIER_SQL),
    ("duplicate_flight_records", fq.DUPLICATE_FLIGHT_RECORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    data = scale_dir(scale)
    got = spark_rows(getattr(fq, name)(spark, data))
    want = duck_rows(duck(data), sql)
    assert_rows_close(got, want)


# A hand-made six-flight table (invented values) covering band edges,
# a 06:00 departure and an aircraft flown by two carriers.
EDGE_ROWS = [
    (1, "1", "1", "ZZ", "N1", 1, "1", "AAA", "2", "BBB", 550.0, 600.0, 10.0, 620.0, 625.0, 5.0, 30.0, 99),
    (2, "1", "1", "YY", "N1", 2, "1", "AAA", "2", "BBB", 1200.0, 1200.0, 0.0, 1230.0, 1230.0, 0.0, 30.0, 100),
    (3, "2", "2", "YY", "N1", 3, "2", "BBB", "1", "AAA", 1141.0, 1201.0, 20.0, 1241.0, 1306.0, 25.0, 60.0, 499),
    (4, "2", "2", "YY", "N2", 4, "1", "AAA", "3", "CCC", 1800.0, 1800.0, 0.0, 1900.0, 1900.0, 0.0, 60.0, 500),
    (5, "3", "3", "ZZ", "N2", 5, "3", "CCC", "1", "AAA", 2230.0, 2300.0, 30.0, 30.0, 100.0, 30.0, 120.0, 999),
    (6, "3", "3", "XX", "N3", 6, "3", "CCC", "2", "BBB", 2301.0, 2301.0, 0.0, 101.0, 101.0, 0.0, 120.0, 1000),
]
SCHEMA = (
    "row_id bigint, dofM string, dofW string, carrier string, tailnum string, flnum int, org_id string, "
    "origin string, dest_id string, dest string, crsdeptime double, deptime double, depdelaymins double, "
    "crsarrtime double, arrtime double, arrdelay double, crselapsedtime double, dist int"
)


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_edge_counts(edge):
    assert edge.transform(fr.overall_delay_rate).collect()[0].asDict() == {
        "n_flights": 6, "n_delayed": 3, "delayed_pct": 50.0,
    }


def test_edge_weekday_hours(edge):
    got = {r.dofW: r.delay_hours for r in fr.delay_hours_by_weekday(edge).collect()}
    assert got == pytest.approx({"1": 10 / 60, "2": 20 / 60, "3": 30 / 60})


def test_edge_haul(edge):
    got = [(r.haul, r.avg_delay) for r in fr.delay_by_haul(edge).collect()]
    assert got == [("Very Short", 10.0), ("Short", 10.0), ("Medium", 15.0), ("Long", 0.0)]


def test_edge_day_part(edge):
    got = {r.day_part: r for r in fr.delay_by_day_part(edge).collect()}
    assert [round(got[p].flights_pct * 6 / 100) for p in ("Morning", "Afternoon", "Evening", "Late Night")] == [2, 2, 1, 2]
    assert [got[p].avg_delay for p in ("Morning", "Afternoon", "Evening", "Late Night")] == [10.0, 20.0, 30.0, 10.0]


def test_edge_shares(edge):
    got = {r.carrier: round(r.share_pct, 2) for r in fr.carrier_delay_share(edge).collect()}
    assert got == {"ZZ": 66.67, "YY": 33.33}


def test_edge_arrival_delay_totals(edge):
    got = {r.dest: r.total_arr_delay for r in fr.top_airports_by_arrival_delay(edge).collect()}
    assert got == {"AAA": 55.0, "BBB": 5.0, "CCC": 0.0}


def test_edge_first_carrier_is_file_order(edge):
    top = fr.top_aircraft_speed(edge).filter(F.col("rank") == 1).collect()[0]
    assert (top.tailnum, top.carrier, top.n_flights) == ("N1", "ZZ", 3)
    assert top.avg_speed == pytest.approx(299.0)
    delay = fr.top_aircraft_delay(edge).filter(F.col("rank") == 1).collect()[0]
    assert delay.avg_delay == pytest.approx(10.0)
    assert delay.stddev_delay == pytest.approx(8.16496580927726)


def test_edge_routes(edge):
    got = {r.route: r for r in fr.top_routes(edge).collect()}
    assert (got["AAA-BBB"].n_flights, got["AAA-BBB"].avg_delay, got["AAA-BBB"].avg_dist) == (2, 10.0, 99.5)
    assert got["AAA-CCC"].avg_delay is None


def test_constant_and_empty_inputs(spark, edge):
    const = edge.withColumn("arrdelay", F.lit(1.0))
    assert fr.arrival_departure_corr(const).collect()[0].corr is None
    empty = edge.limit(0)
    assert fr.flight_count(empty).collect()[0].n_flights == 0
    assert fr.overall_delay_rate(empty).collect()[0].delayed_pct is None
    assert [r.avg_delay for r in fr.delay_by_haul(empty).collect()] == [None] * 4
    zero = edge.withColumn("crselapsedtime", F.lit(0.0))
    assert fr.speed_dispersion(zero).collect()[0].mean_speed is None


def test_reports_have_no_python_nodes(spark):
    plan = fq.top_routes(spark, scale_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_estimates_within_bounds(spark):
    data = scale_dir("sf0.1")
    con = duck(data)
    exact = dict(duck_rows(con, fq.EXACT_AIRCRAFT_PER_CARRIER_SQL))
    for r in fq.approx_aircraft_per_carrier(spark, data).collect():
        assert abs(r.n_aircraft - exact[r.carrier]) <= 0.05 * exact[r.carrier]
    exact = dict(duck_rows(con, fq.EXACT_ROUTES_PER_ORIGIN_SQL))
    for r in fq.approx_routes_per_origin(spark, data).collect():
        assert abs(r.n_dests - exact[r.origin]) <= 0.05 * exact[r.origin]
    delays = {}
    for carrier, d in duck_rows(con, "SELECT carrier, depdelaymins FROM flights WHERE depdelaymins IS NOT NULL"):
        delays.setdefault(carrier, []).append(d)
    for r in fq.approx_delay_quantiles(spark, data).collect():
        vals = sorted(delays[r.carrier])
        n = len(vals)

        def exact_q(q):
            need = q * n
            for i, v in enumerate(vals):
                if i + 1 >= need:
                    return v
            return vals[-1]

        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in set(vals)
            assert exact_q(q - 0.01) <= got <= exact_q(q + 0.01)


def test_report_reads_the_table_ten_times_and_equals_single_reports(spark):
    flights = spark.read.parquet(f"{scale_dir('odd')}/flights.parquet")
    lines = report.report_lines(flights)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 10
    text = {}
    for r in sorted(lines.collect(), key=lambda r: (r.section, r.line_no)):
        text.setdefault(r.section, []).append(r.line)
    assert sorted(text) == list(range(1, 21))
    single = {
        1: fr.flight_count, 2: fr.overall_delay_rate, 3: fr.carrier_delay_share, 4: fr.flights_by_weekday,
        5: fr.delay_hours_by_weekday, 6: fr.top_carriers_by_flights, 7: fr.top_carriers_by_delay,
        8: fr.distance_speed_corr, 9: fr.arrival_departure_corr, 10: fr.top_carriers_by_speed,
        11: fr.top_carriers_by_distance, 13: fr.top_aircraft_delay, 16: fr.top_arrival_airports,
        18: fr.top_airports_by_arrival_delay, 20: fr.speed_dispersion,
    }
    for number, build in single.items():
        table = build(flights)
        names = [c for c in table.columns if c != "rank"]
        rows = sorted(table.collect(), key=lambda r: r["rank"]) if "rank" in table.columns else table.collect()
        got = [line.split("\t") for line in text[number][1:]]
        assert got[0] == names and len(got) == len(rows) + 1
        for cells, row in zip(got[1:], rows):
            for cell, name in zip(cells, names):
                want = row[name]
                if isinstance(want, float):
                    assert float(cell) == pytest.approx(want)
                else:
                    assert cell == ("NULL" if want is None else str(want))

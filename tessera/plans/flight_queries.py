"""Ready-made flight reports over the ``flights`` table of a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The SQL
constants beside them state the same results in plain SQL over a view named
``flights`` and serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import connections, flight_reports as fr
from tessera.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


# Scheduled speed in SQL, null for null or zero elapsed time.
SPEED_SQL = "CASE WHEN crselapsedtime IS NULL OR crselapsedtime = 0 THEN NULL ELSE dist / (crselapsedtime / 60.0) END"
# Distance band in SQL.
HAUL_SQL = (
    "CASE WHEN dist < 100 THEN 'Very Short' WHEN dist < 500 THEN 'Short' "
    "WHEN dist < 1000 THEN 'Medium' WHEN dist >= 1000 THEN 'Long' END"
)


def _pearson_sql(x: str, y: str) -> str:
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
    return (
        f"CASE WHEN stddev_pop({xs}) = 0 OR stddev_pop({ys}) = 0 THEN NULL "
        f"ELSE covar_pop({xs}, {ys}) / (stddev_pop({xs}) * stddev_pop({ys})) END"
    )


def _top_sql(inner: str, cols: str, measure: str, key: str, k: int) -> str:
    return (
        f"SELECT {cols}, rank FROM (SELECT *, CAST(row_number() OVER "
        f"(ORDER BY {measure} DESC NULLS LAST, {key} ASC) AS INTEGER) AS rank FROM ({inner}) g) r "
        f"WHERE rank <= {k}"
    )


def delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.delayed_flights(_flights(spark, data_dir))


DELAYED_FLIGHTS_SQL = "SELECT * FROM flights WHERE depdelaymins > 0"


def flights_for(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.flights_of_top_aircraft(_flights(spark, data_dir), 5)


FLIGHTS_FOR_SQL = (
    "SELECT f.* FROM flights f WHERE f.tailnum IN (SELECT tailnum FROM "
    "(SELECT tailnum, count(*) AS n FROM flights WHERE tailnum IS NOT NULL GROUP BY tailnum "
    "ORDER BY n DESC, tailnum ASC LIMIT 5) t)"
)


def with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.with_speed(_flights(spark, data_dir)).select("row_id", "speed")


WITH_SPEED_SQL = f"SELECT row_id, {SPEED_SQL} AS speed FROM flights"


def with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.with_route(_flights(spark, data_dir)).select("row_id", "route")


WITH_ROUTE_SQL = "SELECT row_id, origin || '-' || dest AS route FROM flights"


def with_haul(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.with_haul(_flights(spark, data_dir)).select("row_id", "haul")


WITH_HAUL_SQL = f"SELECT row_id, {HAUL_SQL} AS haul FROM flights"


def with_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.with_day_part(_flights(spark, data_dir)).select("row_id", "day_part")


_DAY_PART_ROWS_SQL = """
SELECT row_id, 'Morning' AS day_part FROM flights WHERE deptime / 100.0 >= 6 AND deptime / 100.0 <= 12
UNION ALL SELECT row_id, 'Afternoon' FROM flights WHERE deptime / 100.0 > 12 AND deptime / 100.0 <= 18
UNION ALL SELECT row_id, 'Evening' FROM flights WHERE deptime / 100.0 > 18 AND deptime / 100.0 <= 23
UNION ALL SELECT row_id, 'Late Night' FROM flights WHERE deptime / 100.0 > 23 OR deptime / 100.0 <= 6
"""
WITH_DAY_PART_SQL = _DAY_PART_ROWS_SQL


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.flight_count(_flights(spark, data_dir))


FLIGHT_COUNT_SQL = "SELECT count(*) AS n_flights FROM flights"


def overall_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.overall_delay_rate(_flights(spark, data_dir))


OVERALL_DELAY_RATE_SQL = (
    "SELECT count(*) AS n_flights, count(*) FILTER (WHERE depdelaymins > 0) AS n_delayed, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE depdelaymins > 0) / count(*) END "
    "AS delayed_pct FROM flights"
)


def flights_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.flights_by_weekday(_flights(spark, data_dir))


FLIGHTS_BY_WEEKDAY_SQL = (
    "SELECT dofW, count(*) AS n_flights FROM flights GROUP BY dofW ORDER BY dofW LIMIT 7"
)


def delay_hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.delay_hours_by_weekday(_flights(spark, data_dir))


DELAY_HOURS_BY_WEEKDAY_SQL = (
    "SELECT dofW, sum(depdelaymins) / 60.0 AS delay_hours FROM flights GROUP BY dofW ORDER BY dofW LIMIT 7"
)


def distance_speed_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.distance_speed_corr(_flights(spark, data_dir))


DISTANCE_SPEED_CORR_SQL = f"SELECT {_pearson_sql('CAST(dist AS DOUBLE)', SPEED_SQL)} AS corr FROM flights"


def arrival_departure_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.arrival_departure_corr(_flights(spark, data_dir))


ARRIVAL_DEPARTURE_CORR_SQL = f"SELECT {_pearson_sql('arrdelay', 'depdelaymins')} AS corr FROM flights"


def delay_correlation_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.delay_correlation_by_carrier(_flights(spark, data_dir))


DELAY_CORRELATION_BY_CARRIER_SQL = (
    "SELECT carrier, count(*) FILTER (WHERE arrdelay IS NOT NULL AND depdelaymins IS NOT NULL) AS n_pairs, "
    f"{_pearson_sql('arrdelay', 'depdelaymins')} AS corr FROM flights GROUP BY carrier"
)


def delay_by_haul(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.delay_by_haul(_flights(spark, data_dir))


DELAY_BY_HAUL_SQL = f"""
WITH bands(haul, ord) AS (VALUES ('Very Short', 0), ('Short', 1), ('Medium', 2), ('Long', 3)),
g AS (SELECT {HAUL_SQL} AS haul, avg(depdelaymins) AS avg_delay FROM flights GROUP BY 1)
SELECT b.haul, g.avg_delay FROM bands b LEFT JOIN g ON b.haul = g.haul ORDER BY b.ord
"""


def delay_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.delay_by_day_part(_flights(spark, data_dir))


DELAY_BY_DAY_PART_SQL = f"""
WITH parts(day_part, ord) AS (VALUES ('Morning', 0), ('Afternoon', 1), ('Evening', 2), ('Late Night', 3)),
x AS (SELECT p.row_id, p.day_part, f.depdelaymins FROM ({_DAY_PART_ROWS_SQL}) p JOIN flights f ON f.row_id = p.row_id),
g AS (SELECT day_part, count(*) AS n, count(*) FILTER (WHERE depdelaymins > 0) AS n_late,
             avg(CASE WHEN depdelaymins > 0 THEN depdelaymins END) AS avg_delay FROM x GROUP BY day_part),
t AS (SELECT count(*) AS total FROM flights)
SELECT p.day_part,
       CASE WHEN t.total = 0 THEN NULL ELSE 100.0 * coalesce(g.n, 0) / t.total END AS flights_pct,
       CASE WHEN g.n IS NULL OR g.n = 0 THEN NULL ELSE 100.0 * g.n_late / g.n END AS delayed_pct,
       g.avg_delay
FROM parts p CROSS JOIN t LEFT JOIN g ON p.day_part = g.day_part ORDER BY p.ord
"""


def speed_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.speed_dispersion(_flights(spark, data_dir))


SPEED_DISPERSION_SQL = (
    f"SELECT avg({SPEED_SQL}) AS mean_speed, var_pop({SPEED_SQL}) AS var_speed, "
    f"stddev_pop({SPEED_SQL}) AS stddev_speed FROM flights"
)


def carrier_haul_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.carrier_haul_delay(_flights(spark, data_dir))


CARRIER_HAUL_DELAY_SQL = (
    f"SELECT carrier, {HAUL_SQL} AS haul, count(*) AS n_flights, avg(depdelaymins) AS avg_delay "
    "FROM flights GROUP BY 1, 2"
)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.airport_traffic(_flights(spark, data_dir))


AIRPORT_TRAFFIC_SQL = """
WITH d AS (SELECT origin AS airport, count(*) AS n FROM flights GROUP BY 1),
     a AS (SELECT dest AS airport, count(*) AS n FROM flights GROUP BY 1)
SELECT coalesce(d.airport, a.airport) AS airport, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals,
       coalesce(d.n, 0) + coalesce(a.n, 0) AS movements
FROM d FULL OUTER JOIN a ON d.airport = a.airport
"""


def carrier_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.carrier_delay_share(_flights(spark, data_dir), 10)


CARRIER_DELAY_SHARE_SQL = _top_sql(
    "SELECT carrier, count(*) AS n_delayed, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct "
    "FROM flights WHERE depdelaymins > 0 GROUP BY carrier",
    "carrier, n_delayed, share_pct", "n_delayed", "carrier", 10,
)


def carrier_delay_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every carrier's share of all delayed flights, no top-k limit."""
    return fr.carrier_delay_shares(_flights(spark, data_dir)).select("carrier", "n_delayed", "share_pct")


CARRIER_DELAY_SHARES_SQL = (
    "SELECT carrier, count(*) AS n_delayed, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct "
    "FROM flights WHERE depdelaymins > 0 GROUP BY carrier"
)


def top_carriers_by_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_carriers_by_flights(_flights(spark, data_dir), 5)


TOP_CARRIERS_BY_FLIGHTS_SQL = _top_sql(
    "SELECT carrier, count(*) AS n_flights FROM flights GROUP BY carrier",
    "carrier, n_flights", "n_flights", "carrier", 5,
)


def top_carriers_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_carriers_by_delay(_flights(spark, data_dir), 5)


TOP_CARRIERS_BY_DELAY_SQL = _top_sql(
    "SELECT carrier, avg(depdelaymins) AS avg_delay FROM flights GROUP BY carrier",
    "carrier, avg_delay", "avg_delay", "carrier", 5,
)


def top_carriers_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_carriers_by_speed(_flights(spark, data_dir), 5)


TOP_CARRIERS_BY_SPEED_SQL = _top_sql(
    f"SELECT carrier, avg({SPEED_SQL}) AS avg_speed FROM flights GROUP BY carrier",
    "carrier, avg_speed", "avg_speed", "carrier", 5,
)


def top_carriers_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_carriers_by_distance(_flights(spark, data_dir), 5)


TOP_CARRIERS_BY_DISTANCE_SQL = _top_sql(
    "SELECT carrier, avg(dist) AS avg_dist FROM flights GROUP BY carrier",
    "carrier, avg_dist", "avg_dist", "carrier", 5,
)


def top_arrival_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_arrival_airports(_flights(spark, data_dir), 5)


TOP_ARRIVAL_AIRPORTS_SQL = _top_sql(
    "SELECT dest, count(*) AS n_flights FROM flights GROUP BY dest", "dest, n_flights", "n_flights", "dest", 5
)


def top_departure_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_departure_airports(_flights(spark, data_dir), 5)


TOP_DEPARTURE_AIRPORTS_SQL = _top_sql(
    "SELECT origin, count(*) AS n_flights FROM flights GROUP BY origin",
    "origin, n_flights", "n_flights", "origin", 5,
)


def top_airports_by_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_airports_by_arrival_delay(_flights(spark, data_dir), 5)


TOP_AIRPORTS_BY_ARRIVAL_DELAY_SQL = _top_sql(
    "SELECT dest, sum(arrdelay) AS total_arr_delay FROM flights GROUP BY dest",
    "dest, total_arr_delay", "total_arr_delay", "dest", 5,
)


def top_aircraft_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_aircraft_speed(_flights(spark, data_dir), 5)


TOP_AIRCRAFT_SPEED_SQL = _top_sql(
    f"SELECT tailnum, arg_min(carrier, row_id) AS carrier, avg({SPEED_SQL}) AS avg_speed, "
    f"stddev_pop({SPEED_SQL}) AS stddev_speed, count(*) AS n_flights "
    "FROM flights WHERE tailnum IS NOT NULL GROUP BY tailnum",
    "tailnum, carrier, avg_speed, stddev_speed, n_flights", "n_flights", "tailnum", 5,
)


def top_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_aircraft_delay(_flights(spark, data_dir), 5)


TOP_AIRCRAFT_DELAY_SQL = _top_sql(
    "SELECT tailnum, count(*) AS n_flights, avg(depdelaymins) AS avg_delay, "
    "stddev_pop(depdelaymins) AS stddev_delay FROM flights WHERE tailnum IS NOT NULL GROUP BY tailnum",
    "tailnum, n_flights, avg_delay, stddev_delay", "n_flights", "tailnum", 5,
)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_routes(_flights(spark, data_dir), 10)


TOP_ROUTES_SQL = _top_sql(
    "SELECT origin || '-' || dest AS route, count(*) AS n_flights, "
    "avg(CASE WHEN depdelaymins > 0 THEN depdelaymins END) AS avg_delay, avg(dist) AS avg_dist "
    "FROM flights GROUP BY 1",
    "route, n_flights, avg_delay, avg_dist", "n_flights", "route", 10,
)


def top_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.top_routes_per_carrier(_flights(spark, data_dir), 3)


TOP_ROUTES_PER_CARRIER_SQL = """
SELECT carrier, route, n_flights, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY carrier ORDER BY n_flights DESC, route ASC) AS INTEGER) AS rank
  FROM (SELECT carrier, origin || '-' || dest AS route, count(*) AS n_flights FROM flights GROUP BY 1, 2) g
) r WHERE rank <= 3
"""


def approx_aircraft_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.approx_aircraft_per_carrier(_flights(spark, data_dir))


def approx_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.approx_routes_per_origin(_flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.approx_delay_quantiles(_flights(spark, data_dir))


# Exact counterparts of the estimates, for checking their error bounds.
EXACT_AIRCRAFT_PER_CARRIER_SQL = (
    "SELECT carrier, CAST(count(DISTINCT tailnum) AS DOUBLE) AS n_aircraft FROM flights GROUP BY carrier"
)
EXACT_ROUTES_PER_ORIGIN_SQL = (
    "SELECT origin, CAST(count(DISTINCT dest) AS DOUBLE) AS n_dests FROM flights GROUP BY origin"
)


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.duplicate_flight_records(_flights(spark, data_dir))


DUPLICATE_FLIGHT_RECORDS_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS n_copies FROM flights
GROUP BY dofM, dofW, carrier, tailnum, flnum, org_id, origin, dest_id, dest, crsdeptime, deptime,
         depdelaymins, crsarrtime, arrtime, arrdelay, crselapsedtime, dist
HAVING count(*) >= 2
"""



def flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty-section report, appended as text under the shared folder; returns its lines."""
    from pyspark import StorageLevel

    from tessera.operators import flight_report as report
    from tessera.session import stable_path

    # The report is a few hundred lines whatever the table size; keep it so
    # that writing it and returning it do not compute the sections twice.
    lines = report.report_lines(_flights(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    report.write_report(lines, stable_path(spark, "flight_report"))
    return lines


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport, how many connections of 45 to 180 minutes there are and how many of them delays broke."""
    return connections.missed_connections(_flights(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, how much delay came from the late arrival of the aircraft's flight before."""
    return connections.delay_propagation(_flights(spark, data_dir))


# Distinct records with their times in minutes since the start of the month.
_TIMES_SQL = """
SELECT *, planned + crselapsedtime AS arrives FROM (
  SELECT *, (CAST(dofM AS INTEGER) - 1) * 1440 + floor(crsdeptime / 100) * 60 + crsdeptime % 100 AS planned FROM (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM flights GROUP BY ALL))
"""

MISSED_CONNECTIONS_SQL = f"""
WITH t AS ({_TIMES_SQL})
SELECT a.dest AS airport, count(*) AS n_connections,
       count(*) FILTER (WHERE d.planned + d.depdelaymins < a.arrives + a.arrdelay) AS n_missed,
       100.0 * count(*) FILTER (WHERE d.planned + d.depdelaymins < a.arrives + a.arrdelay) / count(*) AS missed_pct
FROM t a JOIN t d ON d.origin = a.dest AND d.planned BETWEEN a.arrives + 45 AND a.arrives + 180
WHERE a.arrdelay IS NOT NULL AND a.crselapsedtime > 0 AND d.depdelaymins IS NOT NULL GROUP BY 1
"""

DELAY_PROPAGATION_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMES_SQL}) WHERE depdelaymins IS NOT NULL),
b AS (SELECT *, lag(dest) OVER w AS came_to, lag(arrdelay) OVER w AS late, lag(arrives) OVER w AS due,
      lag(crselapsedtime) OVER w AS took FROM t WINDOW w AS (PARTITION BY tailnum ORDER BY planned, row_id)),
i AS (SELECT carrier, depdelaymins, CASE WHEN tailnum IS NOT NULL AND came_to = origin AND late IS NOT NULL AND took <> 0
      THEN greatest(0, least(due + late - planned, depdelaymins)) ELSE 0 END AS inherited FROM b WHERE depdelaymins > 0)
SELECT carrier, count(*) AS n_late, sum(depdelaymins) AS delay_mins, CAST(sum(inherited) AS DOUBLE) AS inherited_mins,
       100.0 * sum(inherited) / sum(depdelaymins) AS inherited_pct FROM i GROUP BY carrier
"""

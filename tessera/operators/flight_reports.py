"""Descriptive reports over a flight table.

Every report is one declarative aggregate: a scan that Catalyst prunes to the
columns it needs, a partial (map-side) aggregate, one shuffle on the grouping
key and, for rankings, a ``TakeOrderedAndProject``. Nothing loops on the
driver and nothing rescans the table per key. Carriers, airports and routes
are compared exactly as stored (case and trailing spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.flight_columns import (
    DAY_PART_LABELS,
    FLIGHT_FIELDS,
    HAUL_LABELS,
    day_parts,
    haul,
    is_delayed,
    route,
    speed,
)
from tessera.functions.stats import count_where, pearson
from tessera.operators.topk import top_k, top_k_per_group


def _labels(spark: SparkSession, name: str, labels: tuple[str, ...]) -> DataFrame:
    """A fixed dimension of band labels, with their report order."""
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], f"{name} string, _ord int")


# ---------------------------------------------------------------- row level

def delayed_flights(f: DataFrame) -> DataFrame:
    """Flights that departed late (``depdelaymins > 0``), all columns unchanged."""
    return f.filter(F.col("depdelaymins") > 0)


def flights_for(f: DataFrame, key: str, values: DataFrame | list) -> DataFrame:
    """Rows of ``f`` whose ``key`` is among ``values`` (a list or a one-column table).

    A table of keys joins as a left semi join; it is broadcast only when the
    caller passes a key set whose size is bounded (such as a top-k result).
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(key))
        return f.join(keys, on=key, how="left_semi").select(*f.columns)
    return f.filter(F.col(key).isin(list(values)))


def most_flown_aircraft(f: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tail numbers with the most rows (nulls are not aircraft)."""
    counts = f.filter(F.col("tailnum").isNotNull()).groupBy("tailnum").agg(F.count("*").alias("n_flights"))
    return top_k(counts, ["n_flights"], "tailnum", k)


def flights_of_top_aircraft(f: DataFrame, k: int = 5) -> DataFrame:
    """All rows of the ``k`` most flown aircraft (key set of at most k rows, broadcast)."""
    top = F.broadcast(most_flown_aircraft(f, k).select("tailnum"))
    return flights_for(f, "tailnum", top)


def with_speed(f: DataFrame) -> DataFrame:
    return f.withColumn("speed", speed())


def with_route(f: DataFrame) -> DataFrame:
    return f.withColumn("route", route())


def with_haul(f: DataFrame) -> DataFrame:
    return f.withColumn("haul", haul())


def with_day_part(f: DataFrame) -> DataFrame:
    """One row per flight and day part of its departure (0, 1 or 2 rows per flight)."""
    return f.withColumn("day_part", F.explode(day_parts()))


# ---------------------------------------------------------------- aggregates

def flight_count(f: DataFrame) -> DataFrame:
    return f.agg(F.count(F.lit(1)).alias("n_flights"))


def overall_delay_rate(f: DataFrame) -> DataFrame:
    return f.agg(
        F.count(F.lit(1)).alias("n_flights"),
        count_where(is_delayed()).alias("n_delayed"),
    ).withColumn("delayed_pct", F.try_divide(F.col("n_delayed") * 100.0, F.col("n_flights")))


def flights_by_weekday(f: DataFrame, days: int = 7) -> DataFrame:
    """Rows per ``dofW`` (a string), first ``days`` values in ascending order."""
    return f.groupBy("dofW").agg(F.count(F.lit(1)).alias("n_flights")).orderBy("dofW").limit(days)


def delay_hours_by_weekday(f: DataFrame, days: int = 7) -> DataFrame:
    """Total (not mean) departure delay in hours per ``dofW``."""
    return (
        f.groupBy("dofW")
        .agg((F.sum("depdelaymins") / 60.0).alias("delay_hours"))
        .orderBy("dofW")
        .limit(days)
    )


def distance_speed_corr(f: DataFrame) -> DataFrame:
    return f.select(F.col("dist").cast("double").alias("x"), speed().alias("y")).agg(
        pearson("x", "y").alias("corr")
    )


def arrival_departure_corr(f: DataFrame) -> DataFrame:
    return f.agg(pearson("arrdelay", "depdelaymins").alias("corr"))


def delay_correlation_by_carrier(f: DataFrame) -> DataFrame:
    both = F.col("arrdelay").isNotNull() & F.col("depdelaymins").isNotNull()
    return f.groupBy("carrier").agg(
        count_where(both).alias("n_pairs"),
        pearson("arrdelay", "depdelaymins").alias("corr"),
    )


def delay_by_haul(f: DataFrame) -> DataFrame:
    """Mean departure delay of all flights per distance band; always four rows."""
    spark = f.sparkSession
    per_band = f.groupBy(haul().alias("haul")).agg(F.avg("depdelaymins").alias("avg_delay"))
    bands = _labels(spark, "haul", HAUL_LABELS)
    # At most four aggregated rows: a bounded broadcast.
    return (
        bands.join(F.broadcast(per_band), "haul", "left")
        .orderBy("_ord")
        .select("haul", "avg_delay")
    )


def delay_by_day_part(f: DataFrame) -> DataFrame:
    """Per day part: share of all flights, delay rate in the part, mean delay of its delayed flights.

    A flight at exactly 06:00 counts in two parts, so shares may sum past 100;
    the denominator counts each flight once, null departure times included.
    """
    spark = f.sparkSession
    late = is_delayed()
    exploded = f.select(late.alias("late"), "depdelaymins", F.posexplode_outer(day_parts()).alias("pos", "day_part"))
    grouped = exploded.groupBy("day_part").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("late")).alias("n_late"),
        F.avg(F.when(F.col("late"), F.col("depdelaymins"))).alias("avg_delay"),
        count_where(F.col("pos").isNull() | (F.col("pos") == 0)).alias("w"),
    )
    parts = _labels(spark, "day_part", DAY_PART_LABELS)
    # At most five grouped rows reach this window; parts without flights take the total from it too.
    everything = Window.partitionBy()
    return (
        parts.join(grouped, "day_part", "full_outer")
        .withColumn("total", F.sum("w").over(everything))
        .filter(F.col("_ord").isNotNull())
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .orderBy("_ord")
        .select(
            "day_part",
            F.try_divide(F.col("n") * 100.0, F.col("total")).alias("flights_pct"),
            F.try_divide(F.col("n_late") * 100.0, F.col("n")).alias("delayed_pct"),
            "avg_delay",
        )
    )


def speed_dispersion(f: DataFrame) -> DataFrame:
    s = speed()
    return f.agg(
        F.avg(s).alias("mean_speed"),
        F.var_pop(s).alias("var_speed"),
        F.stddev_pop(s).alias("stddev_speed"),
    )


def carrier_haul_delay(f: DataFrame) -> DataFrame:
    return f.groupBy("carrier", haul().alias("haul")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("depdelaymins").alias("avg_delay")
    )


def airport_traffic(f: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport code in one pass and one shuffle."""
    legs = f.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep")),
                F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep")),
            )
        ).alias("leg")
    ).select("leg.airport", "leg.dep")
    return (
        legs.groupBy("airport")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum(1 - F.col("dep")).cast("bigint").alias("arrivals"),
        )
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


# ---------------------------------------------------------------- rankings

def carrier_delay_share(f: DataFrame, k: int = 10) -> DataFrame:
    """Each carrier's share of all delayed flights (not its own delay rate), top ``k``."""
    per = delayed_flights(f).groupBy("carrier").agg(F.count(F.lit(1)).alias("n_delayed"))
    # The total is taken over the grouped rows (one per carrier) before the limit.
    shares = per.withColumn(
        "share_pct", F.col("n_delayed") * 100.0 / F.sum("n_delayed").over(Window.partitionBy())
    )
    return top_k(shares, ["n_delayed"], "carrier", k).select("carrier", "n_delayed", "share_pct", "rank")


def carrier_delay_shares(f: DataFrame) -> DataFrame:
    """Every carrier's share of all delayed flights, no limit."""
    per = delayed_flights(f).groupBy("carrier").agg(F.count(F.lit(1)).alias("n_delayed"))
    return per.withColumn(
        "share_pct", F.col("n_delayed") * 100.0 / F.sum("n_delayed").over(Window.partitionBy())
    )


def top_carriers_by_flights(f: DataFrame, k: int = 5) -> DataFrame:
    per = f.groupBy("carrier").agg(F.count(F.lit(1)).alias("n_flights"))
    return top_k(per, ["n_flights"], "carrier", k)


def top_carriers_by_delay(f: DataFrame, k: int = 5) -> DataFrame:
    per = f.groupBy("carrier").agg(F.avg("depdelaymins").alias("avg_delay"))
    return top_k(per, ["avg_delay"], "carrier", k)


def top_carriers_by_speed(f: DataFrame, k: int = 5) -> DataFrame:
    """Mean of per-flight speeds (not total distance over total time)."""
    per = f.groupBy("carrier").agg(F.avg(speed()).alias("avg_speed"))
    return top_k(per, ["avg_speed"], "carrier", k)


def top_carriers_by_distance(f: DataFrame, k: int = 5) -> DataFrame:
    per = f.groupBy("carrier").agg(F.avg("dist").alias("avg_dist"))
    return top_k(per, ["avg_dist"], "carrier", k)


def top_arrival_airports(f: DataFrame, k: int = 5) -> DataFrame:
    per = f.groupBy("dest").agg(F.count(F.lit(1)).alias("n_flights"))
    return top_k(per, ["n_flights"], "dest", k)


def top_departure_airports(f: DataFrame, k: int = 5) -> DataFrame:
    per = f.groupBy("origin").agg(F.count(F.lit(1)).alias("n_flights"))
    return top_k(per, ["n_flights"], "origin", k)


def top_airports_by_arrival_delay(f: DataFrame, k: int = 5) -> DataFrame:
    """Largest total (not mean) arrival delay in minutes per destination."""
    per = f.groupBy("dest").agg(F.sum("arrdelay").alias("total_arr_delay"))
    return top_k(per, ["total_arr_delay"], "dest", k)


def top_aircraft(f: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most flown aircraft: flights, first carrier, mean and deviation of speed and of departure delay.

    The first carrier is that of the aircraft's smallest ``row_id``, which is never null. A hash aggregate keeps that
    id for all aircraft, and only the ``k`` winners look up its row.
    """
    per = f.filter(F.col("tailnum").isNotNull()).withColumn("speed", speed()).groupBy("tailnum").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.min("row_id").alias("row_id"),
        F.avg("speed").alias("avg_speed"),
        F.stddev_pop("speed").alias("stddev_speed"),
        F.avg("depdelaymins").alias("avg_delay"),
        F.stddev_pop("depdelaymins").alias("stddev_delay"),
    )
    best = top_k(per, ["n_flights"], "tailnum", k)
    found = f.select("tailnum", "row_id", "carrier").join(F.broadcast(best), ["tailnum", "row_id"])
    # A row stored twice under one id is still one first row.
    numbers = [c for c in best.columns if c not in ("tailnum", "row_id")]
    return found.groupBy("tailnum").agg(F.min("carrier").alias("carrier"), *[F.max(c).alias(c) for c in numbers])


def top_aircraft_speed(f: DataFrame, k: int = 5) -> DataFrame:
    """Most flown aircraft with count, first carrier (smallest row_id), mean and deviation of speed."""
    return top_aircraft(f, k).select("tailnum", "carrier", "avg_speed", "stddev_speed", "n_flights", "rank")


def top_aircraft_delay(f: DataFrame, k: int = 5) -> DataFrame:
    per = f.filter(F.col("tailnum").isNotNull()).groupBy("tailnum").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("depdelaymins").alias("avg_delay"),
        F.stddev_pop("depdelaymins").alias("stddev_delay"),
    )
    return top_k(per, ["n_flights"], "tailnum", k).select(
        "tailnum", "n_flights", "avg_delay", "stddev_delay", "rank"
    )


def top_routes(f: DataFrame, k: int = 10) -> DataFrame:
    """Most flown routes; delay averaged over delayed flights only, distance over all."""
    per = f.groupBy(route().alias("route")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(F.when(is_delayed(), F.col("depdelaymins"))).alias("avg_delay"),
        F.avg("dist").alias("avg_dist"),
    )
    return top_k(per, ["n_flights"], "route", k)


def top_routes_per_carrier(f: DataFrame, k: int = 3) -> DataFrame:
    per = f.groupBy("carrier", route().alias("route")).agg(F.count(F.lit(1)).alias("n_flights"))
    return top_k_per_group(per, "carrier", ["n_flights"], "route", k).select(
        "carrier", "route", "n_flights", "rank"
    )


# ---------------------------------------------------------------- estimates

def approx_aircraft_per_carrier(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per carrier (fixed-size sketches)."""
    return f.groupBy("carrier").agg(F.approx_count_distinct("tailnum", rsd).cast("double").alias("n_aircraft"))


def approx_routes_per_origin(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    return f.groupBy("origin").agg(F.approx_count_distinct("dest", rsd).cast("double").alias("n_dests"))


def approx_delay_quantiles(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-carrier delay quantiles from bounded-size sketches; each is an observed value."""
    q = F.percentile_approx("depdelaymins", [0.5, 0.9, 0.99], accuracy)
    return (
        f.filter(F.col("depdelaymins").isNotNull())
        .groupBy("carrier")
        .agg(q.alias("q"))
        .select(
            "carrier",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# ---------------------------------------------------------------- data quality

def duplicate_flight_records(f: DataFrame) -> DataFrame:
    """Groups of rows equal in all seventeen record fields (null equals null)."""
    return (
        f.groupBy(*FLIGHT_FIELDS)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
        .select("first_row_id", "n_copies")
    )

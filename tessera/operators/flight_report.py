"""The descriptive flight report: twenty titled, tab-separated sections as one text table.

Sections that group flights by the same key share one aggregate, so the
flight table is read ten times, not once or more a section. Each aggregate
is small next to the table (one row per carrier, airport, band, or a top-k).
Its rows are then turned into text lines, one for every section they belong
to, and numbered within the section.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.flight_columns import DAY_PART_LABELS, HAUL_LABELS, is_delayed, speed
from tessera.functions.stats import count_where, pearson
from tessera.operators import flight_reports as fr


class Section(NamedTuple):
    """A section's title, the names above its columns, and the most rows it shows."""

    title: str
    columns: tuple[str, ...]
    rows: int = 1


# The sections in report order; the number of a section is its place here, from 1.
SECTIONS: tuple[Section, ...] = (
    Section("Total flights", ("n_flights",)),
    Section("Overall delay rate", ("n_flights", "n_delayed", "delayed_pct")),
    Section("Share of all delayed flights by carrier", ("carrier", "n_delayed", "share_pct"), 10),
    Section("Flights by day of week", ("dofW", "n_flights"), 7),
    Section("Total departure delay in hours by day of week", ("dofW", "delay_hours"), 7),
    Section("Carriers with the most flights", ("carrier", "n_flights"), 5),
    Section("Carriers with the highest mean departure delay", ("carrier", "avg_delay"), 5),
    Section("Correlation of distance and scheduled speed", ("corr",)),
    Section("Correlation of arrival and departure delay", ("corr",)),
    Section("Carriers with the highest mean scheduled speed", ("carrier", "avg_speed"), 5),
    Section("Carriers with the longest mean distance", ("carrier", "avg_dist"), 5),
    Section("Most flown aircraft: speed", ("tailnum", "carrier", "avg_speed", "stddev_speed", "n_flights"), 5),
    Section("Most flown aircraft: departure delay", ("tailnum", "n_flights", "avg_delay", "stddev_delay"), 5),
    Section("Mean departure delay by distance band", ("haul", "avg_delay"), len(HAUL_LABELS)),
    Section(
        "Flights and delays by part of day", ("day_part", "flights_pct", "delayed_pct", "avg_delay"), len(DAY_PART_LABELS)
    ),
    Section("Destinations with the most arrivals", ("dest", "n_flights"), 5),
    Section("Origins with the most departures", ("origin", "n_flights"), 5),
    Section("Destinations with the largest total arrival delay", ("dest", "total_arr_delay"), 5),
    Section("Most flown routes", ("route", "n_flights", "avg_delay", "avg_dist"), 10),
    Section("Dispersion of scheduled speed", ("mean_speed", "var_speed", "stddev_speed")),
)

# Only the part-of-day table prints its numbers with two decimals.
TWO_DECIMAL_SECTIONS = frozenset({"Flights and delays by part of day"})


def _cell(name: str, dtype: str, two_decimals: bool) -> Column:
    c = F.col(name)
    text = F.format_string("%.2f", c) if two_decimals and dtype == "double" else c.cast("string")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(text)


def section_lines(
    table: DataFrame, key: str | None, weights: dict[str, str | Column], shown: dict[str, tuple[str, ...]] | None = None
) -> DataFrame:
    """``(title, weight, key, line)``: each row of ``table`` as a line of every section in ``weights``.

    ``weights`` maps titles to what ranks the section's rows, largest first; rows of equal weight go by ``key``.
    A section shows the columns of its own names, or those that ``shown`` gives for its title.
    """
    types = dict(table.dtypes)
    columns = {s.title: s.columns for s in SECTIONS} | (shown or {})
    lines = []
    for title, weight in weights.items():
        cells = [_cell(n, types[n], title in TWO_DECIMAL_SECTIONS) for n in columns[title]]
        weight = F.col(weight) if isinstance(weight, str) else weight
        lines.append(F.struct(
            F.lit(title).alias("title"), weight.cast("double").alias("weight"),
            (F.col(key) if key else F.lit(None)).cast("string").alias("key"), F.concat_ws("\t", *cells).alias("line")))
    return table.select(F.explode(F.array(*lines)).alias("entry")).select("entry.*")


def _overall(f: DataFrame) -> DataFrame:
    table = f.withColumns({"x": F.col("dist").cast("double"), "speed": speed()}).agg(
        F.count(F.lit(1)).alias("n_flights"),
        count_where(is_delayed()).alias("n_delayed"),
        pearson("x", "speed").alias("distance_speed"),
        pearson("arrdelay", "depdelaymins").alias("arrival_departure"),
        F.avg("speed").alias("mean_speed"),
        F.var_pop("speed").alias("var_speed"),
        F.stddev_pop("speed").alias("stddev_speed"),
    ).withColumn("delayed_pct", F.try_divide(F.col("n_delayed") * 100.0, F.col("n_flights")))
    distance, delays = "Correlation of distance and scheduled speed", "Correlation of arrival and departure delay"
    one_row = ("Total flights", "Overall delay rate", distance, delays, "Dispersion of scheduled speed")
    return section_lines(
        table, None, dict.fromkeys(one_row, "n_flights"),
        {distance: ("distance_speed",), delays: ("arrival_departure",)})


def _by_carrier(f: DataFrame) -> DataFrame:
    table = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"), count_where(is_delayed()).alias("n_delayed"),
        F.avg("depdelaymins").alias("avg_delay"), F.avg(speed()).alias("avg_speed"), F.avg("dist").alias("avg_dist"),
    ).withColumn("share_pct", F.try_divide(F.col("n_delayed") * 100.0, F.sum("n_delayed").over(Window.partitionBy())))
    share = "Share of all delayed flights by carrier"
    lines = section_lines(table, "carrier", {
        share: "n_delayed", "Carriers with the most flights": "n_flights",
        "Carriers with the highest mean departure delay": "avg_delay",
        "Carriers with the highest mean scheduled speed": "avg_speed",
        "Carriers with the longest mean distance": "avg_dist"})
    # Carriers without a delayed flight have no share.
    return lines.filter((F.col("title") != share) | (F.col("weight") > 0))


def _by_weekday(f: DataFrame) -> DataFrame:
    table = f.groupBy("dofW").agg(
        F.count(F.lit(1)).alias("n_flights"), (F.sum("depdelaymins") / 60.0).alias("delay_hours"))
    return section_lines(table, "dofW", {
        "Flights by day of week": F.lit(0), "Total departure delay in hours by day of week": F.lit(0)})


def _by_airport(f: DataFrame) -> DataFrame:
    arrivals = f.groupBy("dest").agg(F.count(F.lit(1)).alias("n_flights"), F.sum("arrdelay").alias("total_arr_delay"))
    return section_lines(arrivals, "dest", {
        "Destinations with the most arrivals": "n_flights",
        "Destinations with the largest total arrival delay": "total_arr_delay",
    }).unionByName(section_lines(fr.top_departure_airports(f), "origin", {"Origins with the most departures": "n_flights"}))


def _by_band(f: DataFrame) -> DataFrame:
    def place(name: str, labels: tuple[str, ...]) -> Column:
        return -F.array_position(F.array(*map(F.lit, labels)), F.col(name))

    return section_lines(
        fr.delay_by_haul(f), "haul", {"Mean departure delay by distance band": place("haul", HAUL_LABELS)}
    ).unionByName(section_lines(
        fr.delay_by_day_part(f), "day_part", {"Flights and delays by part of day": place("day_part", DAY_PART_LABELS)}))


def report_lines(flights: DataFrame) -> DataFrame:
    """The whole report as ``(section, title, line_no, line)``: a title, a header and the rows of each section."""
    spark = flights.sparkSession
    body = _overall(flights)
    for part in (_by_carrier, _by_weekday, _by_airport, _by_band):
        body = body.unionByName(part(flights))
    body = body.unionByName(section_lines(fr.top_aircraft(flights), "tailnum", {
        "Most flown aircraft: speed": "n_flights", "Most flown aircraft: departure delay": "n_flights"}))
    body = body.unionByName(section_lines(fr.top_routes(flights), "route", {"Most flown routes": "n_flights"}))

    place = Window.partitionBy("title").orderBy(F.col("weight").desc_nulls_last(), F.col("key").asc_nulls_last())
    ranked = body.withColumn("rank", F.row_number().over(place))
    sections = spark.createDataFrame(
        [(i, s.title, s.rows) for i, s in enumerate(SECTIONS, start=1)], "section int, title string, most int")
    # The table of sections has twenty rows.
    rows = ranked.join(F.broadcast(sections), "title").filter(F.col("rank") <= F.col("most")).select(
        "section", "title", (F.col("rank") + 2).alias("line_no"), "line")
    heads = spark.createDataFrame(
        [row for i, s in enumerate(SECTIONS, start=1)
         for row in ((i, s.title, 1, f"== {s.title} =="), (i, s.title, 2, "\t".join(s.columns)))],
        "section int, title string, line_no int, line string")
    return heads.unionByName(rows)


def write_report(lines: DataFrame, path: str) -> None:
    """Append the report's lines, in section and line order, to the text folder ``path``."""
    lines.orderBy("section", "line_no").select("line").write.mode("append").text(path)

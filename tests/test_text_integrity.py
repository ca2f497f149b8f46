import re

from tessera.operators import flight_reports as fr
from tessera.sources.csv import read_csv_inferred, write_csv
from tessera.sources.flight_text import classify_lines


def test_csv_keeps_text(spark, tmp_path):
    rows = [(1, "QZ "), (2, ""), (3, None), (4, 'a "b", c'), (5, "two\nlines"), (6, " x\\")]
    write_csv(spark.createDataFrame(rows, "id int, ticker string"), str(tmp_path / "t"))
    assert sorted(tuple(r) for r in read_csv_inferred(spark, str(tmp_path / "t")).collect()) == rows


def test_line_breaks_inside_fields_are_rejected(spark):
    """A made-up flight line, and copies with line breaks where numbers end."""
    line = "1,7,AA,N1,{},12478,JFK,12892,LAX,{},855.0,-5.0,1230.0,1237.0,7.0,390.0,{}"
    lines = [line.format("1", "900.0", "2475") + "\r", line.format("1", "900.0", "2475") + "\r\r",
             line.format("1\n", "900.0", "2475"), line.format("1", "900\r", "2475")]
    got = classify_lines(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string"))
    assert [r.status for r in got.orderBy("i").collect()] == ["accepted", "rejected", "rejected", "rejected"]


def test_classification_is_short_enough_to_compile(spark, capsys):
    """The JVM interprets generated methods of more than 8,000 bytes, which takes several times as long."""
    classify_lines(spark.range(1).selectExpr("CAST(id AS STRING) AS line")).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_day_part_without_flights_has_share_zero(spark):
    flights = spark.createDataFrame([(900.0, 5.0), (None, None)], "deptime double, depdelaymins double")
    got = {r.day_part: tuple(r)[1:] for r in fr.delay_by_day_part(flights).collect()}
    assert got == {"Morning": (50.0, 100.0, 5.0), **{p: (0.0, None, None) for p in ("Afternoon", "Evening", "Late Night")}}

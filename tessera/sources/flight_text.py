"""Comma-delimited flight lines: classification and typing with built-in expressions.

A flight line carries the seventeen record fields in a fixed order. Quotes
mean nothing and fields after the seventeenth are ignored. Numeric fields are
checked with regular expressions before they are cast, so a malformed value
marks the line as rejected (with a reason) instead of failing the job or
silently turning into a null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seventeen record fields, in line order, with their types.
FIELDS: tuple[tuple[str, str], ...] = (
    ("dofM", "string"), ("dofW", "string"), ("carrier", "string"), ("tailnum", "string"),
    ("flnum", "int"), ("org_id", "string"), ("origin", "string"), ("dest_id", "string"),
    ("dest", "string"), ("crsdeptime", "double"), ("deptime", "double"),
    ("depdelaymins", "double"), ("crsarrtime", "double"), ("arrtime", "double"),
    ("arrdelay", "double"), ("crselapsedtime", "double"), ("dist", "int"),
)
FIELD_NAMES = tuple(name for name, _ in FIELDS)
# The header line of every delivered file: the field names joined by commas.
HEADER = ",".join(FIELD_NAMES)

INTEGER_FIELDS = ("flnum", "dist")
REQUIRED_DECIMALS = ("crsdeptime", "crsarrtime")
OPTIONAL_DECIMALS = ("deptime", "depdelaymins", "arrtime", "arrdelay", "crselapsedtime")

# Optional sign and digits. Nothing is given back once matched, so long fields take linear time.
_INTEGER = "[+-]?+[0-9]++"
# Optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = "[+-]?+(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)"


def _field_pattern(name: str) -> str:
    if name in INTEGER_FIELDS:
        return _INTEGER
    if name in REQUIRED_DECIMALS:
        return f" *+{_DECIMAL} *+"
    if name in OPTIONAL_DECIMALS:
        return f" *+(?:{_DECIMAL} *+)?+"
    return "[^,]*+"


# A whole line whose fields are well formed. The end is \z, as $ would also match before a final line break.
_WELL_FORMED = "^" + ",".join(map(_field_pattern, FIELD_NAMES)) + r"(?:,|\z)"

ACCEPTED, REJECTED, HEADER_LINE, BLANK = "accepted", "rejected", "header", "blank"


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def record_schema() -> T.StructType:
    """Schema of the typed record fields."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in FIELDS])


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status``, ``reason`` and the seventeen typed fields to a table of raw lines.

    ``status`` is ``header``, ``blank``, ``accepted`` or ``rejected``; ``reason``
    names the first failed check of a rejected line (null otherwise). Typed
    fields are null unless the line is accepted. Everything is a projection,
    so it runs inside whole-stage code generation. One pattern settles each
    line, and single fields are checked for rejected lines only: with checks
    of every field the generated method grows so long that the JVM interprets it.
    """
    df = lines.withColumn("_body", _strip_cr(F.col(line))).withColumn("_fields", F.split("_body", ",", -1))
    fields = {name: F.get("_fields", i) for i, name in enumerate(FIELD_NAMES)}
    in_range = [fields[name].try_cast("int").isNotNull() for name in INTEGER_FIELDS]
    status = (
        F.when(F.col("_body") == "", F.lit(BLANK))
        .when(F.col("_body") == HEADER, F.lit(HEADER_LINE))
        .when(reduce(Column.__and__, in_range, F.col("_body").rlike(_WELL_FORMED)), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    df = df.withColumn("status", status).withColumn("_typed", F.when(F.col("status") == ACCEPTED, F.col("_fields")))
    return df.select(
        *lines.columns,
        "status",
        F.when(F.col("status") == REJECTED, _first_failure(fields)).alias("reason"),
        *[F.get("_typed", i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(FIELDS)],
    )


def _first_failure(fields: dict[str, Column]) -> Column:
    """Why a line is rejected."""
    checks = [(F.size("_fields") >= len(FIELDS), "fewer than 17 fields")]
    for names, problem in ((INTEGER_FIELDS, "an integer"), (REQUIRED_DECIMALS, "a number"), (OPTIONAL_DECIMALS, "a number or empty")):
        for name in names:
            ok = fields[name].rlike(rf"^{_field_pattern(name)}\z")
            if name in INTEGER_FIELDS:
                ok &= fields[name].try_cast("int").isNotNull()
            checks.append((ok, f"{name} is not {problem}"))
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)) for ok, why in checks])


def read_flight_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed flight records from comma-delimited text files with a header line.

    Every line equal to the header is dropped, wherever it appears, so files
    that each start with the header can be read together. Rejected lines are
    left out; :func:`classify_lines` reports them. ``row_id`` orders the rows
    as they stand in the files: file path, then byte offset of the split,
    then position inside the split.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    typed = classify_lines(text).filter(F.col("status") == ACCEPTED)
    return typed.select(
        F.struct("_path", "_block", "_pos").alias("row_id"), *FIELD_NAMES
    )

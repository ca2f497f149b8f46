"""Headed CSV folders: write (replacing earlier output) and read with inferred types.

Text keeps its characters: outer spaces, quotes, line breaks, and the difference between an empty
string (written as two quotes) and null (written as nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for a quoted empty string while a file is read, as Spark would take it for null.
_EMPTY = "\x00empty\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder with no index column, replacing what the folder held."""
    df.write.mode("overwrite").options(**_TEXT).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder, inferring column types (one extra pass over the files)."""
    rows = spark.read.options(**_TEXT, multiLine=True, inferSchema=True, emptyValue=_EMPTY).csv(path)
    text = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")) for c in text})

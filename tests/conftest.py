"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "flights", "flight_feed", "sequences", "sequence_pairs", "regression_rows",
    "atoms", "signals", "prices",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def assert_rows_close(actual, expected, rel=1e-9, abs_=1e-9):
    """Compare two row lists as multisets, floats with a tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_rounded_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_rounded_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            _assert_value_close(x, y, rel, abs_, ra, re_)


def _rounded_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((0, round(x, 6)))
        elif x is None:
            out.append((1, 0))
        elif isinstance(x, (int,)):
            out.append((0, float(x)))
        else:
            out.append((2, str(x)))
    return tuple(out)


def _assert_value_close(x, y, rel, abs_, ra, re_):
    if x is None or y is None:
        assert x is None and y is None, f"{ra} != {re_}"
    elif isinstance(x, tuple) or isinstance(y, tuple):
        assert len(x) == len(y), f"{ra} != {re_}"
        for u, v in zip(x, y):
            _assert_value_close(u, v, rel, abs_, ra, re_)
    elif isinstance(x, float) or isinstance(y, float):
        assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{ra} != {re_}"
    else:
        assert x == y, f"{ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()

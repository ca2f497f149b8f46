"""Plan shape: scans read only the columns a report needs, and rankings avoid a full sort."""

from __future__ import annotations

import re

import pytest

from tessera.plans import flight_queries as fq

from .conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return [{field.split(":")[0] for field in s.split(",") if field} for s in schemas]


@pytest.mark.parametrize(
    "name, allowed",
    [
        ("top_routes", {"origin", "dest", "depdelaymins", "dist"}),
        ("delay_by_day_part", {"deptime", "depdelaymins"}),
        ("top_carriers_by_speed", {"carrier", "dist", "crselapsedtime"}),
        ("airport_traffic", {"origin", "dest"}),
        ("top_aircraft_speed", {"tailnum", "carrier", "dist", "crselapsedtime", "row_id"}),
    ],
)
def test_scans_are_pruned(spark, name, allowed):
    plan = _plan(getattr(fq, name)(spark, scale_dir("sf0.01")))
    reads = _read_columns(plan)
    assert reads, plan
    for cols in reads:
        assert cols <= allowed, (name, cols)


@pytest.mark.parametrize("name", ["top_routes", "top_carriers_by_flights", "top_arrival_airports"])
def test_rankings_take_top_k_without_full_sort(spark, name):
    plan = _plan(getattr(fq, name)(spark, scale_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan

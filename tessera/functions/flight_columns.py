"""Column expressions over the flight record schema.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push through the optimizer like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seventeen record fields of a flight, in file order.
FLIGHT_FIELDS = (
    "dofM", "dofW", "carrier", "tailnum", "flnum", "org_id", "origin",
    "dest_id", "dest", "crsdeptime", "deptime", "depdelaymins", "crsarrtime",
    "arrtime", "arrdelay", "crselapsedtime", "dist",
)

# Distance bands in miles: label and lower edge, shortest first.
HAUL_LABELS = ("Very Short", "Short", "Medium", "Long")
HAUL_EDGES = (100, 500, 1000)

# Parts of the day, in report order.
DAY_PART_LABELS = ("Morning", "Afternoon", "Evening", "Late Night")


def is_delayed(col: str | Column = "depdelaymins") -> Column:
    """True when the departure was late (strictly positive delay); null delay is not late."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c > 0, F.lit(False))


def speed(dist: str = "dist", minutes: str = "crselapsedtime") -> Column:
    """Scheduled speed in mph: ``dist / (minutes / 60)``; null for null or zero minutes."""
    return F.try_divide(F.col(dist), F.col(minutes) / F.lit(60.0))


def route(origin: str = "origin", dest: str = "dest") -> Column:
    """Directed route key ``origin-dest``, exactly as stored."""
    return F.concat(F.col(origin), F.lit("-"), F.col(dest))


def haul(dist: str = "dist", edges: tuple[int, int, int] = HAUL_EDGES) -> Column:
    """Distance band label; null for a null distance."""
    d = F.col(dist)
    lo, mid, hi = edges
    return (
        F.when(d < lo, HAUL_LABELS[0])
        .when(d < mid, HAUL_LABELS[1])
        .when(d < hi, HAUL_LABELS[2])
        .when(d >= hi, HAUL_LABELS[3])
    )


def day_parts(deptime: str = "deptime") -> Column:
    """Array of the day parts of an actual departure time (HHMM as a number).

    ``h = deptime / 100`` in real arithmetic, so 12:01 is 12.01. Exactly 06:00
    is both Morning and Late Night; a null time has no part (empty array).
    """
    h = F.col(deptime) / F.lit(100.0)
    return F.array_compact(
        F.array(
            F.when((h >= 6) & (h <= 12), F.lit(DAY_PART_LABELS[0])),
            F.when((h > 12) & (h <= 18), F.lit(DAY_PART_LABELS[1])),
            F.when((h > 18) & (h <= 23), F.lit(DAY_PART_LABELS[2])),
            F.when((h > 23) | (h <= 6), F.lit(DAY_PART_LABELS[3])),
        )
    )

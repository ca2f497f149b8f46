"""Seeded synthetic tables for benchmarks and scale tests.

Every random draw is a function of ``(seed, row id, position)`` through
``xxhash64``, so a table is the same however Spark partitions or retries the
work, and any slice of it can be regenerated on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(2**53)
# The four nucleotide letters of generated sequences.
ALPHABET = ("a", "t", "c", "g")


def uniform(*parts: Column) -> Column:
    """A uniform draw in (0, 1) from the hash of ``parts``."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(*parts: Column) -> Column:
    """A standard normal draw (Box-Muller) from two hashed uniforms."""
    u1 = uniform(*parts, F.lit(1))
    u2 = uniform(*parts, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def regression_table(spark: SparkSession, n: int, d: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``row_id, features, label`` with ``X ~ N(0, 1)``, ``beta ~ U(-5, 5)`` and ``y = X beta + N(0, 1)``.

    ``beta`` is drawn once (``d`` numbers) and shared by every row.
    """
    s = F.lit(int(seed))
    beta = [
        r.b for r in spark.range(d).select(
            (uniform(s, F.lit(-1), F.col("id")) * 10.0 - 5.0).alias("b")
        ).orderBy("id").collect()
    ] if d else []
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    idx = F.sequence(F.lit(0), F.lit(d - 1))
    feats = F.transform(idx, lambda j: normal(s, F.col("id"), j)) if d else F.array().cast("array<double>")
    beta_col = F.array(*[F.lit(float(b)) for b in beta]) if d else F.array().cast("array<double>")
    with_x = rows.select(F.col("id").alias("row_id"), feats.alias("features"))
    dot = F.aggregate(F.zip_with("features", beta_col, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return with_x.withColumn("label", dot + normal(s, F.col("row_id"), F.lit(-2)))


def random_sequence(length: Column, *parts: Column) -> Column:
    """A uniform string over :data:`ALPHABET` of the given length."""
    letters = F.array(*[F.lit(c) for c in ALPHABET])
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
            lambda i: F.element_at(letters, (F.pmod(F.xxhash64(*parts, i), F.lit(4)) + 1).cast("int")),
        ),
        "",
    ).substr(F.lit(1), length)


def sequence_pair_table(spark: SparkSession, lengths: list[int], seed: int = 0) -> DataFrame:
    """``pair_id, source, target``: two independent uniform ``atcg`` strings per requested length."""
    s = F.lit(int(seed))
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "pair_id long, n int")
    return rows.select(
        "pair_id",
        random_sequence(F.col("n"), s, F.col("pair_id"), F.lit(0)).alias("source"),
        random_sequence(F.col("n"), s, F.col("pair_id"), F.lit(1)).alias("target"),
    )

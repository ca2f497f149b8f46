"""Connected components of an edge table by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node of its
neighbourhood; a small-star step does so for the smaller neighbours. Alternated, they turn each
component into a star around its smallest node, in a number of rounds that grows with the square
of the logarithm of the component's size at most, whatever the order of the ids. Rounds go on until
nothing changes; there is no limit that could return an unfinished answer.

Minima are partial aggregates and the joins have plain keys, so adaptive execution can split the
neighbourhood of a giant component. Every round is written to the shared folder: the plan stays
short, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import discard, scratch_path


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``(a, b)`` with ``b < a``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.distinct()
    root = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(root, "a").select(
        F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
    ).select("e.*")
    return small.filter(F.col("b") < F.col("a")).distinct()


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, component)`` of every node that is not the smallest of its component.

    Edges with a null end and loops are ignored. The result is a written table.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "components")
    edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct().write.parquet(path)
    state = None
    while True:
        now = spark.read.parquet(path)
        new = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if new == state or not new[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state, before, path = new, path, scratch_path(spark, "components")
        _stars(now).write.parquet(path)
        discard(spark, before)


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """``(node, comp)``: comp is the smallest node id in the node's component."""
    roots = component_roots(edges, src, dst)
    return nodes.select(F.col(node).alias("id")).distinct().join(roots, "id", "left").select(
        F.col("id").alias(node), F.coalesce("component", "id").alias("comp"))

"""A library of strings without near copies: few representatives, and every string assigned to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.edit_distance import near_texts
from tessera.session import discard, scratch_path


def cleaned(rows: DataFrame, key: str = "seq_id", col: str = "seq") -> DataFrame:
    """``key, text``: lower case, without white space at the ends; null and then empty strings are left out."""
    text = F.regexp_replace(F.lower(F.col(col)), r"^\s+|\s+$", "")
    return rows.select(key, text.alias("text")).filter("text != ''")


def first_choices(edges: DataFrame) -> DataFrame:
    """Nodes of ``earlier, later`` edges that a pass in order would choose, skipping neighbours of chosen ones.

    The pass is made in parallel rounds. A node without an undecided earlier neighbour is chosen, and its later
    neighbours are skipped; both then leave the graph with their edges. A later neighbour has other edges
    only while it is undecided, so every node is decided as in order. There are as many rounds as the longest chain
    of decisions that wait for each other. Returns ``node`` of all chosen nodes that have an edge.
    """
    spark = edges.sparkSession
    left, chosen = scratch_path(spark, "open-edges"), scratch_path(spark, "chosen")
    edges.select("earlier", "later").write.parquet(left)
    spark.createDataFrame([], edges.select(F.col("earlier").alias("node")).schema).write.parquet(chosen)
    undecided = edges.select(F.col("earlier").alias("node")).unionByName(edges.select(F.col("later").alias("node"))).distinct()
    nodes = scratch_path(spark, "undecided")
    undecided.write.parquet(nodes)
    while not (now := spark.read.parquet(nodes)).isEmpty():
        graph = spark.read.parquet(left)
        new_path = scratch_path(spark, "new")
        now.join(graph.select(F.col("later").alias("node")).distinct(), "node", "left_anti").write.parquet(new_path)
        new = spark.read.parquet(new_path)
        new.write.mode("append").parquet(chosen)
        skipped = graph.join(new.withColumnRenamed("node", "earlier"), "earlier", "left_semi").select(F.col("later").alias("node"))
        decided_path = scratch_path(spark, "decided")
        new.unionByName(skipped).distinct().write.parquet(decided_path)
        decided = spark.read.parquet(decided_path)
        old = (left, nodes, new_path, decided_path)
        left, nodes = scratch_path(spark, "open-edges"), scratch_path(spark, "undecided")
        now.join(decided, "node", "left_anti").write.parquet(nodes)
        for side in ("earlier", "later"):
            graph = graph.join(decided.withColumnRenamed("node", side), side, "left_anti")
        graph.write.parquet(left)
        for path in old:
            discard(spark, path)
    return spark.read.parquet(chosen)


def sequence_library(rows: DataFrame, target: str, k: int = 3, key: str = "seq_id", col: str = "seq") -> DataFrame:
    """Write the representatives to ``target`` and return every string's ``representative_id`` and ``distance``.

    Distinct cleaned texts are taken from longest to shortest, equal lengths in order of the text. One becomes a
    representative unless an earlier one is within edit distance ``k``. Every text then belongs to its
    nearest representative, of equally near ones to the earlier. A text is named by its smallest id;
    ``is_representative`` marks that row. The table at ``target`` holds ``representative_id, text``.
    """
    spark = rows.sparkSession
    texts_path, pairs_path = scratch_path(spark, "texts"), scratch_path(spark, "near-texts")
    texts = cleaned(rows, key, col)
    texts.groupBy("text").agg(F.min(key).alias("node")).write.parquet(texts_path)
    distinct = spark.read.parquet(texts_path)
    # Each text's place in the order: longer ones first, then by text.
    place = distinct.select("node", F.struct((-F.length("text")).alias("size"), "text").alias("place"))
    near = near_texts(distinct, k, "node", "text")
    for side in ("left", "right"):
        near = near.join(place.select(F.col("node").alias(f"{side}_id"), F.col("place").alias(f"{side}_place")), f"{side}_id")
    forward = F.col("left_place") < F.col("right_place")
    near.select(
        F.when(forward, F.col("left_id")).otherwise(F.col("right_id")).alias("earlier"),
        F.when(forward, F.col("right_id")).otherwise(F.col("left_id")).alias("later"), "distance").write.parquet(pairs_path)
    edges = spark.read.parquet(pairs_path)

    chosen = first_choices(edges)
    alone = distinct.join(edges.select(F.explode(F.array("earlier", "later")).alias("node")).distinct(), "node", "left_anti")
    library = alone.unionByName(distinct.join(chosen, "node", "left_semi"))
    library.select(F.col("node").alias("representative_id"), "text").write.mode("overwrite").parquet(target)
    library = spark.read.parquet(target).withColumnRenamed("representative_id", "node")

    both = edges.unionByName(edges.select(F.col("later").alias("earlier"), F.col("earlier").alias("later"), "distance"))
    ranked = both.join(chosen.withColumnRenamed("node", "earlier"), "earlier", "left_semi").join(
        place.withColumnRenamed("node", "earlier"), "earlier")
    nearest = ranked.groupBy(F.col("later").alias("node")).agg(
        F.min(F.struct("distance", "place", F.col("earlier").alias("representative_id"))).alias("n")).select(
        "node", "n.representative_id", "n.distance")
    own = library.select("node", F.col("node").alias("representative_id"), F.lit(0).alias("distance"))
    assigned = distinct.join(own.unionByName(nearest.join(own, "node", "left_anti")), "node").drop("node")
    return texts.join(assigned, "text").select(
        key, "representative_id", "distance", (F.col(key) == F.col("representative_id")).alias("is_representative"))

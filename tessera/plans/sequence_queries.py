"""Ready-made string-distance jobs over ``sequence_pairs`` and ``sequences``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import components, edit_distance as ed, sequence_library as library
from tessera.session import stable_path
from tessera.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequence_pairs")


def _sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequences")


def edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every pair, long pairs included."""
    return ed.long_sequence_distance(_pairs(spark, data_dir)).select("pair_id", F.col("distance").cast("int"))


def sequence_distance_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = ed.long_sequence_distance(_pairs(spark, data_dir))
    return scored.select(
        "pair_id",
        F.length("source").alias("source_len"),
        F.length("target").alias("target_len"),
        F.col("distance").cast("int"),
    )


def edit_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ed.edit_distance_join(_sequences(spark, data_dir), k=3)


def sequence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of near copies. Only different texts are compared; a copy belongs where its text does."""
    seqs = _sequences(spark, data_dir).filter(F.col("seq").isNotNull()).select("seq_id", "seq")
    texts = seqs.groupBy("seq").agg(F.min("seq_id").alias("first_id"))
    edges = ed.near_texts(texts, k=3, key="first_id", col="seq", spanning=True)
    family = components.connected_components(texts, edges, node="first_id", src="left_id", dst="right_id")
    # A family's smallest id is the first id of one of its texts, so the component already has its name.
    member = seqs.join(texts.join(family, "first_id"), "seq").select("seq_id", F.col("comp").alias("family_id"))
    sizes = member.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    return member.join(sizes, "family_id").select("seq_id", "family_id", "family_size")


def sequence_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ed.duplicate_groups(_sequences(spark, data_dir))


def sequence_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representatives at most 3 edits from every stored sequence, kept as the table ``sequence_library``."""
    return library.sequence_library(_sequences(spark, data_dir), stable_path(spark, "sequence_library"), k=3)


# Plain SQL checks (DuckDB counts bytes, so these hold for ASCII strings).
EDIT_DISTANCE_SQL = "SELECT pair_id, CAST(levenshtein(source, target) AS INTEGER) AS distance FROM sequence_pairs"
SEQUENCE_DISTANCE_BY_LENGTH_SQL = """
SELECT pair_id, CAST(length(source) AS INTEGER) AS source_len, CAST(length(target) AS INTEGER) AS target_len,
       CAST(levenshtein(source, target) AS INTEGER) AS distance FROM sequence_pairs
"""
EDIT_DISTANCE_JOIN_SQL = """
SELECT a.seq_id AS left_id, b.seq_id AS right_id, CAST(levenshtein(a.seq, b.seq) AS INTEGER) AS distance
FROM sequences a JOIN sequences b ON a.seq_id < b.seq_id
WHERE a.seq IS NOT NULL AND b.seq IS NOT NULL AND abs(length(a.seq) - length(b.seq)) <= 3
  AND levenshtein(a.seq, b.seq) <= 3
"""
SEQUENCE_DUPLICATE_GROUPS_SQL = """
SELECT min(seq_id) AS first_seq_id, count(*) AS n_copies, CAST(length(seq) AS INTEGER) AS seq_len
FROM sequences WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) >= 2
"""

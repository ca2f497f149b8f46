"""Prepare a text corpus for training: drop toxic texts, near copies and benchmark leaks, mix sources, store tokens.

Each stage takes the documents that the stage before it kept and returns documents with the same columns;
the last one returns the index of the token files that it wrote. Results are written to the shared folder
between stages, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontaminate import without_benchmark
from tessera.llm.jaccard_join import one_of_each_group
from tessera.llm.selection import select_documents
from tessera.llm.source_mix import CORPUS_WEIGHTS, corpus_levels, mixed_documents
from tessera.llm.token_files import token_index
from tessera.llm.toxicity import without_toxic
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Share of the tokens left that the mix keeps.
MIX_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of smallest id, of each group whose 5-word shingles are 80 % alike or more."""
    return one_of_each_group(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any 10-word passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to bring domains, languages and sources to their target weights, each at most once."""
    return select_documents(docs, mixed_documents(docs, corpus_levels(), CORPUS_WEIGHTS, share=MIX_SHARE), keep=True)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of what is left; returns where each document's tokens are."""
    return token_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

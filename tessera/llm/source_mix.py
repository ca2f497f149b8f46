"""Choose documents so that sources reach target weights, by budgets handed down a tree.

The tree's levels are columns, for instance domain, language and source. A node divides its token
budget among its children by weight. A child gets no more than its documents hold over all allowed
epochs; what it cannot use goes to its siblings, by weight again, and only what none of them can use
was never given to the parent, but to the parent's own siblings. A leaf reads its documents in a seeded
order, one order for each epoch, and takes the prefix that fills its budget.

All of it is window functions and joins. To find the prefix, order hashes are counted in buckets;
documents are only sorted within the one bucket where a leaf's budget ends, so a leaf that holds most
of the corpus is not sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Buckets of a leaf's seeded order.
_BUCKETS = 4096


def _path(levels: Sequence[str], depth: int) -> Column:
    return F.concat_ws("/", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels[:depth])) if depth else F.lit("")


def _written(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], share: float, epochs: int) -> DataFrame:
    """Token budgets of the tree's leaves. ``leaves`` has the level columns and ``tokens``, what each holds.

    ``weights`` maps paths such as ``"web/en"`` to weights among siblings; others weigh 1. A node of weight
    0 gets nothing, nor does anything below it, and what it holds is no room for its parent's budget. The root's
    budget is ``share`` of all tokens. Adds ``budget``.
    """
    paths = [f"_path{d}" for d in range(len(levels) + 1)]
    out = leaves.withColumns({p: _path(levels, d) for d, p in enumerate(paths)})
    budgets = None
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1])))) if weights else None
    weight = {p: F.coalesce(F.try_element_at(table, F.col(p)), F.lit(1.0)) if weights else F.lit(1.0) for p in paths}
    out = out.withColumn("_usable", F.when(F.least(*(weight[p] for p in paths[1:]), F.lit(1.0)) > 0, F.col("tokens")).otherwise(0))
    for depth in range(1, len(paths)):
        parent, own = paths[depth - 1], paths[depth]
        nodes = out.groupBy(parent, own).agg((F.sum("_usable") * F.lit(float(epochs))).alias("_most"), F.sum("tokens").alias("_held"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.sum("_held").over(Window.partitionBy(parent)) * F.lit(float(share)))
        else:
            nodes = nodes.join(budgets, parent)
        nodes = nodes.withColumn("_weight", weight[own]).filter("_weight > 0")
        # Children fill up in the order of what they hold for their weight. The level that the rest could
        # reach rises while children fill up and falls after that, so the greatest one holds for all.
        fill = Window.partitionBy(parent).orderBy(F.col("_most") / F.col("_weight"), own)
        before = F.coalesce(F.sum("_most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("_weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("_level", (F.col("budget") - before) / rest)
        level = F.max("_level").over(Window.partitionBy(parent))
        budgets = nodes.select(own, F.least("_most", level * F.col("_weight")).alias("budget"))
    return out.join(budgets, paths[-1]).select(*leaves.columns, "budget")


def mixed_documents(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], share: float = 0.8, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """Which documents to read, and how often: ``doc_id``, the level columns, ``n_tokens, copies`` (1 or more).

    ``levels`` names the tree's columns from the root down. Tokens are words between white space, and one for
    the end of each text, so empty and null texts can be chosen too. The document in which a leaf's budget ends
    is taken whole. Null and empty level values form one node, named "". Rows with a null ``doc_id`` are left
    out; rows that repeat a ``doc_id`` are one document, known by its least values. An empty table gives an empty result.
    """
    spark, names = docs.sparkSession, list(levels)
    path = scratch_path(spark, "mix")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)) + 1
    docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct(words.cast("long").alias("n_tokens"), *(c.alias(n) for n, c in levels.items())).alias("_of")
    ).groupBy("doc_id").agg(F.min("_of").alias("_of")).select("doc_id", "_of.*").write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_leaf", _path(names, len(names)))
    # Leaves, budgets and buckets are small and read several times, so each is written once.
    leaves = _written(rows.groupBy("_leaf").agg(F.sum("n_tokens").alias("tokens"), *(F.min(n).alias(n) for n in names)), "mix-leaves")
    full = F.floor(F.col("budget") / F.col("tokens"))
    budgets = _written(leaf_budgets(leaves, names, weights, share, epochs).select(
        "_leaf", full.alias("_full"), (F.col("budget") - full * F.col("tokens")).alias("_rest")), "mix-budgets")
    order = F.xxhash64(F.lit(seed), "_full", "doc_id")
    rows = rows.join(budgets, "_leaf").withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(_BUCKETS)))

    filled = Window.partitionBy("_leaf").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = _written(rows.groupBy("_leaf", "_bucket").agg(F.sum("n_tokens").alias("_tokens")).withColumn(
        "_before", F.coalesce(F.sum("_tokens").over(filled), F.lit(0))).drop("_tokens"), "mix-buckets")
    placed = rows.join(buckets, ["_leaf", "_bucket"])
    bucket_end = buckets.join(budgets, "_leaf").filter("_before < _rest").groupBy("_leaf").agg(F.max("_bucket").alias("_last"))
    placed = placed.join(bucket_end, "_leaf", "left")
    within = Window.partitionBy("_leaf", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = placed.filter("_bucket = _last").withColumn(
        "_ahead", F.col("_before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    columns = ["doc_id", *names, "n_tokens"]
    chosen = last.select(*columns, (F.col("_full") + (F.col("_ahead") < F.col("_rest")).cast("long")).alias("copies"))
    others = placed.filter("_last is null or _bucket != _last").select(
        *columns, (F.col("_full") + F.coalesce(F.col("_bucket") < F.col("_last"), F.lit(False)).cast("long")).alias("copies"))
    return chosen.unionByName(others).filter("copies > 0")


#: Weights of the corpus mix: long texts count double, and English three times as much as another language.
CORPUS_WEIGHTS = {"long": 2.0, "short": 1.0, "long/en": 3.0, "short/en": 3.0}


def corpus_levels() -> dict[str, Column]:
    """Domain (long texts, of 5,000 characters or more, and short ones), language and source."""
    domain = F.when(F.length("text") >= 5000, "long").otherwise("short")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mix: as many tokens as there are, read for up to four epochs where a source is short."""
    return mixed_documents(read_table(spark, data_dir, "documents"), corpus_levels(), CORPUS_WEIGHTS, share=1.0, epochs=4)

"""Exact top-k inner-product search by the threshold algorithm.

Candidates are dealt into blocks of bounded size. Each block sorts its vectors by every dimension.
A query reads the lists of all dimensions side by side, from the end that its own component favours,
and scores each vector the first time it appears. No unseen vector can score more than the product of
the query with the values last read, so reading stops once that bound is below the k-th best score.

Vectors of many dimensions are all seen after few steps down the lists. If the bound shows that a query can't
stop before that, it takes the whole block, and one matrix product scores it together with all such queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Vectors in a block of candidates, and queries in a block of queries.
_BLOCK, _QUERIES = 8192, 8192
#: Scores that are held at once where queries take a whole block.
_SCORES = 1 << 22


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column, padded with zeros to one length; exact in double precision if that is safe."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_of_block(ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, query_id: int, query: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, int]:
    """The k best of a block for one query, ties to the smaller id, and how many vectors were scored."""
    rows, dims = len(ids), np.flatnonzero(query)
    rising = query[dims] > 0
    scores = np.zeros(rows, dtype=vectors.dtype)
    seen = np.zeros(rows, dtype=bool)
    read, depth = 0, 8
    while read < rows and len(dims):
        depth = min(depth, rows)
        fresh = np.zeros(rows, dtype=bool)
        lists = np.where(rising, order[rows - depth:rows - read, dims][::-1], order[read:depth, dims])
        fresh[lists.ravel()] = True
        fresh &= ~seen
        at = np.flatnonzero(fresh)
        scores[at] = vectors[at] @ query
        seen |= fresh
        known = np.flatnonzero(seen & (ids != query_id))
        if len(known) >= k:
            bound = vectors[lists[-1], dims] @ query[dims]
            if bound < np.partition(scores[known], len(known) - k)[len(known) - k]:
                break
        read, depth = depth, depth * 4
    if not len(dims):
        seen[:] = True
    known = np.flatnonzero(seen & (ids != query_id))
    best = known[_best(ids[known], scores[known], k)]
    return ids[best], scores[best], int(seen.sum())


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:  # all that tie with the k-th stay for the order by id
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def may_stop_early(vectors: np.ndarray, order: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Which queries could stop before their lists, read side by side, are as long as the block.

    A query whose bound there is still above the product of its length with that of the longest vector can't: no score is higher.
    """
    rows, dims = vectors.shape
    if not rows or not dims:
        return np.ones(len(queries), dtype=bool)
    depth, at = -(-rows // dims), np.arange(dims)
    high, low = vectors[order[rows - depth], at].astype(float), vectors[order[depth - 1], at].astype(float)
    bound = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
    longest = np.sqrt(np.square(vectors.astype(float)).sum(axis=1).max())
    return bound <= np.sqrt(np.square(queries.astype(float)).sum(axis=1)) * longest


def _search(k: int) -> Callable[[pa.Table], pa.Table]:
    def block(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy().astype(bool)
        ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vector"])
        largest = max(abs(int(vectors.max(initial=0))), abs(int(vectors.min(initial=0))))
        if largest * largest * max(vectors.shape[1], 1) < 1 << 53:
            vectors = vectors.astype(np.float64)
        queries, query_ids, ids, vectors = vectors[asks], ids[asks], ids[~asks], vectors[~asks]
        order = np.argsort(vectors, axis=0, kind="stable")
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}

        def add(query_id: int, best: np.ndarray, scores: np.ndarray) -> None:
            out["query_id"].append(np.full(len(best), query_id))
            out["vec_id"].append(best)
            out["score"].append(scores.astype(np.int64))

        early = may_stop_early(vectors, order, queries)
        for at in np.flatnonzero(early):
            add(query_ids[at], *top_of_block(ids, vectors, order, query_ids[at], queries[at], k)[:2])
        late, step = np.flatnonzero(~early), max(_SCORES // max(len(ids), 1), 1)
        for part in (late[i:i + step] for i in range(0, len(late), step)):
            for query_id, scores in zip(query_ids[part], queries[part] @ vectors.T):
                others = np.flatnonzero(ids != query_id)
                best = others[_best(ids[others], scores[others], k)]
                add(query_id, ids[best], scores[best])
        return pa.table({n: pa.array(np.concatenate(v) if v else np.zeros(0, np.int64), pa.int64()) for n, v in out.items()})

    return block


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long). Ties go to the smaller id. A query with fewer
    than k partners gets all of them. Rows with a null id or vector, or a null component, take no part;
    missing components of shorter vectors count as zero. A vector never meets rows with its own id.
    Scores must fit in a long.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    n = usable.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asks")).first()
    blocks, query_blocks = -(-n["all"] // _BLOCK) or 1, -(-n["asks"] // _QUERIES) or 1

    def dealt(rows: DataFrame, own: str, many: str, own_blocks: int, many_blocks: int, asks: bool) -> DataFrame:
        return rows.select("vec_id", "vector", F.lit(asks).alias("asks"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {many_blocks - 1}L)")).alias(many))

    rows = dealt(usable, "block", "query_block", blocks, query_blocks, False).unionByName(
        dealt(usable.filter("asks"), "query_block", "block", query_blocks, blocks, True))
    found = rows.groupBy("block", "query_block").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors most like every 50th embedding, by inner product of components in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return nearest(rows.filter(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vector_search
from tessera.llm.vector_search import may_stop_early, nearest, top_of_block


@pytest.mark.parametrize("block", [8192, 40])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "_BLOCK", block)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)]
    rows += [(300, [0] * 6), (301, [2, 1]), (302, []), (350, [0] * 6), (303, None), (304, [1, None]), (None, [1] * 6), (305, rows[0][1])]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect():
        got[r.query_id, r["rank"]] = (r.vec_id, r.score)
    usable = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows if i is not None and v is not None and None not in v}
    want = {}
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2 ** 40])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest(table, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 2 ** 40), (1, 1, 0, 2 ** 40)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_stops_before_it_has_read_all():
    rng = np.random.default_rng(2)
    vectors = rng.exponential(10, (5000, 3)).round()
    ids = np.arange(5000)
    best, scores, scored = top_of_block(ids, vectors, np.argsort(vectors, axis=0), -1, np.array([3.0, 1.0, 0.0]), 5)
    assert scored < 2500
    assert scores.tolist() == np.sort(vectors @ [3, 1, 0])[::-1][:5].tolist()


def test_queries_that_see_all_are_scored_together(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 40, (600, 48)).round().astype(int)
    vectors[500:] = vectors[:100]
    order = np.argsort(vectors, axis=0, kind="stable")
    assert not may_stop_early(vectors, order, vectors).any()
    monkeypatch.setattr(vector_search, "_SCORES", 5000)
    one_by_one = []
    monkeypatch.setattr(vector_search, "top_of_block", lambda *a: one_by_one.append(a))
    ids = np.arange(600) // 2 * 2  # every id twice
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<long>")
    search = vector_search._search(5)
    asks = np.arange(600) % 100 == 0
    table = rows.withColumn("asks", F.lit(False)).unionByName(
        rows.filter(F.col("vec_id") % 100 == 0).withColumn("asks", F.lit(True))).toArrow()
    found = search(table).to_pylist()
    assert not one_by_one
    want = []
    for q in np.flatnonzero(np.isin(ids, ids[asks]) & (ids % 100 == 0)):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[q])[:5]
        want += [(int(ids[q]), i, -s) for s, i in best]
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == sorted(want)

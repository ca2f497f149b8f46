"""String distance jobs: DuckDB checks on ASCII data, brute force for the join and families, laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.bitparallel import levenshtein
from tessera.operators import components, edit_distance as ed
from tessera.operators.sequence_library import sequence_library
from tessera.plans import sequence_queries as sq

from .conftest import assert_rows_close, duck, duck_rows, scale_dir, spark_rows


def _dp(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


def test_bitparallel_matches_dynamic_programming():
    rnd = random.Random(7)
    for _ in range(2000):
        a = "".join(rnd.choice("acgtN\n é") for _ in range(rnd.randint(0, 90)))
        b = "".join(rnd.choice("acgtN\n é") for _ in range(rnd.randint(0, 90)))
        assert levenshtein(a, b) == _dp(a, b)


# Small made-up pairs covering the base cases, case, transposition and a non-ASCII character.
PAIRS = [
    (1, "kitten", "sitting", 3), (2, "", "abc", 3), (3, "ab", "ba", 2), (4, "ATCG", "atcg", 4),
    (5, "é", "e", 1), (6, None, "a", None), (7, "a", None, None),
]


def test_pair_cases_both_paths(spark):
    df = spark.createDataFrame([p[:3] for p in PAIRS], "pair_id long, source string, target string")
    want = {p[0]: p[3] for p in PAIRS}
    short = {r.pair_id: r.distance for r in ed.long_sequence_distance(df).collect()}
    forced = {r.pair_id: r.distance for r in ed.long_sequence_distance(df, long_chars=0).collect()}
    assert short == want and forced == want


@pytest.mark.parametrize("name,sql", [
    ("edit_distance", sq.EDIT_DISTANCE_SQL),
    ("sequence_distance_by_length", sq.SEQUENCE_DISTANCE_BY_LENGTH_SQL),
    ("edit_distance_join", sq.EDIT_DISTANCE_JOIN_SQL),
    ("sequence_duplicate_groups", sq.SEQUENCE_DUPLICATE_GROUPS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, scale):
    data = scale_dir(scale)
    assert_rows_close(spark_rows(getattr(sq, name)(spark, data)), duck_rows(duck(data), sql))


def test_long_pairs_finish(spark):
    data = scale_dir("sf0.1")
    got = {r.pair_id: r for r in sq.sequence_distance_by_length(spark, data).collect()}
    want = {r[0]: r for r in duck_rows(duck(data), "SELECT pair_id, length(source), length(target) FROM sequence_pairs")}
    assert set(got) == set(want)
    assert max((r.source_len or 0) for r in got.values()) > 50_000
    for r in got.values():
        if r.distance is not None:
            assert abs(r.source_len - r.target_len) <= r.distance <= max(r.source_len, r.target_len)


def test_join_plan_has_no_cartesian_product(spark):
    plan = sq.edit_distance_join(spark, scale_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_join_with_short_and_empty_strings(spark):
    # Invented strings: empties, strings shorter than k + 1 and repeats.
    rows = [(1, ""), (2, ""), (3, "ab"), (4, "abcd"), (5, "abcdefgh"), (6, "abcdxfgh"), (7, None), (8, "ab")]
    df = spark.createDataFrame(rows, "seq_id long, seq string")
    got = {(r.left_id, r.right_id): r.distance for r in ed.edit_distance_join(df, 3).collect()}
    want = {}
    live = [(i, s) for i, s in rows if s is not None]
    for i, a in live:
        for j, b in live:
            if i < j and _dp(a, b) <= 3:
                want[(i, j)] = _dp(a, b)
    assert got == want


def test_join_of_many_short_strings_is_whole(spark):
    # Invented strings over two letters, so that edits pile up around every segment border.
    rnd = random.Random(7)
    rows = [(i, "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 14)))) for i in range(250)]
    df = spark.createDataFrame(rows, "seq_id long, seq string")
    for k in (1, 2, 3):
        want = {(i, j, levenshtein(a, b)) for i, a in rows for j, b in rows if i < j and levenshtein(a, b) <= k}
        assert {tuple(r) for r in ed.edit_distance_join(df, k).collect()} == want


def test_join_looks_up_few_substrings(spark):
    rows = spark.createDataFrame([(1, "acgt" * 50, 200)], "id long, s string, n int")
    assert ed.probe_substrings(rows, 3).count() == 26


def test_salted_join_equals_plain(spark):
    rows = [(i, "acgtacgtac" if i % 2 else "acgtacgtaa") for i in range(60)]
    df = spark.createDataFrame(rows, "seq_id long, seq string")
    plain = sorted(spark_rows(ed.edit_distance_join(df, 3)))
    salted = sorted(spark_rows(ed.edit_distance_join(df, 3, salts=4, hot_rows=5)))
    assert plain == salted and len(plain) == 60 * 59 // 2


def _families_brute(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (min(m for m in nodes if comp[m] == comp[n]), sizes[comp[n]]) for n in nodes}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_families_match_union_find(spark, scale):
    data = scale_dir(scale)
    con = duck(data)
    edges = [(a, b) for a, b, _ in duck_rows(con, sq.EDIT_DISTANCE_JOIN_SQL)]
    nodes = [r[0] for r in duck_rows(con, "SELECT seq_id FROM sequences WHERE seq IS NOT NULL")]
    want = _families_brute(edges, nodes)
    got = {r.seq_id: (r.family_id, r.family_size) for r in sq.sequence_families(spark, data).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    n = 40
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1) if i != 19], "src long, dst long")
    got = {r.id: r.comp for r in components.connected_components(nodes, edges).collect()}
    assert got == {i: (0 if i < 20 else 20) for i in range(n)}


def _library_brute(rows):
    """Greedy choice in order, then the nearest representative of every text."""
    clean = {i: s.strip().lower() for i, s in rows if s is not None and s.strip()}
    ids = {}
    for i, s in clean.items():
        ids[s] = min(i, ids.get(s, i))
    order = sorted(ids, key=lambda s: (-len(s), s))
    chosen = []
    for s in order:
        if all(abs(len(s) - len(c)) > 3 or levenshtein(s, c) > 3 for c in chosen):
            chosen.append(s)
    out = {}
    for i, s in clean.items():
        near = [(levenshtein(s, c), k) for k, c in enumerate(chosen) if abs(len(s) - len(c)) <= 3]
        distance, k = min(near)
        out[i] = (ids[chosen[k]], distance, i == ids[chosen[k]])
    return out, {(ids[c], c) for c in chosen}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "made up"])
def test_library_matches_greedy_choice(spark, scale, tmp_path):
    if scale == "made up":
        # Invented short strings: long chains of near copies, so that decisions wait for each other.
        rnd = random.Random(2)
        rows = [(i, "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 12)))) for i in range(150)] + [(200, None), (201, " AB\n")]
        df = spark.createDataFrame(rows, "seq_id long, seq string")
    else:
        df = spark.read.parquet(f"{scale_dir(scale)}/sequences.parquet").select("seq_id", "seq")
        rows = [tuple(r) for r in df.collect()]
    target = str(tmp_path / "library")
    got = {r.seq_id: tuple(r)[1:] for r in sequence_library(df, target).collect()}
    want, chosen = _library_brute(rows)
    assert got == want
    assert {tuple(r) for r in spark.read.parquet(target).collect()} == chosen

import random

import numpy as np
import pytest

from tessera.llm import near_copies as nc
from tests.llm.test_jaccard_join import brute, made_up_texts


@pytest.mark.parametrize(("n", "percent", "held"), [(3, 85, 2000), (5, 80, 2000), (3, 85, 2)])
def test_matches_brute_force(documents, monkeypatch, n, percent, held):
    monkeypatch.setattr(nc, "_HELD", held)
    monkeypatch.setattr(nc, "_PASSING", 2 * held)
    docs = made_up_texts(n + percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nc.near_copies(documents(docs), n, percent).collect()}
    assert got == brute(docs, n, percent)


def test_chains_and_a_passage_that_all_share(documents):
    """Invented texts: a chain of edits whose ends are unlike, and texts that are half a common passage."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    docs = []
    for step in range(40):
        words = list(words)
        for _ in range(3):
            words[rng.randrange(200)] = f"x{step}-{rng.random()}"
        docs.append((100 - step, " ".join(words)))
    passage = " ".join(f"p{i}" for i in range(80))
    docs += [(200 + i, passage + " " + " ".join(f"q{rng.random()}" for _ in range(80))) for i in range(80)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nc.near_copies(documents(docs), 3, 85).collect()}
    assert got == brute(docs, 3, 85)


def test_a_group_reports_only_links_that_connect(spark):
    """Invented texts: 300 near copies that all link, each in a component of its own, and 300 others that don't."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = [(1, f"{i:03}".encode(), 200, f"{i:03}".encode(), " ".join([*base, f"x{i}"])) for i in range(300)]
    rows += [(1, f"{i:03}".encode(), 200, f"{i:03}".encode(), " ".join([*base[:100], *(f"y{rng.random()}" for _ in range(100))])) for i in range(300, 600)]
    table = spark.createDataFrame(rows, "band long, node binary, n_shingles long, component binary, text string")
    links = nc._all_partners(table.drop("text"), table.select("node", "text"), 3, 85).collect()
    assert len(links) == 299 and {int(x) for r in links for x in r} == set(range(300))


def test_empty_null_and_repeated_rows(documents):
    assert nc.near_copies(documents([])).collect() == []
    text = " ".join(f"w{i}" for i in range(100))
    got = nc.near_copies(documents([(5, text), (3, text + " more"), (3, text + " more"), (None, text), (8, ""), (9, None)]))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(3, 3), (3, 3), (5, 3), (8, 8), (9, 9)]


def test_estimates_follow_the_true_similarity():
    rng = np.random.default_rng(1)
    for size, share in [(5, 0.6), (40, 0.9), (300, 0.85), (5000, 0.5), (5000, 0.0)]:
        errors = []
        for _ in range(40):
            ids = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
            common = int(2 * size * share / (1 + share))
            a, b = np.sort(ids[:size]), np.sort(np.append(ids[:common], ids[size : 2 * size - common]))
            both = nc.sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            true = common / (2 * size - common)
            errors.append(nc.estimate(both[:1], both[1:], np.array([len(a)]), np.array([len(b)]))[0] - true)
        assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12

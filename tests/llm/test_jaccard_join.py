import random

import numpy as np
import pytest

from tessera.llm import jaccard_join
from tessera.llm.jaccard_join import _part_ids, one_of_each_group, similar_documents


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts(seed):
    """Invented texts: families of edited copies, short texts, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "Ab", "aB"]
    docs = [(0, None), (1, ""), (2, "one"), (3, "One"), (4, "one two"), (5, "a " * 500), (6, " \n"), (7, "a " * 30)]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 25, 60, 200]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(copy)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 400_000), (5, 80, 400_000), (3, 90, 500)])
def test_matches_brute_force(documents, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard_join, "_BLOCK_TOKENS", block)
    docs = made_up_texts(n + percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(docs), n, percent).collect()}
    assert got == brute(docs, n, percent)


@pytest.mark.parametrize("size", [11, 19, 40, 333])
def test_linked_sets_share_a_part(size):
    rng = np.random.default_rng(size)
    similarity = jaccard_join.Similarity(3, 90)
    for _ in range(300):
        pool = rng.integers(0, 1 << 64, size * 2, dtype=np.uint64)
        a, cut = pool[:size], rng.integers(0, size // 10 + 1)
        more = rng.integers(0, size // 10 + 1)
        b = np.append(a[cut:], pool[size : size + more])
        if not similarity.links(size - cut, len(a) + len(b)) or not cut + more:
            continue
        sets = [np.sort(a), np.sort(b)]
        found = [_part_ids(similarity, np.array([size, len(b)]), np.concatenate(sets), up) for up in (0, 1)]
        ids, owner = (np.concatenate(x) for x in zip(*found))
        assert set(ids[owner == 0].tolist()) & set(ids[owner == 1].tolist())


def test_keeps_one_of_each_group(documents):
    assert similar_documents(documents([])).count() == 0
    text = " ".join(f"w{i}" for i in range(100))
    table = documents([(5, text), (3, text + " more"), (3, text + " more"), (None, text), (8, ""), (9, None), (10, "else")])
    assert sorted(str(r.doc_id) for r in one_of_each_group(table).collect()) == ["10", "3", "3", "8", "9", "None"]
    assert one_of_each_group(table).columns == table.columns

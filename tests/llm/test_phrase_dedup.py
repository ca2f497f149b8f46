import random

from tessera.llm.phrase_dedup import remove_repeated_passages


def brute(docs, window):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), i)
    for i, words in split.items():
        keep = [True] * len(words)
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < i:
                keep[s : s + window] = [False] * window
        out[i] = " ".join(w.decode() for w, k in zip(words, keep) if k)
    return out


def test_matches_brute_force(documents):
    """Invented texts with shared passages, copies, periodic junk and odd white space."""
    rng = random.Random(5)
    words = ["la", "é", "x y", "the", "of", "Ox", "ox", "a,b", "\x1f", "end"]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t ", "\r\n"]) for _ in range(k))
    passages = [text(rng.randint(40, 130)) for _ in range(7)]
    docs = [(0, None), (1, "  "), (2, "go " * 300), (3, "go " * 49), (4, "go " * 70), (5, passages[0]), (6, passages[0])]
    for i in range(7, 70):
        parts = [rng.choice(passages)[rng.randint(0, 30):] if rng.random() < 0.6 else text(rng.randint(1, 60)) for _ in range(rng.randint(1, 5))]
        docs.append((i, rng.choice(docs)[1] if rng.random() < 0.2 else " ".join(parts)))
    got = {r.doc_id: r for r in remove_repeated_passages(documents(docs)).collect()}
    want = brute(docs, 50)
    assert {i: r.kept for i, r in got.items()} == want
    for i, t in docs:
        assert got[i].n_words == len((t or "").encode().split())
        assert got[i].n_words - got[i].n_removed == len(want[i].encode().split())
    assert sum(r.n_removed for r in got.values()) > 1000


def test_empty_table_null_ids_and_repeated_rows(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = remove_repeated_passages(documents([(3, text), (3, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(3, 0), (3, 0), (9, 60)]

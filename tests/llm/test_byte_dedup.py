import hashlib
import random

from tessera.llm.byte_dedup import remove_repeated_bytes


def brute(docs, length):
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        keep = bytearray(b"\1" * len(data))
        for s in range(len(data) - length + 1):
            piece = data[s : s + length]
            if piece in seen:
                keep[s : s + length] = bytes(length)
            seen.add(piece)
        out[i] = bytes(b for b, k in zip(data, keep) if k)
    return out


def made_up_corpus(seed, n=60):
    """Invented texts that share passages, with copies, periodic junk and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß ") for _ in range(rng.randint(1, 6)))
    text = lambda k: " ".join(word() for _ in range(k))
    passages = [text(rng.randint(15, 80)) for _ in range(6)]
    docs = [(0, None), (1, ""), (2, "x" * 700), (3, "ab" * 400), (4, "x" * 99), (5, "x" * 100), (6, passages[0] * 3)]
    for i in range(7, n):
        parts = [rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.5 else text(rng.randint(1, 60)) for _ in range(rng.randint(1, 5))]
        docs.append((i, rng.choice(docs)[1] if rng.random() < 0.2 else " ".join(parts)))
    return docs


def test_matches_brute_force(documents):
    for seed in (1, 2):
        docs = made_up_corpus(seed)
        got = {r.doc_id: r for r in remove_repeated_bytes(documents(docs)).collect()}
        want = brute(docs, 100)
        assert got.keys() == want.keys()
        for i, text in docs:
            assert bytes(got[i].kept) == want[i], i
            assert got[i].n_bytes == len((text or "").encode()) == len(want[i]) + got[i].n_removed
            assert sum(r.end - r.start for r in got[i].removed) == got[i].n_removed


def test_empty_table_null_ids_and_repeated_rows(documents):
    assert remove_repeated_bytes(documents([])).count() == 0
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(100))  # no 100 bytes repeat within it
    rows = remove_repeated_bytes(documents([(3, text), (3, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(3, 0), (3, 0), (9, len(text))]
    assert hashlib.sha256(b"").digest() == hashlib.sha256(bytes(next(r.kept for r in rows if r.doc_id == 9))).digest()

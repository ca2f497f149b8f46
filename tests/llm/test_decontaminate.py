import random
import re

from tessera.llm.decontaminate import benchmark_matches, contamination, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, size):
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for s in range(max(1, len(w) - size + 1) if w else 0):
                piece = w[s : s + size]
                for at in range(len(own) - len(piece) + 1):
                    if own[at : at + len(piece)] == piece:
                        hit |= set(range(at, at + len(piece)))
                        found.add(str(item))
        out[i] = (len(own), len(hit), sorted(found))
    return out


def test_matches_brute_force(spark, documents):
    """Invented items and documents; some documents quote items with other case and punctuation."""
    rng = random.Random(8)
    vocabulary = ["the", "of", "Élan", "x1", "ß"] * 4 + [f"v{i}" for i in range(40)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, None), (2, "..."), (3, "the v1"), (4, "v2"), (5, "the " * 12), (10, text(30)), (11, text(15)), (12, text(10)), (12, text(10)), (13, text(9))]
    docs = [(0, None), (1, ""), (2, "the " * 40), (3, "-!-")]
    for i in range(4, 60):
        parts = [text(rng.randint(1, 30)) for _ in range(3)]
        if rng.random() < 0.6:
            quote = words(rng.choice(items)[1])
            at = rng.randint(0, 3)
            parts.insert(1, " - ".join(quote[at : at + rng.randint(8, 20)]).upper().replace("SS", "ß").replace("É", "É"))
        docs.append((i, " ".join(parts)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in contamination(documents(docs), benchmark).collect()}
    assert got == brute(docs, items, 10)


def test_proximity_and_odd_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b c rare1 d e f rare2 g h"), (None, "lone")], "item_id long, text string")
    docs = documents([(1, "a b c rare1 d X f rare2 g h"), (2, "A b, c rare1 d e f rare2 g h."), (2, "lone"), (3, "lone"), (None, "lone"), (4, None), (5, "h g f e d c b a " * 3)])
    matches, _ = benchmark_matches(docs, benchmark)
    assert {(r.doc_id, r.exact) for r in matches.collect()} == {(1, False), (2, True), (3, True)}
    assert sorted(str(r.doc_id) for r in without_benchmark(docs, benchmark).collect()) == ["1", "4", "5", "None"]
    assert without_benchmark(docs, benchmark.limit(0)).count() == 7
    assert contamination(documents([]), benchmark).count() == 0


def test_rare_words_apart_get_no_postings(spark, documents):
    """Invented texts: each has the rare words of the only window, but just one has them at their distance."""
    benchmark = spark.createDataFrame([(1, "a b c rare1 d e f rare2 g h")], "item_id long, text string")
    docs = documents([(i, "h g f e d c b a " * 2 + "rare2 " + "x " * i + "rare1") for i in range(50)] + [(50, "a b c rare1 d x f rare2 g h")])
    matches, words = benchmark_matches(docs, benchmark)
    assert [(r.doc_id, r.exact) for r in matches.collect()] == [(50, False)] and words.count() == 51
    assert spark.read.parquet(*words.inputFiles()).filter("term is not null").count() == 2

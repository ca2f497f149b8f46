import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from tessera.llm.personal_data import KINDS, find_personal_data, personal_data, rule_reliability

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), KINDS.index(k), k, m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_checked_spans_equal_the_plain_patterns(documents):
    """Invented texts made of pieces that are, or nearly are, personal data."""
    rng = random.Random(6)
    pieces = ["ann@mail.example.com", "a.b%c+d@x-1.org", "@", "a@b", "_x@d.ee", "..", ".", "1.2.3.4", "256.1.1.1", "010.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1111",
              "5555555555554444", "5555555555554445", "+1 (017) 555-7713", "+49 30 1234567", "+", "12", "7 ", "-", " ", "  ", "é", "🙂", "word", "(555) 123-4567", "378282246310005", "0" * 12]
    docs = [(0, None), (1, ""), (2, "9" * 50_000), (3, "1 " * 30_000), (4, "a" * 50_000), (5, "a@b" + ".c" * 20_000), (6, "1." * 20_000), (7, "+1" * 9000)]
    docs += [(i, "".join(rng.choice(pieces) + rng.choice(["", " ", ", "]) for _ in range(rng.randint(1, 14)))) for i in range(8, 600)]
    for r in find_personal_data(documents(docs)).collect():
        text = docs[r.doc_id][1]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.base] == plain(text), repr(text)[:300]
        base = [s for s in r.spans if s.base]
        assert not any(b.start < s.end and s.start < b.end for s in r.spans if not s.base for b in base)


def test_votes_add_spans(documents):
    """Invented keys and phone numbers without country code."""
    key = "87e15d78b9d8ef29b6c10061e3551a60fa07e990"
    docs = [(i, f'x token = "{key}" y call (555) 123-456{i % 10}') for i in range(30)] + [(i, f"commit {'0' * 40}") for i in range(30, 60)]
    got = {r.doc_id: {s.kind for s in r.spans} for r in find_personal_data(documents([*docs, (None, None)])).collect()}
    assert all(got[i] == {"secret", "phone"} for i in range(30))
    assert all(got[i] == set() for i in range(30, 60)) and got[None] == set()
    assert find_personal_data(documents([])).count() == 0


def test_learns_which_rules_to_trust():
    votes = {("phone", (1, 1, 1)): 50.0, ("phone", (1, 1, -1)): 45.0, ("phone", (-1, -1, 1)): 45.0, ("phone", (-1, -1, -1)): 50.0}
    chance, shares = rule_reliability(votes)
    assert chance["phone", (1, 1, -1)] > 0.9 and chance["phone", (-1, -1, 1)] < 0.1
    assert shares[0][1][0] > 0.9 and abs(shares[2][1][0] - 0.5) < 0.1


def test_query_counts_and_digests(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    for r in personal_data(spark, data).collect():
        want = plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for k, _, _ in want) for x in KINDS[:4]]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in want).encode()).hexdigest()
        assert {f"{k}:{s}:{e}" for k, s, e in want} <= set(r.spans.split(",")) | {""}


def test_very_many_matches_in_one_text(documents):
    # Invented addresses.
    text = " ".join(f"user{i}@example.com" for i in range(100_000))
    spans = F.filter("spans", lambda s: s["kind"] == "email")
    row = find_personal_data(documents([(1, text)])).select(F.size(spans).alias("n"), F.element_at(spans, -1).alias("last")).first()
    assert (row.n, row.last.start, row.last.end) == (100_000, text.rindex(" ") + 1, len(text))

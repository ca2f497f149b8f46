import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import lattice_model
from tessera.llm.lattice_model import DISCOUNT, Pieces, _expected, _forward, _lattice, document_likelihood, load_pieces, text_likelihood
from tessera.llm.words import span_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word, pieces):
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        if word[:i] in pieces:
            yield from ([word[:i], *rest] for rest in segmentations(word[i:], pieces))


def test_sums_over_all_segmentations():
    known = {b" ": 0.1, b"a": 0.2, b"b": 0.2, b" a": 0.1, b"ab": 0.15, b" ab": 0.05, b"ba": 0.2}
    ids = np.array([span_ids(np.frombuffer(p, np.uint8), np.array([0]), np.array([len(p)]))[0] for p in known])
    order = np.argsort(ids)
    names = [list(known)[i] for i in order]
    pieces = Pieces(ids[order], np.log([known[p] for p in names]), 3)
    words = [b" abab", b" aaab", b" bbba"]
    lattice = _lattice(pieces, np.array([list(w) for w in words], np.uint8))
    totals, uses = [], Counter()
    for w, weight in zip(words, (1, 2, 3)):
        ways = [(s, math.prod(known[p] for p in s)) for s in segmentations(w, known)]
        totals.append(sum(p for _, p in ways))
        for s, p in ways:
            for piece in s:
                uses[piece] += weight * p / totals[-1]
    assert np.exp(_forward(pieces, lattice, 3)[-1]) == pytest.approx(totals)
    assert _expected(pieces, lattice, 3, np.array([1.0, 2, 3])) == pytest.approx([uses[n] for n in names])


@pytest.mark.parametrize("frequent", [1 << 17, 3, 0])
def test_counts_and_plain_model(documents, monkeypatch, frequent):
    monkeypatch.setattr(lattice_model, "_FREQUENT", frequent)
    docs = [(1, "The cat the CAT\x1f é"), (2, None), (3, ""), (4, "the dog"), (6, "x" * 3000), (8, " the\tcat new new "), (10, None)]
    train = Counter()
    for i, t in docs:
        if i < 8:
            train.update([*(t or "").lower().encode().split(), None])
    n, v = sum(train.values()), len(train)
    got = {r.doc_id: r for r in text_likelihood(documents(docs), F.col("doc_id") < 8, VOCABULARY).collect()}
    for i, t in docs:
        tokens = [*(t or "").lower().encode().split(), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in train for w in tokens), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in tokens))
        assert -1e5 < got[i].score < 0


def test_pieces_are_estimated_three_times(documents):
    pieces = load_pieces(VOCABULARY)
    pieces, _ = pieces.with_counts(np.exp(pieces.log_p) * 1e6, 1e5)
    known, new = (_lattice(pieces, np.array([list(w) for w in words], np.uint8)) for words in ([b" then", b" hent"], [b" tent"]))
    for _ in range(3):
        pieces, log_end = pieces.with_counts(_expected(pieces, known, 2, np.array([2.0, 1])), 1)
    spelled = DISCOUNT * 3 / 4  # three distinct tokens of four, the text's end included
    want = math.log10(spelled) + _forward(pieces, new, 1)[-1, 0] / math.log(10) + math.log10((1 - DISCOUNT) / 4 + spelled * math.exp(log_end))
    got = text_likelihood(documents([(1, "then hent then"), (2, "tent")]), F.col("doc_id") == 1, VOCABULARY)
    assert got.filter("doc_id = 2").first().score == pytest.approx(want, rel=1e-9)


def test_repeated_rows_and_no_training(documents):
    assert text_likelihood(documents([]), F.lit(True), VOCABULARY).count() == 0
    rows = text_likelihood(documents([(1, "a b"), (1, "a b"), (2, "a b"), (None, "c")]), F.lit(False), VOCABULARY).collect()
    one, two = sorted(rows, key=lambda r: r.doc_id)
    assert one.n_tokens == 2 * two.n_tokens == 6 and one.score == pytest.approx(2 * two.score) and one.train_tokens == 0


def test_training_helps_on_held_out_texts(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    trained = document_likelihood(spark, data).filter("held_out").select("doc_id", F.col("score").alias("trained"))
    plain = text_likelihood(spark.read.parquet(f"{data}/documents.parquet"), F.lit(False), VOCABULARY)
    sums = trained.join(plain, "doc_id").agg(F.sum("trained").alias("trained"), F.sum("score").alias("plain")).first()
    assert sums.trained > 0.8 * sums.plain

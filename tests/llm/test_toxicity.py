import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity
from tessera.llm.toxicity import FEATURES, Lexicon, document_toxicity, score_toxicity, toxicity_features, without_toxic


def test_features_of_made_up_texts(documents):
    rows = documents([(1, "You are an IDIOT, you idiot!"), (2, None), (3, ""), (4, "A nice calm walk"), (5, "sooo st*pid l0ser"), (None, "x")]).coalesce(1)
    got = {r.doc_id: r for r in toxicity_features(rows, Lexicon(np.zeros(0, np.uint64), np.zeros((0, 5, 2)), np.zeros((5, 2)))).collect()}
    assert got[1].insults == pytest.approx(2 / 6) and got[1].aimed == got[1].insults and got[1].kinds == 1
    assert got[1].shouting == pytest.approx(1 / 6) and got[1].exclamations == pytest.approx(1 / 28)
    assert all(got[i][f] == 0 for i in (2, 3) for f in FEATURES)
    assert got[4].insults == got[4].aimed == got[4].disguised == 0
    assert got[5].disguised == pytest.approx(2 / 17) and got[5].stretched == pytest.approx(1 / 17)


def test_finds_held_out_toxic_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_toxicity(spark, data)
    rows = scored.join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").filter("held_out and toxic is not null").toPandas()
    toxic, score = rows.toxic.to_numpy() == 1, rows.score.to_numpy()
    assert ((score >= 0) & (score <= 1)).all() and scored.count() == spark.read.parquet(f"{data}/documents.parquet").count()
    ranks = np.argsort(np.argsort(score, kind="stable"))
    auc = (ranks[toxic].mean() - (toxic.sum() - 1) / 2) / (~toxic).sum()
    found = rows.predicted.to_numpy() == 1
    print("auc", auc, "precision", toxic[found].mean(), "recall", found[toxic].mean())
    assert auc > 0.9 and toxic[found].mean() > 0.9 and found[toxic].mean() > 0.8


def test_few_labels(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (1, 0)], "doc_id long, toxic int")
    docs = documents([(1, "a"), (1, "a"), (None, None), (4, "b")])
    assert {(r.score, r.predicted) for r in score_toxicity(docs, labels.limit(0)).collect()} == {(0.0, 0)}
    assert without_toxic(docs, labels.limit(0)).count() == 4
    assert score_toxicity(docs, labels, F.col("doc_id") == 7).count() == 4
    assert score_toxicity(documents([]), labels).count() == 0


def test_lexicon_counts_labels_beyond_the_training_rows(spark, documents, monkeypatch):
    learned = []
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 2)
    monkeypatch.setattr(toxicity, "learn_lexicon", lambda rows, learn=toxicity.learn_lexicon: learned.append(learn(rows)) or learned[0])
    # Made-up texts: "zorvak" stands for an insult that no fixed list has.
    docs = documents([(i, "you zorvak" if i < 5 else "a calm walk") for i in range(40)])
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(40)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).count() == 40
    word = np.frombuffer(b"zorvak", np.uint8)
    assert learned[0].features(word, np.array([0, len(word)]), np.array([5]))["learned_most"][0] > 0

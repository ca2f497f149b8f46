import pytest
from pyspark.sql import functions as F

from tessera.llm.source_mix import leaf_budgets, mixed_documents

LEAVES = [("web", "en", "a", 1000), ("web", "en", "b", 100), ("web", "de", "c", 50), ("books", "en", "d", 850)]


def budgets(spark, weights, share, epochs=1):
    leaves = spark.createDataFrame(LEAVES, "domain string, lang string, source string, tokens long")
    return {r.source: r.budget for r in leaf_budgets(leaves, ["domain", "lang", "source"], weights, share, epochs).collect()}


def test_shortages_go_to_siblings_first(spark):
    # 1000 tokens: 500 for each domain. German has 50 of its 250, so English web gets 450; source b has 100 of its 225.
    assert budgets(spark, {}, 0.5) == pytest.approx({"a": 350, "b": 100, "c": 50, "d": 500})
    # Books want 3/4 of 1600 = 1200 but hold 850; only what the whole domain lacks goes to the other domain.
    assert budgets(spark, {"books": 3.0}, 0.8) == pytest.approx({"a": 600, "b": 100, "c": 50, "d": 850})
    assert budgets(spark, {"books": 0.0}, 0.25, 2) == pytest.approx({"a": 200, "b": 200, "c": 100})
    # English holds most of the web but weighs nothing: books take what German web can't.
    assert budgets(spark, {"web/en": 0.0}, 0.4) == pytest.approx({"c": 50, "d": 750})


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


def test_takes_seeded_prefixes_over_epochs(spark):
    rows = [(i, "w " * 9, "en", "big") for i in range(1000)] + [(i, "w " * 9, "en", "small") for i in range(1000, 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixed_documents(docs, levels(), {}, share=0.5, epochs=3).collect()
    copies = {r.doc_id: r.copies for r in got}
    assert len(copies) == len(got)
    assert sum(c for i, c in copies.items() if i >= 1000) == 275  # two whole epochs and three quarters
    assert {c for i, c in copies.items() if i >= 1000} == {2, 3}
    assert sum(c for i, c in copies.items() if i < 1000) == 275
    again = mixed_documents(docs.repartition(7), levels(), {}, share=0.5, epochs=3).collect()
    other = mixed_documents(docs, levels(), {}, share=0.5, epochs=3, seed=1).collect()
    assert copies == {r.doc_id: r.copies for r in again} != {r.doc_id: r.copies for r in other}


def test_odd_rows(documents, spark):
    assert mixed_documents(documents([]), levels(), {}).count() == 0
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", None), (2, "", "en", None), (None, "x", "en", "s"), (3, "a b", "en", "s")],
                                 "doc_id long, text string, lang string, source string")
    got = mixed_documents(docs, levels(), {}, share=1.0).collect()
    assert sorted((r.doc_id, r.n_tokens, r.copies) for r in got) == [(1, 1, 1), (2, 1, 1), (3, 3, 1)]
    docs = spark.createDataFrame([(1, "a", None, "s"), (2, "b", "", "s"), (3, "c", "", None)], "doc_id long, text string, lang string, source string")
    got = mixed_documents(docs, levels(), {}, share=1.0).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == [(1, 1), (2, 1), (3, 1)]

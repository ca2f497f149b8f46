import pytest

from tessera.llm import selection
from tessera.llm.selection import select_documents, split_by_ids


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_selects_whole_rows(documents, monkeypatch, bits):
    monkeypatch.setattr(selection, "_MAP_BITS", bits)
    table = documents([(i, f"text {i}") for i in range(3000)] + [(7, "again"), (None, "no id")])
    ids = documents([(i, None) for i in range(0, 3000, 7)] + [(7, None), (None, None), (99_999, None)]).select("doc_id")
    maybe, others = split_by_ids(table, ids)
    assert maybe.count() + others.count() == table.count()
    kept, dropped = (select_documents(table, ids, keep) for keep in (True, False))
    assert kept.columns == dropped.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(0, 3000, 7), 7])
    left = [r.doc_id for r in dropped.collect()]
    assert left.count(None) == 1 and sorted(i for i in left if i is not None) == [i for i in range(3000) if i % 7]
    assert select_documents(table, ids.limit(0), keep=False).count() == table.count()


def test_few_listed_texts_are_left_in_doubt(spark, documents, monkeypatch):
    """A small map of ids, so that it holds some by chance."""
    monkeypatch.setattr(selection, "_MAP_BITS", 4096)
    docs = documents([(i, f"text {i}") for i in range(1000)] + [(7, "again"), (None, "x")])
    listed, doubtful = selection.listed_parts(docs, spark.range(300).toDF("doc_id"))
    sure, unsure = ([r.doc_id for r in part.collect()] for part in (listed, doubtful))
    assert all(i < 300 for i in sure) and len(unsure) < 150 and any(i >= 300 for i in unsure)
    assert sorted(sure + [i for i in unsure if i < 300]) == sorted([*range(300), 7])

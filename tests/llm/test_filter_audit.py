import os
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tessera.llm.filter_audit import filter_interactions, quality_filter_audit


def failures(rows):
    """Per row: the set of letters it fails, by reading the texts word by word."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").split(" ") if w]
        bad = set()
        if len(words) < 100:
            bad.add("A")
        if 100 * len(set(words)) < 80 * len(words):
            bad.add("B")
        if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text):
            bad.add("C")
        if set("#$%&*|") & set(text):
            bad.add("D")
        if any((t or "") == text and i < doc_id for i, t, _ in rows):
            bad.add("E")
        out.append(bad)
    return out


def simulate(rows, labels):
    """Every order applied row by row."""
    failed = failures(rows)
    out = set()
    for part in {lang or "" for _, _, lang in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                shapley[letter] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                              sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                              sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone), letter))
        out |= {(*s[:-1], shapley[s[-1]]) for s in steps}
    return out


def made_up_rows():
    """Invented texts that fail different filters, with odd and repeated ones."""
    rng = random.Random(3)
    rows = [(0, None, "en"), (1, "", None), (2, " \n", "en"), (3, "\x0b", ""), (4, "é" * 300, "de"), (5, "A\x00B", "de")]
    for i in range(6, 90):
        n = rng.choice([3, 99, 100, 101, 150])
        words = [f"w{rng.randrange(rng.choice([60, 4000]))}" for _ in range(n)]
        if rng.random() < 0.3:
            words = [w.upper() * 2 for w in words]
        if rng.random() < 0.3:
            words[rng.randrange(n)] += rng.choice("#$%&*|")
        rows.append((i, rng.choice([" ", "\n ", "\t"]).join(words), rng.choice(["en", "de", None])))
    return rows + [(90 + i, rng.choice(rows)[1], rng.choice(["en", "fr"])) for i in range(40)]


@pytest.mark.parametrize("copies", [1, 2])
def test_matches_a_run_of_every_order(spark, tmp_path, copies):
    rows = made_up_rows() * copies
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 120, 3)}
    folder = str(tmp_path)
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, part string").repartition(
        3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(3, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    got = [tuple(r) for r in quality_filter_audit(spark, folder).collect()]
    want = simulate(rows, labels)
    assert len(got) == len(want) and set(got) == want


def test_empty_table_null_conditions_and_limits(spark):
    rows = spark.createDataFrame([(None, None), (True, 1)], "bad boolean, part int")
    assert filter_interactions(rows.filter("false"), F.col("part"), {"X": F.col("bad")}).collect() == []
    got = {tuple(r) for r in filter_interactions(rows, F.col("part"), {"X": F.col("bad")}).collect()}
    assert got == {("", "X", 1, 1, 0, 0, 0, 0), ("1", "X", 1, 0, 1, 0, 1, 1)}
    with pytest.raises(ValueError):
        filter_interactions(rows, F.col("part"), {})

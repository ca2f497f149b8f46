"""Blockwise comparison of near copies against plain dynamic programming."""

import random

import numpy as np
import pytest

from tessera.functions.near_texts import bounded_distance, spanning_links
from tessera.operators import edit_distance as ed


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _mutants(n: int, size: int, edits: int) -> list[str]:
    rng = random.Random(5)
    first, out = [rng.choice("acgt") for _ in range(size)], set()
    while len(out) < n:
        text = first[:]
        for _ in range(rng.randrange(edits + 1)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "a", "é"])
        out.add("".join(text))
    return sorted(out)


@pytest.mark.parametrize("k", [0, 1, 3])
def test_bounded_distance(k):
    texts = _mutants(60, 12, 4)
    codes = np.array(texts, dtype="<U20").view(np.uint32).reshape(len(texts), 20)
    for longer in range(k + 1):
        a, b = np.array([(i, j) for i, x in enumerate(texts) for j, y in enumerate(texts) if len(y) - len(x) == longer]).T
        got = bounded_distance(codes[a], codes[b], np.array([len(texts[i]) for i in a]), longer, k)
        want = [_distance(texts[i], texts[j]) for i, j in zip(a, b)]
        assert got.tolist() == [d if d <= k else -1 for d in want]


def test_large_family_is_compared_in_blocks(spark):
    texts = dict(enumerate(_mutants(150, 30, 4)))
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    want = {(i, j, d) for i in texts for j in texts if i < j and (d := _distance(texts[i], texts[j])) <= 3}
    assert sorted(tuple(r) for r in ed.near_texts(rows, 3, salts=3, hot_rows=10).collect()) == sorted(want)
    links = ed.near_texts(rows, 3, spanning=True).collect()
    assert len(links) < len(want) / 2
    left, right = np.array([(i, j) for i, j, _ in want]).T
    assert [x.tolist() for x in spanning_links(*np.array([r[:2] for r in links]).T)] == [x.tolist() for x in spanning_links(left, right)]

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import prefix_trie as pt


def brute(conversations):
    """Nodes by walking every prefix of every conversation; maps ids to lists of ``(role, text)``."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = {m for m in below if len(m) == len(node) + 1}
        leaves = sum(not any(len(m) == len(b) + 1 and m[: len(b)] == b for m in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below if b)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves,
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats(seed, n, hot):
    """Invented chat turns: few different ones, so that prefixes are shared, and one chat that many repeat."""
    rng = random.Random(seed)
    chats = {}
    for i in range(n):
        turns = [(rng.choice(["user", "bot", ""]), rng.choice(["", "a", "a b", "é c  d", "1:a"])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
        chats[i * 3 % 1000] = [("user", "hot start")] * 4 if rng.random() < hot else turns
    return chats


@pytest.mark.parametrize(("n", "hot"), [(120, 0.0), (150, 0.5), (9, 1.0), (1, 0.0)])
def test_matches_a_walk_over_all_prefixes(spark, n, hot):
    chats = made_up_chats(n, n, hot)
    rows = [(i, k, role or None, text or None, "x") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", "x")],
                                  "conv_id long, turn long, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(i, 1) for i in chats], "conv_id long, block int")
    got = [tuple(r) for r in pt.prefix_trie(turns, ids).collect()]
    assert sorted(got, key=str) == brute(chats)


def test_without_conversations_and_null_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert pt.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    turns = spark.createDataFrame([(1, 5, "bot", "b"), (1, None, "user", "a"), (2, 0, "user", "a")], schema)
    got = {(r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in pt.prefix_trie(turns).collect()}
    assert got == {(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0)}


def test_range_minimum():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 9, 70)
    table = pt.RangeMinimum(values)
    first = rng.integers(0, 70, 300)
    last = np.minimum(first + rng.integers(0, 70, 300), 69)
    assert table.least(first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last)]
    bound = rng.integers(0, 9, 300)
    ends = [next((k for k in range(a, 70) if values[k] < b), 70) for a, b in zip(first, bound)]
    assert table.reach(first, bound).tolist() == ends

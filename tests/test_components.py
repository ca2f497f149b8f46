import random

from tessera.operators.components import connected_components


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (5000, 5001), (7000, 7000)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 5000, 5001, 7000, 9000]], "id long")
    got = {r.id: r.comp for r in connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in ids} | {5000: 5000, 5001: 5000, 7000: 7000, 9000: 9000}


def test_no_edges(spark):
    nodes = spark.createDataFrame([(4,), (4,)], "id long")
    edges = spark.createDataFrame([], "src long, dst long")
    assert [tuple(r) for r in connected_components(nodes, edges).collect()] == [(4, 4)]

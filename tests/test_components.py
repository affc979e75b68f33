import numpy as np

from atelier.operators.components import connected_components


def test_long_chains_settle(spark):
    order = np.random.default_rng(1).permutation(700).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001)], "x long, y long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == dict.fromkeys(range(700), 0) | {1000: 1000, 1001: 1000}


def test_random_graph_equals_union_find(spark):
    rng = np.random.default_rng(2)
    pairs = rng.integers(0, 400, (250, 2)).tolist()
    parent = list(range(400))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for x, y in pairs:
        a, b = sorted((root(x), root(y)))
        parent[b] = a
    edges = spark.createDataFrame(pairs + [(None, 3), (5, 5)], "x long, y long")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {x: root(x) for pair in pairs for x in pair if pair[0] != pair[1]} | {x: root(x) for x in got}
    assert connected_components(edges.limit(0)).count() == 0

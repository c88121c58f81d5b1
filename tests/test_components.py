import random

from parcelmend.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def found(spark, pairs):
    edges = spark.createDataFrame(pairs, "x long, y long")
    return {r.node: r.component for r in connected_components(edges, "x", "y").collect()}


def test_random_graph_with_hubs(spark):
    rng = random.Random(6)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    pairs += [(777, 1000 + i) for i in range(500)] + [(5, 5), (900, 900), (3, 2), (2, 3)]
    assert found(spark, pairs) == union_find(pairs)
    assert found(spark, pairs[:1] + [(None, 8), (8, None)]) == union_find(pairs[:1])


def test_long_chain_ends_in_few_rounds(spark, monkeypatch):
    from parcelmend.operators import components

    rounds, count = [], components._print
    monkeypatch.setattr(components, "_print", lambda e: rounds.append(1) or count(e))
    order = list(range(2000))
    random.Random(7).shuffle(order)
    pairs = list(zip(order, order[1:]))
    assert set(found(spark, pairs).values()) == {0}
    assert len(rounds) <= 24

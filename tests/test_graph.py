"""Connected components against a brute-force union of links."""

import random

from ordermart.operators import graph


def _brute(edges):
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def _components(spark, edges):
    rows = graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_matches_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    assert _components(spark, edges) == _brute(edges)


def test_chain_of_a_thousand_orders_is_one_group(spark, monkeypatch):
    order = list(range(1001))
    random.Random(3).shuffle(order)
    rounds = []
    signature = graph._signature
    monkeypatch.setattr(graph, "_signature", lambda links: rounds.append(1) or signature(links))
    assert set(_components(spark, list(zip(order, order[1:]))).values()) == {0}
    assert len(rounds) <= 14


def test_no_edges_give_no_components(spark):
    assert _components(spark, []) == {}

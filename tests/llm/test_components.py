"""Grouping rows by links, against a plain union-find."""

from __future__ import annotations

import random

from quarry.llm.components import connected_components


def smallest_reachable(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def test_components_of_random_edges_chains_and_loops(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    pairs += [(k, k + 1) for k in range(1000, 1040)] + [(7, 7), (1000, 1001)]
    edges = spark.createDataFrame([*pairs, (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == smallest_reachable(pairs)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

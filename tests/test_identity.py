"""Identity components against a brute-force union-find."""

from __future__ import annotations

import random

from exposure.operators.identity import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in groups.values() for n in ms}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain (deep component) plus random links and isolated nodes.
    edges = [(nodes[i], f"chain{i}") for i in range(40)] + [(nodes[i + 1], f"chain{i}") for i in range(39)]
    edges += [(rnd.choice(nodes[40:100]), f"k{rnd.randint(0, 30)}") for _ in range(70)]
    expected = _union_find(nodes, edges)
    got = connected_components(spark.createDataFrame([(n, "x") for n in nodes], "label string, source string"),
                               spark.createDataFrame(edges, "label string, key string"))
    assert {r.label: r.component for r in got.collect()} == expected

"""Components equal those of a plain union-find, whether one task or many hold the edges."""

import random

import pytest

from tidemark.llm import components


@pytest.mark.parametrize("at_once", [500_000, 40])
def test_components(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", at_once)
    draw = random.Random(3)
    chains = [(i, i + 1) for i in range(200) if i % 50]
    loose = [(draw.randrange(1000, 1600), draw.randrange(1000, 1600)) for _ in range(350)]
    edges = chains + loose + [(5000, 5000 + i) for i in range(100)] + [(7, 7)]
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    rows = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(parent)
    assert {r.node: r.component for r in rows} == {x: root(x) for x in parent}

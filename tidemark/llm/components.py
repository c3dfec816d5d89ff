"""Connected components of an edge table, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved

# Edges that one task joins by itself; more are spread over more tasks.
EDGES_AT_ONCE = 500_000


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on an edge (a, b); a component is named by its smallest node.

    Each round first joins the edges within each task, which leaves one edge
    for each node there.  Where several tasks share nodes, it then hooks the
    larger neighbours of every node to the smallest one, and the smaller ones
    too, until only stars are left.  Minima are aggregated before they are
    shuffled, and joined back, so a node may have any number of neighbours.
    Loops and repeated edges do no harm.
    """
    def hook(pairs: DataFrame) -> DataFrame:
        """(u, v) becomes (v, smallest of u and all its v)."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    def ordered(df: DataFrame) -> DataFrame:
        """Each edge once, the larger node first."""
        return df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()

    found = saved(ordered(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "components")
    while True:
        tasks = max(1, -(-found.count() // EDGES_AT_ONCE))
        joined = found.repartition(tasks).mapInPandas(_join_edges, "u long, v long")
        found = saved(joined.distinct() if tasks > 1 else joined, "components")
        if tasks == 1 or _only_stars(found):
            break
        both = found.unionByName(found.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hook(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = hook(large)
        found = saved(ordered(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))), "components")
    stars = found.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _join_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, smallest node that it reaches here) of every other node on the edges (u, v) of one task."""
    edges = [b.to_numpy() for b in batches if len(b)]
    if not edges:
        return
    nodes, ends = np.unique(np.concatenate(edges), return_inverse=True)
    root = list(range(len(nodes)))
    for u, v in ends.reshape(-1, 2).tolist():
        while root[u] != u:
            root[u] = u = root[root[u]]
        while root[v] != v:
            root[v] = v = root[root[v]]
        root[max(u, v)] = min(u, v)
    for i, r in enumerate(root):  # parents are smaller, so they are done first
        root[i] = root[r]
    least = nodes[root]
    yield pd.DataFrame({"u": nodes, "v": least})[nodes != least]


def _only_stars(edges: DataFrame) -> bool:
    """Whether each larger node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up + down > 1").isEmpty()

"""Exact top-k search by inner product over M-trees: paged metric nodes with covering radii and parent distances."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved

PAGE, FANOUT = 64, 16
# Rounding of a bound, as a share of the lengths in it.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


@dataclass
class Node:
    """A ball around a stored vector.  Entries are child nodes, or rows of the data in a leaf."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    distances: np.ndarray | None = None  # of the entries' centres to this centre


def grow(x: np.ndarray, rows: np.ndarray) -> Node:
    """Bulk-load a tree over ``x[rows]``: spread routing vectors out, give each the rows nearest to it."""
    centre = x[rows[0]]
    distances = np.linalg.norm(x[rows] - centre, axis=1)
    if len(rows) <= PAGE:
        return Node(centre, float(distances.max()), rows, distances=distances)
    nearest, owner = distances.copy(), np.zeros(len(rows), dtype=int)
    for i in range(1, FANOUT):
        far = int(nearest.argmax())
        if nearest[far] == 0:
            break
        d = np.linalg.norm(x[rows] - x[rows[far]], axis=1)
        closer = d < nearest
        nearest[closer], owner[closer] = d[closer], i
    if owner.max() == 0:  # copies of one vector: cut evenly
        owner = np.arange(len(rows)) * FANOUT // len(rows)
    node = Node(centre, float(distances.max()))
    node.children = [grow(x, rows[owner == i]) for i in np.unique(owner)]
    node.distances = np.array([np.linalg.norm(c.centre - centre) for c in node.children])
    return node


def search(tree: Node, x: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Scores and ids of each query's ``k`` best rows other than itself, ties to the smaller id.

    Within a ball no inner product exceeds that with its centre plus the
    query's length times the radius.  The ball that promises most is opened
    first; what cannot reach a query's k-th score is left out for that query,
    if the stored distances show it even before a product is computed.
    """
    length = np.linalg.norm(queries, axis=1)
    best = np.full((len(queries), k), -np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    product = queries @ tree.centre
    spread = length * (np.linalg.norm(tree.centre) + tree.radius)
    queue = [(0.0, 0, tree, product, product + length * tree.radius + SLACK * spread)]
    count = 1
    while queue:
        _, _, node, product, bound = heapq.heappop(queue)
        live = np.flatnonzero(bound >= best[:, -1])
        if not len(live):
            continue
        slack = SLACK * length[live] * (np.linalg.norm(node.centre) + 2 * node.radius)
        reach = np.zeros(len(node.distances)) if node.rows is not None else np.array([c.radius for c in node.children])
        first = product[live, None] + length[live, None] * (node.distances + reach) + slack[:, None]
        entries = np.flatnonzero((first >= best[live, -1:]).any(axis=0))
        if not len(entries):
            continue
        if node.rows is None:
            centres = np.array([node.children[i].centre for i in entries])
            products = queries[live] @ centres.T
            for i, p in zip(entries, products.T):
                whole, limit = np.zeros(len(queries)), np.full(len(queries), -np.inf)
                whole[live], limit[live] = p, p + length[live] * node.children[i].radius + slack
                open_ = live[limit[live] >= best[live, -1]]
                if len(open_):
                    heapq.heappush(queue, (-float(limit[open_].max()), count, node.children[i], whole, limit))
                    count += 1
            continue
        rows = node.rows[entries]
        scores = queries[live] @ x[rows].T
        scores[query_ids[live, None] == ids[rows]] = -np.inf
        better = (scores >= best[live, -1:]).any(axis=1)
        live, scores = live[better], scores[better]
        all_scores = np.hstack([best[live], scores])
        all_names = np.hstack([names[live], np.broadcast_to(ids[rows], scores.shape)])
        order = np.lexsort((all_names, -all_scores), axis=-1)[:, :k]
        best[live] = np.take_along_axis(all_scores, order, axis=1)
        names[live] = np.take_along_axis(all_names, order, axis=1)
    return best, names


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, tree_rows: int = 4096, block_rows: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors of its length but its own row.

    Both frames have (id long, vector array<double>) with whole-numbered
    components, so that scores are exact below 2**53.  Vectors that are null,
    empty or not finite take no part; rows that repeat an id are one vector,
    the smallest.

    Rows go to trees of about ``tree_rows`` and queries to blocks of about
    ``block_rows`` by a hash of the id; every block meets every tree in a task
    of its own, and only the k best of each leave it.  Returns (query_id, rank,
    id, score).
    """
    def ready(df: DataFrame) -> DataFrame:
        fine = df.filter(usable(F.col("vector")) & F.col("id").isNotNull())
        return fine.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))

    vectors, queries = saved(ready(vectors), "search-vectors"), saved(ready(queries), "search-queries")
    trees = max(1, -(-vectors.count() // tree_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    every_block, every_tree = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, trees))
    data = vectors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")).withColumn("block", every_block)
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("tree", every_tree)

    def meet(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        x, ids = np.stack(rows["vector"]).astype(float), rows["id"].to_numpy()
        names = asking["id"].to_numpy()
        best, found = search(grow(x, np.arange(len(x))), x, ids, np.stack(asking["vector"]).astype(float), names, k)
        out = pd.DataFrame({"query_id": np.repeat(names, k), "id": found.ravel(), "score": best.ravel()})
        return out[np.isfinite(out["score"])].astype("int64")

    keys = ["tree", "block", "dim"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(meet, "query_id long, id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")

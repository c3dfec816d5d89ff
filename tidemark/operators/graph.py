"""Iterative graph scores over an edge DataFrame, one Spark job per step.

Graphs here are aggregated (one row per distinct edge), so each step joins a
node table with the edge table and groups by node.  Lineage is cut with
``checkpoint()`` into the session's checkpoint folder every few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root

CHECKPOINT_EVERY = 12
# Score tables up to this many nodes are broadcast in each step.
BROADCAST_MAX_NODES = 2_000_000


def _cut(df: DataFrame) -> DataFrame:
    """Materialise once and cut the lineage with a reliable checkpoint."""
    kept = df.persist()
    cut = kept.checkpoint()
    kept.unpersist()
    return cut


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400) -> DataFrame:
    """Stationary random-walk score of every node; scores sum to 1.

    ``edges`` has (src, dst, w); ``nodes`` has (node).  Mass leaving nodes
    without out-edges is spread evenly, like the teleport.  That variant has
    the closed form score = x / sum(x) with x = 1 + damping * P^T x, so a step
    needs no global total, and a node without in-edges keeps x = 1; one total
    is taken at the end.  Each step is one join and one grouped sum.
    """
    work_root(edges.sparkSession)
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = (
        edges.join(out, on="src")
        .select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
        .checkpoint()
    )
    x = trans.select(F.col("dst").alias("node"), F.lit(1.0).alias("x")).limit(0).checkpoint()
    # The score table has one row per node; broadcast it only below a checked size.
    small = nodes.count() <= BROADCAST_MAX_NODES
    for step in range(1, max_iter + 1):
        scores = x.withColumnRenamed("node", "src")
        nxt = (
            trans.join(F.broadcast(scores) if small else scores, on="src", how="left")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.coalesce(F.col("x"), F.lit(1.0))).alias("_in"))
            .select(F.col("dst").alias("node"), (F.lit(1.0) + F.lit(damping) * F.col("_in")).alias("x"))
        )
        if step % CHECKPOINT_EVERY == 0:
            nxt = _cut(nxt)
            change = (
                nxt.join(x.withColumnRenamed("x", "_old"), on="node", how="left")
                .agg(F.max(F.abs(F.col("x") - F.coalesce(F.col("_old"), F.lit(1.0))) / F.col("x")).alias("d"))
                .first()["d"]
            )
            x = nxt
            if change is None or change < tol:
                break
        else:
            x = nxt
    else:
        raise RuntimeError(f"scores still move after {max_iter} steps; allow more or a larger tol")
    full = nodes.join(x, on="node", how="left").select("node", F.coalesce(F.col("x"), F.lit(1.0)).alias("x"))
    full = full.checkpoint()
    total = full.agg(F.sum("x").alias("t")).first()["t"]
    return full.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame, nodes: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Smallest node id of each node's component, by min-label propagation.

    ``edges`` has (a, b) undirected; ``nodes`` has (node).  Each step takes
    the minimum label over a node's neighbours; it stops when no label moves.
    """
    work_root(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.filter(F.col("a") != F.col("b")).distinct().checkpoint()
    label = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_iter):
        offered = (
            both.join(label.withColumnRenamed("node", "b"), on="b")
            .groupBy("a")
            .agg(F.min("label").alias("_offer"))
            .withColumnRenamed("a", "node")
        )
        nxt = _cut(
            label.join(offered, on="node", how="left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("label")
            )
        )
        moved = nxt.join(label.withColumnRenamed("label", "_old"), on="node").filter(
            F.col("label") != F.col("_old")
        ).isEmpty()
        label = nxt
        if moved:
            break
    else:
        raise RuntimeError(f"labels still move after {max_iter} steps; allow more")
    return label

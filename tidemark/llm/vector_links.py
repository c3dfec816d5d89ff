"""Links between vectors of nearly the same direction, from a neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved
from tidemark.llm.components import components
from tidemark.llm.metric_tree import usable

NEIGHBOURS = 8
# A list that is full of links grows up to this length; more links are counted within groups.
WIDEST = 32
# Vectors compared with one another at once.
BLOCK = 256
# A link at the threshold falls on one side of some planes with this probability.
CAUGHT = 0.99


def _rows(column: pa.Array, dim: int) -> np.ndarray:
    """Unit vectors, in double precision, from a column of arrays of one length."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _unit(vectors: pd.Series) -> np.ndarray:
    return _rows(pa.array(vectors), len(vectors.iloc[0]))


def _best(edges: DataFrame, least: float) -> DataFrame:
    """Each node's most alike neighbours: NEIGHBOURS, or twice as many as it has links if those are more."""
    place = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    near = edges.distinct().withColumn("_n", F.row_number().over(place)).filter(F.col("_n") <= WIDEST)
    links = F.count_if(F.col("cosine") >= least).over(Window.partitionBy("a"))
    return near.withColumn("_room", F.greatest(2 * links, F.lit(NEIGHBOURS))).filter("_n <= _room").drop("_n", "_room")


def _sides(count: int, least: float) -> tuple[int, int]:
    """Planes that cut ``count`` vectors into blocks, and how many sets of them catch a link as often as CAUGHT."""
    bits = max(0, int(np.ceil(np.log2(max(1, count) / (BLOCK / 2)))))
    together = (1 - np.arccos(least) / np.pi) ** bits
    return bits, 1 if together > CAUGHT else int(np.ceil(np.log(1 - CAUGHT) / np.log(1 - together)))


def _drawn_lists(nodes: DataFrame, count: int, least: float, seed: int) -> DataFrame:
    """Neighbours among vectors on the same side of random planes, in blocks of bounded size."""
    bits, rounds = _sides(count, least)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            codes = np.zeros((len(dims), rounds), dtype=np.int64)
            for dim in np.unique(dims):
                at = np.flatnonzero(dims == dim)
                x = _rows(batch.column("vector").take(pa.array(at)), int(dim))
                planes = np.random.default_rng([seed, int(dim)]).normal(size=(int(dim), rounds, bits))
                codes[at] = (np.einsum("nd,drb->nrb", x, planes) > 0) @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), batch.column("dim"), pa.array(list(codes), pa.list_(pa.int64()))],
                ["id", "vector", "dim", "codes"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, x = group["id"].to_numpy(), _unit(group["vector"])
        cosine = x @ x.T
        np.fill_diagonal(cosine, -2)
        k = min(NEIGHBOURS, len(ids) - 1)
        near = np.argpartition(-cosine, max(k - 1, 0), axis=1)[:, :k]
        return pd.DataFrame({"a": np.repeat(ids, k), "b": ids[near].ravel(), "cosine": np.take_along_axis(cosine, near, 1).ravel()})

    kind = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select("id", "vector", "dim").mapInArrow(place, f"id long, vector {kind}, dim int, codes array<long>")
    placed = placed.select("id", "vector", "dim", F.posexplode("codes").alias("round", "code"))
    # A crowded side is cut at random; its vectors find each other through common neighbours.
    sizes = placed.groupBy("dim", "round", "code").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = placed.join(sizes, ["dim", "round", "code"]).withColumn("part", F.pmod(F.xxhash64("id", "round"), F.col("parts")))
    return placed.groupBy("dim", "round", "code", "part").applyInPandas(compare, "a long, b long, cosine double")


def _descend(nodes: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Closer neighbours found among the neighbours of each node, in both directions."""
    backward = _best(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"), least)
    around = lists.unionByName(backward).select("a", "b").distinct()
    around = around.unionByName(lists.select("a", F.col("a").alias("b")).distinct())
    full = (F.count("*") >= NEIGHBOURS) & (F.min("cosine") < least)  # lists of links alone may grow
    worst = lists.groupBy("a").agg(F.when(full, F.min("cosine")).otherwise(-2.0).alias("worst"), F.count("*").alias("n"))
    worst = worst.select(F.col("a").alias("b"), F.when(F.col("n") < WIDEST, F.col("worst")).otherwise(1.0).alias("worst"))
    known = nodes.select(F.col("id").alias("b"), "vector", "dim").join(worst, "b")
    hoods = around.join(known, "b").groupBy("a", "dim").agg(  # at most 2 WIDEST + 1 vectors each
        F.collect_list("b").alias("ids"), F.collect_list("worst").alias("worst"), F.flatten(F.collect_list("vector")).alias("vectors"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ids, worst, dim, flat in zip(*(batch.column(c) for c in ("ids", "worst", "dim", "vectors"))):
                ids, worst = ids.values.to_numpy(), worst.values.to_numpy()
                x = flat.values.to_numpy().astype(float).reshape(-1, dim.as_py())
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                cosine = x @ x.T
                np.fill_diagonal(cosine, -3)
                i, j = np.nonzero(cosine > worst[:, None])
                out.append((ids[i], ids[j], cosine[i, j]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "cosine"])

    return hoods.mapInArrow(meet, "a long, b long, cosine double")


def _count_links(nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """(id, links) within each group: how many vectors, copies included, reach ``least`` with a node.

    Vectors within half the threshold angle of the group's first one are all
    linked with one another, so they are only counted.  The others are
    compared with all of the group, block by block.
    """
    half = float(np.cos(np.arccos(least) / 2)) + 1e-9
    members = nodes.join(groups.select(F.col("node").alias("id"), "component"), "id")
    first = members.filter("id = component").select("component", F.col("vector").alias("centre"))

    def to_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, dtype=bool)
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                at = pa.array(np.flatnonzero(dims == dim))
                x, c = (_rows(batch.column(n).take(at), int(dim)) for n in ("vector", "centre"))
                near[at.to_numpy()] = (x * c).sum(axis=1) >= half
            columns = ["id", "component", "weight", "vector"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(near)], [*columns, "core"])

    kind = nodes.schema["vector"].dataType.simpleString()
    members = saved(members.join(first, "component").select("id", "component", "weight", "vector", "dim", "centre").mapInArrow(
        to_centre, f"id long, component long, weight long, vector {kind}, core boolean"), "link-members")
    totals = members.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("core_weight"),
        F.ceil(F.count("*") / BLOCK).alias("parts"), F.ceil(F.count_if(~F.col("core")) / BLOCK).alias("others"))
    members = members.join(totals, "component")
    sure = members.select("id", F.when(F.col("core"), F.col("core_weight")).otherwise(F.col("weight")).alias("links"))
    loose = members.filter("others > 0")
    columns = ["component", "part", "other", "id", "weight", "vector", "core", "asks"]
    all_ = loose.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).withColumn("asks", F.lit(False))
    outer = loose.filter("not core").withColumn("other", F.pmod(F.xxhash64("id", F.lit(1)), F.col("others"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("asks", F.lit(True))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"id": [], "links": []}).astype("int64")
        ids, weight, core, x = (*(group[c].to_numpy() for c in ("id", "weight", "core")), _unit(group["vector"]))
        linked = (x[asks] @ x[~asks].T >= least) & (ids[asks][:, None] != ids[~asks])
        back = (linked * weight[asks][:, None]).sum(axis=0) * core[~asks]  # others ask for themselves
        return pd.DataFrame({"id": np.concatenate([ids[asks], ids[~asks]]),
                             "links": np.concatenate([(linked * weight[~asks]).sum(axis=1), back]).astype("int64")})

    found = all_.select(columns).unionByName(outer.select(columns)).groupBy("component", "part", "other").applyInPandas(compare, "id long, links long")
    return sure.unionByName(found).groupBy("id").agg((F.sum("links") - 1).alias("links"))


def _apart(links: DataFrame, groups: DataFrame) -> tuple[int, DataFrame]:
    """Number of ``links``, and those of them that lead from one group to another or to a vector without one."""
    of = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"_{node}"))
    placed = links.filter("a < b").select("a", "b").distinct().join(of("a"), "a", "left").join(of("b"), "b", "left")
    placed = saved(placed.withColumn("apart", ~F.coalesce(F.col("_a") == F.col("_b"), F.lit(False))), "link-audit")
    return placed.count(), placed.filter("apart").select("a", "b")


def link_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.98, seed: int = 11) -> DataFrame:
    """(id, links, component) of every vector of (id long, vector array): cosines of at least ``least`` link.

    Copies of a vector are folded into one node.  A graph of each node's
    nearest neighbours starts from blocks of vectors on the same side of random
    planes, drawn so often that a link is caught with a probability of 0.99,
    and is refined through neighbours of neighbours until few lists change.
    Lists full of links grow.  Edges above the threshold give groups, within
    which links are then counted in full.

    New planes audit the groups: of the links they show, exact copies left
    out, the share that lies within groups estimates the recall.  Links
    between groups join them, and below ``recall`` the search goes on.

    Vectors that are null, empty, zero or not finite, and those of another
    length, link with nothing.  Rows that repeat an id are one vector, the
    smallest.
    """
    unique = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    fine = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    ready = saved(unique.filter(fine), "link-vectors")
    nodes = ready.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")).withColumn("dim", F.size("vector"))
    nodes = saved(nodes, "link-nodes")
    count = nodes.count()
    draw, found = 0, 0.0
    lists = saved(_best(_drawn_lists(nodes, count, least, seed), least), "link-lists")
    while found < recall:
        changed = count
        while changed > 0.02 * NEIGHBOURS * count:
            better = saved(_best(lists.unionByName(_descend(nodes, lists, least)), least), "link-lists")
            changed = better.select("a", "b").join(lists.select("a", "b"), ["a", "b"], "left_anti").count()
            lists = better
        groups = components(lists.filter(F.col("cosine") >= least).select("a", "b"))
        draw += 1
        fresh = saved(_best(_drawn_lists(nodes, count, least, seed + draw), least), "link-lists")
        seen, apart = _apart(fresh.filter(F.col("cosine") >= least), groups)
        missed = apart.count()
        found = 1 - missed / seen if seen else 1.0
        if missed:
            lists = saved(_best(lists.unionByName(fresh), least), "link-lists")
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(apart))
    links = saved(_count_links(nodes, groups, least).join(groups.withColumnRenamed("node", "id"), "id"), "links")
    named = ready.join(nodes.select("vector", F.col("id").alias("node"), "weight"), "vector").join(
        links.withColumnRenamed("id", "node"), "node", "left").select(
        "id", F.coalesce("links", F.col("weight") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    return unique.select("id").join(named, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))

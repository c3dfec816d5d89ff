"""The trie of shared beginnings of conversations, with what sharing saves under every node.

Turns are hashed, and hashes are grouped into blocks of a fixed number of
turns.  Conversations that begin alike share their first blocks, so a node of
the trie is named by its depth and the digests of the blocks before it.  First
whole blocks are grouped.  Where only one block follows what went before, all
its turns have the same conversations and need no grouping of their own; only
where several blocks follow are their turns grouped one by one.

A sum over the nodes under a node is taken as a sum over the conversations
that pass through it, so no step walks the trie and its depth does not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved

BLOCK_TURNS = 8
# Turns of one conversation are numbered in stretches of this many turn values.
STRETCH = 256
# Conversation ids are joined to text in chunks of this many values.
ID_CHUNK = 1024
NODE = ["depth", "h1", "h2"]
PARENT = ["parent_depth", "u1", "u2"]


def _positions(turns: DataFrame) -> DataFrame:
    """Turns with their place ``i`` in the conversation, from 0; a very long conversation is numbered in parts."""
    parts = turns.withColumn("part", F.floor(F.col("turn") / STRETCH))
    sizes = parts.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "part", F.sum("size").over(earlier).alias("start")).filter("start is not null")
    order = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "digest")
    placed = parts.withColumn("i", F.row_number().over(order) - 1)
    return placed.join(starts, ["conv_id", "part"], "left").withColumn("i", F.col("i") + F.coalesce("start", F.lit(0)))


def _blocks(messages: DataFrame) -> DataFrame:
    """One row for each block of a conversation.

    ``steps`` holds for every turn the hashes (r1, r2) of the block up to it
    and (u1, u2) up to the turn before, its characters and those before it in
    the block.  (p1, p2) stands for all earlier blocks, which have ``before``
    characters.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = messages.select(
        "conv_id", "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")).alias("digest"), F.length(text).cast("long").alias("chars"))
    grouped = _positions(turns).groupBy("conv_id", F.expr(f"i div {BLOCK_TURNS}").alias("k")).agg(
        F.array_sort(F.collect_list(F.struct("i", "digest", "chars"))).alias("t"))

    def hashes(j: Column) -> list[Column]:
        """The hashes of the first ``j`` turns of a block; 0 for none."""
        so_far = F.array_join(F.slice("t.digest", F.lit(1), j), "")
        return [F.when(j > 0, h).otherwise(0) for h in (F.xxhash64("k", j, so_far), F.xxhash64(so_far, j, "k"))]

    def step(j: Column) -> Column:
        (r1, r2), (u1, u2) = hashes(j), hashes(j - 1)
        past = F.aggregate(F.slice("t.chars", F.lit(1), j - 1), F.lit(0).cast("long"), lambda a, c: a + c)
        return F.struct(
            r1.alias("r1"), r2.alias("r2"), u1.alias("u1"), u2.alias("u2"), F.get("t.chars", j - 1).alias("chars"), past.alias("past"))

    blocks = grouped.select("conv_id", "k", F.transform(F.sequence(F.lit(1), F.size("t")), step).alias("steps"))
    blocks = blocks.select("*", F.element_at("steps", -1).alias("end"))
    order = Window.partitionBy("conv_id").orderBy("k")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("end.past") + F.col("end.chars")
    return blocks.select(
        "conv_id", "k", "steps", "end.r1", "end.r2",
        *[F.coalesce(F.bit_xor(f"end.{r}").over(earlier), F.lit(0)).alias(p) for r, p in (("r1", "p1"), ("r2", "p2"))],
        F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("before"), F.lead("k").over(order).isNull().alias("last"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every node but the root: its conversations counted, the smallest of them, and their ``unowned`` and ``leaf`` summed."""
    totals = [F.sum("n").alias("n"), F.min("first").alias("first"), F.sum("unowned").alias("unowned"), F.sum("leaves").alias("leaves")]
    context = ["k", "p1", "p2"]
    groups = blocks.groupBy(*context, "r1", "r2").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("conv_id", "unowned")).alias("first"), F.sum("unowned").alias("unowned"), F.sum("leaf").alias("leaves"),
        F.any_value("steps").alias("steps"), F.any_value("before").alias("before"))
    groups = saved(groups, "trie-blocks")
    several = groups.groupBy(*context).agg(F.count(F.lit(1)).alias("siblings")).filter("siblings > 1")
    groups = groups.join(several, context, "left")
    turns = groups.select("*", F.posexplode("steps").alias("j", "s"))
    depth = (F.col("k") * BLOCK_TURNS + F.col("j") + 1).alias("depth")
    turns = turns.select(
        depth, F.expr("p1 ^ s.r1").alias("h1"), F.expr("p2 ^ s.r2").alias("h2"), (depth - 1).alias("parent_depth"),
        F.expr("p1 ^ s.u1").alias("u1"), F.expr("p2 ^ s.u2").alias("u2"), F.col("s.chars").alias("chars"),
        (F.col("before") + F.col("s.past")).alias("past"), "n", "first", "unowned", "leaves", "siblings")
    alone = turns.filter("siblings is null").drop("siblings")
    parted = turns.filter("siblings is not null").groupBy(*NODE, *PARENT, "chars", "past").agg(*totals)
    return alone.unionByName(parted)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in order and joined by commas; ids stream through in chunks."""
    chunks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if here == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*node, digest.hexdigest())] if node else [])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = {"depth": pa.int64(), "h1": pa.int64(), "h2": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types.values())], list(types))

    return ordered.select(*NODE, "ids").mapInArrow(run, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``messages`` holds (conv_id, turn, role, text).  Turns are ordered by
    ``turn``, null first; a null role or text is empty; rows that repeat are
    turns of their own.  ``conversations`` may name, in conv_id, ones without
    any turn.  Rows without a conv_id are left out, and no conversation gives
    no row.

    Returns conv_id (the smallest that begins so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves and saved_chars (childless
    nodes, and characters that are stored once instead of for each
    conversation, in the node and all below it) and ends_sha256 (digest of the
    ids of the conversations that end here).
    """
    messages = messages.filter("conv_id is not null")
    blocks = saved(_blocks(messages), "trie-turns")
    at_end = blocks.filter("last").select(
        "conv_id", (F.col("k") * BLOCK_TURNS + F.size("steps")).cast("long").alias("depth"), F.expr("p1 ^ r1").alias("h1"), F.expr("p2 ^ r2").alias("h2"),
        (F.col("before") + F.expr("element_at(steps, -1).past + element_at(steps, -1).chars")).alias("chars"))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(at_end, "conv_id", "left_anti")
        at_end = at_end.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "chars")]))
    ends = saved(at_end, "trie-ends")

    # A node belongs to its smallest conversation, which then owns all that follows.  The other characters of a
    # conversation are saved: under a node, those past it, of all conversations but its owner.
    first = saved(_nodes(blocks.withColumns({"unowned": F.lit(0).cast("long"), "leaf": F.lit(0)})), "trie-nodes")
    owned = first.groupBy("first.conv_id").agg(F.sum("chars").alias("owned"))
    inner = first.select(*[F.col(p).alias(c) for p, c in zip(PARENT, NODE)]).distinct()
    leaves = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id")).join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    values = ends.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", (F.col("chars") - F.coalesce("owned", F.lit(0))).alias("unowned"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    values = saved(values, "trie-values")

    root = values.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("conv_id", "unowned")).alias("first"), F.sum("unowned").alias("unowned"), F.sum("leaf").alias("leaves")).filter("n > 0")
    root = root.select("*", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "chars", "past")], *[F.lit(None).cast("long").alias(c) for c in PARENT])
    nodes = saved(_nodes(blocks.join(values, "conv_id")).unionByName(root), "trie-sums")
    children = nodes.groupBy(*[F.col(p).alias(c) for p, c in zip(PARENT, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(p) for p, c in zip(PARENT, NODE)], F.col("first.conv_id").alias("parent_conv_id"))
    found = nodes.join(children, NODE, "left").join(_id_digests(ends), NODE, "left").join(parents, PARENT, "left")
    return found.select(
        "first.conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("unowned") - F.col("first.unowned") - (F.col("n") - 1) * F.col("past")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

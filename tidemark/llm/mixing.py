"""Mix sources to target weights in whole blocks of words, allotted by highest quotients."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, unused

WORD = r"[^\x20\x09-\x0D]+"
# A source is used at most this many times over.
MOST_REPEATS = 3
# Blocks are smaller than asked for where the smallest target would hold fewer than this.
LEAST_BLOCKS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(total: float, weights: list[float], caps: list[float]) -> list[float]:
    """Split ``total`` by weight; what exceeds a cap is shared again among the others by weight."""
    share = [0.0] * len(weights)
    open_, left = set(range(len(weights))), float(total)
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > caps[i]}
        for i in full or open_:
            share[i] = float(caps[i]) if full else per_weight * weights[i]
        left -= sum(share[i] for i in full)
        open_ = open_ - full if full else set()
    return share


def sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Seats by the highest quotients votes / (2 * won + 1); ties go to the earlier party."""
    votes = np.asarray(votes, dtype=float)
    if not len(votes) or votes.sum() <= 0 or seats <= 0:
        return [0] * len(votes)
    won = np.zeros(len(votes), dtype=np.int64)
    certain = seats - len(votes) / 2
    if certain >= 1:  # seats that every party surely wins, so that only a few are left to rank
        won = np.maximum(np.floor(votes * (certain / votes.sum()) + 0.5 - 1e-6), 0).astype(np.int64)
    queue = [(-v / (2 * int(w) + 1), i) for i, (v, w) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * int(won[i]) + 1), i))
    return won.tolist()


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 17, block_words: int = 256,
        shard_words: int = 100_000, most_sources: int = 1_000_000) -> DataFrame:
    """Words that a mix of the same total size takes from every document.

    Sources in code point order, null last, get the weights in turn.  Their
    targets share out all words, none above three times its source.  Blocks of
    ``block_words`` go to the sources by highest quotients, and those of a
    source to its shards likewise.  A shard takes its quota from its documents
    in a seeded order, as often as they last, and the last one in part.  Each
    source is thus within a block or so of its target.  Rerunning gives the
    same mix.

    Needs doc_id, text and source.  Null and empty texts have size 0 and are
    taken 0 times; rows that repeat an id count like any other row.  Returns
    (doc_id, source, size, source_size, target, copies, part, taken): whole
    copies, and words of one more.  There must be at most ``most_sources``
    sources: their totals are held on the driver.
    """
    spark = documents.sparkSession
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.orderBy(F.col("source").asc_nulls_last()).limit(most_sources + 1).collect()
    if len(totals) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    held = [r.source_size for r in totals]
    everything = sum(held)
    targets = share_out(everything, [weights[i % len(weights)] for i in range(len(held))],
                        [MOST_REPEATS * n for n in held])
    block_words = max(1, min(block_words, int(min((t for t in targets if t), default=1) / LEAST_BLOCKS)))
    blocks = sainte_lague(targets, round(everything / block_words))
    # At most about a million shards, whatever the corpus.
    shard_words = max(shard_words, everything // 1_000_000)
    plan = spark.createDataFrame(
        [(r.source, i, n, t, b, max(1, -(-n // shard_words)))
         for i, (r, n, t, b) in enumerate(zip(totals, held, targets, blocks))],
        "source string, source_no int, source_size long, target double, blocks long, shards long",
    )
    dealt = sizes.join(F.broadcast(plan).withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards")))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        shards["quota"] = sainte_lague(shards["shard_size"].tolist(), int(shards["blocks"].iloc[0]))
        return shards[["source_no", "shard", "shard_size", "quota"]]

    # One row per shard of a source.
    quota = (
        dealt.groupBy("source_no", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
        .groupBy("source_no").applyInPandas(quotas, "source_no int, shard long, shard_size long, quota long")
    )
    before = Window.partitionBy("source_no", "shard").orderBy(order, "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    wanted = F.least(F.col("quota") * block_words, F.col("shard_size") * MOST_REPEATS)
    whole = F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0)
    rest = wanted - F.col("copies") * F.col("shard_size")
    return (
        placed.join(quota, ["source_no", "shard"])
        .withColumn("copies", whole)
        .withColumn("part", F.greatest(F.least(F.col("size"), rest - F.col("_start")), F.lit(0)))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0))
        .withColumn("part", F.col("taken") - F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "part", "taken")
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def apply_mix(documents: DataFrame, **settings) -> DataFrame:
    """The documents, all columns as they are, each as many times as the mix takes it.

    A part that is taken is the text's beginning; n_chars, if there is one, is
    then counted anew.  Rows that repeat an id are taken as often as the one
    taken most.
    """
    most = F.max(F.struct("copies", "part")).alias("most")
    taken = mix(documents, **settings).filter("taken > 0").groupBy("doc_id").agg(most).select("doc_id", "most.*")
    doc, copies, part, copy = (unused(documents, name) for name in ("_id", "_copies", "_part", "_copy"))
    joined = documents.join(taken.toDF(doc, copies, part), F.col("doc_id").eqNullSafe(F.col(doc)))
    each = joined.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies) + F.when(F.col(part) > 0, 1).otherwise(0))))
    in_part = F.col(copy) > F.col(copies)
    cut = {"text": F.when(in_part, first_words(F.col("text"), F.col(part))).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        length = F.length(cut["text"]).cast(documents.schema["n_chars"].dataType)
        cut["n_chars"] = F.when(in_part, length).otherwise(F.col("n_chars"))
    return each.withColumns(cut).select(documents.columns)

"""Near copies of documents: order MinHash over five-word shingles, verified by banded alignment."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pieces, saved
from tidemark.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Sketches per document, each of several shingles in text order.  Documents at the
# threshold share one with a probability of 1 - (1 - 0.8**3)**12, over 0.999.
SKETCHES, SAMPLED = 12, 3
# Documents that are compared with one another in one group.
BLOCK = 96

_SEEDED = np.random.default_rng(20240301)
_BYTES = _SEEDED.integers(0, 2**63, 256, dtype=np.uint64)
_PLACES = _SEEDED.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_LABEL, _STEP = (x | np.uint64(1) for x in _SEEDED.integers(0, 2**63, 2, dtype=np.uint64))
_HASHES = _SEEDED.integers(0, 2**63, SKETCHES, dtype=np.uint64)[:, None]
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, that is, run of bytes other than ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    white = _WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = np.where(white, np.uint64(0), _BYTES[data])[starts[0] :] * powers[place]
    return _mix(np.add.reduceat(values, starts - starts[0]))


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the shingles in text order, each labelled with how often it came before.

    A text of fewer words than a shingle has is one shingle.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    found = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_PLACES[: len(words)]):
        found += words[i : i + n] * factor
    order = np.argsort(found, kind="stable")
    run = np.flatnonzero(np.concatenate([[True], np.diff(found[order]) != 0]))
    label = np.empty(n, dtype=np.uint64)
    label[order] = np.arange(n) - np.repeat(run, np.diff(np.append(run, n)))
    return _mix(found + label * _LABEL)


def sketches(marks: np.ndarray) -> np.ndarray:
    """For each hash function, one number for its smallest shingles in the order of the text."""
    ranks = _mix(marks ^ _HASHES)
    if len(marks) > SAMPLED:
        at = np.sort(np.argpartition(ranks, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
    else:
        at = np.broadcast_to(np.arange(len(marks)), (SKETCHES, len(marks)))
    total = _HASHES[:, 0].copy()
    for i in range(at.shape[1]):
        total += marks[at[:, i]] * _PLACES[i]
    return _mix(total).astype(np.int64)


def alike(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether the shingles that align in order, over all shingles of both texts, reach ``least``.

    At that similarity no aligned pair can be further off the diagonal than
    the number of shingles that may stay unmatched; others are not looked at.
    """
    total = len(a) + len(b)
    needed = total * least / (1 + least) - 1e-9
    if min(len(a), len(b)) < needed:
        return False
    order = np.argsort(a)
    place = np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)
    at_a = order[place]
    band = total - 2 * needed
    shared = (a[at_a] == b) & (np.abs(at_a - np.arange(len(b))) <= band)
    chain = at_a[shared]
    if len(chain) < needed or (np.diff(chain) > 0).all():
        return len(chain) >= needed
    ends: list[int] = []  # smallest end of an increasing chain of each length
    for x in chain.tolist():
        k = bisect_left(ends, x)
        ends[k : k + 1] = [x]
    return len(ends) >= needed


def link(ids: np.ndarray, classes: np.ndarray, keys: list[np.ndarray], marks: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the classes of documents that share a sketch and are alike, as few as needed."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    first: dict[int, int] = {}
    for i, c in enumerate(classes.tolist()):
        root[i] = first.setdefault(c, i)
    shared = defaultdict(list)
    for i, own in enumerate(keys):
        for key in set(own.tolist()):
            shared[key].append(i)
    tried, links = set(), []
    for members in shared.values():
        for n, i in enumerate(members):
            for j in members[:n]:
                if find(i) != find(j) and (j, i) not in tried:
                    tried.add((j, i))
                    if alike(marks[i], marks[j]):
                        links.append((int(ids[i]), int(ids[j])))
                        root[find(i)] = find(j)
    return links


def near_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document: near copies, direct or through others, share the smallest id.

    Two texts are near copies if their labelled five-word shingles align to a
    similarity of 0.8 or more.  Null texts and texts without words are near
    copies of nothing.  Rows without an id are left out.  Rows that repeat an id are one document; if their texts
    differ, it stands for all of them.

    Exact copies are folded first.  Documents that share a sketch, directly or
    through others, form a group, and each group is cut into blocks of bounded
    size, twice at random, which joins what is densely linked.  Only
    documents that are still apart from their group's main class then meet all
    its blocks, so no link between classes is missed and no task holds a whole
    group.
    """
    documents = documents.select("doc_id", "text").filter("doc_id is not null")
    digest = saved(documents.mapInArrow(_digest, "doc_id long, text_id binary, sketches array<long>"), "near-sketches")
    texts = digest.filter("sketches is not null").groupBy("text_id").agg(
        F.min("doc_id").alias("first"), F.any_value("sketches").alias("sketches"))
    texts = saved(texts, "near-texts")
    keys = texts.select("first", F.explode("sketches").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first").alias("b"), F.max("first").alias("_last")).filter("b < _last")
    grouped = components(keys.join(shared.select("key", "b"), "key").select(F.col("first").alias("a"), "b"))
    sizes = grouped.groupBy("component").agg(F.count("*").alias("members"))
    suspects = grouped.join(sizes, "component").withColumn("blocks", F.ceil(F.col("members") / BLOCK)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"), "blocks")
    suspects = saved(
        documents.join(suspects.hint("merge"), "doc_id")  # the same plan at every size
        .mapInArrow(_marks, "doc_id long, `group` long, blocks long, sketches array<long>, marks array<long>"), "near-suspects")

    turns = F.sequence(F.lit(0), F.when(F.col("blocks") > 1, 1).otherwise(0))
    dealt = suspects.withColumn("class", F.col("doc_id")).withColumn("other", F.explode(turns))
    links = saved(_linked(dealt.withColumn("part", F.pmod(F.xxhash64("doc_id", "other"), F.col("blocks")))), "near-links")
    classes = _classes(suspects, links)
    rest = _rest(suspects.filter("blocks > 1"), classes)
    same = digest.join(texts.select("text_id", "first"), "text_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    known = same.unionByName(classes.select(F.col("doc_id").alias("a"), F.col("class").alias("b")))
    named = components(known.filter("a != b").unionByName(rest))
    return digest.select("doc_id").distinct().join(named.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def _classes(suspects: DataFrame, links: DataFrame) -> DataFrame:
    named = components(links).withColumnRenamed("node", "doc_id")
    return saved(suspects.select("doc_id").distinct().join(named, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class")), "near-classes")


def _rest(suspects: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between documents outside their group's largest class and all others of the group."""
    rows = suspects.join(classes, "doc_id")
    counted = rows.groupBy("group", "class").agg(F.count("*").alias("n"))
    main = counted.groupBy("group").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), (F.sum("n") - F.max("n")).alias("apart")).filter("apart > 0")
    rows = saved(rows.join(main, "group").withColumn("others", F.ceil(F.col("apart") / BLOCK)), "near-rest")
    members = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    apart = rows.filter(F.col("class") != F.col("main")).withColumn("other", F.pmod(F.xxhash64("doc_id", F.lit(9)), F.col("others"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return saved(_linked(members.unionByName(apart)), "near-links")


def _linked(rows: DataFrame) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        found = link(group["doc_id"].to_numpy(), group["class"].to_numpy(), group["sketches"].tolist(), group["marks"].tolist())
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    columns = ["group", "part", "other", "doc_id", "class", "sketches", "marks"]
    return rows.select(*columns).groupBy("group", "part", "other").applyInPandas(run, "a long, b long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        marks = [shingles(t or b"") for t in texts]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()),
            pa.array([hashlib.blake2b(t or b"", digest_size=16).digest() for t in texts], pa.binary()),
            pa.array([sketches(m) if len(m) else None for m in marks], pa.list_(pa.int64())),
        ], ["doc_id", "text_id", "sketches"])


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        marks = [shingles(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            *(batch.column(c).cast(pa.int64()) for c in ("doc_id", "group", "blocks")),
            pa.array([sketches(m) if len(m) else None for m in marks], pa.list_(pa.int64())),
            pa.array([m.astype(np.int64) for m in marks], pa.list_(pa.int64())),
        ], ["doc_id", "group", "blocks", "sketches", "marks"])


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without near copies of one with a smaller id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    first = near_copies(documents).filter("doc_id = class_id").select("doc_id")
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.filter("doc_id is null"))

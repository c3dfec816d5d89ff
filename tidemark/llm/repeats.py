"""Repeated passages: the corpus parsed into phrases at rolling-hash triggers, phrases resolved in corpus order.

A passage of ``LENGTH`` bytes counts as repeated where the same bytes also
start earlier in the corpus.  The trigger of a passage is the place in it whose
rolling hash is smallest, so equal passages have it at the same offset.  All
passages with one trigger make a phrase.  Equal phrases repeat as a whole; only
phrases that share a trigger's bytes but differ elsewhere are compared passage
by passage.  Positions travel between tasks in packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import one_row_per_id, pieces, saved

LENGTH = 100
TRIGGER = 24  # bytes that a trigger's hash covers
SPAN = LENGTH - TRIGGER + 1
BUCKET_BYTES = 8 << 20
PIECE_BYTES = 2 << 20  # hashed at once, with about 80 bytes of memory for each
# Differing phrases with one trigger beyond which their passages are dealt out singly.
CROWDED = 500

_BYTES = np.random.default_rng(20240302).integers(0, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = np.uint64((1 << 24) - 1)
# Packed fields of each kind of record.
PHRASE = {"trigger": np.uint64, "hash": np.uint64, "doc": np.int64, "at": np.int64, "count": np.int64}
REPEAT = {"doc": np.int64, "at": np.int64, "count": np.int64}
OPEN = {"trigger": np.uint64, "doc": np.int64, "at": np.int64, "count": np.int64, "crowded": np.int64}
PASSAGE = {"hash": np.uint64, "doc": np.int64, "at": np.int64}
ROWS = "bucket long, kind string, data binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any stretches of some bytes, from sums over their beginnings."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.cumprod(np.full(n + 1, _BASE))
        self.back = np.cumprod(np.full(n + 1, _INVERSE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:n])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start])


def _phrases(texts: list[bytes], docs: np.ndarray) -> dict[str, np.ndarray]:
    """PHRASE fields of some whole texts; ``at`` is where a phrase's first passage starts, ``count`` how many it has."""
    sizes = np.array([len(t) for t in texts])
    offsets = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    whole = np.zeros(len(data) + 1, dtype=np.int8)  # 1 where a passage of one text starts
    long_ = sizes >= LENGTH
    np.add.at(whole, offsets[long_], 1)
    np.add.at(whole, (offsets + sizes - LENGTH + 1)[long_], -1)
    whole = np.cumsum(whole, dtype=np.int8).astype(bool)
    found = []
    step = PIECE_BYTES  # places fit into 24 bits; a phrase cut here is compared like any other
    for first in range(0, max(0, len(data) - LENGTH + 1), step):
        part = data[first : first + step + LENGTH - 1]
        rolling = RollingHash(part)
        place = np.arange(len(part) - TRIGGER + 1)
        triggers = rolling.of(place, place + TRIGGER)
        least = (triggers & ~_PLACE) | place.astype(np.uint64)
        width = 1
        while width < SPAN:
            shift = min(width, SPAN - width)
            least = np.minimum(least[:-shift], least[shift:])
            width += shift
        at = np.where(whole[first : first + len(least)], (least & _PLACE).astype(np.int64), -1)
        start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        end = np.append(start[1:], len(at))
        start, end = start[at[start] >= 0], end[at[start] >= 0]
        doc = np.searchsorted(offsets, first + start, side="right") - 1
        found.append((triggers[at[start]], rolling.of(start, end + LENGTH - 1), docs[doc], first + start - offsets[doc], end - start))
    columns = zip(*found) if found else [[np.empty(0, t)] for t in PHRASE.values()]
    return {name: np.concatenate(c) for name, c in zip(PHRASE, columns)}


def _pack(kind: str, fields: dict[str, type], columns: dict[str, np.ndarray], bucket: np.ndarray) -> list[tuple]:
    """(bucket, kind, data) rows, one for each bucket that occurs."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[rows[0]]), kind, b"".join(columns[f].astype(t)[rows].tobytes() for f, t in fields.items()))
            for rows in np.split(order, cuts) if len(rows)]


def _unpack(fields: dict[str, type], blobs: list[bytes]) -> dict[str, np.ndarray]:
    parts = []
    for blob in blobs:
        n = len(blob) // (8 * len(fields))
        parts.append([np.frombuffer(blob, t, n, 8 * n * i) for i, t in enumerate(fields.values())])
    return {f: np.concatenate([p[i] for p in parts] or [np.empty(0, t)]) for i, (f, t) in enumerate(fields.items())}


def _later(keys: list[np.ndarray], doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by keys and place in the corpus, and which rows in it have equal keys further up at another place."""
    order = np.lexsort((at, doc, *keys[::-1]))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    return order, (doc[order] != doc[first]) | (at[order] != at[first])


def _bucket(x: np.ndarray, buckets: int) -> np.ndarray:
    return (_mix(x.astype(np.uint64) + _BASE) % np.uint64(buckets)).astype(np.int64)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["bucket", "kind", "data"])


def _take(columns: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[rows] for k, v in columns.items()}


def find_repeats(documents: DataFrame, buckets: int, crowded: int = CROWDED) -> DataFrame:
    """Packed REPEAT records, in the bucket of their document: runs of passages that also start earlier."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE_BYTES):
            found = _phrases([t or b"" for t in batch.column("text").to_pylist()], batch.column("doc_id").to_numpy())
            order, later = _later([found["trigger"], found["hash"]], found["doc"], found["at"])
            repeats, firsts = _take(found, order[later]), _take(found, order[~later])
            rows = _pack("phrase", PHRASE, firsts, _bucket(firsts["trigger"], buckets))
            rows += _pack("repeat", REPEAT, repeats, _bucket(repeats["doc"], buckets))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "kind", "data"])

    def resolve(group: pd.DataFrame) -> pd.DataFrame:
        rows = [tuple(r) for r in group[group["kind"] == "repeat"][["bucket", "kind", "data"]].itertuples(index=False)]
        found = _unpack(PHRASE, group.loc[group["kind"] == "phrase", "data"].tolist())
        order, later = _later([found["trigger"], found["hash"]], found["doc"], found["at"])
        repeats, firsts = _take(found, order[later]), _take(found, order[~later])
        _, which, n = np.unique(firsts["trigger"], return_inverse=True, return_counts=True)
        firsts["crowded"] = n[which] > crowded
        firsts = _take(firsts, n[which] > 1)
        rows += _pack("repeat", REPEAT, repeats, _bucket(repeats["doc"], buckets))
        return _frame(rows + _pack("open", OPEN, firsts, _bucket(firsts["doc"], buckets)))

    def read_passages(texts: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        """Differing phrases become passages again: as bytes for one task to compare, or as single hashes."""
        found = _unpack(OPEN, group["data"].tolist())
        text_of = dict(zip(texts["doc_id"], texts["text"]))
        alone = found["crowded"] > 0
        single = _passages([text_of[d][a : a + n + LENGTH - 1] for d, a, n in zip(*(found[c][alone].tolist() for c in REPEAT))],
                           _take(found, alone))
        order, later = _later([single["hash"]], single["doc"], single["at"])
        again, single = _take(single, order[later]), _take(single, order[~later])
        rows = _pack("passage", PASSAGE, single, _bucket(single["hash"], buckets))
        again["count"] = np.ones(len(again["at"]), dtype=np.int64)
        rows += _pack("repeat", REPEAT, again, _bucket(again["doc"], buckets))
        few = _take(found, ~alone)
        bucket = _bucket(few["trigger"], buckets)
        for b in np.unique(bucket):
            own = _take(few, bucket == b)
            body = b"".join(text_of[d][a : a + n + LENGTH - 1] for d, a, n in zip(*(own[c].tolist() for c in REPEAT)))
            head = b"".join(own[f].astype(t).tobytes() for f, t in REPEAT.items())
            rows.append((int(b), "bytes", len(own["at"]).to_bytes(8, "little") + head + body))
        return _frame(rows)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = [tuple(r) for r in group[group["kind"] == "repeat"][["bucket", "kind", "data"]].itertuples(index=False)]
        parts = [_unpack(PASSAGE, group.loc[group["kind"] == "passage", "data"].tolist())]
        for blob in group.loc[group["kind"] == "bytes", "data"]:
            n = int.from_bytes(blob[:8], "little")
            own = _unpack(REPEAT, [blob[8 : 8 + 24 * n]])
            ends = 8 + 24 * n + np.cumsum(own["count"] + LENGTH - 1)
            parts.append(_passages([blob[e - c - LENGTH + 1 : e] for e, c in zip(ends.tolist(), own["count"].tolist())], own))
        found = {f: np.concatenate([p[f] for p in parts]) for f in PASSAGE}
        order, later = _later([found["hash"]], found["doc"], found["at"])
        repeats = _take(found, order[later])
        repeats["count"] = np.ones(len(repeats["at"]), dtype=np.int64)
        return _frame(rows + _pack("repeat", REPEAT, repeats, _bucket(repeats["doc"], buckets)))

    parsed = documents.select("doc_id", "text").mapInArrow(parse, ROWS)
    whole = saved(parsed.groupBy("bucket").applyInPandas(resolve, ROWS), "repeat-phrases")
    asked = whole.filter("kind = 'open'")
    opened = _by_bucket(documents, buckets).groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInPandas(read_passages, ROWS)
    single = saved(opened.groupBy("bucket").applyInPandas(compare, ROWS), "repeat-passages")
    return whole.filter("kind = 'repeat'").unionByName(single)


def _passages(stretches: list[bytes], phrases: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """PASSAGE fields of every passage that starts in the stretches of some phrases."""
    count = phrases["count"]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1), count) + nth
    rolling = RollingHash(np.frombuffer(b"".join(stretches), dtype=np.uint8))
    return {"hash": rolling.of(start, start + LENGTH), "doc": np.repeat(phrases["doc"], count), "at": np.repeat(phrases["at"], count) + nth}


def _by_bucket(documents: DataFrame, buckets: int) -> DataFrame:
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(_bucket(ids.to_numpy(), buckets))

    return documents.withColumn("bucket", F.pandas_udf(place, "long")("doc_id"))


def remove_repeats(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Every text without the bytes of passages that also start earlier in the corpus.

    Texts count as UTF-8 and are judged as they were given; a passage never
    crosses from one document into the next, and earlier means a smaller
    doc_id, or an earlier start in the same document.  Null counts as empty.
    Rows without an id are left out, and of rows that repeat an id the one with the smallest text counts.
    Returns (doc_id, kept binary, n_bytes, n_removed, n_spans).
    """
    documents = one_row_per_id(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))

    def cut(texts: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = _unpack(REPEAT, group["data"].tolist())
        order = np.argsort(found["doc"], kind="stable")
        docs = found["doc"][order]
        out = []
        for doc, text in texts[["doc_id", "text"]].itertuples(index=False):
            text = text or b""
            own = order[np.searchsorted(docs, doc) : np.searchsorted(docs, doc, side="right")]
            if not len(own):
                out.append((doc, text, len(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edges, found["at"][own], 1)
            np.add.at(edges, found["at"][own] + found["count"][own] + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((doc, np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans))
        return pd.DataFrame(out, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    repeats = find_repeats(documents, buckets, crowded)
    return _by_bucket(documents, buckets).groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")

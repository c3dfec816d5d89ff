"""Personal data: fixed formats, and identifiers found through the contexts that known ones stand in."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pieces, saved, unused

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits, as the whole run would have matched or failed before.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# From its first digit on, a token that may be an identifier of an unknown form.
TOKEN_REST = re.compile(r"[0-9][A-Za-z0-9_]*")
# Access keys as commonly issued; they seed a kind of their own.
SECRET = re.compile(r"[0-9a-f]{40}")
KINDS = ("email", "ip", "card", "phone", "secret")
LEAST_LENGTH = 8
# The last word before a place and the marks that follow it.
LEFT = re.compile(r"[^\W\d_]+\W*\Z")
CONTEXT_CHARS = 40

SPANS = "array<struct<kind: string, start: int, end: int>>"
MENTIONS = "array<struct<pattern: string, instance: string, kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_MENTIONS = pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("kind", pa.string()),
                                ("start", pa.int32()), ("end", pa.int32())]))


def _run_start(text: str, at: int, least: int, marks: str) -> int:
    """Start of the run of ASCII letters, digits and ``marks`` that ends at ``at``."""
    while at > least and (c := text[at - 1]) < "\x7f" and (c.isalnum() or c in marks):
        at -= 1
    return at


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their '@' signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        begin = _run_start(text, at, done, "._%+-") if domain else at
        if begin < at:
            done = domain.end()
            yield begin, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mail and IP addresses, card and phone numbers, by kind and start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, str | None, int, int]]:
    """(pattern, instance, kind, start, end) of known and of identifier-like places.

    The pattern is the last word before the place with the marks between, in
    lower case.  Places that only look like identifiers have no kind.
    """
    found: list[tuple[int, int, str | None]] = [(a, b, kind) for kind, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    at = done = 0
    for m in TOKEN_REST.finditer(text):
        begin, end = _run_start(text, m.start(), done, "_"), m.end()
        done = end
        while at < len(taken) and taken[at][1] <= begin:
            at += 1
        if end - begin >= LEAST_LENGTH and (at == len(taken) or taken[at][0] >= end):
            found.append((begin, end, "secret" if SECRET.fullmatch(text, begin, end) else None))
    out = []
    for a, b, kind in found:
        left = LEFT.search(text[max(0, a - CONTEXT_CHARS) : a])
        out.append((left[0].lower() if left else "", text[a:b], kind, a, b))
    return out


def _table(rows: list[list[tuple]], kind: pa.ListType) -> pa.Array:
    names = [kind.value_type.field(i).name for i in range(kind.value_type.num_fields)]
    return pa.array([[dict(zip(names, x)) for x in row] for row in rows], kind)


def find_personal(documents: DataFrame, rounds: int = 3, least_instances: int = 5, least_score: float = 0.9) -> DataFrame:
    """Personal data in every whole text: fixed formats, and what stands where known data stands.

    Known places seed the search.  A pattern's score for a kind is the mean
    score of the different instances seen in it, an instance's score that of
    its best pattern, and known ones keep 1.  Patterns with at least
    ``least_instances`` instances and ``least_score`` count; after ``rounds``
    rounds they turn the places they still hold into spans of that kind.

    Null and empty texts have no spans.  Returns (doc_id, text_hash, base, found),
    one row per row: ``base`` has the fixed formats by kind and start, ``found``
    the others by start; positions count code points, the end is exclusive.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [fixed_spans(t) for t in texts]
            near = [mentions(t, s) for t, s in zip(texts, base)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), _table(base, _SPANS), _table(near, _MENTIONS)],
                ["doc_id", "text_hash", "base", "mentions"])

    read = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    scanned = saved(
        read.mapInArrow(run, f"doc_id {id_type}, text_hash long, base {SPANS}, mentions {MENTIONS}")
        .withColumn("row", F.monotonically_increasing_id()), "personal-scan")
    places = scanned.filter(F.size("mentions") > 0).select("row", F.inline("mentions"))
    edges = places.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    wide = edges.groupBy("pattern").agg(F.count("*").alias("instances")).filter(F.col("instances") >= least_instances)
    edges = saved(edges.join(wide, "pattern"), "personal-graph")
    known = edges.filter("kind is not null").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    scores = known
    patterns = None
    for _ in range(rounds):
        patterns = (
            edges.select("pattern", "instance", "instances").join(scores, "instance")
            .groupBy("pattern", "kind").agg((F.sum("score") / F.first("instances")).alias("score"))
            .filter(F.col("score") >= least_score)
        )
        patterns = saved(patterns, "personal-patterns")
        learned = edges.select("pattern", "instance").join(patterns, "pattern").select("instance", "kind", "score")
        scores = learned.unionByName(known).groupBy("instance", "kind").agg(F.max("score").alias("score"))
    best = patterns.groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("learned"))
    secrets = F.col("kind") == "secret"
    found = (
        places.filter("kind is null").join(best, "pattern").select("row", F.col("learned").alias("kind"), "start", "end")
        .unionByName(places.filter(secrets).select("row", "kind", "start", "end"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    )
    ordered = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.drop("mentions").join(found, "row", "left").select(
        "doc_id", "text_hash", "base", F.coalesce(ordered, F.array().cast(SPANS)).alias("found"))


def by_kind(spans: Column) -> Column:
    """Spans in the order of KINDS, then of their starts."""
    return F.concat(*(F.array_sort(F.filter(spans, lambda s: s["kind"] == kind)) for kind in KINDS))


def redact(documents: DataFrame, **settings) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets.

    All columns stay; n_chars, if there is one, is counted anew.  Of rows with
    the same id and text each is kept.
    """
    spans = find_personal(documents, **settings).select("doc_id", "text_hash", F.concat("base", "found").alias("spans"))
    spans = spans.filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    doc, digest, held = (unused(documents, name) for name in ("_id", "_hash", "_spans"))
    spans = spans.toDF(doc, digest, held)
    marked = documents.join(
        spans, F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(digest)), "left")
    schema = documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = schema.names.index("text")
        for batch in pieces(batches, "text"):
            texts = [_replace(t, s) if s else t
                     for t, s in zip(batch.column("text").to_pylist(), batch.column(held).to_pylist())]
            columns = [batch.column(n) for n in schema.names]
            columns[at] = pa.array(texts, batch.column("text").type)
            if "n_chars" in schema.names:
                n = schema.names.index("n_chars")
                columns[n] = pa.array([None if t is None else len(t) for t in texts], columns[n].type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return marked.select(*schema.names, held).mapInArrow(run, schema)


def _replace(text: str, spans: list[dict]) -> str:
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["end"] > at:
            if s["start"] >= at:
                out += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
            at = s["end"]
    return "".join(out) + text[at:]

"""Stretches of text that repeat themselves with a fixed period, found exactly in word sequences.

A run is a stretch of words with a smallest period q, at least two periods
long, that no neighbouring word extends.  Short periods are found by comparing
the words with themselves at every lag.  Longer ones are found scale by scale:
the scale of span S = 2**s covers periods from S to 2 S.  Phrases of S / 2
words are hashed, and those with the least hash in some window of phrases are
marked.  Inside a run the marks repeat at the period's distance, so pairs of
equal marks are the seeds from which runs are extended.

Phrases that repeat within themselves would give very many pairs.  They lie in
runs that smaller scales have found, so they get no marks.  A longer run that
has only such phrases consists of two of those runs that meet, and is found
from where they meet.  Every run is found this way, and none twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.common import pieces

# Periods below this are found by direct comparison: a power of 2, at least 4.
DIRECT_BELOW = 16
SHORTEST_RUN = 12
# Texts whose words are compared at once by one worker.
GROUP_BYTES = 4 << 20
NO_MARK = np.uint64(2**64 - 1)
RUN_TYPE = "struct<start:long,length:long,period:long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _window_best(values: np.ndarray, width: int, best: np.ufunc, rest: np.uint64) -> np.ndarray:
    """``best`` of every window of ``width`` values: of the tail of one block and the head of the next."""
    n = len(values)
    padded = np.full(-(-n // width) * width, rest, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    heads = best.accumulate(blocks, axis=1).ravel()
    tails = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(tails[: n - width + 1], heads[width - 1 : n])


def _agree(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from places ``a`` and ``b`` on are the same, going forward (1) or back (-1)."""
    found, size = 0, 32
    while True:
        i, j = a + step * found, b + step * found
        room = min(size, len(words) - j if step > 0 else i + 1)
        if room <= 0:
            return found
        x, y = (words[i : i + room], words[j : j + room]) if step > 0 else (words[i - room + 1 : i + 1][::-1], words[j - room + 1 : j + 1][::-1])
        differ = x != y
        first = int(differ.argmax())
        if differ[first]:
            return found + first
        found, size = found + room, size * 2


class _Runs:
    """The runs found so far, as rows of start, end and period; a stretch keeps its smallest period."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.found = np.empty((0, 3), dtype=np.int64)

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.found, rows])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        first = np.any(np.diff(rows[:, :2], axis=0, prepend=-1), axis=1)
        self.found = rows[first]

    def at_lag(self, lag: int) -> np.ndarray:
        """The runs of one period, by comparing all words with those ``lag`` later."""
        same = np.zeros(max(len(self.words) - lag, 0) + 2, dtype=np.int8)
        same[1:-1] = self.words[:-lag] == self.words[lag:]
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2]
        long_ = end - start >= lag
        return np.stack([start[long_], end[long_] + lag, np.full(long_.sum(), lag)], axis=1)

    def extended(self, seeds: list[tuple[int, int, int]]) -> np.ndarray:
        """Runs around seeds (period, start, end): words from start to end agree with those a period later."""
        rows, last, reach = [], 0, -1
        for period, start, end in sorted(seeds):
            if period != last:
                last, reach = period, -1
            if start < reach:
                continue  # inside the stretch of the seed before
            reach = end + _agree(self.words, end, end + period, 1)
            start -= _agree(self.words, start - 1, start - 1 + period, -1)
            if reach - start >= period:
                rows.append((start, reach + period, period))
        return np.array(rows, dtype=np.int64).reshape(-1, 3)


def _pairs(marks: np.ndarray, hashes: np.ndarray, span: int) -> Iterator[tuple[int, int, int]]:
    """Seeds from marks with equal phrases that are ``span`` to twice that apart."""
    order = np.lexsort((marks, hashes[marks]))
    at, value = marks[order], hashes[marks[order]]
    live = np.arange(len(at))
    step = 1
    while len(live := live[live + step < len(at)]):
        gap = at[live + step] - at[live]
        near = (value[live + step] == value[live]) & (gap < 2 * span)
        live, gap = live[near], gap[near]
        far = gap >= span
        yield from zip(gap[far].tolist(), at[live[far]].tolist(), at[live[far]].tolist())
        step += 1


def _meetings(runs: np.ndarray, words: np.ndarray, span: int) -> Iterator[tuple[int, int, int]]:
    """Seeds where two runs of one short period meet, for periods from ``span`` to twice that."""
    runs = runs[(runs[:, 2] <= span // 4) & (runs[:, 1] - runs[:, 0] >= span)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]) & (runs[1:, 0] > runs[:-1, 0]))
    for (a, b, d), (c, e, _) in zip(runs[meet].tolist(), runs[meet + 1].tolist()):
        root = words[c : c + d]
        shift = next((k for k in range(d) if np.array_equal(words[a + k : a + k + d], root)), None)
        if shift is None:
            continue
        first = span + (c - a - shift - span) % d
        for period in range(first, min(2 * span, b - a + 1, e - c + 1), d):
            start, end = max(a, c - period), min(b, e - period)
            if end - start >= period - 1:
                yield period, start, end


def find_runs(words: np.ndarray, longest: int, direct_below: int = DIRECT_BELOW) -> np.ndarray:
    """All runs, at least two periods long, of a sequence of word numbers: rows of start, end and period.

    No stretch that repeats may be longer than ``longest``.
    """
    runs = _Runs(words)
    if len(words) < 2:
        return runs.found
    runs.add(np.concatenate([runs.at_lag(lag) for lag in range(1, min(direct_below, longest // 2 + 1, len(words)))] or [runs.found]))
    hashes, size, span = _mixed(words.astype(np.uint64) + np.uint64(1)), 1, direct_below
    while 2 * span <= longest:
        while size < span // 2:
            hashes = _mixed(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
            size *= 2
        known = runs.found[(runs.found[:, 2] <= size // 2) & (runs.found[:, 1] - runs.found[:, 0] >= size)]
        inside = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(inside, known[:, 0], 1)
        np.add.at(inside, known[:, 1] - size + 1, -1)
        open_ = np.where(np.cumsum(inside[:-1]) > 0, NO_MARK, hashes)
        width = size + 1
        if len(open_) >= width:
            least = _window_best(open_, width, np.minimum, NO_MARK)
            edge = np.zeros(width - 1, dtype=np.uint64)
            marked = _window_best(np.concatenate([edge, least, edge]), width, np.maximum, np.uint64(0)) == open_
            marks = np.flatnonzero(marked & (open_ != NO_MARK))
            runs.add(runs.extended([*_pairs(marks, hashes, span), *_meetings(runs.found, words, span)]))
        span *= 2
    return runs.found


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, a unique number after each text so that nothing repeats across texts, and where texts start."""
    number = defaultdict(count().__next__)
    parts = []
    for i, text in enumerate(texts):
        parts.append(np.fromiter(map(number.__getitem__, text), np.int64, len(text)))
        parts.append(np.array([-2 - i]))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(parts), starts


def _described(texts: list[str | None], shortest: int) -> tuple[list, list]:
    """Runs and collapsed text of each text."""
    split = [(t or "").encode().split() for t in texts]  # splits at ASCII white space only
    words, starts = _numbered(split)
    runs = find_runs(words, max(map(len, split)))
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 1], -1)
    keep = np.cumsum(drop) == 0
    bounds = np.searchsorted(runs[:, 0], starts)
    found, collapsed = [], []
    for i, text in enumerate(split):
        own = runs[bounds[i] : bounds[i + 1]]
        found.append([{"start": s - int(starts[i]), "length": e - s, "period": p} for s, e, p in own.tolist()])
        kept = text if not len(own) else [text[k] for k in np.flatnonzero(keep[starts[i] : starts[i + 1] - 1])]
        collapsed.append(b" ".join(kept).decode())
    return found, collapsed


def periodic_runs(
    documents: DataFrame, shortest: int = SHORTEST_RUN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, runs, collapsed): the runs of every whole text, and its words with each run cut to its first period.

    Runs have at least ``shortest`` words and two periods, are ordered by start
    and then period, and may overlap; starts count words from 0.  Words are
    separated by ASCII white space, and joined by one blank in ``collapsed``.
    Null and empty texts have no runs and an empty text left.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in pieces(batches, text_col, GROUP_BYTES):
            found, collapsed = _described(batch.column(text_col).to_pylist(), shortest)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(found, kind), pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(run, f"id {id_type}, runs array<{RUN_TYPE}>, collapsed string").withColumnRenamed("id", id_col)

"""Quality classifier: histogram gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import pieces

# Kinds of bytes whose shares of a text are features, in the order of the columns.
BYTE_KINDS = ["upper", "lower", "digit", "blank", "newline", "stop", "bar", "exclamation", "other mark", "beyond ASCII"]
FEATURES = ["log bytes", *BYTE_KINDS, "word length", "distinct words", "distinct lines", "words a stop"]


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, BYTE_KINDS.index("other mark"), dtype=np.int64)
    for name, chars in (("digit", b"0123456789"), ("blank", b" \t\r"), ("newline", b"\n"), ("stop", b".,"),
                        ("bar", b"|"), ("exclamation", b"!")):
        kind[list(chars)] = BYTE_KINDS.index(name)
    kind[65:91], kind[97:123] = BYTE_KINDS.index("upper"), BYTE_KINDS.index("lower")
    kind[128:] = BYTE_KINDS.index("beyond ASCII")
    return kind


KIND_OF_BYTE = _byte_kinds()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    n, k = len(texts), len(BYTE_KINDS)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    cells = np.repeat(np.arange(n) * k, sizes) + KIND_OF_BYTE[data]
    counts = np.bincount(cells, minlength=n * k).reshape(n, k).astype(float)
    rest = np.zeros((n, 3))
    for i, text in enumerate(texts.to_pylist()):
        words, lines = text.split(), text.split("\n")
        rest[i] = len(words), len(set(words)), len(set(lines)) / len(lines)
    words = np.maximum(rest[:, 0], 1)
    stops = counts[:, BYTE_KINDS.index("stop")]
    return np.column_stack([
        np.log1p(sizes), counts / np.maximum(sizes, 1)[:, None],
        sizes / words, rest[:, 1] / words, rest[:, 2], rest[:, 0] / (stops + 1),
    ])


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in flat arrays, one row a tree; the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), dtype=np.int64)
        row, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        for _ in range(int(np.log2(inner + 1))):
            right = x[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.value[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Boosted trees for labels 0 and 1 by logistic loss, split at the edges of quantile histograms.

    ``least`` is the smallest sum of second derivatives in a leaf.  Without
    rows every score is one half.
    """
    inner = 2**depth - 1
    if not len(x):
        return BoostedTrees(0.0, np.zeros((1, inner), int), np.zeros((1, inner)), np.zeros((1, inner + 1)))
    share = np.clip(y.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    raw = np.full(len(x), base)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                gain[(h < least) | (h_all - h < least)] = 0
                gain[:, len(edges[f]) :] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better], cut[better] = top[better], at[better]
                feature[first + better] = f
                threshold[first + better] = edges[f][at[better]] if len(better) else 0
            node = 2 * node + 1 + (binned[np.arange(len(x)), feature[node]] > cut[node - first])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        value = rate * g / (h + ridge)
        raw += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(values))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, label: str = "quality") -> BoostedTrees:
    """Trees fitted on at most ``sample_rows`` labelled documents, the first in hash order of their ids.

    Held-out documents and null labels are left out.  The sample's features,
    not its texts, come to the driver.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            x = text_features(batch.column("text"))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), rows], ["id", "label", "x"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(run, f"id {id_type}, label int, x array<double>").toArrow().sort_by("id")
    )
    x = found["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit_trees(x, found["label"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, score) of every row; scores go from 0 to 1, and null and empty texts get one too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            score = model.predict(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def keep_good(documents: DataFrame, model: BoostedTrees, least: float = 0.3) -> DataFrame:
    """The documents, all columns as they are, that score ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(model.predict(text_features(batch.column("text"))) >= least))

    return documents.mapInArrow(run, documents.schema)

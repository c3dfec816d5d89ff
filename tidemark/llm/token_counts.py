"""Token counts by byte-pair encoding, where most words need no merging.

A vocabulary string that merges, on its own, into exactly one token always
counts as one.  That is settled once for the whole vocabulary before any text
is read; texts are then cut into words, known ones are looked up, and only the
others are merged.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_symbols
from tidemark.llm.common import pieces

# The words of byte-level vocabularies: English endings, letters, digits and marks, each with a blank before it, and white space.
WORD = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# No word reaches across a blank between two marks that are not white space; a new one starts there.
SEAM = regex.compile(r"(?<=\S) (?=\S)")
# Texts are cut into words by about this many characters at once.
SECTION_CHARS = 1 << 20
# Merged words that a worker remembers, besides the whole tokens.
MOST_WORDS = 500_000
LONG_WORD = 200


class Merges:
    """The merge list of a vocabulary over token numbers: bytes are 0 to 255, then one token for each merge in order."""

    def __init__(self, pairs: list[tuple[str, str]]):
        number = {s: b for b, s in enumerate(byte_symbols())}
        for rank, (a, b) in enumerate(pairs):
            number[a + b] = 256 + rank
        keys = np.array([number[a] << 32 | number[b] for a, b in pairs] or [-1], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.none = len(keys)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.order.tolist()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; ``none`` where there is none."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys).clip(max=self.none - 1)
        return np.where(self.keys[at] == keys, self.order[at], self.none)

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word, merged side by side: every round makes the lowest merge of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(tokens), self.none)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.ranks(tokens[inside], tokens[inside + 1])
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            spans = np.diff(starts, append=len(word))
            merge = ranks == np.repeat(np.where(lowest < self.none, lowest, -1), spans)
            # Of overlapping pairs, as in "aaa", the first, third and so on are merged.
            at = np.arange(len(merge))
            run = at - np.maximum.accumulate(np.where(merge, -1, at))
            merge &= run % 2 == 1
            tokens[merge] = 256 + ranks[merge]
            gone = np.concatenate([[False], merge[:-1]])
            sizes -= np.bincount(word[gone], minlength=len(sizes))
            # The pair that ends in a merged token and the one that starts with it have changed.
            keep = ~gone & np.repeat(lowest < self.none, spans)
            tokens, word, ranks, merge = tokens[keep], word[keep], ranks[keep], merge[keep]
            changed = merge.copy()
            changed[:-1] |= merge[1:]
            changed = np.flatnonzero(changed)
            ranks[changed] = self.none
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.ranks(tokens[changed], tokens[changed + 1])
        return sizes

    def length(self, word: bytes) -> int:
        """Number of tokens of one long word, in a time that hardly grows faster than the word."""
        tokens = np.frombuffer(word, np.uint8).astype(np.int64)
        ranks = self.ranks(tokens[:-1], tokens[1:])
        heap = [(r, i) for i, r in enumerate(ranks.tolist()) if r < self.none]
        heapq.heapify(heap)
        known = self.rank_of
        tokens = tokens.tolist()
        n = left = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = lambda i: known.get(tokens[i] << 32 | tokens[after[i]]) if i >= 0 and after[i] < n else None
        while heap:
            rank, i = heapq.heappop(heap)
            if tokens[i] < 0 or pair(i) != rank:
                continue  # one of the two has been merged meanwhile
            j = after[i]
            tokens[i], tokens[j] = 256 + rank, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            left -= 1
            for k in (i, before[i]):
                if (rank := pair(k)) is not None:
                    heapq.heappush(heap, (rank, k))
        return left


class TokenCounter:
    """Number of tokens of texts under a vocabulary file.

    ``whole`` holds the words proven to be one token.  Merged words are
    remembered as well, and forgotten when too many are held.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.merges = Merges([tuple(pair) for pair in spec["model"]["merges"]])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        words = [bytes(map(byte_of.__getitem__, token)) for token in spec["model"]["vocab"]]
        alone = [w for w, n in zip(words, self.merges.lengths(words)) if n == 1]
        # Bytes that are only a part of a character are never a word.
        self.whole = {s: 1 for w in alone if w == (s := w.decode(errors="ignore")).encode()}
        self.known = {}

    def counts(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each whole text; strings of special tokens in a text are one token each."""
        totals, held, waiting = [0] * len(texts), 0, []
        for i, text in enumerate(texts):
            parts = self.special.split(text or "") if self.special else [text or ""]
            totals[i] = len(parts) - 1
            for part in parts:
                for section in _sections(part):
                    waiting.append((i, WORD.findall(section)))
                    held += len(section)
                    if held >= SECTION_CHARS:
                        self._add(waiting, totals)
                        held, waiting = 0, []
        self._add(waiting, totals)
        return totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if not self.known or len(self.known) > len(self.whole) + MOST_WORDS:
            self.known = dict(self.whole)
        rest = list(set().union(*(words for _, words in waiting)).difference(self.known))
        short = [w for w in rest if len(w) <= LONG_WORD]
        self.known.update(zip(short, self.merges.lengths([w.encode() for w in short]).tolist()))
        long_ = {w: self.merges.length(w.encode()) for w in rest if len(w) > LONG_WORD}
        self.known.update(long_)
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))
        for w in long_:
            del self.known[w]


def _sections(text: str) -> Iterator[str]:
    """The text in order, cut between words into sections of bounded size where it has any blank to cut at."""
    start = 0
    while len(text) - start > SECTION_CHARS and (seam := SEAM.search(text, start + SECTION_CHARS)):
        yield text[start : seam.start()]
        start = seam.start()
    yield text[start:]


def count_tokens(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens) of every whole text, one row per row; null and empty texts have none of either.

    ``tokenizer`` is the path of a byte-level vocabulary file, read where this
    is called.  What workers get of it is as large as the vocabulary.
    """
    counter = documents.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer))
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter.value.counts  # kept by the worker from task to task
        for batch in pieces(batches, "text"):
            found = pa.array(counts(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), found], ["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = documents.select(
        F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)

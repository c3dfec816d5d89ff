"""Byte-pair encoding by a token automaton that is compiled from a merge list."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.common import pieces

ROOT = -1
# Marks the end of a word; no byte symbol is this character.
END = "\n"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class TokenAutomaton:
    """Deterministic automaton over tokens that accepts exactly the encodings a merge list yields.

    It starts as one state with a loop for every base symbol.  The gadget of
    merge (u, v) -> w copies the state that u leads to, takes the arc v from the
    copy, lets u lead to the copy, and adds an arc w, to where v led, wherever
    u can be read.  A state is thus named by the token that leads to it and the
    merge it was made at; its arcs are looked up through the copies it came
    from and are kept in a table once found.
    """

    def __init__(self, n_base: int, merges: list[tuple[int, int, int]]):
        """``merges`` are (left, right, result) token ids by rank; ids below ``n_base`` are base symbols."""
        top = max([n_base - 1, *(w for _, _, w in merges)]) + 1
        self.made = [-2] * top  # merge that made a token; base symbols come before the first state
        self.left = [0] * top
        self.cut: list[dict[int, int]] = [{} for _ in range(top)]  # arcs taken from the states of a token, by merge
        self.came_from: list[tuple[int, int]] = [(ROOT, -1)] * top  # state copied for a token's first own state
        self.state: list[tuple[int, int]] = [(ROOT, -1)] * top  # where each token leads
        self.arcs: dict[tuple[int, int], bool] = {}
        self.dead: set[int] = set()
        for t, (u, v, w) in enumerate(merges):
            self.made[w], self.left[w] = t, u
            after = self.state[v]
            if u in self.dead or v in self.dead or not self._has_arc(self.state[u], v):
                self.dead.add(w)
                continue
            self.cut[u][v] = t
            self.state[u] = (u, t)
            self.came_from[w] = self.state[w] = after

    def _has_arc(self, state: tuple[int, int], token: int) -> bool:
        owner, born = state
        while True:
            made = self.made[token]
            if born <= made:  # the state was there when the token came: it got the arc if it had the left part's
                token = self.left[token]
                continue
            if owner == ROOT:
                return True
            if self.cut[owner].get(token, born + 1) <= born:
                return False
            if made > self.made[owner]:
                born = made
            else:
                owner, born = self.came_from[owner]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can be read in the state that ``before`` leads to."""
        key = (before, token)
        known = self.arcs.get(key)
        if known is None:
            known = token not in self.dead and (before == ROOT or self._has_arc(self.state[before], token))
            self.arcs[key] = known
        return known


class WordTokenizer:
    """Encodes and decodes text with a byte-level vocabulary file whose words carry an end mark.

    Text is put into NFC and lower case and cut into letters runs, single
    digits, other marks and a few English endings; white space is dropped.
    Strings of special tokens in a text become those tokens.
    """

    WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    SPACE = regex.compile(r"\s+")
    # Characters that str.split() takes for white space, but the vocabulary's rules do not.
    SEPARATORS = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str, cache_words: int = 500_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.automaton = TokenAutomaton(min(w for _, _, w in merges), merges)
        self.labels = {i: s for s, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {s.removesuffix(end) + END * s.endswith(end): i for s, i in vocab.items()}
        self.reach: dict[str, int] = {}  # longest token by its first five characters; others have up to four
        for s in self.tokens:
            if len(s) > 4:
                self.reach[s[:5]] = max(len(s), self.reach.get(s[:5], 0))
        self.symbols = {b: s for b, s in enumerate(byte_symbols())}
        self.words = _Kept(lambda word: np.array(self.word(word), dtype=np.int32).tobytes(), cache_words)
        self.runs = _Kept(self.run, cache_words)

    def word(self, word: str) -> list[int]:
        """Token ids of one word: the only way through the automaton that spells it.

        Longer tokens are tried first.  A place from which no arc leads on is
        left for good, so every place is passed at most once per length.
        """
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols) + END
        find, reach, arcs, follows = self.tokens.get, self.reach, self.automaton.arcs, self.automaton.follows
        n, at, before = len(text), 0, ROOT
        path: list[int] = []
        starts: list[int] = []
        closed: set[int] = set()
        stop = min(n, reach.get(text[:5], 4))
        while at < n:
            while stop > at:
                token = find(text[at:stop])
                if token is not None and stop not in closed:
                    open_ = arcs.get((before, token))
                    if follows(before, token) if open_ is None else open_:
                        break
                stop -= 1
            else:
                closed.add(at)
                stop, at = at - 1, starts.pop()
                path.pop()
                before = path[-1] if path else ROOT
                continue
            path.append(token)
            starts.append(at)
            at, before = stop, token
            stop = min(n, at + reach.get(text[at : at + 5], 4))
        return path

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for null and empty texts."""
        if not text:
            return np.empty(0, dtype=np.int32)
        parts = self.split.split(text) if self.split and any(s in text for s in self.special) else [text]
        return np.frombuffer(b"".join(self.special.get(p) or self._plain(p) for p in parts), dtype=np.int32)

    def _plain(self, text: str) -> bytes:
        # No word, ending or composed letter reaches across white space.
        runs = self.SPACE.split(text) if self.SEPARATORS.search(text) else text.split()
        return b"".join(map(self.runs.__getitem__, runs))

    def run(self, run: str) -> bytes:
        """Token ids, as 32-bit integers, of a run of text without white space."""
        # Lower case goes letter by letter: a sigma at a word's end gets no form of its own.
        run = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.WORD.findall(run)))

    def decode(self, ids: np.ndarray) -> str:
        """The arc labels of the ids, joined by blanks."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


class _Kept(dict):
    """Results of a function by argument, forgotten all at once when ``most`` are held."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, text: str) -> bytes:
        found = self.function(text)
        if len(text) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[text] = found
        return found


def tokenize(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    ``tokenizer`` is the path of a vocabulary file, which every executor can
    read.  Null and empty texts have no ids and decode to an empty text.
    Returns (id_col, ids array<int>, decoded string), one row per row.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = WordTokenizer(tokenizer)
        for batch in pieces(batches, text_col):
            found = [tok.encode(t) for t in batch.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            decoded = pa.array([tok.decode(x) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), ids, decoded], ["id", "ids", "decoded"])

    return documents.select(id_col, text_col).mapInArrow(run, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)

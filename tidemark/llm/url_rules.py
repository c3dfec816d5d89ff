"""URL filter: all glob rules run at once over each URL as one bit-parallel automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and the paths that start with ``path``.

    ``*`` in either part stands for any run of characters and ``?`` for one.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        # '#' cannot occur in a host or a path, so no wildcard match crosses from one to the other unseen.
        return f"*.{self.host}#{self.path}*"


class GlobAutomaton:
    """Shift-And simulation of many anchored glob patterns, packed into 64-bit words.

    Every pattern owns one bit per position between its characters.  Reading a
    character shifts all bits by one and keeps those whose pattern accepts the
    character; a position followed by ``*`` also keeps its own bit.  Of the
    patterns that match, the last one in the list is reported.
    """

    def __init__(self, patterns: list[str]):
        symbols = sorted({c for p in patterns for c in p if c not in "*?"})
        self.known = np.array([ord(c) for c in symbols], dtype=np.uint32)
        row = {c: i + 1 for i, c in enumerate(symbols)}
        accepts: list[tuple[int, str]] = []
        begin, stay, final = [], [], []
        at = 0
        for p in patterns:
            begin.append(at)
            for c in p:
                if c == "*":
                    stay.append(at)
                else:
                    at += 1
                    accepts.append((at, c))
            final.append(at)
            at += 1
        self.words = max(1, -(-at // 64))
        self.begin, self.stay, self.final = map(self._mask, (begin, stay, final))
        self.final_bits = np.array(final, dtype=np.int64)
        # Row 0 stands for every character that no pattern names.
        self.table = np.zeros((len(symbols) + 1, self.words), dtype=np.uint64)
        for bit, c in accepts:
            rows = slice(None) if c == "?" else row[c]
            self.table[rows, bit // 64] |= np.uint64(1 << (bit % 64))

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for b in bits:
            out[b // 64] |= np.uint64(1 << (b % 64))
        return out

    def match(self, texts: list[str]) -> np.ndarray:
        """Index of the last pattern that matches each whole text, or -1."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        order = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        place = np.searchsorted(self.known, codes)
        hit = np.take(self.known, place, mode="clip") == codes if len(self.known) else np.zeros(len(codes), bool)
        rows = np.where(hit, place + 1, 0)
        starts = (np.cumsum(lengths) - lengths)[order]
        shrinking = lengths[order]
        state = np.tile(self.begin, (len(texts), 1))
        live = len(texts)
        for t in range(int(shrinking[0]) if len(texts) else 0):
            while shrinking[live - 1] <= t:
                live -= 1
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.table[rows[starts[:live] + t]]
            moved |= now & self.stay
            state[:live] = moved
        out = np.full(len(texts), -1, dtype=np.int64)
        ended = state & self.final
        for i, bit in enumerate(self.final_bits):
            out[order[(ended[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1]] = i
        return out


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    The longest rule that fits wins, the first stated among equals.  A URL that
    no rule fits, a null URL and one without ``://`` get a null rule and
    ``default``.  Returns (id_col, host, path, rule, verdict), one row per row.
    """
    # The automaton reports the last match, so the strongest rule goes last.
    ranked = sorted(reversed(rules), key=lambda r: len(r.text))
    parts = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    if not ranked:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    automaton = GlobAutomaton([r.glob for r in ranked])

    @F.pandas_udf("int")
    def deciding(canonical: pd.Series) -> pd.Series:
        return pd.Series(automaton.match(canonical.tolist()))

    names = F.array(*[F.lit(r.text) for r in ranked])
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked])
    found = parts.withColumn("_n", deciding(F.concat(F.lit("."), "host", F.lit("#"), "path")))
    return found.select(
        id_col, "host", "path",
        F.when(F.col("_n") >= 0, F.get(names, F.col("_n"))).alias("rule"),
        F.when(F.col("_n") >= 0, F.get(verdicts, F.col("_n"))).otherwise(F.lit(default)).alias("verdict"),
    )

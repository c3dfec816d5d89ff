"""Periodic runs against a search of every lag from every word."""

import random

import numpy as np
import pytest

from tidemark.llm.periodic_runs import find_runs, periodic_runs


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, end, period) for (start, end), period in found.items())


def sequences(rng):
    """Random words, repeated blocks, short periods that meet with a word missing or added, and Fibonacci words."""
    pick = lambda kinds, most: [rng.randrange(kinds) for _ in range(rng.randint(1, most))]
    yield pick(2, 120)
    yield (pick(3, 40) * rng.randint(1, 5))[: rng.randint(1, 200)] + pick(3, 5)
    root = pick(2, 3)
    yield [w for _ in range(rng.randint(1, 6)) for w in (root * 30)[: rng.randint(1, 40)] + pick(3, 1) * rng.randint(0, 1)]
    a, b = pick(2, 8), pick(2, 8)
    for _ in range(6):
        a, b = a + b, a
    yield a[:200]


@pytest.mark.parametrize("direct_below", [4, 16])
def test_runs_equal_brute_force(direct_below):
    rng = random.Random(direct_below)
    for _ in range(150):
        for words in sequences(rng):
            found = find_runs(np.array(words, dtype=np.int64), len(words), direct_below)
            assert sorted(map(tuple, found.tolist())) == brute_runs(words), words


def test_runs_of_texts(spark):
    long_ = " ".join(f"w{i % 700}" for i in range(5000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b " * 5 + "a b"), (5, "a b\n" * 6 + "a b c"), (5, "a b\n" * 6 + "a b c"),
            (6, "x " * 11), (7, long_), (8, "one\tword  more")]
    frame = spark.createDataFrame([(i, t, "x", 2) for i, t in rows], "doc_id long, text string, runs string, id int")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame).collect())
    assert found == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 2)], "a b"), (5, [(0, 12, 2)], "a b a b c"), (5, [(0, 12, 2)], "a b a b c"),
        (6, [], " ".join("x" * 11)), (7, [(0, 5000, 700)], " ".join(long_.split()[:700])), (8, [], "one word more")]
    assert periodic_runs(frame.limit(0)).count() == 0

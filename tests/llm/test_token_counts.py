"""Token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_counts
from tidemark.llm.jobs import tokenizer_file

PATH = tokenizer_file(name="byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    kinds = ["ab '\n std", "  \t\nab1", "éçà '.", "aaab", "日本 語", "the and of to", "<|endoftext|> a", "=-_*# \r\n"]
    short = ["".join(rng.choices(rng.choice(kinds), k=rng.randint(0, 60))) for _ in range(3000)]
    return short + ["a<|endoftext|><|endoftext|> b", "a" * 3001, " " * 500 + "x", "".join(rng.choices("the quickaei", k=5000))]


def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("section, long_word", [(1 << 20, 200), (40, 3)])
def test_counts_equal_the_library(texts, monkeypatch, section, long_word):
    monkeypatch.setattr(token_counts, "SECTION_CHARS", section)
    monkeypatch.setattr(token_counts, "LONG_WORD", long_word)
    monkeypatch.setattr(token_counts, "MOST_WORDS", 100)
    assert token_counts.TokenCounter(PATH).counts(texts) == expected(texts)


def test_only_single_tokens_are_whole():
    whole = list(token_counts.TokenCounter(PATH).whole)
    assert len(whole) > 45_000 and set(expected(whole)) == {1}


def test_counts_of_a_table(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts[:200])] + [(500, None, None, 1), (501, "", "x", 1), (3, texts[3], "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, id int")
    found = sorted(tuple(r) for r in token_counts.count_tokens(frame, PATH).collect())
    wanted = zip(rows, expected([r[1] or "" for r in rows]))
    assert found == sorted((r[0], len((r[1] or "").encode()), n) for r, n in wanted)
    assert token_counts.count_tokens(frame.limit(0), PATH).count() == 0

"""Operators on documents against brute force, the reference tokenizer, and odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, mixing, near_copies, personal, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken int, score string"


def table(spark, rows):
    """Documents with two more columns whose names operators use for their own results."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, "x") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    words = random.Random(4).choices(["ab", "cde", "éf", "gh,", "ijk.", "Lm"], k=4000)
    long_ = " ".join(words)
    rows = [(1, None, "b"), (2, "", "b"), (3, "  \n", None), (4, "one", "b"), (5, long_, "a"), (6, long_, "a"),
            (7, long_[:9000] + "changed here " + long_[9000:], None), (8, "one", "é"), (8, "one", "é")]
    return table(spark, rows)


def test_tokens_equal_the_reference(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    rng = random.Random(8)
    texts = ["".join(rng.choices(rng.choice(["abcdeins th", "aab", "'stdrevml", "!=.,-12", "日本語のé"]), k=rng.randint(0, 40)))
             for _ in range(300)] + ["a<|endoftext|>B", "ΣΑΣ it's", "x" * 5000]
    frame = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    for r in bpe.tokenize(frame, path).join(frame.dropDuplicates(), "doc_id").collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, reference.decode(ids, skip_special_tokens=False))
    assert bpe.tokenize(frame.limit(0), path).count() == 0


def test_near_copies(spark, odd):
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(odd).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 4}
    assert sorted(r.doc_id for r in near_copies.keep_one(odd).collect()) == [1, 2, 3, 4, 5]
    assert near_copies.near_copies(odd.limit(0)).count() == 0


def test_crowded_group_of_near_copies_stays_whole(spark):
    """More near copies than a block holds: every document that is alike to another is in its class."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(260):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words), "a"))
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(table(spark, rows)).collect()}
    marks = [near_copies.shingles(t.encode()) for _, t, _ in rows]
    for i in range(260):
        for j in range(i):
            if found[i] != found[j]:
                assert not near_copies.alike(marks[i], marks[j])


def brute_repeats(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - repeats.LENGTH + 1):
            window = data[i : i + repeats.LENGTH]
            gone[i : i + repeats.LENGTH] |= window in seen
            seen.add(window)
        out[doc] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeats_equal_brute_force(spark, odd, crowded):
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdef é", k=150))
    more = [(i, "".join(rng.choices("abc ", k=rng.randint(0, 200))) + passage[i % 9 :] + str(i), "a") for i in range(20, 60)]
    more += [(70, "z" * 400, "a"), (71, passage[:99], "a"), (72, passage[:100], "a")]
    frame = odd.union(table(spark, more))
    rows = {(r.doc_id, r.text) for r in frame.collect()}
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(frame, crowded).collect()}
    assert found == brute_repeats(rows)


def test_fixed_formats_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(rng.choice(["12.@a- +()", "0129. -", "a@b.@-", "+1 ()-2.3", "4111 1-", "25.51"]), k=rng.randint(0, 45)))
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if good(k, m[0])]
        assert personal.fixed_spans(text) == want


def test_context_finds_unseen_identifiers(spark):
    # Made-up identifiers: known access keys teach the words before them, which then show a key of another form.
    rows = [(i, f'so the key = "{hashlib.sha1(str(i).encode()).hexdigest()}" is', "a") for i in range(60)]
    rows += [(100, 'my key = "QX77K20ABC99" and invoice 20240301', "a"), (101, None, "a"), (102, "mail a.b@c.de", None)]
    found = {r.doc_id: r for r in personal.find_personal(table(spark, rows)).collect()}
    assert [tuple(s) for s in found[100].found] == [("secret", 10, 22)]
    assert found[101].base == found[101].found == []
    clean = {r.doc_id: r.text for r in personal.redact(table(spark, rows)).collect()}
    assert clean[100] == 'my key = "<SECRET>" and invoice 20240301' and clean[102] == "mail <EMAIL>" and clean[101] is None


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(200):
        votes = [rng.choice([0, 1, 5, 7, rng.random() * 100]) for _ in range(rng.randint(1, 9))]
        seats, won = rng.randint(0, 60), [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == won


def test_mix_meets_its_targets(spark, odd):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    first, second = (mixing.mix(table(spark, rows)).toPandas().sort_values("doc_id", ignore_index=True) for _ in range(2))
    assert first.equals(second) and (first["taken"] <= 3 * first["size"]).all()
    for _, own in first.groupby(first["source"].fillna("none")):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert abs(own["taken"].sum() - own["target"].iloc[0]) < 0.02 * own["target"].iloc[0] + 256
    assert abs(first.drop_duplicates("source")["target"].sum() - first["size"].sum()) < 1e-3
    assert mixing.mix(odd).count() == 9 and mixing.apply_mix(odd).columns == odd.columns
    assert mixing.mix(odd.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, data_dir, odd):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    model = quality.fit_quality(read("documents"), read("labels"))
    scored = quality.score_quality(read("documents"), model).join(read("labels"), "doc_id")
    held = scored.filter(quality.held_out(scored["doc_id"])).toPandas()
    assert ((held["score"] >= 0.3) == (held["quality"] == 1)).mean() > 0.97
    scores = [r.score for r in quality.score_quality(odd, model).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(odd, model, 0).count() == 9
    unfitted = quality.fit_quality(odd, read("labels").limit(0))
    assert {r.score for r in quality.score_quality(odd, unfitted).collect()} == {0.5}

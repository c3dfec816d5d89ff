"""The trie of shared beginnings against one built from all beginnings in memory."""

import hashlib
import random
from collections import defaultdict

from tidemark.llm.prefix_trie import prefix_trie


def brute_trie(conversations):
    members, children, leaves, chars = (defaultdict(kind) for kind in (list, int, int, int))
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[conversations[conv][:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, through in members.items():
        for depth in range(len(node) + 1):
            chars[node[:depth]] += (len(through) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if conversations[c] == node).encode()).hexdigest()
    return {
        (m[0], len(node)): (members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], chars[node], digest(node))
        for node, m in members.items()}


def test_trie_equals_brute_force(spark):
    # Made-up chat turns: few different ones, so that many conversations begin alike; two conversations are long.
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None, "longer text"]))
    shared = [turn() for _ in range(700)]
    rows = []
    for conv in range(150):
        n = rng.choice([1, 2, 3, 8, 9, 16, 17, 25]) if conv > 1 else 600 + conv
        own = shared[: rng.randint(0, n)] if conv > 1 else shared[:590]
        own = own + [turn() for _ in range(n - len(own))]
        rows += [(conv, i * 3 or None, *t, "x") for i, t in enumerate(own)]
    rows += [(3000 + c, i, "user", "the same", "x") for c in range(1100) for i in range(2)] + [(None, 1, "user", "no conversation", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(0,), (9000,), (9000,), (None,)], "conv_id long")
    conversations = defaultdict(tuple, {9000: ()})
    for conv, _, role, text, _ in rows:
        if conv is not None:
            conversations[conv] += ((role or "", text or ""),)
    found = prefix_trie(frame.repartition(5), silent).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, r.ends_sha256) for r in found}
    assert len(found) == len(got) and got == brute_trie(conversations)
    assert prefix_trie(frame.limit(0)).count() == 0


def test_repeated_rows_are_turns(spark):
    frame = spark.createDataFrame([(7, 1, "user", "hi")] * 3, "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_children) for r in prefix_trie(frame).collect()) == [(0, 1), (1, 1), (2, 1), (3, 0)]

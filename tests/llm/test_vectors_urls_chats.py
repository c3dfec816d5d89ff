"""Vector, URL and chat operators against brute force and on odd rows."""

import json
import random
import re

import numpy as np

from tidemark.llm.metric_tree import top_k
from tidemark.llm.toolcalls import Parameter, link_tool_calls
from tidemark.llm.url_rules import GlobAutomaton, Rule, judge_urls
from tidemark.llm.vector_links import link_vectors


def test_links_and_components(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    x = np.concatenate([rng.normal(size=(300, 24)), centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 24)) * 0.16])
    x[700:740] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    extra = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (905, [1.0, 2.0])]
    found = {r.id: r for r in link_vectors(spark.createDataFrame(rows + extra + rows[:3], "id long, vector array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    names = np.arange(len(x))
    for _ in range(len(x)):
        new = np.where(linked, names, len(x)).min(axis=1)
        if (new == names).all():
            break
        names = new
    assert len(found) == 806 and all((found[i].links, found[i].component) == (0, i) for i in range(900, 906))
    counts = linked.sum(axis=1) - 1
    got = np.array([found[i].links for i in range(len(x))])
    assert (got <= counts).all() and got.sum() >= 0.98 * counts.sum()
    assert np.mean([found[i].component == names[i] for i in range(len(x))]) > 0.98


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.integers(-3, 4, (700, 6)), np.ones((200, 6), int)]).astype(float)  # many ties and copies
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [float("inf")] * 6)],
                                  "id long, vector array<double>")
    found = top_k(frame, frame.filter("id % 100 = 0"), tree_rows=250, block_rows=4).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 900, 100):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert [tuple(r) for r in found] == want


def test_globs_equal_regular_expressions():
    rng = random.Random(5)
    for _ in range(60):
        globs = ["".join(rng.choices("ab*?.", k=rng.randint(1, 40))) for _ in range(rng.randint(1, 9))]
        texts = ["".join(rng.choices("ab.é", k=rng.randint(0, 50))) for _ in range(40)]
        rules = [re.compile("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in g), re.S) for g in globs]
        want = [max([i for i, r in enumerate(rules) if r.fullmatch(t)], default=-1) for t in texts]
        assert GlobAutomaton(globs).match(texts).tolist() == want


def test_url_verdicts(spark):
    rules = [Rule("allow", "com"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/")]
    cases = {
        "http://A.com/en/x?y": ("a.com", "/en/x", "a.com/en/", "block"), "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        "https://ba.com/en/": ("ba.com", "/en/", "com/", "allow"), "x://com": ("com", "", None, "deny"), "a.com/en/": ("", "", None, "deny"),
        "http://b.org/x.a.com/en/": ("b.org", "/x.a.com/en/", None, "deny"), None: ("", "", None, "deny"), "": ("", "", None, "deny"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = judge_urls(pages, rules, default="deny").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_tool_calls(spark):
    # Made-up calls: a chain written out of order, a cycle, and every kind of fault.
    call = lambda c, turn, id_, args, after=None, tool="add": (c, turn, "assistant", None, id_, tool, args, after)
    result = lambda c, turn, id_: (c, turn, "tool", "r" + id_, id_, None, None, None)
    good = '{"y": 2, "x": 1.5}'
    rows = [call(1, 4, "c", good, "b"), call(1, 0, "a", good), call(1, 2, "b", good, "a"), call(1, 6, "d", '{"x": "1", "z": 0}'),
            call(1, 8, "e", "nonsense"), call(1, 9, "f", good, tool="none"), call(2, 0, "p", good, "q"), call(2, 1, "q", good, "p"),
            call(None, 0, "n", good), (3, 0, "user", "hello", None, None, None, None)]
    rows += [result(1, t, i) for t, i in ((5, "c"), (1, "a"), (3, "b"), (7, "d"), (10, "f"), (11, "lost"))] + rows[:1]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string")
    found = {r.call_id: r for r in link_tool_calls(frame, {"add": [Parameter("x", "number"), Parameter("y", "integer")]}).collect()}
    assert {k: r.step for k, r in found.items()} == {"a": 0, "b": 1, "c": 2, "d": 0, "e": 0, "f": 0, "p": None, "q": None, "lost": None}
    assert found["a"].errors == [] and found["a"].json == '{"arguments":{"x":1.5,"y":2},"call_id":"a","result":"ra","step":0,"tool":"add"}'
    assert found["d"].errors == ["unknown argument z", "x is not of type number", "y is missing"]
    assert found["e"].errors == ["arguments are not a JSON object", "no result"] and json.loads(found["e"].json)["arguments"] == "nonsense"
    assert found["f"].errors == ["unknown tool"] and "waits for itself" in found["p"].errors and found["lost"].errors == ["result without a call"]

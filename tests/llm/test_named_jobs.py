"""Jobs over whole tables that hold odd rows, all made up for the test."""

import numpy as np
import pytest

from tidemark.llm import jobs, mixing, personal, repeats
from tidemark.llm.vector_links import link_vectors


def test_search_leaves_out_vectors_that_are_not_finite(spark, scratch):
    rows = [(i, [float(i % 7), 1.0]) for i in range(12)] + [(3, [3.0, 1.0]), (20, [float("nan"), 1.0]), (21, [float("inf"), 1.0]), (22, [None, 9.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.nearest_vectors(spark, scratch).orderBy("rank").collect()
    want = sorted(((-1024 * 1024, i) for i in range(1, 12)))[:10]
    assert [(r.query_id, -r.score, r.vec_id) for r in found] == [(0, s, i) for s, i in want]


def test_spans_of_all_kinds_in_order(spark, scratch):
    text = "+1 555 123 4567 x@y.zz 1.2.3.4 " + "a" * 40 + " +1 555 123 4568"
    learned = [(i, f"token: {i:040x}") for i in range(9)]
    spark.createDataFrame([(100, text), (101, "token: AB12CD34EF +1 555 123 4567 x@y.zz"), *learned], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    found = {r.doc_id: r.spans for r in jobs.personal_spans(spark, scratch).collect()}
    assert found[100] == "email:16:22,ip:23:30,phone:0:15,phone:72:87"
    places = [s.split(":") for s in found[101].split(",")]
    assert places == sorted(places, key=lambda s: (personal.KINDS.index(s[0]), int(s[1]))) and len(places) >= 2


@pytest.mark.parametrize("sizes", [{"a": [70]}, {"a": [30], "b": [3000] * 3}, {"a": [400], "b": [9000], "c": [10]}])
def test_small_sources_and_long_documents_meet_their_targets(spark, sizes):
    rows = [(100 * i + j, " w" * n, s, 2 * n) for i, (s, own) in enumerate(sizes.items()) for j, n in enumerate(own)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").selectExpr("*", "1 as _id", "2 as _COPIES")
    found = mixing.mix(documents).toPandas()
    assert (found["taken"] <= 3 * found["size"]).all()
    for _, own in found.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 0.05 * own["target"].iloc[0] + 1
    made = mixing.apply_mix(documents)
    words = {r.doc_id: r.n for r in made.groupBy("doc_id").agg({"n_chars": "sum"}).toDF("doc_id", "n").collect()}
    assert made.columns == documents.columns and {r.doc_id: 2 * r.taken for r in found.itertuples() if r.taken} == words


def test_repeated_ids_and_clashing_columns(spark):
    documents = spark.createDataFrame([(1, "b" * 300, 5), (1, "a" * 120, 5), (2, "call +1 555 123 4567", 5)], "doc_id long, text string, _id int")
    found = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(documents).collect()}
    assert found == {1: (120, b"a"), 2: (20, b"call +1 555 123 4567")}
    assert "call <PHONE>" in [r.text for r in personal.redact(documents).collect()]


def test_rare_links_are_found(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(6000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for i in range(150):  # neighbours just above the threshold, and copies
        off = draw.normal(size=48)
        off -= off @ x[i] * x[i]
        x[3000 + i] = x[i] + 0.31 * off / np.linalg.norm(off)
    x[5000:5400] = x[4999]
    found = {r.id: r for r in link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")).collect()}
    assert sum(found[3000 + i].component == i for i in range(150)) >= 147
    assert found[5000].links == 400 and sum(r.links for r in found.values()) <= 300 + 401 * 400

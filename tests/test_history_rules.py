"""Merge rules on a hand-traced case, brute-force checks of graph scores and quantiles."""

import datetime as dt
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.bitemporal import known_history
from tidemark.operators.graph import connected_components, pagerank
from tidemark.operators.history import build_history, merge_late, merge_replace, merge_update
from tidemark.operators.quantiles import exact_quantiles
from tidemark.plans.audit import compact_versions
from tidemark.plans.loads import end_of_day_snapshots
from tidemark.session import work_root
from tidemark.spec import HISTORY_SCHEMA, STAGED_SCHEMA, STATION_COLUMNS

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)


def t(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def event(seq, bike, when, kind, station):
    lat = None if station is None else Decimal(40 + station * 0.001).quantize(Decimal("0.00000001"))
    lon = None if station is None else Decimal(-74 + station * 0.001).quantize(Decimal("0.00000001"))
    name = None if station is None else f"Station {station}"
    return (seq, bike, when, kind, station, lat, lon, name, None, "f", when)


def frame(spark, rows, schema=STAGED_SCHEMA):
    return spark.createDataFrame(rows, schema)


def simple(df):
    return sorted((r.bikeid, r.eff_timestamp, r.end_timestamp, r.status, r.station_id) for r in df.collect())


EXPECTED = [
    (1, t(8, 0), t(8, 20), "start", 10),
    (1, t(8, 20), t(10, 0), "stop", 20),
    (1, t(10, 0), OPEN, "start", 20),
    (2, t(9, 0), t(9, 30), "start", 30),
    (2, t(9, 30), OPEN, "stop", 30),
    (3, t(10, 5), OPEN, "start", 10),
]


def _batches(spark):
    b1 = frame(spark, [event(1, 1, t(8, 0), "start", 10), event(2, 1, t(8, 20), "stop", 20),
                       event(3, 2, t(9, 0), "start", None), event(4, 2, t(9, 30), "stop", 30)])
    b2 = frame(spark, [event(5, 1, t(10, 0), "start", 20), event(6, 3, t(10, 5), "start", 10)])
    return b1, b2


def test_merges_agree_on_in_order_batches(spark):
    b1, b2 = _batches(spark)
    first = build_history(b1)
    for merge in (merge_replace, merge_update, merge_late):
        assert simple(merge(first, b2)) == EXPECTED, merge.__name__


def test_coordinates_written_by_name(spark):
    b1, b2 = _batches(spark)
    merged = merge_late(build_history(b1), b2).collect()
    assert all(r.station_latitude > 0 > r.station_longitude for r in merged if r.station_id is not None)


def test_late_and_replayed_events(spark):
    b1, b2 = _batches(spark)
    history = merge_late(build_history(b1), b2)
    late = frame(spark, [event(7, 1, t(8, 10), "stop", 10)])
    got = simple(merge_late(history, late))
    assert (1, t(8, 0), t(8, 10), "start", 10) in got
    assert (1, t(8, 10), t(8, 20), "stop", 10) in got
    assert sum(1 for r in got if r[0] == 1 and r[2] == OPEN) == 1
    replay = frame(spark, [event(6, 3, t(10, 5), "start", 10)])
    assert simple(merge_late(history, replay)) == simple(history)
    # The fixed rules keep the overlap a late event makes.
    replaced = simple(merge_replace(history, late))
    assert sum(1 for r in replaced if r[0] == 1 and r[2] == OPEN) == 2


def test_ties_keep_lowest_seq_and_backfill_one_step(spark):
    rows = [event(2, 1, t(8, 0), "b", 10), event(1, 1, t(8, 0), "a", 20),
            event(3, 1, t(9, 0), "c", None), event(4, 1, t(9, 30), "d", None), event(5, 1, t(9, 45), "e", 30)]
    got = simple(build_history(frame(spark, rows)))
    assert got[0][3] == "a" and got[0][4] == 20
    assert [r[4] for r in got] == [20, None, 30, 30]


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 3, 2.0), (1, 4, 1.0)]
    nodes = [1, 2, 3, 4]
    e = spark.createDataFrame(edges, "src int, dst int, w double")
    n = spark.createDataFrame([(v,) for v in nodes], "node int")
    got = {r.node: r.rank for r in pagerank(e, n).collect()}
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((4, 4))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([1.0 if v not in out else 0.0 for v in nodes])
    r = np.full(4, 0.25)
    for _ in range(2000):
        r = 0.15 / 4 + 0.85 * (m @ r + dangling @ r / 4)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def test_components_match_union_find(spark):
    links = [(1, 2), (2, 3), (5, 6), (7, 7)]
    nodes = [1, 2, 3, 4, 5, 6, 7]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame(links, "a int, b int"), spark.createDataFrame([(v,) for v in nodes], "node int")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_exact_quantiles_nearest_rank(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.exponential(100, 997), [5.0, 5.0, 5.0]])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}, bin_width=10.0).collect()[0]
    s = np.sort(vals)
    for name, q in (("p50", 0.5), ("p99", 0.99)):
        assert got[name] == s[int(np.ceil(q * len(s))) - 1]
    assert got.n == 1000


def test_sentinel_survives(spark):
    h = spark.createDataFrame([(1, t(8, 0), OPEN, "x", None, None, None, None)], HISTORY_SCHEMA)
    assert h.filter(F.col("end_timestamp") == F.expr("TIMESTAMP_NTZ '9999-12-31 23:59:59'")).count() == 1


def test_version_that_ends_at_the_last_microsecond_misses_that_day(spark, scratch):
    end = dt.datetime(2024, 2, 10, 23, 59, 59, 999999)
    rows = [(1, dt.datetime(2024, 2, 9, 8), end, "stop", 5, None, None, None)]
    frame(spark, rows, HISTORY_SCHEMA).write.parquet(f"{scratch}/bike_history.parquet")
    assert [r.day for r in end_of_day_snapshots(spark, scratch).collect()] == [dt.date(2024, 2, 9)]


def test_unfinished_components_fail(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in range(7)], "node long")
    with pytest.raises(RuntimeError):
        connected_components(edges, nodes, max_iter=2)


def test_known_history_when_events_arrive_backwards_or_at_random(spark):
    """At every time the rows known then are the history of the events that had arrived."""
    draw = random.Random(3)
    at = lambda m: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=m)
    arrivals = {1: [200 - m for m in range(60)], 2: [draw.randrange(100, 130) for _ in range(60)], 3: list(range(100, 160))}
    rows = [(b, at(m), at(k)) for b, ks in arrivals.items() for m, k in enumerate(ks)]
    events = spark.createDataFrame(rows, "bikeid int, activity_timestamp timestamp_ntz, landed_at timestamp_ntz")
    events = events.selectExpr("*", "0L as seq", "'stop' as activity_type", *[f"cast(null as string) as {c}" for c in STATION_COLUMNS])
    found = [(r.bikeid, r.eff_timestamp, r.end_timestamp, r.known_from, r.known_to) for r in known_history(events).collect()]
    assert len(found) <= 3 * len(rows)
    for k in map(at, range(95, 205, 3)):
        want = []
        for bike in arrivals:
            times = sorted(t for b, t, known in rows if b == bike and known <= k)
            want += zip([bike] * len(times), times, [*times[1:], dt.datetime(9999, 12, 31, 23, 59, 59)])
        assert sorted(f[:3] for f in found if f[3] <= k < f[4]) == want


def test_known_history_stores_events_that_arrive_in_order_once(spark):
    at = lambda m: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=m)
    events = spark.createDataFrame([(1, at(m), at(m + 1)) for m in range(50)], "bikeid int, activity_timestamp timestamp_ntz, landed_at timestamp_ntz")
    events = events.selectExpr("*", "0L as seq", "'stop' as activity_type", *[f"cast(null as string) as {c}" for c in STATION_COLUMNS])
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/known_history")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = lambda: {s.getPath().toString() for s in files.listStatus(folder)} if files.exists(folder) else set()
    before = tables()
    assert known_history(events).count() == 99
    assert sum(spark.read.parquet(t).count() for t in tables() - before) == 50


def test_late_merge_deals_its_rows_out_once(spark):
    """No ordered step moves events or versions again after they were dealt out by bike and slice."""
    merged = merge_late(frame(spark, [], HISTORY_SCHEMA), frame(spark, [event(1, 7, t(8, 0), "stop", 1)], STAGED_SCHEMA))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "_slice#" in plan
    assert not re.search(r"hashpartitioning\([^)]*_slice#[^)]*\), ENSURE_REQUIREMENTS", plan)


def test_runs_shrink_before_they_are_grouped(spark):
    """Tasks that put versions in order by time do not sort them by run as well; runs across slices stay whole."""
    events = [event(i, 7, t(8, i), "stop" if i < 9 else "start", 1) for i in range(12)]
    spark.conf.set("tidemark.rowsPerSlice", "3")
    try:
        compacted = compact_versions(build_history(frame(spark, events), keep_slice=True))
        rows = sorted((r.eff_timestamp, r.end_timestamp, r.status, r.versions) for r in compacted.collect())
    finally:
        spark.conf.unset("tidemark.rowsPerSlice")
    assert rows == [(t(8, 0), t(8, 9), "stop", 9), (t(8, 9), OPEN, "start", 3)]
    plan = compacted._jdf.queryExecution().executedPlan().toString()
    assert "_run#" in plan
    assert not re.search(r"hashpartitioning\([^)]*_run#[^)]*\), ENSURE_REQUIREMENTS", plan)

"""Stored histories: small writes, folding, broken-off loads, real folders of delivery files."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
from tidemark.operators.history import RANK, merge_late, new_versions
from tidemark.plans import loads
from tidemark.plans.folder_loads import count_new_events, load_new_files
from tidemark.session import read_table
from tidemark.sinks import layers
from tidemark.sinks.layers import LayeredHistory
from tidemark.sinks.states import ConcurrentLoadError
from tidemark.spec import HISTORY_SCHEMA

FIXED = ["bikeid", "eff_timestamp", "end_timestamp", "status"]


def _rows(df):
    return oracle.normalize(oracle.spark_rows(df.select(*FIXED)))


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def _events(spark, *rows):
    """Made-up events (rank, bike, minute, type)."""
    start = dt.datetime(2024, 3, 1)
    columns = f"{RANK} long, bikeid int, activity_timestamp timestamp_ntz, activity_type string"
    df = spark.createDataFrame([(r, b, start + dt.timedelta(minutes=m), t) for r, b, m, t in rows], columns)
    empty = {"station_id": "int", "station_latitude": "decimal(10,8)", "station_longitude": "decimal(10,8)", "station_name": "string"}
    return df.withColumns({c: F.lit(None).cast(t) for c, t in empty.items()})


def test_a_load_writes_what_it_brings(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    start = read_table(spark, root, "bike_history")
    history = LayeredHistory(spark, f"{scratch}/h", start)
    history.fold()
    base = _bytes(f"{scratch}/h")
    bike = start.filter("bikeid is not null").first().bikeid
    history.add(new_versions(_events(spark, (1, bike, 5, "start")), RANK), "a")
    assert _bytes(f"{scratch}/h") - base < base / 10
    assert _rows(history.read()) == _rows(merge_late(start, _events(spark, (1, bike, 5, "start")).withColumnRenamed(RANK, "seq")))


def test_folding_changes_no_row_and_older_states_stay(spark, scratch, monkeypatch):
    monkeypatch.setattr(layers, "MOST_LAYERS", 2)
    start = spark.createDataFrame([], HISTORY_SCHEMA)
    history = LayeredHistory(spark, f"{scratch}/h", start)
    # The second batch is late, the third ties with the first but ranks before it.
    batches = [[(5, 1, 10, "start"), (6, 2, 1, "stop")], [(7, 1, 3, "stop")], [(2, 1, 10, "park")], [(9, 1, 10, "lost"), (9, 1, 30, "stop")]]
    seen = []
    for i, batch in enumerate(batches):
        history.add(new_versions(_events(spark, *batch), RANK), str(i))
        seen.append((history.state().number, _rows(history.read())))
    assert history.state().base is not None
    at = lambda m: dt.datetime(2024, 3, 1, 0, m)
    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    want = [(1, at(3), at(10), "stop"), (1, at(10), at(30), "park"), (1, at(30), end, "stop"), (2, at(1), end, "stop")]
    assert seen[-1][1] == oracle.normalize(want)
    assert [_rows(history.read(number)) for number, _ in seen] == [rows for _, rows in seen]


def test_of_two_loads_at_once_one_fails_without_effect(spark, scratch):
    history = LayeredHistory(spark, f"{scratch}/h", spark.createDataFrame([], HISTORY_SCHEMA))
    late = history.state()
    history.add(new_versions(_events(spark, (1, 1, 1, "start")), RANK), "first")
    before = _rows(history.read())
    history.state = lambda number=None: late
    with pytest.raises(ConcurrentLoadError):
        history.add(new_versions(_events(spark, (1, 1, 2, "stop")), RANK), "second")
    del history.state
    assert _rows(history.read()) == before


def _deliver(folder, name, *records):
    """A made-up delivery file with its records on one line."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as out:
        out.write("".join(r if isinstance(r, str) else json.dumps(r) for r in records) + "\n\n")


def _record(bike, minute, kind):
    return {"bikeid": bike, "activity_timestamp": f"2024-03-01 00:{minute:02d}:00", "activity_type": kind}


def test_runs_over_a_real_folder(spark, scratch, monkeypatch):
    folder = f"{scratch}/in"
    history = LayeredHistory(spark, f"{scratch}/h", spark.createDataFrame([], HISTORY_SCHEMA))
    run = lambda: load_new_files(spark, folder, history, f"{scratch}/staging")
    _deliver(folder, "dt=1/manual upload+1 [a].gz", _record(1, 5, "start"), _record(1, 9, "stop"), '{"bikeid": 1, "act')
    _deliver(folder, "b.gz", _record(2, 1, "start"))
    _deliver(folder, "notes.txt", "not a delivery")
    first = run()
    assert (first.files, first.accepted, first.rejected, count_new_events(history, first)) == (2, 3, 1, 3)
    again, rows = run(), _rows(history.read())
    assert (again.files, again.before) == (0, again.after)
    # A late file arrives, and the run breaks off just before its state appears.
    _deliver(folder, "a.gz", _record(1, 7, "park"), _record(1, 9, "lost"))
    publish = LayeredHistory._publish
    monkeypatch.setattr(LayeredHistory, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run()
    assert _rows(history.read()) == rows
    monkeypatch.setattr(LayeredHistory, "_publish", publish)
    second = run()
    assert (second.files, second.accepted, count_new_events(history, second)) == (1, 2, 1)
    got = [(r.bikeid, r.eff_timestamp.minute, r.status) for r in history.read().orderBy("bikeid", "eff_timestamp").collect()]
    assert got == [(1, 5, "start"), (1, 7, "park"), (1, 9, "stop"), (2, 1, "start")]


def test_arrival_days_have_a_state_each_and_resume(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    whole = loads.multi_batch_merge_by_arrival(spark, root, f"{scratch}/h")
    history = LayeredHistory(spark, f"{scratch}/h", read_table(spark, root, "bike_history"))
    days = read_table(spark, root, "bike_events").filter("bikeid is not null and activity_timestamp is not null")
    days = [str(r[0]) for r in days.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    assert [history.state(n + 1).load for n in range(len(days))] == days == days[: history.state().number]
    # A run that had published only the first days goes on after them.
    for n in range(len(days) // 2, len(days)):
        os.remove(f"{scratch}/h/states/{n + 1:012d}.json")
    rows = _rows(whole)
    assert _rows(loads.multi_batch_merge_by_arrival(spark, root, f"{scratch}/h")) == rows


def test_scaled_merge_records_its_time(spark, data_dir, scratch):
    loads.scaled_merge_benchmark(spark, os.path.join(data_dir, "odd"), f"{scratch}/out", copies=2)
    assert {r.stage for r in spark.read.json(f"{scratch}/out/seconds").filter("seconds > 0").collect()} == {"events", "history"}

"""Streams that recompute only the groups which a micro-batch touches."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.plans import streams
from tidemark.streaming import monitors
from tidemark.streaming.board import run_board_stream
from tidemark.streaming.revised import revised_results, run_revised_stream
from tidemark.streaming.sources import stream_table

NIGHT = dt.datetime(2024, 3, 1, 23, 0)


def _at(minute):
    return NIGHT + dt.timedelta(minutes=minute)


def test_late_event_joins_sessions_and_recomputes_only_its_day(spark, scratch):
    group, work, seen = ["bikeid", "day"], f"{scratch}/work", []
    for events in ([(1, 0), (1, 50), (1, 80), (2, 0), (2, 60)], [(1, 25), (1, 50), (2, 91)]):
        rows = [(bike, _at(minute)) for bike, minute in events]
        spark.createDataFrame(rows, "bikeid int, activity_timestamp timestamp_ntz").coalesce(1).write.mode("append").parquet(
            f"{scratch}/bike_events.parquet")
        run_revised_stream(
            spark, stream_table(spark, scratch, "bike_events"), streams._event_rows, monitors.day_sessions, group, work
        ).awaitTermination()
        found = monitors.joined_sessions(revised_results(spark, work, group))
        seen.append(sorted((r.bikeid, r.session_start, r.session_end, r.events) for r in found.collect()))
    assert seen[0] == [(1, _at(0), _at(0), 1), (1, _at(50), _at(80), 2), (2, _at(0), _at(0), 1), (2, _at(60), _at(60), 1)]
    # The late event closes the first gap; the session goes on after midnight.  31 minutes end a session.
    assert seen[1] == [(1, _at(0), _at(80), 4), (2, _at(0), _at(0), 1), (2, _at(60), _at(60), 1), (2, _at(91), _at(91), 1)]
    second = spark.read.parquet(f"{work}/result").filter("_batch = 1")
    assert sorted((r.bikeid, r.day.day) for r in second.collect()) == [(1, 1), (2, 2)]


def _record(number, minute, kind):
    """A made-up stream record of bike 7."""
    data = {"bikeid": 7, "activity_timestamp": str(_at(minute)), "activity_type": kind, "station_id": number}
    return number, "7", json.dumps(data), _at(minute)


def test_late_stop_replaces_the_pair_of_the_day_before(spark, scratch):
    schema = "sequence_number long, partition_key string, data string, arrival_ts timestamp_ntz"
    files = [_record(1, 10, "start"), _record(2, 90, "stop")], [_record(3, 70, "stop")], [_record(4, 2000, "start")]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/stream_records.parquet")
    pairs = streams.stream_pair_trip_events(spark, scratch).collect()
    assert [tuple(r) for r in pairs] == [(7, _at(10), 1, _at(70), 3)]


def test_board_takes_few_tasks_for_a_small_batch(spark, scratch):
    stations = spark.createDataFrame([(1, 3)], "station_id int, capacity int")
    for number in (1, 2):
        spark.createDataFrame([_record(number, number, "stop")[::2]], "sequence_number long, data string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/stream_records.parquet")
    query = run_board_stream(spark, stream_table(spark, scratch, "stream_records"), stations, f"{scratch}/w")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]  # a state store takes a task for each of its parts, however few rows come
    assert spark.read.parquet(f"{scratch}/w/places").agg(F.count_distinct("batch")).first()[0] == 2

"""Streaming jobs equal their batch definitions; a restart reads nothing twice."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from tidemark.operators.history import RANK, merge_late, new_versions
from tidemark.plans import ingest, streams
from tidemark.session import read_table
from tidemark.sources import landed
from tidemark.streaming import additive, monitors
from tidemark.streaming.daily import latest_days, run_daily_stream
from tidemark.streaming.history_stream import ToEvents, run_history_stream, stream_history, stream_record_events
from tidemark.streaming.sources import stream_table

FIXED = ["bikeid", "eff_timestamp", "end_timestamp", "status"]


def _fixed(df):
    return oracle.normalize(oracle.spark_rows(df.select(*FIXED)))


def test_record_stream_equals_batch_merge(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    start = read_table(spark, root, "bike_history")
    source = stream_table(spark, root, "stream_records")
    q = run_history_stream(spark, source, stream_record_events, start, scratch)
    q.awaitTermination()
    got = stream_history(spark, scratch, start).read()
    events, _ = stream_record_events(read_table(spark, root, "stream_records"))
    want = merge_late(start, events.withColumnRenamed("_rank", "seq"))
    assert _fixed(got) == _fixed(want)
    # Restart on the same checkpoint: no new files, no new snapshot, same result.
    q2 = run_history_stream(spark, stream_table(spark, root, "stream_records"), stream_record_events, start, scratch)
    q2.awaitTermination()
    assert _fixed(stream_history(spark, scratch, start).read()) == _fixed(got)


def test_landed_stream_equals_batch_merge(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = streams.stream_landed_files_to_history(spark, root)
    lines = read_table(spark, root, "raw_lines").filter(
        F.col("path").startswith(ingest.LANDING_PREFIX) & F.col("path").endswith(ingest.LANDING_SUFFIX)
    )
    judged = ingest.record_seq(ingest.rank_paths(lines), landed.load_json_lines(lines))
    events = judged.filter(F.col("reject_reason").isNull())
    want = merge_late(read_table(spark, root, "bike_history"), events)
    assert _fixed(got) == _fixed(want)


def test_records_of_one_file_are_judged_by_several_tasks(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    tasks = []

    def part(judged):
        tasks.append(judged.select(F.spark_partition_id()).distinct().count())
        return stream_record_events.part(judged)

    source = stream_table(spark, root, "stream_records")
    start = read_table(spark, root, "bike_history")
    run_history_stream(spark, source, ToEvents(stream_record_events.judge, part), start, scratch).awaitTermination()
    assert tasks == [spark.sparkContext.defaultParallelism]


STATUS_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, activity_timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, activity_timestamp) + INTERVAL 5 MINUTE AS window_end,
       activity_type, count(DISTINCT seq) AS events
FROM bike_events WHERE activity_timestamp IS NOT NULL GROUP BY ALL
"""

SESSIONS_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY seq) rn
                         FROM bike_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL) WHERE rn = 1),
g AS (SELECT bikeid, activity_timestamp,
             CASE WHEN lag(activity_timestamp) OVER w IS NULL
                    OR activity_timestamp - lag(activity_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM k WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)),
h AS (SELECT *, sum(s) OVER (PARTITION BY bikeid ORDER BY activity_timestamp) AS sid FROM g)
SELECT bikeid, min(activity_timestamp) AS session_start, max(activity_timestamp) AS session_end, count(*) AS events
FROM h GROUP BY bikeid, sid
"""


def test_status_counts_and_sessions(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    con = oracle.duck(root)
    oracle.assert_same(streams.stream_status_counts_5min(spark, root), con, STATUS_COUNTS_SQL)
    oracle.assert_same(streams.stream_bike_sessions(spark, root), con, SESSIONS_SQL)


def test_dedup_records_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = sorted(r.sequence_number for r in streams.stream_dedup_records(spark, root).collect())
    rows = read_table(spark, root, "stream_records").dropDuplicates(["sequence_number"]).collect()
    spans = {}
    kept = []
    for r in sorted(rows, key=lambda r: (r.arrival_ts, r.sequence_number)):
        key = (r.partition_key, r.data)
        start = spans.get(key)
        if start is None or (r.arrival_ts - start).total_seconds() > 600:
            spans[key] = r.arrival_ts
            kept.append(r.sequence_number)
    assert got == sorted(kept)


def test_pairs_and_late_arrivals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fields = ingest.extract_json_fields(spark, root).collect()
    best = {}
    for r in fields:
        if r.bikeid is None or r.activity_timestamp is None:
            continue
        k = (r.bikeid, r.activity_timestamp)
        if k not in best or r.sequence_number < best[k].sequence_number:
            best[k] = r
    by_bike = {}
    for r in best.values():
        by_bike.setdefault(r.bikeid, []).append(r)
    want = []
    for bike, rs in by_bike.items():
        rs.sort(key=lambda r: r.activity_timestamp)
        for i, r in enumerate(rs):
            if r.activity_type != "start":
                continue
            stop = next((s for s in rs[i + 1:] if s.activity_type == "stop"), None)
            if stop and (stop.activity_timestamp - r.activity_timestamp).total_seconds() <= 86400:
                want.append((bike, r.activity_timestamp, r.station_id, stop.activity_timestamp, stop.station_id))
    got = [tuple(r) for r in streams.stream_pair_trip_events(spark, root).collect()]
    assert oracle.normalize(got) == oracle.normalize(want)
    arrivals = {r.sequence_number: r.arrival_ts for r in read_table(spark, root, "stream_records").collect()}
    late = sorted(
        r.sequence_number
        for r in fields
        if r.activity_timestamp is not None
        and (arrivals[r.sequence_number] - r.activity_timestamp).total_seconds() > 3600
    )
    assert sorted(r.sequence_number for r in streams.stream_late_arrivals(spark, root).collect()) == late


def _in_files(spark, folder, name, time, out, parts=6):
    """The table as ``parts`` files by ``time``, written so that a stream reads them out of order."""
    table = read_table(spark, folder, name).withColumn("_part", F.ntile(parts).over(Window.orderBy(time)))
    for part in (4, 1, 6, 3, 2, 5):
        table.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")


def test_files_out_of_order_lose_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    _in_files(spark, root, "bike_events", "landed_at", scratch)
    _in_files(spark, root, "stream_records", "arrival_ts", scratch)
    for job in (
        streams.stream_status_counts_5min,
        streams.stream_dedup_records,
        streams.stream_late_arrivals,
        streams.stream_pair_trip_events,
    ):
        whole, cut = job(spark, root), job(spark, scratch)
        assert whole.schema.simpleString() == cut.schema.simpleString()
        rows = oracle.normalize(oracle.spark_rows(whole))
        assert rows and rows == oracle.normalize(oracle.spark_rows(cut)), job.__name__


def test_small_batches_need_no_search_for_hot_keys(spark, data_dir):
    events, _ = stream_record_events(read_table(spark, os.path.join(data_dir, "odd"), "stream_records"))
    split, whole = (new_versions(events, RANK, split=split) for split in (True, False))
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert oracle.normalize(oracle.spark_rows(split)) == oracle.normalize(oracle.spark_rows(whole))


def test_counts_add_up_and_read_only_overlapping_numbers(spark, scratch, monkeypatch):
    table, work, read = f"{scratch}/bike_events.parquet", f"{scratch}/work", []
    chosen = additive.overlapping
    monkeypatch.setattr(additive, "overlapping", lambda *a: read.append(chosen(*a)) or read[-1])
    start = dt.datetime(2024, 3, 1)
    seen = []
    # Event 2 comes again in the third batch, and event 3, which is late, in the fourth.
    for numbers in ((1, 2, 4), (10, 11, 11), (2, 12), (3, 4)):
        rows = [(n, start + dt.timedelta(minutes=n), "stop") for n in numbers]
        spark.createDataFrame(rows, "seq long, activity_timestamp timestamp_ntz, activity_type string").coalesce(1).write.mode(
            "append").parquet(table)
        source = stream_table(spark, scratch, "bike_events")
        additive.run_additive_stream(
            spark, source, monitors.status_rows, "seq", monitors.status_counts, work).awaitTermination()
        counts = monitors.total_counts(additive.added_results(spark, work)).collect()
        seen.append({r.window_start.minute: r.events for r in counts})
    assert seen == [{0: 3}, {0: 3, 10: 2}, {0: 3, 10: 3}, {0: 4, 10: 3}]
    assert [len(r) for r in read] == [0, 0, 2, 2]


def test_daily_stream_goes_on_after_a_restart(spark, scratch):
    start = dt.datetime(2024, 3, 1, 23, 50)
    schema = "sequence_number long, partition_key string, data string, arrival_ts timestamp_ntz"
    table, work = f"{scratch}/stream_records.parquet", f"{scratch}/work"

    def arrive(*records):
        rows = [(n, "7", data, start + dt.timedelta(minutes=m)) for n, data, m in records]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table)
        source = stream_table(spark, scratch, "stream_records")
        run_daily_stream(spark, source, monitors.arrival_rows, monitors.first_of_spans, work, onward=True).awaitTermination()
        return sorted(r.sequence_number for r in latest_days(spark, work).collect())

    assert arrive((3, "a", 12), (4, "b", 12)) == [3, 4]
    # An older record of the same content opens the span; nothing else is left of its day but "b".
    assert arrive((1, "a", 5), (4, "b", 12)) == [1, 4]
    # 10 minutes after it still belongs to the span; the next one opens another.
    assert arrive((5, "a", 15), (6, "a", 16), (7, "a", 26), (8, "a", 27)) == [1, 4, 6, 8]

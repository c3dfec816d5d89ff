"""Live reports over event streams: status counts, de-duplication, sessions, trips, late alerts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import micros_between, whole_seconds_between
from tidemark.sources.landed import judge_records

SESSION_GAP_MINUTES = 30
PAIR_WITHIN_HOURS = 24
LATE_AFTER_SECONDS = 3600
DEDUP_SPAN_MINUTES = 10


def status_rows(events: DataFrame) -> DataFrame:
    """What the status counts need of staged events; events without a time have no window."""
    return events.filter(F.col("activity_timestamp").isNotNull()).select(
        "seq",
        F.window("activity_timestamp", "5 minutes").alias("w"),
        "activity_type",
    )


def status_counts(rows: DataFrame) -> DataFrame:
    """Events per 5-minute window of event time and type, however late they came; ``rows`` hold each event once."""
    return rows.groupBy("w", "activity_type").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "activity_type", "events"
    )


def total_counts(counts: DataFrame) -> DataFrame:
    """Counts of several micro-batches added up."""
    return counts.groupBy("window_start", "window_end", "activity_type").agg(F.sum("events").alias("events"))


def arrival_rows(records: DataFrame) -> DataFrame:
    return records.select("sequence_number", "partition_key", "data", "arrival_ts", F.to_date("arrival_ts").alias("day"))


def _content() -> Column:
    return F.unhex(F.sha2(F.concat_ws("\u0000", "partition_key", "data"), 256))


def first_of_spans(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Records without re-reads and without copies of the same content within 10 minutes.

    ``earlier`` holds records kept before, whose spans may still be open.
    """
    if earlier is not None:
        records = records.unionByName(earlier)
    return _first_of_spans(records.withColumn("_content", _content())).drop("_content")


def _first_of_spans(records: DataFrame) -> DataFrame:
    """``records`` (sequence_number, arrival_ts, _content and others) that open a span.

    The first record of a content opens a span of 10 minutes; the first one
    after it opens the next.  One pass over the sorted records keeps only the
    open span in memory, however often a content repeats.
    """
    ordered = (
        records.repartition("_content")
        .dropDuplicates(["_content", "sequence_number"])
        .sortWithinPartitions("_content", "arrival_ts", "sequence_number")
    )
    # Defined here so that it is shipped to Python workers by value.
    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = DEDUP_SPAN_MINUTES * 60 * 1_000_000
        last, opened = None, 0  # content of the last record, and when its span opened
        for batch in batches:
            if not batch.num_rows:
                continue
            content = batch.column("_content").to_numpy(zero_copy_only=False)
            time = batch.column("arrival_ts").cast(pa.int64()).to_numpy()
            keep = np.concatenate([[content[0] != last], content[1:] != content[:-1]])
            for i in np.flatnonzero(~keep):
                if i and keep[i - 1]:
                    opened = time[i - 1]
                if time[i] - opened > span:
                    keep[i] = True
            if keep[-1]:
                opened = time[-1]
            last = content[-1]
            yield batch.filter(pa.array(keep))

    return ordered.mapInArrow(keep_first, ordered.schema)


def content_rows(records: DataFrame) -> DataFrame:
    """Stream records with a digest of their content."""
    return records.select("sequence_number", "partition_key", "data", "arrival_ts", _content().alias("_content"))


def kept_numbers(records: DataFrame) -> DataFrame:
    """For each content the numbers of its records that open a span: at most one for every 10 minutes."""
    kept = _first_of_spans(records.select("_content", "arrival_ts", "sequence_number"))
    return kept.groupBy("_content").agg(F.collect_list(F.struct("sequence_number")).alias("found"))


def _starts_session(before: Column, start: Column) -> Column:
    return before.isNull() | (micros_between(before, start) > F.lit(SESSION_GAP_MINUTES * 60 * 1_000_000))


def day_sessions(events: DataFrame) -> DataFrame:
    """For each ``bikeid`` and ``day`` the sessions of that day's events alone."""
    times = events.repartition("bikeid", "day").select("bikeid", "day", "activity_timestamp").distinct()
    ordered = Window.partitionBy("bikeid", "day").orderBy("activity_timestamp")
    time = F.col("activity_timestamp")
    starts = times.withColumn("_start", F.when(_starts_session(F.lag(time).over(ordered), time), time))
    sessions = starts.withColumn("session_start", F.max("_start").over(ordered)).groupBy("bikeid", "day", "session_start").agg(
        F.max(time).alias("session_end"), F.count(F.lit(1)).alias("events"))
    return sessions.groupBy("bikeid", "day").agg(
        F.collect_list(F.struct("session_start", "session_end", "events")).alias("found"))


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per bike from those of single days: one that goes on after midnight is put together.

    A day has at most 48 sessions of a bike, however many events.
    """
    ordered = Window.partitionBy("bikeid").orderBy("session_start")
    start = F.col("session_start")
    starts = sessions.withColumn("_start", F.when(_starts_session(F.lag("session_end").over(ordered), start), start))
    return starts.withColumn("_first", F.max("_start").over(ordered)).groupBy("bikeid", F.col("_first").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events"))


def day_trip_pairs(records: DataFrame) -> DataFrame:
    """For each ``bikeid`` and ``day``, its 'start' records with the first later 'stop', if at most 24 hours on.

    ``records`` hold that day's and the next day's.  Of records with one time the lowest ``seq`` counts.
    """
    what = F.struct("activity_type", "station_id")
    kept = records.repartition("bikeid", "day").groupBy("bikeid", "day", "activity_timestamp").agg(F.min_by(what, "seq").alias("_r"))
    later = Window.partitionBy("bikeid", "day").orderBy(F.col("activity_timestamp").desc()).rowsBetween(Window.unboundedPreceding, -1)
    time = F.col("activity_timestamp")
    stop = F.when(F.col("_r.activity_type") == "stop", F.struct(time.alias("time"), F.col("_r.station_id").alias("station_id")))
    paired = kept.withColumn("_stop", F.last(stop, ignorenulls=True).over(later))
    within = micros_between(time, F.col("_stop.time")) <= F.lit(PAIR_WITHIN_HOURS * 3600 * 1_000_000)
    trip = F.struct(
        time.alias("start_timestamp"),
        F.col("_r.station_id").alias("start_station_id"),
        F.col("_stop.time").alias("stop_timestamp"),
        F.col("_stop.station_id").alias("stop_station_id"),
    )
    found = F.when((F.col("_r.activity_type") == "start") & (F.to_date(time) == F.col("day")) & within, trip)
    return paired.groupBy("bikeid", "day").agg(F.collect_list(found).alias("found"))


def late_arrivals(records: DataFrame) -> DataFrame:
    """Records that arrive more than an hour after the event they describe."""
    judged = judge_records(records, "data")
    lag_us = micros_between(F.col("activity_timestamp"), F.col("arrival_ts"))
    return judged.filter(F.col("activity_timestamp").isNotNull() & (lag_us > F.lit(LATE_AFTER_SECONDS * 1_000_000))).select(
        "sequence_number",
        "bikeid",
        "activity_timestamp",
        "arrival_ts",
        whole_seconds_between(F.col("activity_timestamp"), F.col("arrival_ts")).alias("lag_seconds"),
    )

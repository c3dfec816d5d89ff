"""Streaming jobs run to completion over the tables: each returns the final result.

Every job reads its table through the file stream source, keeps a checkpoint
and its outputs in a fresh folder under the work root, runs with an
``availableNow`` trigger and returns what the stream wrote.  In production
the same functions run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.plans.ingest import LANDING_PREFIX, LANDING_SUFFIX
from tidemark.session import fresh_dir, read_table
from tidemark.sources.landed import judge_records
from tidemark.streaming import monitors
from tidemark.streaming.additive import added_results, run_additive_stream
from tidemark.streaming.board import bike_places, latest_board, newest_places, run_board_stream, station_board
from tidemark.streaming.history_stream import (
    landed_line_events,
    run_history_stream,
    stream_history,
    stream_record_events,
)
from tidemark.streaming.revised import revised_results, run_revised_stream, stored_rows
from tidemark.streaming.sources import stream_table


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_landed_files_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed delivery-file lines streamed into the stored history, one state per batch."""
    work = fresh_dir(spark, "landed_stream")
    start = read_table(spark, root, "bike_history")
    source = stream_table(spark, root, "raw_lines")
    _finish(run_history_stream(spark, source, landed_line_events(LANDING_PREFIX, LANDING_SUFFIX), start, work))
    return stream_history(spark, work, start).read()


def stream_records_to_history(spark: SparkSession, root: str) -> DataFrame:
    """The keyed event stream merged into the stored history, one state per batch."""
    work = fresh_dir(spark, "record_stream")
    start = read_table(spark, root, "bike_history")
    source = stream_table(spark, root, "stream_records")
    _finish(run_history_stream(spark, source, stream_record_events, start, work))
    return stream_history(spark, work, start).read()


def stream_station_board(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks at every station after the whole event stream."""
    work = fresh_dir(spark, "station_board")
    stations = read_table(spark, root, "stations").select("station_id", "capacity")
    _finish(run_board_stream(spark, stream_table(spark, root, "stream_records"), stations, work))
    found = latest_board(spark, work)
    if found is None:  # an empty table
        found = station_board(newest_places(bike_places(read_table(spark, root, "stream_records"))), stations)
    return found


def _revised(spark: SparkSession, root: str, table: str, prepare, compute, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """The newest results of all groups, and the rows behind them."""
    work = fresh_dir(spark, f"{table}_groups")
    _finish(run_revised_stream(spark, stream_table(spark, root, table), prepare, compute, group, work))
    found = revised_results(spark, work, group)
    if found is None:  # an empty table
        rows = prepare(read_table(spark, root, table))
        return compute(rows).select(*group, F.inline("found")), rows
    return found, stored_rows(spark, work)


def _additive(spark: SparkSession, root: str, table: str, prepare, number: str, summarize) -> DataFrame:
    work = fresh_dir(spark, f"{table}_sums")
    _finish(run_additive_stream(spark, stream_table(spark, root, table), prepare, number, summarize, work))
    found = added_results(spark, work)
    if found is None:  # no row has come
        found = summarize(prepare(read_table(spark, root, table)))
    return found


def stream_status_counts_5min(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged events per 5-minute event-time window and type, late events included."""
    return monitors.total_counts(
        _additive(spark, root, "bike_events", monitors.status_rows, "seq", monitors.status_counts))


def stream_dedup_records(spark: SparkSession, root: str) -> DataFrame:
    """Stream records without re-reads and without retries inside a 10-minute span."""
    kept, records = _revised(spark, root, "stream_records", monitors.content_rows, monitors.kept_numbers, ["_content"])
    return records.drop("_content").join(kept, "sequence_number", "left_semi").dropDuplicates(["sequence_number"])


def _event_rows(batch: DataFrame) -> DataFrame:
    return ev.usable(batch).select("bikeid", "activity_timestamp", F.to_date("activity_timestamp").alias("day"))


def stream_bike_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per bike, revised as late events arrive."""
    found, _ = _revised(spark, root, "bike_events", _event_rows, monitors.day_sessions, ["bikeid", "day"])
    return monitors.joined_sessions(found)


def _record_rows(batch: DataFrame) -> DataFrame:
    """Accepted records, each for its own day and for the day before, whose trips it may end."""
    day = F.to_date("activity_timestamp")
    return ev.usable(judge_records(batch, "data")).select(
        F.col("sequence_number").alias("seq"),
        "bikeid",
        "activity_timestamp",
        "activity_type",
        "station_id",
        F.explode(F.array(day, F.date_sub(day, 1))).alias("day"),
    )


def stream_pair_trip_events(spark: SparkSession, root: str) -> DataFrame:
    """Live trips: each stream 'start' with the bike's next 'stop' within a day."""
    found, _ = _revised(spark, root, "stream_records", _record_rows, monitors.day_trip_pairs, ["bikeid", "day"])
    return found.drop("day")


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for stream records landing more than an hour after their event."""
    return _additive(spark, root, "stream_records", monitors.late_arrivals, "sequence_number", lambda alerts: alerts)

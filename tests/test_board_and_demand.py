"""The live station board and the forecast of departures."""

import datetime as dt
import json
import os

import duckdb

from tidemark.plans import demand
from tidemark.plans.streams import stream_station_board
from tidemark.session import read_table
from tidemark.streaming.board import latest_board, run_board_stream
from tidemark.streaming.sources import stream_table


def _record(number, bike, minute, kind, station):
    """A made-up stream record."""
    data = {"bikeid": bike, "activity_timestamp": f"2024-03-01 00:{minute:02d}:00", "activity_type": kind, "station_id": station}
    return number, json.dumps(data)


def test_board_ignores_late_repeated_and_tied_records(spark, scratch):
    batches = [
        [_record(1, 7, 10, "stop", 1), _record(2, 8, 5, "stop", 1), _record(3, 9, 5, "stop", 99), (4, "{cut")],
        [_record(5, 7, 3, "start", 2), _record(1, 7, 10, "stop", 1), _record(6, 8, 5, "stop", 2), _record(7, 10, 1, "Stop", 1)],
        [_record(8, 8, 20, "start", None), _record(9, 11, 1, "stop", 2), _record(10, 12, 1, "stop", 2)],
    ]
    stations = spark.createDataFrame([(1, 3), (2, 1), (3, 5)], "station_id int, capacity int")
    boards = []
    for batch in batches:  # each run takes up the stream where the last one stopped
        spark.createDataFrame(batch, "sequence_number long, data string").coalesce(1).write.mode("append").parquet(
            f"{scratch}/stream_records.parquet")
        run_board_stream(spark, stream_table(spark, scratch, "stream_records"), stations, f"{scratch}/w").awaitTermination()
        boards.append(sorted(map(tuple, latest_board(spark, f"{scratch}/w").collect())))
    assert boards == [
        [(1, 2, 1), (2, 0, 1), (3, 0, 5)],
        [(1, 2, 1), (2, 0, 1), (3, 0, 5)],
        [(1, 1, 2), (2, 2, 0), (3, 0, 5)],
    ]


def test_board_lists_every_station(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    board = stream_station_board(spark, root)
    assert board.dtypes == [("station_id", "int"), ("bikes", "bigint"), ("free_docks", "bigint")]
    assert board.count() == read_table(spark, root, "stations").count()


def test_forecast_beats_each_stations_mean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    found = demand.station_demand_forecast(spark, root).toPandas()
    rides, stations = (f"'{root}/{t}.parquet'" for t in ("rides", "stations"))
    con = duckdb.connect()
    con.register("found", found)
    rows, ours, means = con.execute(f"""
        WITH real AS (SELECT start_station_id AS s, date_trunc('hour', start_timestamp) AS h, count(*) AS n FROM {rides} GROUP BY ALL),
        mean AS (SELECT start_station_id AS s, count(*) / (53 * 24.0) AS m FROM {rides}
                 WHERE start_timestamp < TIMESTAMP '2024-02-23' GROUP BY ALL)
        SELECT count(*), sum((expected_departures - coalesce(n, 0)) ** 2), sum((coalesce(m, 0) - coalesce(n, 0)) ** 2)
        FROM found JOIN {stations} USING (station_id) LEFT JOIN real ON s = station_id AND h = hour_start
        LEFT JOIN mean ON mean.s = station_id""").fetchone()
    assert rows == len(found) == 168 * con.execute(f"SELECT count(*) FROM {stations}").fetchone()[0]
    assert found.expected_departures.min() >= 0 and found.expected_departures.notna().all()
    assert ours < 0.85 * means


def test_forecast_follows_a_stations_own_hours_and_no_later_ride(spark):
    start = dt.datetime(2024, 1, 1)
    days = [start + dt.timedelta(days=d) for d in range(53)]
    rides = [(1, d + dt.timedelta(hours=7)) for d in days for _ in range(4)] + [(2, d + dt.timedelta(hours=19)) for d in days for _ in range(4)]
    schema = "station_id int, start_timestamp timestamp_ntz"
    stations = spark.createDataFrame([(1,), (2,), (3,)], "station_id int")
    first, at = demand.ntz(demand.LEARN_FROM), demand.ntz(demand.FORECAST_FROM)
    known = spark.createDataFrame(rides, schema)
    assert demand.best_shared_rides(known, stations, first, at) == 20
    later = spark.createDataFrame([*rides, (3, dt.datetime(2024, 2, 23))], schema)
    forecast = lambda starts: sorted(map(tuple, demand.week_ahead(starts, stations, first, at, (20,)).collect()))
    rows = forecast(known)
    assert rows == forecast(later)
    by_hour = {(s, h.hour): e[0] for s, h, e in rows}
    assert by_hour[1, 7] > 3.5 and by_hour[1, 19] < 0.5 and by_hour[3, 7] == 0

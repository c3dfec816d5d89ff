"""Forecast of the rides that start at each station in every hour of the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table
from tidemark.spec import ntz

LEARN_FROM = "2024-01-01 00:00:00"
FORECAST_FROM = "2024-02-23 00:00:00"
HOURS = 168
# Rides of the network's usual day that are mixed into a station's own; the best is found on the last known week.
SHARED_RIDES = (20, 80, 320, 1_000_000_000)


def _slot(time: Column) -> list[Column]:
    """Hours of a working day differ from those of a weekend."""
    return [(F.weekday(time) >= 5).alias("weekend"), F.hour(time).alias("hour")]


def _hours(first: Column, count: Column) -> Column:
    hour = F.expr("INTERVAL '1' HOUR")
    return F.explode(F.sequence(first, F.timestamp_add("HOUR", count - 1, first), hour)).alias("hour_start")


def week_ahead(starts: DataFrame, stations: DataFrame, first: Column, start: Column, shared: tuple = SHARED_RIDES) -> DataFrame:
    """(station_id, hour_start, expected): forecasts for the week from ``start``, one for each number in ``shared``.

    ``starts`` has station_id and start_timestamp; only those in [first, start)
    are used.  A station's rides an hour are its rides in all, times the share
    that falls into such an hour: its own share, drawn towards the network's
    as the station has fewer rides.
    """
    slot = ["weekend", "hour"]
    known = starts.filter((F.col("start_timestamp") >= first) & (F.col("start_timestamp") < start))
    own = known.groupBy("station_id", *_slot(F.col("start_timestamp"))).agg(F.count(F.lit(1)).alias("_own"))
    total = own.groupBy("station_id").agg(F.sum("_own").alias("_total"))
    network = own.groupBy(*slot).agg(F.sum("_own").alias("_all"))
    usual = network.join(network.agg(F.sum("_all").alias("_rides")), F.col("_rides") > 0).select(
        *slot, (F.col("_all") / F.col("_rides")).alias("_usual"))
    span = F.timestamp_diff("HOUR", first, start)
    past = starts.sparkSession.range(1).select(_hours(first, span)).groupBy(*_slot(F.col("hour_start"))).agg(
        F.count(F.lit(1)).alias("_times"))
    week = stations.select("station_id", _hours(start, F.lit(HOURS))).select("*", *_slot(F.col("hour_start")))
    rows = week.join(own, ["station_id", *slot], "left").join(total, "station_id", "left")
    rows = rows.join(usual, slot, "left").join(past, slot, "left").na.fill(0, ["_own", "_total", "_usual"])
    share = [(F.col("_own") + n * F.col("_usual")) / (F.col("_total") + n) for n in shared]
    expected = [F.coalesce(F.col("_total") * s / F.col("_times"), F.lit(0.0)) for s in share]
    return rows.select("station_id", "hour_start", F.array(*expected).alias("expected"))


def best_shared_rides(starts: DataFrame, stations: DataFrame, first: Column, start: Column) -> int:
    """The number in ``SHARED_RIDES`` that would have forecast the last week before ``start`` best."""
    week = F.timestamp_add("HOUR", F.lit(-HOURS), start)
    hour = F.date_trunc("hour", "start_timestamp").cast("timestamp_ntz").alias("hour_start")
    true = starts.filter((F.col("start_timestamp") >= week) & (F.col("start_timestamp") < start))
    true = true.groupBy("station_id", hour).agg(F.count(F.lit(1)).alias("_true"))
    rows = week_ahead(starts, stations, first, week).join(true, ["station_id", "hour_start"], "left").na.fill(0, ["_true"])
    errors = rows.agg(*[F.sum((F.col("expected")[i] - F.col("_true")) ** 2) for i in range(len(SHARED_RIDES))]).first()
    return min(zip(SHARED_RIDES, errors), key=lambda pair: (pair[1] or 0.0, -pair[0]))[0]


def station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected departures of every station in each hour of the week from ``FORECAST_FROM``."""
    starts = read_table(spark, root, "rides").select(F.col("start_station_id").alias("station_id"), "start_timestamp")
    starts = starts.filter(F.col("station_id").isNotNull())
    stations = read_table(spark, root, "stations").select("station_id")
    first, start = ntz(LEARN_FROM), ntz(FORECAST_FROM)
    found = week_ahead(starts, stations, first, start, (best_shared_rides(starts, stations, first, start),))
    return found.select("station_id", "hour_start", F.col("expected")[0].alias("expected_departures"))

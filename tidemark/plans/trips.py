"""Jobs over rides: split into events, build history, rebuild rides, daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import micros_between, whole_seconds_between
from tidemark.operators import events as ev
from tidemark.operators.history import build_history
from tidemark.operators.ordered import slice_hot_keys, with_neighbor
from tidemark.session import read_table
from tidemark.sinks.tables import buckets_for, write_clustered
from tidemark.spec import BIKES, STATION_COLUMNS

TRIP_EVENT_COLUMNS = ["trip_id", "bikeid", "activity_timestamp", "activity_type", *STATION_COLUMNS]


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def _side(prefix: str, time_col: str, kind: str):
    return F.struct(
        F.col(time_col).alias("activity_timestamp"),
        F.lit(kind).alias("activity_type"),
        *[F.col(f"{prefix}_{c}").alias(c) for c in STATION_COLUMNS],
    )


def split_trips(trips: DataFrame) -> DataFrame:
    """A start event per trip, and a stop event when the trip has an end (no shuffle)."""
    start = _side("start", "start_timestamp", "start")
    stop = F.when(F.col("end_timestamp").isNotNull(), _side("end", "end_timestamp", "stop"))
    both = F.filter(F.array(start, stop), lambda e: e.isNotNull())
    return trips.select("trip_id", "bikeid", F.inline(both)).select(*TRIP_EVENT_COLUMNS)


def split_trips_to_events(spark: SparkSession, root: str) -> DataFrame:
    """Each ride as a start event at its origin and a stop event at its destination."""
    return split_trips(_trips(spark, root))


def trips_history(trips: DataFrame) -> DataFrame:
    """History built from ride events; ties go to the smallest trip, then start before stop."""
    events = split_trips(trips).withColumn(
        "_is_stop", (F.col("activity_type") == "stop").cast("int")
    )
    return build_history(events, BIKES, order=["trip_id", "_is_stop"])


def trips_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Build a fresh bike history from the rides alone, stored as a table bucketed by bike; return it read back."""
    trips = _trips(spark, root)
    return write_clustered(
        trips_history(trips), "trips_history", "bikeid", ["bikeid", "end_timestamp", "eff_timestamp"], buckets_for(2 * trips.count()))


def trips_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Rides rebuilt from kept staged events: a 'start' directly followed by a 'stop'."""
    kept = ev.dedup_events(read_table(spark, root, "bike_events"), keep_slice=True)
    paired = ev.with_next_event(kept, ["activity_timestamp", "activity_type", "station_id"])
    rides = paired.filter(
        (F.col("activity_type") == "start") & (F.col("_next.activity_type") == "stop")
    )
    return rides.select(
        "bikeid",
        F.col("activity_timestamp").alias("start_timestamp"),
        F.col("station_id").alias("start_station_id"),
        F.col("_next.activity_timestamp").alias("end_timestamp"),
        F.col("_next.station_id").alias("end_station_id"),
        whole_seconds_between(F.col("activity_timestamp"), F.col("_next.activity_timestamp")).alias(
            "duration_seconds"
        ),
    )


def trip_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips per data-quality issue; a trip counts under each issue it has, or under 'ok'."""
    t = _trips(spark, root)
    duration = micros_between(F.col("start_timestamp"), F.col("end_timestamp"))
    checks = [
        ("no_end", F.col("end_timestamp").isNull()),
        ("no_start_station", F.col("start_station_id").isNull()),
        ("no_end_station", F.col("end_station_id").isNull() & F.col("end_timestamp").isNotNull()),
        ("end_before_start", F.col("end_timestamp") < F.col("start_timestamp")),
        ("over_24h", duration > F.lit(24 * 3600 * 1_000_000)),
    ]
    flagged = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
        lambda x: x.isNotNull(),
    )
    issues = F.when(F.size(flagged) == 0, F.array(F.lit("ok"))).otherwise(flagged)
    return t.select(F.explode(issues).alias("issue")).groupBy("issue").agg(F.count(F.lit(1)).alias("trips"))


def station_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net inflow per station and calendar day."""
    t = _trips(spark, root)
    starts = t.filter(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"),
        F.to_date("start_timestamp").alias("day"),
        F.lit(1).alias("_s"),
        F.lit(0).alias("_e"),
    )
    ends = t.filter(F.col("end_station_id").isNotNull() & F.col("end_timestamp").isNotNull()).select(
        F.col("end_station_id").alias("station_id"),
        F.to_date("end_timestamp").alias("day"),
        F.lit(0).alias("_s"),
        F.lit(1).alias("_e"),
    )
    daily = starts.unionByName(ends).groupBy("station_id", "day").agg(
        F.sum("_s").cast("long").alias("starts"), F.sum("_e").cast("long").alias("ends")
    )
    return daily.withColumn("net", F.col("ends") - F.col("starts"))


def bike_utilization_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each calendar day each bike spent riding."""
    t = _trips(spark, root).filter(
        F.col("end_timestamp").isNotNull() & (F.col("end_timestamp") >= F.col("start_timestamp"))
    )
    days = t.select(
        "bikeid",
        "start_timestamp",
        "end_timestamp",
        F.explode(F.sequence(F.to_date("start_timestamp"), F.to_date("end_timestamp"))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.timestamp_add("DAY", F.lit(1), day_start)
    clipped = micros_between(
        F.greatest(F.col("start_timestamp"), day_start), F.least(F.col("end_timestamp"), day_end)
    )
    per_day = days.select("bikeid", "day", clipped.alias("_us")).filter(F.col("_us") > 0)
    total = per_day.groupBy("bikeid", "day").agg(F.sum("_us").alias("_us"))
    seconds = F.col("_us").cast("double") / F.lit(1_000_000.0)
    return total.select("bikeid", "day", seconds.alias("ride_seconds"), (seconds / F.lit(86400.0)).alias("utilization"))


SPLIT_TRIPS_TO_EVENTS_SQL = """
SELECT trip_id, bikeid, start_timestamp AS activity_timestamp, 'start' AS activity_type,
       start_station_id AS station_id, start_station_latitude AS station_latitude,
       start_station_longitude AS station_longitude, start_station_name AS station_name
FROM trips
UNION ALL
SELECT trip_id, bikeid, end_timestamp, 'stop', end_station_id, end_station_latitude,
       end_station_longitude, end_station_name
FROM trips WHERE end_timestamp IS NOT NULL
"""

TRIPS_TO_HISTORY_SQL = (
    "WITH ev AS (" + SPLIT_TRIPS_TO_EVENTS_SQL + """),
kept AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp
                               ORDER BY trip_id, activity_type = 'stop') AS rn
  FROM ev WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL) WHERE rn = 1)
SELECT bikeid, activity_timestamp AS eff_timestamp,
       coalesce(lead(activity_timestamp) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS end_timestamp,
       activity_type AS status,
       coalesce(station_id, lead(station_id) OVER w) AS station_id,
       coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
       coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
       coalesce(station_name, lead(station_name) OVER w) AS station_name
FROM kept WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)
"""
)

TRIPS_FROM_EVENTS_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY seq) rn
                 FROM bike_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
  WHERE rn = 1),
p AS (SELECT bikeid, activity_timestamp, activity_type, station_id,
             lead(activity_timestamp) OVER w AS nt, lead(activity_type) OVER w AS ntype,
             lead(station_id) OVER w AS ns
      FROM kept WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp))
SELECT bikeid, activity_timestamp AS start_timestamp, station_id AS start_station_id,
       nt AS end_timestamp, ns AS end_station_id,
       CAST(trunc(date_diff('microsecond', activity_timestamp, nt) / 1000000) AS BIGINT) AS duration_seconds
FROM p WHERE activity_type = 'start' AND ntype = 'stop'
"""

TRIP_QUALITY_REPORT_SQL = """
WITH i AS (
  SELECT 'no_end' AS issue FROM trips WHERE end_timestamp IS NULL
  UNION ALL SELECT 'no_start_station' FROM trips WHERE start_station_id IS NULL
  UNION ALL SELECT 'no_end_station' FROM trips WHERE end_station_id IS NULL AND end_timestamp IS NOT NULL
  UNION ALL SELECT 'end_before_start' FROM trips WHERE end_timestamp < start_timestamp
  UNION ALL SELECT 'over_24h' FROM trips WHERE end_timestamp - start_timestamp > INTERVAL 24 HOUR
  UNION ALL SELECT 'ok' FROM trips
    WHERE end_timestamp IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      AND NOT end_timestamp < start_timestamp AND NOT end_timestamp - start_timestamp > INTERVAL 24 HOUR)
SELECT issue, count(*) AS trips FROM i GROUP BY issue
"""

STATION_DAILY_ACTIVITY_SQL = """
WITH u AS (
  SELECT start_station_id AS station_id, CAST(start_timestamp AS DATE) AS day, 1 AS s, 0 AS e
  FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(end_timestamp AS DATE), 0, 1
  FROM trips WHERE end_station_id IS NOT NULL AND end_timestamp IS NOT NULL)
SELECT station_id, day, sum(s) AS starts, sum(e) AS ends, sum(e) - sum(s) AS net
FROM u GROUP BY station_id, day
"""

BIKE_UTILIZATION_DAILY_SQL = """
WITH t AS (SELECT * FROM trips WHERE end_timestamp IS NOT NULL AND end_timestamp >= start_timestamp),
d AS (SELECT bikeid, start_timestamp, end_timestamp,
             unnest(generate_series(CAST(start_timestamp AS DATE), CAST(end_timestamp AS DATE),
                                    INTERVAL 1 DAY)) AS day FROM t),
c AS (SELECT bikeid, CAST(day AS DATE) AS day,
             date_diff('microsecond', greatest(start_timestamp, CAST(day AS TIMESTAMP)),
                       least(end_timestamp, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) AS us
      FROM d)
SELECT bikeid, day, sum(us) / 1e6 AS ride_seconds, sum(us) / 1e6 / 86400 AS utilization
FROM c WHERE us > 0 GROUP BY bikeid, day
"""


def unrecorded_bike_moves(spark: SparkSession, root: str) -> DataFrame:
    """Bikes left at one station and next taken from another: moved in between without a record, such as by truck."""
    rides = slice_hot_keys(read_table(spark, root, "rides"), ["bikeid"], "start_timestamp")
    following = ["trip_id", "start_station_id", "start_timestamp"]
    paired = with_neighbor(rides, ["bikeid"], ["start_timestamp", "trip_id"], following, "_next", "next")
    return paired.filter(
        (F.col("end_station_id") != F.col("_next.start_station_id"))
        & F.col("end_timestamp").between(F.col("start_timestamp"), F.col("_next.start_timestamp"))
    ).select(
        "_next.trip_id",
        "bikeid",
        F.col("end_station_id").alias("from_station_id"),
        F.col("_next.start_station_id").alias("to_station_id"),
        F.col("end_timestamp").alias("left_at"),
        F.col("_next.start_timestamp").alias("found_at"),
    )


UNRECORDED_BIKE_MOVES_SQL = """
SELECT next_trip AS trip_id, bikeid, end_station_id AS from_station_id, next_station AS to_station_id,
       end_timestamp AS left_at, next_start AS found_at
FROM (SELECT *, lead(trip_id) OVER w AS next_trip, lead(start_station_id) OVER w AS next_station,
             lead(start_timestamp) OVER w AS next_start
      FROM rides WINDOW w AS (PARTITION BY bikeid ORDER BY start_timestamp, trip_id))
WHERE end_station_id <> next_station AND end_timestamp >= start_timestamp AND end_timestamp <= next_start
"""

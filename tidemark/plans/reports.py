"""Reports over the stored history and the staged events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import (
    hour_of,
    micros_between,
    seconds_between,
    whole_seconds_between,
)
from tidemark.operators import events as ev
from tidemark.operators.intervals import join_keyed_points
from tidemark.operators.quantiles import exact_quantiles
from tidemark.session import read_table
from tidemark.spec import ntz, sentinel

# Reporting window of status_durations.
DURATION_FROM = "2024-02-01 00:00:00"
DURATION_TO = "2024-03-01 00:00:00"
# First and last hour of the fleet time series.
FLEET_FIRST_HOUR = "2024-02-01 00:00:00"
FLEET_LAST_HOUR = "2024-02-29 23:00:00"
OCCUPANCY_INSTANT = "2024-02-15 12:00:00"
CHANGES_FROM = "2024-02-01 00:00:00"
CHANGES_TO = "2024-02-15 00:00:00"
IDLE_AS_OF = "2024-03-01 00:00:00"
IDLE_DAYS = 14


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_history")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_events")


def state_pick_key() -> Column:
    """Among several covering rows: latest eff, latest end, smallest status, smallest station."""
    epoch = F.lit("1970-01-01 00:00:00").try_cast("timestamp_ntz")
    return F.struct(
        micros_between(F.col("eff_timestamp"), epoch),
        micros_between(F.col("end_timestamp"), epoch),
        F.col("status").isNull(),
        F.col("status"),
        F.col("station_id").isNull(),
        F.col("station_id"),
    )


def state_at(history: DataFrame, instant: Column) -> DataFrame:
    """One row per bike: its stored state at ``instant`` after the tie rules."""
    cover = history.filter(
        F.col("bikeid").isNotNull() & (F.col("eff_timestamp") <= instant) & (instant < F.col("end_timestamp"))
    )
    payload = F.struct("eff_timestamp", "end_timestamp", "status", "station_id")
    return cover.groupBy("bikeid").agg(F.min_by(payload, state_pick_key()).alias("_s")).select(
        "bikeid", "_s.*"
    )


def status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each bike spent in each status within the reporting window."""
    lo, hi = ntz(DURATION_FROM), ntz(DURATION_TO)
    rows = (
        _history(spark, root)
        .filter(F.col("bikeid").isNotNull() & F.col("eff_timestamp").isNotNull() & F.col("status").isNotNull())
        .dropDuplicates()
    )
    start = F.greatest(F.col("eff_timestamp"), lo)
    stop = F.least(F.col("end_timestamp"), hi)
    clipped = rows.select(
        "bikeid", "status", F.greatest(micros_between(start, stop), F.lit(0)).alias("_us")
    )
    total = clipped.groupBy("bikeid", "status").agg(F.sum("_us").alias("_us"))
    return total.filter(F.col("_us") > 0).select(
        "bikeid", "status", F.floor(F.col("_us") / F.lit(1_000_000)).cast("long").alias("seconds")
    )


def fleet_status_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Bikes per status at the top of every hour of the reporting month."""
    first, last = ntz(FLEET_FIRST_HOUR), ntz(FLEET_LAST_HOUR)
    rows = _history(spark, root).filter(
        F.col("bikeid").isNotNull() & F.col("status").isNotNull() & F.col("eff_timestamp").isNotNull()
    )
    eff_hour = hour_of(F.col("eff_timestamp"))
    first_cover = F.when(eff_hour == F.col("eff_timestamp"), eff_hour).otherwise(
        F.timestamp_add("HOUR", F.lit(1), eff_hour)
    )
    last_cover = hour_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_timestamp")))
    spans = rows.select(
        "bikeid",
        "status",
        F.greatest(first_cover, first).alias("_a"),
        F.least(last_cover, last).alias("_b"),
    ).filter(F.col("_a") <= F.col("_b"))
    hours = spans.select(
        "bikeid", "status", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return hours.groupBy("hour", "status").agg(F.count_distinct("bikeid").alias("bikes"))


def station_occupancy_as_of(spark: SparkSession, root: str, instant: str = OCCUPANCY_INSTANT) -> DataFrame:
    """Distinct bikes docked (status 'stop') at each station at ``instant``."""
    t = ntz(instant)
    docked = _history(spark, root).filter(
        (F.col("status") == "stop")
        & F.col("station_id").isNotNull()
        & F.col("bikeid").isNotNull()
        & (F.col("eff_timestamp") <= t)
        & (t < F.col("end_timestamp"))
    )
    return docked.groupBy("station_id").agg(F.count_distinct("bikeid").alias("bikes"))


def history_changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Bikes whose (status, station) differs between the two instants."""
    h = _history(spark, root)
    a = state_at(h, ntz(CHANGES_FROM)).select(
        "bikeid", F.col("status").alias("status_t1"), F.col("station_id").alias("station_id_t1")
    )
    b = state_at(h, ntz(CHANGES_TO)).select(
        "bikeid", F.col("status").alias("status_t2"), F.col("station_id").alias("station_id_t2")
    )
    both = a.join(b, on="bikeid", how="full")
    same = F.col("status_t1").eqNullSafe(F.col("status_t2")) & F.col("station_id_t1").eqNullSafe(
        F.col("station_id_t2")
    )
    return both.filter(~same).select("bikeid", "status_t1", "station_id_t1", "status_t2", "station_id_t2")


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Kept events older than their bike's newest stored version."""
    kept = ev.dedup_events(_events(spark, root))
    latest = (
        _history(spark, root)
        .filter(F.col("bikeid").isNotNull())
        .groupBy("bikeid")
        .agg(F.max("eff_timestamp").alias("latest_eff"))
        .filter(F.col("latest_eff").isNotNull())
    )
    late = kept.join(latest, on="bikeid").filter(F.col("activity_timestamp") < F.col("latest_eff"))
    return late.select(
        "seq",
        "bikeid",
        "activity_timestamp",
        "landed_at",
        "latest_eff",
        whole_seconds_between(F.col("activity_timestamp"), F.col("landed_at")).alias("lag_seconds"),
    )


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """(bike, time) pairs held by more than one staged row, and which seq a merge keeps."""
    rows = ev.usable(_events(spark, root))
    groups = rows.groupBy("bikeid", "activity_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("distinct_seqs"),
        F.min("seq").alias("winner_seq"),
        F.sort_array(F.collect_set("activity_type")).alias("types"),
    )
    return groups.filter(F.col("rows") > 1)


def trip_start_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each trip with its bike's stored state when the trip started."""
    trips = read_table(spark, root, "trips").select("trip_id", "bikeid", "start_timestamp")
    h = _history(spark, root).select("bikeid", "eff_timestamp", "end_timestamp", "status", "station_id")
    joined = join_keyed_points(trips, h, "bikeid", "start_timestamp", "eff_timestamp", "end_timestamp")
    payload = F.struct("eff_timestamp", "status", "station_id")
    picked = joined.groupBy("trip_id", "bikeid", "start_timestamp").agg(
        F.min_by(payload, state_pick_key()).alias("_s")
    )
    return picked.select("trip_id", "bikeid", "start_timestamp", "_s.eff_timestamp", "_s.status", "_s.station_id")


def idle_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Bikes whose latest open version began at least 14 days before the as-of instant."""
    a = ntz(IDLE_AS_OF)
    open_rows = _history(spark, root).filter(
        (F.col("end_timestamp") == sentinel()) & F.col("bikeid").isNotNull() & F.col("eff_timestamp").isNotNull()
    )
    epoch = F.lit("1970-01-01 00:00:00").try_cast("timestamp_ntz")
    pick = F.struct(
        micros_between(F.col("eff_timestamp"), epoch),
        F.col("status").isNull(),
        F.col("status"),
        F.col("station_id").isNull(),
        F.col("station_id"),
    )
    current = open_rows.groupBy("bikeid").agg(
        F.min_by(F.struct("eff_timestamp", "status", "station_id"), pick).alias("_s")
    ).select("bikeid", "_s.*")
    limit = F.timestamp_add("DAY", F.lit(-IDLE_DAYS), a)
    return current.filter(F.col("eff_timestamp") <= limit).select(
        "bikeid",
        "eff_timestamp",
        "status",
        "station_id",
        F.floor(micros_between(F.col("eff_timestamp"), a) / 86_400_000_000).cast("long").alias("idle_days"),
    )


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each (station, spelling) seen in staged events, against the station directory."""
    rows = _events(spark, root).filter(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    counted = rows.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("rows"))
    directory = read_table(spark, root, "stations").select(
        "station_id", F.col("station_name").alias("_dir_name")
    )
    joined = counted.join(directory, on="station_id", how="left")
    return joined.select(
        "station_id",
        "station_name",
        "rows",
        F.col("_dir_name").isNotNull().alias("in_directory"),
        F.coalesce(F.col("_dir_name") == F.col("station_name"), F.lit(False)).alias("matches_directory"),
    )


def arrival_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Delivery latency per landing hour: count, exact nearest-rank p50 and p99, and max."""
    events = (
        _events(spark, root)
        .filter(F.col("activity_timestamp").isNotNull())
        .dropDuplicates(["seq"])
        .select(
            hour_of(F.col("landed_at")).alias("hour"),
            seconds_between(F.col("activity_timestamp"), F.col("landed_at")).alias("lag"),
        )
    )
    q = exact_quantiles(events, ["hour"], "lag", {"p50_seconds": 0.5, "p99_seconds": 0.99}, bin_width=0.001)
    mx = events.groupBy("hour").agg(F.max("lag").alias("max_seconds"))
    return q.join(mx, on="hour").select(
        "hour", F.col("n").alias("events"), "p50_seconds", "p99_seconds", "max_seconds"
    )


_STATE_AT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT bikeid, status, station_id, row_number() OVER (PARTITION BY bikeid
      ORDER BY eff_timestamp DESC, end_timestamp DESC, status ASC NULLS LAST,
               station_id ASC NULLS LAST) AS rn
  FROM bike_history
  WHERE bikeid IS NOT NULL AND eff_timestamp <= TIMESTAMP '{t}' AND TIMESTAMP '{t}' < end_timestamp)
WHERE rn = 1
"""

STATUS_DURATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM bike_history
           WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL AND status IS NOT NULL),
c AS (SELECT bikeid, status,
        greatest(date_diff('microsecond', greatest(eff_timestamp, TIMESTAMP '2024-02-01 00:00:00'),
                           least(end_timestamp, TIMESTAMP '2024-03-01 00:00:00')), 0) AS us
      FROM r)
SELECT bikeid, status, CAST(floor(sum(us) / 1000000) AS BIGINT) AS seconds
FROM c GROUP BY bikeid, status HAVING sum(us) > 0
"""

FLEET_STATUS_HOURLY_SQL = """
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01 00:00:00',
                                             TIMESTAMP '2024-02-29 23:00:00', INTERVAL 1 HOUR)) AS hour)
SELECT hour, status, count(DISTINCT bikeid) AS bikes
FROM hours JOIN bike_history h
  ON h.eff_timestamp <= hour AND hour < h.end_timestamp
WHERE h.bikeid IS NOT NULL AND h.status IS NOT NULL
GROUP BY hour, status
"""

STATION_OCCUPANCY_AS_OF_SQL = """
SELECT station_id, count(DISTINCT bikeid) AS bikes FROM bike_history
WHERE status = 'stop' AND station_id IS NOT NULL AND bikeid IS NOT NULL
  AND eff_timestamp <= TIMESTAMP '2024-02-15 12:00:00' AND TIMESTAMP '2024-02-15 12:00:00' < end_timestamp
GROUP BY station_id
"""

HISTORY_CHANGES_BETWEEN_SQL = (
    "WITH a AS (" + _STATE_AT.format(t="2024-02-01 00:00:00") + "), b AS ("
    + _STATE_AT.format(t="2024-02-15 00:00:00")
    + """)
SELECT coalesce(a.bikeid, b.bikeid) AS bikeid, a.status AS status_t1, a.station_id AS station_id_t1,
       b.status AS status_t2, b.station_id AS station_id_t2
FROM a FULL JOIN b ON a.bikeid = b.bikeid
WHERE NOT (a.status IS NOT DISTINCT FROM b.status AND a.station_id IS NOT DISTINCT FROM b.station_id)
"""
)

LATE_EVENT_REPORT_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY seq) rn
                 FROM bike_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
  WHERE rn = 1),
latest AS (SELECT bikeid, max(eff_timestamp) AS latest_eff FROM bike_history
           WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL GROUP BY bikeid)
SELECT k.seq, k.bikeid, k.activity_timestamp, k.landed_at, l.latest_eff,
       CAST(trunc(date_diff('microsecond', k.activity_timestamp, k.landed_at) / 1000000) AS BIGINT) AS lag_seconds
FROM kept k JOIN latest l USING (bikeid)
WHERE k.activity_timestamp < l.latest_eff
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT bikeid, activity_timestamp, count(*) AS rows, count(DISTINCT seq) AS distinct_seqs,
       min(seq) AS winner_seq, list_sort(list_distinct(list(activity_type))) AS types
FROM bike_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
GROUP BY bikeid, activity_timestamp HAVING count(*) > 1
"""

TRIP_START_STATUS_LOOKUP_SQL = """
SELECT trip_id, bikeid, start_timestamp, eff_timestamp, status, station_id FROM (
  SELECT t.trip_id, t.bikeid, t.start_timestamp, h.eff_timestamp, h.status, h.station_id,
         row_number() OVER (PARTITION BY t.trip_id ORDER BY h.eff_timestamp DESC NULLS LAST,
             h.end_timestamp DESC NULLS LAST, h.status ASC NULLS LAST, h.station_id ASC NULLS LAST) AS rn
  FROM trips t LEFT JOIN bike_history h
    ON h.bikeid = t.bikeid AND h.eff_timestamp <= t.start_timestamp AND t.start_timestamp < h.end_timestamp)
WHERE rn = 1
"""

IDLE_BIKES_SQL = """
SELECT bikeid, eff_timestamp, status, station_id,
       CAST(trunc(date_diff('microsecond', eff_timestamp, TIMESTAMP '2024-03-01 00:00:00') / 86400000000) AS BIGINT) AS idle_days
FROM (SELECT *, row_number() OVER (PARTITION BY bikeid ORDER BY eff_timestamp DESC,
                  status ASC NULLS LAST, station_id ASC NULLS LAST) AS rn
      FROM bike_history
      WHERE end_timestamp = TIMESTAMP '9999-12-31 23:59:59' AND bikeid IS NOT NULL
        AND eff_timestamp IS NOT NULL)
WHERE rn = 1 AND eff_timestamp <= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 14 DAY
"""

STATION_NAME_VARIANTS_SQL = """
SELECT e.station_id, e.station_name, count(*) AS rows,
       bool_or(s.station_id IS NOT NULL) AS in_directory,
       coalesce(bool_or(s.station_name = e.station_name), FALSE) AS matches_directory
FROM bike_events e LEFT JOIN stations s ON s.station_id = e.station_id
WHERE e.station_id IS NOT NULL AND e.station_name IS NOT NULL
GROUP BY e.station_id, e.station_name
"""

ARRIVAL_LAG_BY_HOUR_SQL = """
WITH e AS (SELECT DISTINCT seq, activity_timestamp, landed_at FROM bike_events
           WHERE activity_timestamp IS NOT NULL),
l AS (SELECT date_trunc('hour', landed_at) AS hour,
             date_diff('microsecond', activity_timestamp, landed_at) / 1e6 AS lag FROM e)
SELECT hour, count(*) AS events,
       quantile_disc(lag, 0.5) AS p50_seconds, quantile_disc(lag, 0.99) AS p99_seconds,
       max(lag) AS max_seconds
FROM l GROUP BY hour
"""

"""Jobs over the staged events and the stored Type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.operators import history as hist
from tidemark.operators.bitemporal import known_history
from tidemark.session import fresh_dir, read_table
from tidemark.sinks.files import write_snapshot
from tidemark.spec import BIKES, HISTORY_COLUMNS, STAGED_COLUMNS, ntz

# Instant of the point-in-time lookup.
AS_OF_INSTANT = "2024-02-15 12:00:00"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_events")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_history")


def bike_status_as_of(spark: SparkSession, root: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Stored state of every bike at ``instant`` (half-open validity), rows as stored."""
    return hist.state_as_of(_history(spark, root), ntz(instant)).select(*HISTORY_COLUMNS)


BIKE_STATUS_AS_OF_SQL = """
SELECT * FROM bike_history
WHERE bikeid IS NOT NULL
  AND eff_timestamp <= TIMESTAMP '2024-02-15 12:00:00'
  AND TIMESTAMP '2024-02-15 12:00:00' < end_timestamp
"""


def current_bike_status(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of every bike, repeats included."""
    return hist.current_state(_history(spark, root)).select(*HISTORY_COLUMNS)


CURRENT_BIKE_STATUS_SQL = """
SELECT * FROM bike_history
WHERE bikeid IS NOT NULL AND end_timestamp = TIMESTAMP '9999-12-31 23:59:59'
"""


def build_history_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Versions built from every staged event, whatever its flag."""
    return hist.build_history(_events(spark, root))


_DEDUP_CTE = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY seq) AS rn
    FROM {source}
    WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
  WHERE rn = 1)
"""

_VERSIONS_SELECT = """
SELECT bikeid, activity_timestamp AS eff_timestamp,
       coalesce(lead(activity_timestamp) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS end_timestamp,
       activity_type AS status,
       coalesce(station_id, lead(station_id) OVER w) AS station_id,
       coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
       coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
       coalesce(station_name, lead(station_name) OVER w) AS station_name
FROM kept
WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)
"""

BUILD_HISTORY_FROM_EVENTS_SQL = "WITH " + _DEDUP_CTE.format(source="bike_events") + _VERSIONS_SELECT

_PENDING = "(SELECT * FROM bike_events WHERE processed IS NULL OR NOT processed)"
PENDING_VERSIONS_CTE = _DEDUP_CTE.format(source=_PENDING)


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One staged event per bike and instant, lowest seq winning."""
    return ev.dedup_events(_events(spark, root)).select(*STAGED_COLUMNS)


DEDUP_EVENTS_SQL = "WITH " + _DEDUP_CTE.format(source="bike_events") + " SELECT * FROM kept"


def next_event_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Each kept event paired with its bike's next later event."""
    return ev.next_event_per_event(_events(spark, root))


NEXT_EVENT_PER_EVENT_SQL = (
    "WITH "
    + _DEDUP_CTE.format(source="bike_events")
    + """
, nxt AS (
  SELECT a.bikeid, a.activity_timestamp, min(b.activity_timestamp) AS next_timestamp
  FROM kept a LEFT JOIN kept b
    ON a.bikeid = b.bikeid AND b.activity_timestamp > a.activity_timestamp
  GROUP BY a.bikeid, a.activity_timestamp)
SELECT k.seq, k.bikeid, k.activity_timestamp, n.next_timestamp, k2.seq AS next_seq
FROM kept k JOIN nxt n USING (bikeid, activity_timestamp)
LEFT JOIN kept k2 ON k2.bikeid = k.bikeid AND k2.activity_timestamp = n.next_timestamp
"""
)


def backfill_station_from_next(spark: SparkSession, root: str) -> DataFrame:
    """Station columns of each kept event, NULLs filled from the next event (one step)."""
    kept = ev.dedup_events(_events(spark, root), keep_slice=True)
    filled = ev.backfill_from_next(kept, list(BIKES.attributes))
    return filled.select("seq", "bikeid", "activity_timestamp", *BIKES.attributes)


BACKFILL_STATION_FROM_NEXT_SQL = (
    "WITH "
    + _DEDUP_CTE.format(source="bike_events")
    + """
SELECT seq, bikeid, activity_timestamp,
       coalesce(station_id, lead(station_id) OVER w) AS station_id,
       coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
       coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
       coalesce(station_name, lead(station_name) OVER w) AS station_name
FROM kept WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)
"""
)


def bitemporal_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions from every staged event, each with the time during which reports showed it."""
    return known_history(_events(spark, root))


# Builds the history anew at every arrival time, and joins equal neighbours.
BITEMPORAL_HISTORY_SQL = (
    "WITH"
    + _DEDUP_CTE.format(source="bike_events")
    + """,
times AS (SELECT DISTINCT bikeid, landed_at AS k FROM kept),
ends AS (
  SELECT e.bikeid, e.activity_timestamp AS t, k, min(x.activity_timestamp) AS t2
  FROM kept e JOIN times ON times.bikeid = e.bikeid AND k >= e.landed_at
  LEFT JOIN kept x ON x.bikeid = e.bikeid AND x.activity_timestamp > e.activity_timestamp AND x.landed_at <= k
  GROUP BY ALL),
turns AS (
  SELECT * FROM ends WINDOW w AS (PARTITION BY bikeid, t ORDER BY k)
  QUALIFY row_number() OVER w = 1 OR t2 IS DISTINCT FROM lag(t2) OVER w),
spans AS (SELECT *, lead(k) OVER (PARTITION BY bikeid, t ORDER BY k) AS k2 FROM turns)
SELECT e.bikeid, t AS eff_timestamp, coalesce(t2, TIMESTAMP '9999-12-31 23:59:59') AS end_timestamp, e.activity_type AS status,
       coalesce(e.station_id, x.station_id) AS station_id,
       coalesce(e.station_latitude, x.station_latitude) AS station_latitude,
       coalesce(e.station_longitude, x.station_longitude) AS station_longitude,
       coalesce(e.station_name, x.station_name) AS station_name,
       k AS known_from, coalesce(k2, TIMESTAMP '9999-12-31 23:59:59') AS known_to
FROM spans JOIN kept e ON e.bikeid = spans.bikeid AND e.activity_timestamp = t
LEFT JOIN kept x ON x.bikeid = spans.bikeid AND x.activity_timestamp = t2
"""
)


def first_event_per_bike(spark: SparkSession, root: str) -> DataFrame:
    """Each bike's earliest pending event (lowest seq among those at that time)."""
    pending = ev.usable(ev.filter_pending(_events(spark, root)))
    first = ev.first_event_per_key(pending, ["activity_type", "station_id"])
    return first.select("bikeid", "activity_timestamp", "seq", "activity_type", "station_id")


FIRST_EVENT_PER_BIKE_SQL = """
SELECT bikeid, activity_timestamp, seq, activity_type, station_id FROM (
  SELECT *, row_number() OVER (PARTITION BY bikeid ORDER BY activity_timestamp, seq) AS rn
  FROM bike_events
  WHERE (processed IS NULL OR NOT processed)
    AND bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
WHERE rn = 1
"""


def events_with_covering_version(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct staged event with the stored versions valid at its time."""
    events = (
        ev.usable(_events(spark, root))
        .select("seq", "bikeid", "activity_timestamp")
        .dropDuplicates(["seq"])
    )
    history = _history(spark, root).select("bikeid", "eff_timestamp", "end_timestamp", "status")
    joined = hist.interval_join(events, history)
    return joined.select(
        "seq", "bikeid", "activity_timestamp", "eff_timestamp", "end_timestamp", "status"
    )


EVENTS_WITH_COVERING_VERSION_SQL = """
WITH e AS (SELECT DISTINCT seq, bikeid, activity_timestamp FROM bike_events
           WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
SELECT e.seq, e.bikeid, e.activity_timestamp, h.eff_timestamp, h.end_timestamp, h.status
FROM e LEFT JOIN bike_history h
  ON h.bikeid = e.bikeid AND h.eff_timestamp <= e.activity_timestamp
 AND e.activity_timestamp < h.end_timestamp
"""


def versions_to_close(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions covering each bike's earliest pending event, cut at that time."""
    return hist.versions_to_close(_history(spark, root), _events(spark, root))


_T1_CTE = """
t1 AS (SELECT bikeid, min(activity_timestamp) AS t1 FROM bike_events
       WHERE (processed IS NULL OR NOT processed)
         AND bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
       GROUP BY bikeid)
"""

VERSIONS_TO_CLOSE_SQL = (
    "WITH "
    + _T1_CTE
    + """
SELECT h.bikeid, h.eff_timestamp, t1.t1 AS end_timestamp, h.status, h.station_id,
       h.station_latitude, h.station_longitude, h.station_name
FROM bike_history h JOIN t1 ON h.bikeid = t1.bikeid
WHERE h.eff_timestamp <= t1.t1 AND t1.t1 < h.end_timestamp
"""
)


def loaded_staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose bike and time already start a stored version."""
    return hist.loaded_events(_events(spark, root), _history(spark, root)).select(*STAGED_COLUMNS)


LOADED_STAGED_EVENTS_SQL = """
SELECT * FROM bike_events e
WHERE EXISTS (SELECT 1 FROM bike_history h
              WHERE h.bikeid = e.bikeid AND h.eff_timestamp = e.activity_timestamp)
"""


def delete_matching_versions(spark: SparkSession, root: str) -> DataFrame:
    """History without the versions whose (bike, eff) equals a pending event's."""
    pending = ev.filter_pending(_events(spark, root))
    return hist.delete_matching(_history(spark, root), pending).select(*HISTORY_COLUMNS)


DELETE_MATCHING_VERSIONS_SQL = """
SELECT * FROM bike_history h
WHERE NOT EXISTS (SELECT 1 FROM bike_events e
                  WHERE (e.processed IS NULL OR NOT e.processed)
                    AND e.bikeid = h.bikeid AND e.activity_timestamp = h.eff_timestamp)
"""


def pending_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts that decide whether a load should run."""
    return ev.pending_count(_events(spark, root))


PENDING_EVENT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE processed IS NULL OR NOT processed) AS pending_rows,
       count(*) FILTER (WHERE (processed IS NULL OR NOT processed)
                          AND bikeid IS NOT NULL AND activity_timestamp IS NOT NULL) AS usable_rows,
       count(DISTINCT bikeid) FILTER (WHERE processed IS NULL OR NOT processed) AS pending_bikes,
       count(*) FILTER (WHERE (processed IS NULL OR NOT processed)
                          AND bikeid IS NOT NULL AND activity_timestamp IS NOT NULL) > 0 AS go
FROM bike_events
"""


def pending_staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose processed flag is NULL or false."""
    return ev.filter_pending(_events(spark, root)).select(*STAGED_COLUMNS)


PENDING_STAGED_EVENTS_SQL = "SELECT * FROM bike_events WHERE processed IS NULL OR NOT processed"

_PENDING_VERSIONS_SQL = "WITH " + PENDING_VERSIONS_CTE + _VERSIONS_SELECT


APPEND_NEW_VERSIONS_SQL = (
    "SELECT * FROM bike_history UNION ALL SELECT * FROM (" + _PENDING_VERSIONS_SQL + ")"
)

VERSIONS_FROM_PENDING_SQL = _PENDING_VERSIONS_SQL

MERGE_HISTORY_REPLACE_SQL = (
    "WITH "
    + _T1_CTE
    + """
, closed AS (
  SELECT h.bikeid, h.eff_timestamp, t1.t1 AS end_timestamp, h.status, h.station_id,
         h.station_latitude, h.station_longitude, h.station_name
  FROM bike_history h JOIN t1 ON h.bikeid = t1.bikeid
  WHERE h.eff_timestamp <= t1.t1 AND t1.t1 < h.end_timestamp)
SELECT * FROM bike_history h
WHERE NOT EXISTS (SELECT 1 FROM closed c WHERE c.bikeid = h.bikeid AND c.eff_timestamp = h.eff_timestamp)
UNION ALL SELECT * FROM closed
UNION ALL SELECT * FROM ("""
    + _PENDING_VERSIONS_SQL
    + ")"
)

MERGE_PENDING_EVENTS_UPDATE_SQL = (
    "WITH "
    + _T1_CTE
    + """
SELECT h.bikeid, h.eff_timestamp,
       CASE WHEN h.eff_timestamp <= t1.t1 AND t1.t1 < h.end_timestamp THEN t1.t1
            ELSE h.end_timestamp END AS end_timestamp,
       h.status, h.station_id, h.station_latitude, h.station_longitude, h.station_name
FROM bike_history h LEFT JOIN t1 ON h.bikeid = t1.bikeid
UNION ALL SELECT * FROM ("""
    + _PENDING_VERSIONS_SQL
    + ")"
)

MARK_PROCESSED_EVENTS_SQL = (
    "WITH merged AS ("
    + "SELECT bikeid, eff_timestamp FROM bike_history UNION ALL SELECT bikeid, eff_timestamp FROM ("
    + _PENDING_VERSIONS_SQL
    + """))
SELECT seq, bikeid, activity_timestamp, activity_type, station_id, station_latitude,
       station_longitude, station_name,
       CASE WHEN EXISTS (SELECT 1 FROM merged m WHERE m.bikeid = e.bikeid
                         AND m.eff_timestamp = e.activity_timestamp) THEN TRUE ELSE processed END
         AS processed,
       source_file, landed_at
FROM bike_events e
"""
)


def append_new_versions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append the pending events' versions to a history table, by column name, and return the whole table.

    ``table`` is the table's folder.  Without one the stored history is first copied to a new folder.
    """
    if table is None:
        table = fresh_dir(spark, "appended_history")
        write_snapshot(_history(spark, root).select(*HISTORY_COLUMNS), table, key="bikeid")
    versions = hist.pending_versions(_events(spark, root)).select(*HISTORY_COLUMNS)
    versions.write.mode("append").option("compression", "zstd").parquet(table)
    return spark.read.schema(versions.schema).parquet(table)


def merge_history_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete-and-insert merge of the pending batch into a new history snapshot, which is returned.

    Once the snapshot is written, ``out`` also gets the staging table without the
    merged rows: processed rows and rows without bike or time are left.
    """
    out = out or fresh_dir(spark, "replace_merge")
    events = _events(spark, root)
    write_snapshot(hist.merge_replace(_history(spark, root), events), f"{out}/history", key="bikeid")
    merged = ev.is_pending(events) & F.col("bikeid").isNotNull() & F.col("activity_timestamp").isNotNull()
    write_snapshot(events.filter(~merged), f"{out}/staging")
    return spark.read.parquet(f"{out}/history")


def merge_pending_events_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Update-and-insert merge of the pending batch into a new history snapshot, which is returned.

    The staging table with the merged rows flagged is written after it, so a failure
    between them leaves the batch pending and the next run repeats it.
    """
    out = out or fresh_dir(spark, "update_merge")
    write_snapshot(hist.merge_update(_history(spark, root), _events(spark, root)), f"{out}/history", key="bikeid")
    mark_processed_events(spark, root, f"{out}/staging")
    return spark.read.parquet(f"{out}/history")


def mark_processed_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the staging table anew, flagged where a row's bike and time start a merged version.

    Readers see the new table in ``out`` only when it is complete.
    """
    out = out or fresh_dir(spark, "flagged_staging")
    events = _events(spark, root)
    starts = _history(spark, root).select("bikeid", "eff_timestamp").union(
        ev.usable(ev.filter_pending(events)).select("bikeid", "activity_timestamp"))
    write_snapshot(hist.mark_processed(events, starts).select(*STAGED_COLUMNS), out)
    return spark.read.parquet(out)


def merge_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Merge every staged event, of any age, into the stored history."""
    return hist.merge_late(_history(spark, root), _events(spark, root))


MERGE_LATE_EVENTS_TEMPLATE = """
WITH {events_cte},
filled AS (
  SELECT bikeid, activity_timestamp AS eff_timestamp, activity_type AS status,
         coalesce(station_id, lead(station_id) OVER w) AS station_id,
         coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
         coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
         coalesce(station_name, lead(station_name) OVER w) AS station_name
  FROM kept WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)),
touched AS (SELECT DISTINCT bikeid FROM filled),
stored AS (
  SELECT * EXCLUDE (rn, end_timestamp) FROM (
    SELECT h.*, row_number() OVER (PARTITION BY h.bikeid, h.eff_timestamp
        ORDER BY h.end_timestamp DESC, h.status ASC NULLS LAST, h.station_id ASC NULLS LAST) AS rn
    FROM {history} h JOIN touched t ON h.bikeid = t.bikeid
    WHERE h.eff_timestamp IS NOT NULL)
  WHERE rn = 1),
combined AS (
  SELECT bikeid, eff_timestamp, status, station_id, station_latitude, station_longitude, station_name
  FROM stored
  UNION ALL
  SELECT f.bikeid, f.eff_timestamp, f.status, f.station_id, f.station_latitude,
         f.station_longitude, f.station_name
  FROM filled f
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.bikeid = f.bikeid AND s.eff_timestamp = f.eff_timestamp))
SELECT * FROM {history} h WHERE h.bikeid IS NULL OR h.bikeid NOT IN (SELECT bikeid FROM touched)
UNION ALL
SELECT bikeid, eff_timestamp,
       coalesce(lead(eff_timestamp) OVER (PARTITION BY bikeid ORDER BY eff_timestamp),
                TIMESTAMP '9999-12-31 23:59:59') AS end_timestamp,
       status, station_id, station_latitude, station_longitude, station_name
FROM combined
"""

MERGE_LATE_EVENTS_SQL = MERGE_LATE_EVENTS_TEMPLATE.format(
    events_cte=_DEDUP_CTE.format(source="bike_events"), history="bike_history"
)

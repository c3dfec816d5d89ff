"""Load jobs: a manifest batch end to end, replay by arrival day, scaled merges, daily snapshots."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import RANK, build_history, merge_late, new_versions, new_versions_by_batch
from tidemark.plans.audit import REPAIR_HISTORY_SQL, repaired, station_places
from tidemark.plans.ingest import ARCHIVE_SUFFIX, LANDING_SUFFIX, scale_out
from tidemark.plans.reports import state_pick_key
from tidemark.session import fresh_dir, read_table
from tidemark.sinks.files import utc_stamp, write_judged, write_manifest, write_snapshot
from tidemark.sinks.layers import LayeredHistory
from tidemark.sinks.period_history import PeriodHistory
from tidemark.sources import notifications
from tidemark.sources.landed import RECORD_COLUMNS, load_json_lines, parse_single_records

SNAPSHOT_FIRST_DAY = "2024-02-01"
SNAPSHOT_LAST_DAY = "2024-02-29"


def run_manifest_load(
    spark: SparkSession,
    notices: DataFrame,
    lines: DataFrame,
    history: LayeredHistory,
    work: str,
) -> DataFrame:
    """One scheduled load: manifest, files, quarantine, merge, then retire.  Returns the newest history.

    1. The distinct announced URLs are written as a manifest named by the UTC run time.
       No URL means nothing to load.
    2. Exactly the manifest's files are read; a missing mandatory file fails the load
       before anything else is written.
    3. Accepted records go to staging, rejected ones to quarantine with reason and position.
    4. The accepted ones are added to the history in one step (late and replayed events
       allowed).  The first load stores the whole history, later ones what they bring.
    5. Only then are the messages acknowledged (their ids written under ``work``).  Those of a
       run that broke off come again; events that the history holds already change nothing.
    """
    stamp = utc_stamp()
    manifest = notifications.notifications_to_files(notices)
    if not write_manifest(manifest, f"{work}/manifests/{stamp}"):
        return history.read()
    notifications.require_manifest_files(manifest, lines)
    judged = load_json_lines(notifications.manifest_lines(manifest, lines))
    staged = write_judged(judged, f"{work}/records/{stamp}").filter("accepted")
    number = history.state().number + 1
    rank = F.struct(F.lit(number).alias("load"), "path", "line_no", "object_index")
    history.add(new_versions(staged.select(rank.alias(RANK), *RECORD_COLUMNS), RANK), stamp)
    if history.state().base is None:
        history.fold()
    notices.select("message_id").write.mode("overwrite").json(f"{work}/acknowledged/{stamp}")
    return history.read()


def load_manifest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled load over the queued notifications, landed lines and stored history."""
    work = fresh_dir(spark, "manifest_load")
    return run_manifest_load(
        spark,
        read_table(spark, root, "file_notifications"),
        read_table(spark, root, "raw_lines"),
        LayeredHistory(spark, f"{work}/history", read_table(spark, root, "bike_history")),
        work,
    )


def multi_batch_merge_by_arrival(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge the staged events one arrival day at a time, with a state of the history for each, and return the last.

    With the ``work`` folder of an earlier run, the days that it published are not merged again.
    """
    events = read_table(spark, root, "bike_events").withColumn("_batch", F.to_date("landed_at"))
    start = read_table(spark, root, "bike_history")
    history = LayeredHistory(spark, work or fresh_dir(spark, "arrival_days"), start)
    history.add_batches(new_versions_by_batch(events, start, "_batch"))
    return history.read()


def merge_into_stored_periods(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge every staged event into a repaired history stored by period; only periods near the events are read."""
    history = PeriodHistory(spark, work or fresh_dir(spark, "period_history"))
    history.store(repaired(read_table(spark, root, "bike_history"), station_places(spark, root)))
    history.merge(read_table(spark, root, "bike_events"))
    return history.read()


def scaled_merge_benchmark(spark: SparkSession, root: str, out: str | None = None, copies: int = 4) -> DataFrame:
    """Merge the staged events, multiplied into ``copies`` with offset bike ids, into the stored history.

    Each stage is written under ``out``, with its elapsed seconds in ``seconds``.
    """
    out, timings = out or fresh_dir(spark, "scaled_merge"), []

    def timed(stage: str, df: DataFrame) -> DataFrame:
        begin = time.perf_counter()
        df.write.option("compression", "zstd").parquet(f"{out}/{stage}")
        timings.append((stage, time.perf_counter() - begin))
        return spark.read.schema(df.schema).parquet(f"{out}/{stage}")

    events = timed("events", scale_out(read_table(spark, root, "bike_events"), copies).drop("copy_index"))
    merged = timed("history", merge_late(read_table(spark, root, "bike_history"), events))
    spark.createDataFrame(timings, "stage string, seconds double").coalesce(1).write.json(f"{out}/seconds")
    return merged


def rebuild_history_from_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild a lost history from every event still kept: archived, staged and landed, written anew under ``out``.

    Of events of one bike and time the archived one counts before the staged and
    the landed one.  Rejected records are set apart with reason and position.
    """
    out = out or fresh_dir(spark, "rebuilt_history")
    lines, path = read_table(spark, root, "raw_lines"), F.col("path")
    archived = parse_single_records(lines.filter(path.endswith(ARCHIVE_SUFFIX) & F.col("line").rlike(r"\S")), "line")
    archived = archived.withColumnRenamed("line", "record").withColumn("object_index", F.lit(1))
    landed = load_json_lines(lines.filter(path.endswith(LANDING_SUFFIX)))
    judged = landed.unionByName(archived.select(landed.columns))
    read = write_judged(judged, f"{out}/records").filter("accepted")
    staged = read_table(spark, root, "bike_events")

    def ranked(events: DataFrame, source: Column, *position: str) -> DataFrame:
        columns = {"seq": "long", "path": "string", "line_no": "int", "object_index": "int"}
        place = [F.col(c) if c in position else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        return events.select(F.struct(source.alias("source"), *place).alias(RANK), *RECORD_COLUMNS)

    source = F.when(path.endswith(ARCHIVE_SUFFIX), 0).otherwise(2)
    kept = ranked(read, source, "path", "line_no", "object_index").unionByName(ranked(staged, F.lit(1), "seq"))
    write_snapshot(build_history(kept, order=[RANK]), f"{out}/history", key="bikeid")
    return spark.read.parquet(f"{out}/history")


def end_of_day_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each bike's stored state at the last microsecond of every day of the month, a folder for each day.

    Returns the stored rows.
    """
    first, last = F.to_date(F.lit(SNAPSHOT_FIRST_DAY)), F.to_date(F.lit(SNAPSHOT_LAST_DAY))
    h = read_table(spark, root, "bike_history").filter(
        F.col("bikeid").isNotNull() & F.col("eff_timestamp").isNotNull()
    )
    # Day D is covered when eff <= D 23:59:59.999999 < end.
    first_day = F.to_date(F.col("eff_timestamp"))
    last_day = F.date_sub(F.to_date(F.col("end_timestamp")), 1)
    spans = h.select(
        "*", F.greatest(first_day, first).alias("_a"), F.least(last_day, last).alias("_b")
    ).filter(F.col("_a") <= F.col("_b"))
    days = spans.withColumn("day", F.explode(F.sequence("_a", "_b")))
    payload = F.struct("status", "station_id", "eff_timestamp")
    picked = days.groupBy("day", "bikeid").agg(F.min_by(payload, state_pick_key()).alias("_s"))
    states = picked.select("day", "bikeid", "_s.status", "_s.station_id", "_s.eff_timestamp")
    out = out or fresh_dir(spark, "daily_snapshots")
    states.hint("rebalance", F.col("day")).write.partitionBy("day").option("compression", "zstd").parquet(out)
    return spark.read.schema(states.schema).parquet(out).select(*states.columns)


END_OF_DAY_SNAPSHOTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, bikeid, status, station_id, eff_timestamp FROM (
  SELECT d.day, h.*, row_number() OVER (PARTITION BY d.day, h.bikeid ORDER BY h.eff_timestamp DESC,
         h.end_timestamp DESC, h.status ASC NULLS LAST, h.station_id ASC NULLS LAST) AS rn
  FROM days d JOIN bike_history h
    ON h.eff_timestamp <= CAST(d.day AS TIMESTAMP) + INTERVAL '23:59:59.999999'
   AND CAST(d.day AS TIMESTAMP) + INTERVAL '23:59:59.999999' < h.end_timestamp
  WHERE h.bikeid IS NOT NULL)
WHERE rn = 1
"""

_SCALED_EVENTS = """
(SELECT seq * 4 + c.i AS seq, CAST(bikeid + 100000 * c.i AS INTEGER) AS bikeid, activity_timestamp,
        activity_type, station_id, station_latitude, station_longitude, station_name
 FROM bike_events CROSS JOIN (SELECT range AS i FROM range(4)) c)
"""

_BATCHED_KEPT = """
kept0 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(landed_at AS DATE) AS batch,
           row_number() OVER (PARTITION BY bikeid, CAST(landed_at AS DATE), activity_timestamp ORDER BY seq) AS rn
    FROM bike_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
  WHERE rn = 1),
filled0 AS (
  SELECT bikeid, batch, activity_timestamp, activity_type,
         coalesce(station_id, lead(station_id) OVER w) AS station_id,
         coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
         coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
         coalesce(station_name, lead(station_name) OVER w) AS station_name
  FROM kept0 WINDOW w AS (PARTITION BY bikeid, batch ORDER BY activity_timestamp)),
kept AS (
  SELECT * EXCLUDE (rn, batch) FROM (
    SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY batch) AS rn FROM filled0)
  WHERE rn = 1)
"""


def _merge_late_sql(events_cte: str, backfill: bool = True, history: str = "bike_history") -> str:
    from tidemark.plans.history import MERGE_LATE_EVENTS_TEMPLATE

    template = MERGE_LATE_EVENTS_TEMPLATE
    if not backfill:
        # Events already carry their filled station columns.
        for c in ("station_id", "station_latitude", "station_longitude", "station_name"):
            template = template.replace(f"coalesce({c}, lead({c}) OVER w) AS {c}", f"{c} AS {c}")
    return template.format(events_cte=events_cte, history=history)


_KEPT = """kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY seq) AS rn
    FROM {source} s
    WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
  WHERE rn = 1)"""

SCALED_MERGE_BENCHMARK_SQL = _merge_late_sql(_KEPT.format(source=_SCALED_EVENTS))

MERGE_INTO_STORED_PERIODS_SQL = _merge_late_sql(_KEPT.format(source="bike_events"), history=f"({REPAIR_HISTORY_SQL})")

MULTI_BATCH_MERGE_BY_ARRIVAL_SQL = _merge_late_sql(_BATCHED_KEPT.strip(), backfill=False)

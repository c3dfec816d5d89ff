"""Audit, repair and compaction of a stored history."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import build_history, pick_stored_per_eff, rechain
from tidemark.operators.ordered import SLICE, keyed_window, slice_hot_keys, with_neighbor, with_run_start
from tidemark.session import fresh_dir, read_table
from tidemark.sinks.files import write_snapshot
from tidemark.sinks.tables import buckets_for, write_clustered
from tidemark.spec import BIKES, HISTORY_COLUMNS, STATION_COLUMNS, sentinel

VIOLATION_COLUMNS = ["bikeid", "eff_timestamp", "end_timestamp", "violation"]


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_history")


def station_places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations").select(
        "station_id", F.col("latitude").alias("_dir_lat"), F.col("longitude").alias("_dir_lon")
    )


def _swapped(df: DataFrame) -> Column:
    return (F.col("station_latitude") == F.col("_dir_lon")) & (F.col("station_longitude") == F.col("_dir_lat"))


def history_violations(history: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per (stored row, violation) for the defects earlier loads leave."""
    h = history.select(*HISTORY_COLUMNS)
    ghost_cond = F.col("bikeid").isNull() | F.col("eff_timestamp").isNull()
    ghosts = h.filter(ghost_cond).select("bikeid", "eff_timestamp", "end_timestamp", F.lit("ghost").alias("violation"))
    real = h.filter(~ghost_cond)
    nonempty = F.col("eff_timestamp") < F.col("end_timestamp")

    empty = real.filter(~nonempty).select("bikeid", "eff_timestamp", "end_timestamp", F.lit("empty").alias("violation"))

    copies = real.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    repeats = copies.select(
        "bikeid",
        "eff_timestamp",
        "end_timestamp",
        F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_i"),
    ).select("bikeid", "eff_timestamp", "end_timestamp", F.lit("repeat").alias("violation"))

    open_rows = real.filter(F.col("end_timestamp") == sentinel())
    many_open = (
        open_rows.groupBy("bikeid")
        .agg(F.count_distinct("eff_timestamp").alias("_effs"))
        .filter(F.col("_effs") >= 2)
        .select("bikeid")
    )
    multiple_open = open_rows.join(many_open, on="bikeid", how="left_semi").select(
        "bikeid", "eff_timestamp", "end_timestamp", F.lit("multiple_open").alias("violation")
    )

    starts = real.filter(nonempty).select("bikeid", "eff_timestamp").distinct()
    sliced = slice_hot_keys(starts, ["bikeid"], "eff_timestamp")
    nexts = with_neighbor(sliced, ["bikeid"], ["eff_timestamp"], ["eff_timestamp"], "_n", "next").select(
        "bikeid", "eff_timestamp", F.col("_n.eff_timestamp").alias("_next_eff")
    )
    overlap = (
        real.filter(nonempty)
        .join(nexts, on=["bikeid", "eff_timestamp"])
        .filter(F.col("_next_eff") < F.col("end_timestamp"))
        .select("bikeid", "eff_timestamp", "end_timestamp", F.lit("overlap").alias("violation"))
    )

    all_starts = real.select(F.col("bikeid").alias("_b"), F.col("eff_timestamp").alias("_e")).distinct()
    gap = (
        real.filter(nonempty & (F.col("end_timestamp") < sentinel()))
        .join(
            all_starts,
            (F.col("bikeid") == F.col("_b")) & (F.col("end_timestamp") == F.col("_e")),
            "left_anti",
        )
        .select("bikeid", "eff_timestamp", "end_timestamp", F.lit("gap").alias("violation"))
    )

    swapped = (
        real.join(stations, on="station_id")
        .filter(_swapped(real))
        .select("bikeid", "eff_timestamp", "end_timestamp", F.lit("swapped").alias("violation"))
    )
    out = ghosts
    for part in (empty, repeats, multiple_open, overlap, gap, swapped):
        out = out.unionByName(part)
    return out


class HistoryInvalid(RuntimeError):
    """The stored history has more violations than allowed."""


def validate_history(spark: SparkSession, root: str, threshold: int | None = None, fail: bool = True) -> DataFrame:
    """Every violation of the stored history, one row per (row, violation).

    More than ``threshold`` violations raise HistoryInvalid, or warn if ``fail`` is false.
    """
    violations = history_violations(_history(spark, root), station_places(spark, root))
    if threshold is None:
        return violations
    out = fresh_dir(spark, "violations")
    violations.write.parquet(out)
    violations = spark.read.schema(violations.schema).parquet(out)
    count = violations.count()
    if count > threshold:
        message = f"history has {count} violations, more than the allowed {threshold}"
        if fail:
            raise HistoryInvalid(message)
        warnings.warn(message, stacklevel=2)
    return violations


def repaired(history: DataFrame, stations: DataFrame) -> DataFrame:
    """A valid history from a defective one (idempotent)."""
    h = history.filter(
        F.col("bikeid").isNotNull()
        & F.col("eff_timestamp").isNotNull()
        & (F.col("eff_timestamp") < F.col("end_timestamp"))
    )
    kept = pick_stored_per_eff(h, BIKES)
    fixed = kept.join(stations, on="station_id", how="left")
    swap = F.coalesce(_swapped(fixed), F.lit(False))
    fixed = fixed.select(
        "bikeid",
        "eff_timestamp",
        "end_timestamp",
        "status",
        "station_id",
        F.when(swap, F.col("station_longitude")).otherwise(F.col("station_latitude")).alias("station_latitude"),
        F.when(swap, F.col("station_latitude")).otherwise(F.col("station_longitude")).alias("station_longitude"),
        "station_name",
    )
    return rechain(fixed, BIKES)


def repair_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the repaired history as a new snapshot and return it; the stored table is left as it is.

    Ghosts, repeats and empty versions are dropped, coordinates unswapped, ends re-chained.
    """
    out = out or fresh_dir(spark, "repaired_history")
    write_snapshot(repaired(_history(spark, root), station_places(spark, root)), out, key="bikeid")
    return spark.read.parquet(out)


def compact_versions(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions of a key whose status and stations are unchanged.

    Runs shrink to one row in each slice while the rows still lie in order, so that the
    grouping, which joins the runs that cross slices, sorts in tasks of its own.
    """
    state = ["status", *STATION_COLUMNS]
    sliced = versions if SLICE in versions.columns else slice_hot_keys(versions, ["bikeid"], "eff_timestamp")
    prev = with_neighbor(sliced, ["bikeid"], ["eff_timestamp"], state, "_prev", "prev")
    same = F.lit(True)
    for c in state:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    starts = F.col("_prev").isNull() | ~same
    runs = with_run_start(prev, ["bikeid"], ["eff_timestamp"], starts, "eff_timestamp", "_run")
    return _last_of_runs(runs.drop("_prev")).repartition("bikeid", "_run").groupBy("bikeid", "_run").agg(
        F.max("end_timestamp").alias("end_timestamp"),
        F.first("status").alias("status"),
        *[F.first(c).alias(c) for c in STATION_COLUMNS],
        F.sum("versions").alias("versions"),
    ).select(
        "bikeid",
        F.col("_run").alias("eff_timestamp"),
        "end_timestamp",
        "status",
        *STATION_COLUMNS,
        "versions",
    )


def _last_of_runs(runs: DataFrame) -> DataFrame:
    """The last version of each run in each slice, with the number of ``versions`` that the run has there."""
    in_order = keyed_window(["bikeid"], ["eff_timestamp"])
    run = F.struct("_run")
    numbered = runs.withColumns({"_n": F.row_number().over(in_order), "_last": ~run.eqNullSafe(F.lead(run).over(in_order))})
    before = F.coalesce(F.lag("_n").over(in_order), F.lit(0))
    return numbered.filter("_last").withColumn("versions", F.col("_n") - before)


def compact_unchanged_versions(spark: SparkSession, root: str) -> DataFrame:
    """The staged events' history with unchanged consecutive versions merged."""
    return compact_versions(build_history(read_table(spark, root, "bike_events"), keep_slice=True))


def write_clustered_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history as a table bucketed by bike, sorted by bike, end and start; return it read back."""
    history = _history(spark, root)
    return write_clustered(
        history, "clustered_history", "bikeid", ["bikeid", "end_timestamp", "eff_timestamp"], buckets_for(history.count()))


VALIDATE_HISTORY_SQL = """
WITH h AS (SELECT * FROM bike_history),
real AS (SELECT * FROM h WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL),
ne AS (SELECT * FROM real WHERE eff_timestamp < end_timestamp)
SELECT bikeid, eff_timestamp, end_timestamp, 'ghost' AS violation FROM h
  WHERE bikeid IS NULL OR eff_timestamp IS NULL
UNION ALL SELECT bikeid, eff_timestamp, end_timestamp, 'empty' FROM real WHERE eff_timestamp >= end_timestamp
UNION ALL SELECT bikeid, eff_timestamp, end_timestamp, 'repeat' FROM (
  SELECT *, row_number() OVER (PARTITION BY bikeid, eff_timestamp, end_timestamp, status, station_id,
         station_latitude, station_longitude, station_name) AS rn FROM real) WHERE rn > 1
UNION ALL SELECT bikeid, eff_timestamp, end_timestamp, 'multiple_open' FROM real r
  WHERE end_timestamp = TIMESTAMP '9999-12-31 23:59:59'
    AND (SELECT count(DISTINCT eff_timestamp) FROM real o WHERE o.bikeid = r.bikeid
         AND o.end_timestamp = TIMESTAMP '9999-12-31 23:59:59') >= 2
UNION ALL SELECT bikeid, eff_timestamp, end_timestamp, 'overlap' FROM ne a
  WHERE EXISTS (SELECT 1 FROM ne b WHERE b.bikeid = a.bikeid AND b.eff_timestamp > a.eff_timestamp
                AND b.eff_timestamp < a.end_timestamp)
UNION ALL SELECT bikeid, eff_timestamp, end_timestamp, 'gap' FROM ne a
  WHERE end_timestamp < TIMESTAMP '9999-12-31 23:59:59'
    AND NOT EXISTS (SELECT 1 FROM real b WHERE b.bikeid = a.bikeid AND b.eff_timestamp = a.end_timestamp)
UNION ALL SELECT r.bikeid, r.eff_timestamp, r.end_timestamp, 'swapped' FROM real r
  JOIN stations s ON s.station_id = r.station_id
  WHERE r.station_latitude = s.longitude AND r.station_longitude = s.latitude
"""

REPAIR_HISTORY_SQL = """
WITH k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bikeid, eff_timestamp ORDER BY end_timestamp DESC,
           status ASC NULLS LAST, station_id ASC NULLS LAST) AS rn
    FROM bike_history WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL
      AND eff_timestamp < end_timestamp)
  WHERE rn = 1),
f AS (SELECT k.bikeid, k.eff_timestamp, k.status, k.station_id,
             CASE WHEN k.station_latitude = s.longitude AND k.station_longitude = s.latitude
                  THEN k.station_longitude ELSE k.station_latitude END AS station_latitude,
             CASE WHEN k.station_latitude = s.longitude AND k.station_longitude = s.latitude
                  THEN k.station_latitude ELSE k.station_longitude END AS station_longitude,
             k.station_name
      FROM k LEFT JOIN stations s ON s.station_id = k.station_id)
SELECT bikeid, eff_timestamp,
       coalesce(lead(eff_timestamp) OVER (PARTITION BY bikeid ORDER BY eff_timestamp),
                TIMESTAMP '9999-12-31 23:59:59') AS end_timestamp,
       status, station_id, station_latitude, station_longitude, station_name
FROM f
"""

WRITE_CLUSTERED_HISTORY_SQL = "SELECT * FROM bike_history"

COMPACT_UNCHANGED_VERSIONS_SQL = """
WITH v AS (WITH 
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bikeid, activity_timestamp ORDER BY seq) AS rn
    FROM bike_events
    WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)
  WHERE rn = 1)

SELECT bikeid, activity_timestamp AS eff_timestamp,
       coalesce(lead(activity_timestamp) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS end_timestamp,
       activity_type AS status,
       coalesce(station_id, lead(station_id) OVER w) AS station_id,
       coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
       coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
       coalesce(station_name, lead(station_name) OVER w) AS station_name
FROM kept
WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)
),
f AS (SELECT *, CASE WHEN lag(eff_timestamp) OVER w IS NULL
                       OR status IS DISTINCT FROM lag(status) OVER w
                       OR station_id IS DISTINCT FROM lag(station_id) OVER w
                       OR station_latitude IS DISTINCT FROM lag(station_latitude) OVER w
                       OR station_longitude IS DISTINCT FROM lag(station_longitude) OVER w
                       OR station_name IS DISTINCT FROM lag(station_name) OVER w
                     THEN 1 ELSE 0 END AS brk
      FROM v WINDOW w AS (PARTITION BY bikeid ORDER BY eff_timestamp)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY bikeid ORDER BY eff_timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f)
SELECT bikeid, min(eff_timestamp) AS eff_timestamp, max(end_timestamp) AS end_timestamp,
       any_value(status) AS status, any_value(station_id) AS station_id,
       any_value(station_latitude) AS station_latitude, any_value(station_longitude) AS station_longitude,
       any_value(station_name) AS station_name, count(*) AS versions
FROM g GROUP BY bikeid, grp
"""

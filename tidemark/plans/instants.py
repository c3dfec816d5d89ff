"""State of the fleet over time: at many given instants, and as periods of station shortage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.intervals import join_points
from tidemark.session import fresh_dir, read_table
from tidemark.sinks.periods import read_at_each, write_by_period
from tidemark.spec import HISTORY_COLUMNS, HISTORY_SCHEMA, ntz

# Reporting window of the station outages.
OUTAGES_FROM = "2024-02-01 00:00:00"
OUTAGES_TO = "2024-03-01 00:00:00"


def status_at_many_instants(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions valid at each instant of the table ``report_instants``, rows as stored."""
    instants = read_table(spark, root, "report_instants").select("instant_id", "as_of")
    versions = read_table(spark, root, "bike_history").filter("bikeid is not null")
    found = join_points(instants, "as_of", versions, "eff_timestamp", "end_timestamp")
    return found.select("instant_id", "as_of", *HISTORY_COLUMNS)


def status_from_stored_periods(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the history by period under ``out``, then read the versions valid at each report instant from there.

    For histories that are asked for past instants again and again.
    """
    out = out or fresh_dir(spark, "history_periods")
    write_by_period(read_table(spark, root, "bike_history").select(*HISTORY_COLUMNS), out)
    instants = read_table(spark, root, "report_instants").select("instant_id", "as_of")
    return read_at_each(spark, out, instants, "as_of", HISTORY_SCHEMA).select("instant_id", "as_of", *HISTORY_COLUMNS)


def outage_periods(history: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """Maximal periods within [start, end) in which a station had no docked bike, or no free dock.

    A bike's stays at a station are merged first, so it counts once however
    many stored rows say so.  Counts then run from day to day over one row per
    station and day, and within a day over that day's changes, so a busy
    station is not one task.
    """
    lo, hi = ntz(start), ntz(end)
    stays = history.filter("bikeid is not null and status = 'stop'").select(
        "bikeid",
        "station_id",
        F.greatest("eff_timestamp", lo).alias("a"),
        F.least("end_timestamp", hi).alias("b"),
        F.col("eff_timestamp").isNotNull().alias("_real"),
    ).filter("_real and a < b").drop("_real").distinct()
    ordered = Window.partitionBy("bikeid", "station_id").orderBy("a", "b")
    reached = F.max("b").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    stays = stays.withColumn("_new", F.when(reached.isNull() | (F.col("a") > reached), F.col("a")))
    stays = stays.withColumn("_run", F.max("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    stays = stays.groupBy("bikeid", "station_id", "_run").agg(F.max("b").alias("b"))

    change = F.explode(F.array(
        F.struct(F.col("_run").alias("t"), F.lit(1).alias("n")), F.struct(F.col("b").alias("t"), F.lit(-1).alias("n"))))
    changes = stays.select("station_id", change.alias("c")).select("station_id", "c.*").filter(F.col("t") < hi)
    changes = changes.unionByName(stations.select("station_id", lo.alias("t"), F.lit(0).alias("n")))
    changes = changes.groupBy("station_id", "t").agg(F.sum("n").alias("n")).withColumn("day", F.to_date("t"))
    days = changes.groupBy("station_id", "day").agg(F.sum("n").alias("n"))
    days = days.select("station_id", "day", F.coalesce(
        F.sum("n").over(Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    docked = F.col("_before") + F.sum("n").over(Window.partitionBy("station_id", "day").orderBy("t"))
    counts = changes.join(days, ["station_id", "day"]).withColumn("docked", docked)
    state = F.when(F.col("docked") == 0, "empty").when(F.col("docked") >= F.col("capacity"), "full").otherwise("open")
    states = counts.join(stations.select("station_id", "capacity"), "station_id").select("station_id", "day", "t", state.alias("state"))
    in_day = Window.partitionBy("station_id", "day").orderBy("t")
    by_time = Window.partitionBy("station_id").orderBy("t")
    for order in (in_day, by_time):  # few rows are left once each day has lost its repeats
        states = states.withColumn("_last", F.lag("state").over(order)).filter("_last is null or _last != state")
    return states.select(
        "station_id", "state", F.col("t").alias("period_start"), F.coalesce(F.lead("t").over(by_time), hi).alias("period_end")
    ).filter("state != 'open'")


def station_outage_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each station had no bike to rent or no free dock during the reporting month."""
    return outage_periods(read_table(spark, root, "bike_history"), read_table(spark, root, "stations"), OUTAGES_FROM, OUTAGES_TO)


STATUS_AT_MANY_INSTANTS_SQL = """
SELECT instant_id, as_of, h.* FROM report_instants JOIN bike_history h
ON eff_timestamp <= as_of AND as_of < end_timestamp WHERE bikeid IS NOT NULL
"""

STATUS_FROM_STORED_PERIODS_SQL = STATUS_AT_MANY_INSTANTS_SQL

# Counts the docked bikes anew at every moment at which a station may change.
STATION_OUTAGE_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT bikeid, station_id, eff_timestamp, end_timestamp FROM bike_history
           WHERE status = 'stop' AND bikeid IS NOT NULL AND eff_timestamp < end_timestamp),
points AS (SELECT station_id, TIMESTAMP '2024-02-01' AS t FROM stations
           UNION SELECT station_id, eff_timestamp FROM d UNION SELECT station_id, end_timestamp FROM d),
counts AS (SELECT p.station_id, p.t, count(DISTINCT d.bikeid) AS docked
           FROM points p LEFT JOIN d ON d.station_id = p.station_id AND eff_timestamp <= t AND t < end_timestamp
           WHERE t >= TIMESTAMP '2024-02-01' AND t < TIMESTAMP '2024-03-01' GROUP BY ALL),
states AS (SELECT station_id, t, CASE WHEN docked = 0 THEN 'empty' WHEN docked >= capacity THEN 'full' ELSE 'open' END AS state
           FROM counts JOIN stations USING (station_id)),
turns AS (SELECT * FROM states QUALIFY lag(state) OVER (PARTITION BY station_id ORDER BY t) IS DISTINCT FROM state)
SELECT station_id, state, t AS period_start,
       coalesce(lead(t) OVER (PARTITION BY station_id ORDER BY t), TIMESTAMP '2024-03-01') AS period_end
FROM turns QUALIFY state != 'open'
"""

"""Live board of bikes and free docks at every station, from the event stream.

Each micro-batch stores the newest record of each bike, taken from its own
records and those stored before.  Taking the newest is indifferent to order,
repeats and lateness, so neither re-reads nor restarts can count a bike twice
or bring back where it was before.  As these tables are ordinary ones, a small
micro-batch takes few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import micros_between
from tidemark.sinks.states import States
from tidemark.sources.landed import judge_records
from tidemark.spec import ntz
from tidemark.streaming.history_stream import complete_snapshots


def bike_places(records: DataFrame) -> DataFrame:
    """(bikeid, age, sequence_number, place) of each accepted record; place is its type and station."""
    age = micros_between(F.col("activity_timestamp"), ntz("1970-01-01 00:00:00"))
    good = judge_records(records.select("sequence_number", "data"), "data").filter("reject_reason is null")
    return good.select("bikeid", age.alias("age"), "sequence_number", F.struct("activity_type", "station_id").alias("place"))


def newest_places(places: DataFrame) -> DataFrame:
    """Of each bike the latest of ``bike_places``; ties go to the lowest number."""
    newest = F.min(F.struct("age", "sequence_number", "place")).alias("_newest")
    return places.groupBy("bikeid").agg(newest).select("bikeid", "_newest.*")


def station_board(places: DataFrame, stations: DataFrame) -> DataFrame:
    """(station_id, bikes, free_docks) of every station."""
    standing = places.filter("place.activity_type = 'stop'").groupBy(F.col("place.station_id").alias("station_id"))
    bikes = F.coalesce(F.col("count"), F.lit(0))
    return stations.join(standing.count(), "station_id", "left").select(
        "station_id", bikes.alias("bikes"), F.greatest(F.col("capacity") - bikes, F.lit(0)).cast("long").alias("free_docks")
    )


def _places_before(spark: SparkSession, work: str, batch_id: int) -> DataFrame | None:
    """What the last micro-batch before this one stored; mostly that is the one with the number before."""
    states = States(spark, work)
    for number in range(batch_id - 1, -1, -1):
        path = f"places/batch={number:012d}"
        if "_SUCCESS" in states.names(path):
            return spark.read.parquet(f"{work}/{path}")
    return None


def run_board_stream(spark: SparkSession, source: DataFrame, stations: DataFrame, work: str, available_now: bool = True):
    """Write the board to ``<work>/board/batch=<id>`` after every micro-batch; a restart goes on where it stopped."""

    def write(places: DataFrame, batch_id: int) -> None:
        path = f"{work}/places/batch={batch_id:012d}"
        before = _places_before(spark, work, batch_id)
        newest_places(places if before is None else places.unionByName(before)).write.mode("overwrite").parquet(path)
        board = station_board(spark.read.parquet(path), stations)
        board.write.mode("overwrite").parquet(f"{work}/board/batch={batch_id:012d}")

    writer = bike_places(source).writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def latest_board(spark: SparkSession, work: str) -> DataFrame | None:
    """The newest complete board, or None before the first micro-batch."""
    done = complete_snapshots(spark, f"{work}/board")
    return spark.read.parquet(done[-1][1]) if done else None

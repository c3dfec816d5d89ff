"""A history stored by period of validity, so that the state at an instant is read from few files.

Days form aligned blocks of 1, 2, 4, ... days.  A version is stored in the
folder of the smallest block that holds its whole validity, an open version in
a folder apart.  An instant lies in one block of each size, and only a version
stored there or an open one can be valid then.  Of each size above a day these
are the versions that cross the middle of one block, at most one for each key
of a valid history; so what is read depends on the keys, not on the years kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import state_as_of
from tidemark.operators.intervals import LEVELS, blocks_of_point, day_number
from tidemark.spec import BIKES, HistorySpec

# The level of open versions; all are in block 0.
OPEN = -1
_FOLDERS = ["level", "block"]


def with_folders(history: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Add ``level`` and ``block``, the folder of each version; rows that are valid at no instant have none."""
    eff, end = F.col(spec.eff), F.col(spec.end)
    first, last = day_number(eff), day_number(F.timestamp_add("MICROSECOND", F.lit(-1), end))
    differing = first.bitwiseXOR(last)
    level = F.when(differing == 0, 0).otherwise(F.length(F.bin(differing)))
    placed = history.withColumn("level", F.when(eff < end, F.when(end == spec.sentinel(), OPEN).otherwise(level)))
    return placed.withColumn("block", F.when(F.col("level") == OPEN, 0).otherwise(F.call_function("shiftright", first, "level")))


def write_by_period(history: DataFrame, path: str, spec: HistorySpec = BIKES) -> None:
    """Store all rows of ``history`` under ``path``, which must be new; rows that are valid at no instant lie apart."""
    stored = with_folders(history, spec).hint("rebalance", *map(F.col, _FOLDERS)).sortWithinPartitions(*_FOLDERS, spec.eff)
    stored.write.partitionBy(*_FOLDERS).option("compression", "zstd").parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, level int, block long").parquet(path)


def read_at(spark: SparkSession, path: str, instant: Column, schema: str, spec: HistorySpec = BIKES) -> DataFrame:
    """Stored versions valid at ``instant``, a constant; no other folder than those that may hold them is read."""
    folder = F.col("level") == OPEN
    for level in range(LEVELS):
        folder |= (F.col("level") == level) & (F.col("block") == F.shiftright(day_number(instant), level))
    return state_as_of(_stored(spark, path, schema).filter(folder), instant, spec).drop(*_FOLDERS)


def read_at_each(
    spark: SparkSession, path: str, instants: DataFrame, time: str, schema: str, spec: HistorySpec = BIKES
) -> DataFrame:
    """Each row of ``instants`` with every stored version valid at its ``time``; the two must not share column names."""
    opened = F.array(F.struct(F.lit(OPEN).alias("level"), F.lit(0).cast("long").alias("block")))
    places = instants.select("*", F.inline(F.concat(opened, blocks_of_point(F.col(time)))))
    return state_as_of(places.join(_stored(spark, path, schema), _FOLDERS), F.col(time), spec).drop(*_FOLDERS)

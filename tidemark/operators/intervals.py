"""Joins of points with the intervals that hold them, as hash joins.

A join on ``start <= t < end`` alone compares every point with every interval.
Here the days of an interval are covered by aligned blocks of 1, 2, 4, ...
days, at most two of each size, and a point is in exactly one block of each
size; so every match shares exactly one block, and Spark can join on it.

Where points and intervals also share a key, an ordered pass over both does
better: it numbers the key's points and tells each interval which numbers it
holds, so that the join yields matches only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import slice_hot_keys, with_running_count

# Numbers of points that an interval lists at a time.
LISTED = 100_000

# Blocks of 2**21 days and less cover the years 1 to 9999.
LEVELS = 22
_BLOCK = "struct<level:int,block:long>"


def day_number(time: Column) -> Column:
    """Days since the first of January of the year 1."""
    return F.date_diff(F.to_date(time), F.lit("0001-01-01").cast("date")).cast("long")


def blocks_of_point(time: Column) -> Column:
    """The block of each size that holds ``time``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(LEVELS - 1)),
        lambda level: F.struct(level.alias("level"), F.floor(day_number(time) / F.pow(F.lit(2), level)).alias("block")).cast(_BLOCK),
    )


def blocks_of_interval(start: Column, end: Column) -> Column:
    """The fewest blocks that cover the days of [start, end) without overlap."""
    first, past = day_number(start), day_number(F.timestamp_add("MICROSECOND", F.lit(-1), end)) + 1

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        low, high = F.ceil(first / size), F.floor(past / size)
        left = F.when((low < high) & (low % 2 == 1), low)
        right = F.when((low + low % 2 < high) & (high % 2 == 1), high - 1)
        return F.array(*(F.struct(level.alias("level"), b.alias("block")).cast(_BLOCK) for b in (left, right)))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at_level))
    return F.filter(every, lambda b: b["block"].isNotNull())


def join_points(points: DataFrame, time: str, intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Each pair of a point and an interval with ``start <= time < end``; NULLs and empty intervals match nothing.

    The two sides must not share column names.
    """
    p = points.filter(F.col(time).isNotNull()).withColumn("_at", F.explode(blocks_of_point(F.col(time))))
    i = intervals.filter(F.col(start) < F.col(end)).withColumn(
        "_at", F.explode(blocks_of_interval(F.col(start), F.col(end)))
    )
    return i.join(p, "_at").filter((F.col(start) <= F.col(time)) & (F.col(time) < F.col(end))).drop("_at")


def join_keyed_points(points: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str) -> DataFrame:
    """Each point with every interval of its key that holds it (``start <= time < end``), or with NULLs if none does.

    The work follows the points, the intervals and the matches, whatever the
    intervals' overlaps; no point is compared with an interval that does not
    hold it.  Intervals without key or borders, or that are empty, hold
    nothing; repeated ones match as often as they are stored.  Only ``key``
    may be a column of both sides, and the points' columns must be sortable.
    """
    held = [c for c in intervals.columns if c != key]
    whole = F.col(key).isNotNull() & F.col(time).isNotNull()
    point = F.struct(*points.columns)
    borders = intervals.filter(F.col(key).isNotNull() & (F.col(start) < F.col(end))).select(
        key, F.explode(F.array(start, end)).alias("_t"), F.struct(*held).alias("_interval")
    )
    marks = points.filter(whole).select(key, F.col(time).alias("_t"), point.alias("_point"))
    marks = slice_hot_keys(marks.unionByName(borders, allowMissingColumns=True), [key], "_t")
    # Borders have no point and so sort before the points of the same time.
    counted = with_running_count(marks, [key], ["_t", "_point"], F.col("_point").isNotNull(), "_no")

    spans = counted.filter("_interval is not null").groupBy(key, "_interval").agg(
        F.min("_no").alias("_before"), F.max("_no").alias("_last"), (F.count(F.lit(1)) / 2).cast("int").alias("_copies")
    ).filter("_before < _last")
    parts = spans.withColumn("_from", F.explode(F.sequence(F.col("_before") + 1, "_last", F.lit(LISTED).cast("long"))))
    numbers = F.sequence("_from", F.least(F.col("_from") + (LISTED - 1), "_last"))
    found = parts.withColumn("_no", F.explode(numbers)).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    # Both branches use the same columns of ``counted``, so that Spark shuffles and sorts it once.
    numbered = counted.filter("_interval is null").select(key, "_no", "_point")
    joined = numbered.join(found.select(key, "_no", "_interval"), [key, "_no"], "left")
    return joined.select("_point.*", "_interval.*").unionByName(points.filter(~whole), allowMissingColumns=True)

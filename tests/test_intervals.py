"""Joins of points with the intervals that hold them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.intervals import join_keyed_points

POINTS = "p int, k int, t timestamp_ntz"
INTERVALS = "k int, a timestamp_ntz, b timestamp_ntz, s string"


def _at(minute):
    return None if minute is None else dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("rows_per_slice", [None, "9"])
def test_keyed_points_match_a_comparison_of_all_pairs(spark, rows_per_slice):
    draw = random.Random(5)
    key = lambda: draw.choice([1, 1, 1, 1, 2, 3, None])
    minute = lambda: draw.choice([None, *range(40)])
    points = [(i, key(), _at(minute())) for i in range(120)]
    points += points[:5]
    intervals = [(key(), _at(minute()), _at(minute()), draw.choice(["x", None])) for _ in range(150)]
    intervals += intervals[:9] + [(1, _at(0), dt.datetime(9999, 12, 31), "open"), (4, _at(0), _at(9), "no point")]
    want = []
    for p, k, t in points:
        held = [v[1:] for v in intervals if None not in (k, t, v[1], v[2]) and v[0] == k and v[1] <= t < v[2]]
        want += [(p, k, t, *v) for v in held or [(None, None, None)]]
    if rows_per_slice:
        spark.conf.set("tidemark.rowsPerSlice", rows_per_slice)
    try:
        got = join_keyed_points(
            spark.createDataFrame(points, POINTS), spark.createDataFrame(intervals, INTERVALS), "k", "t", "a", "b").collect()
    finally:
        spark.conf.unset("tidemark.rowsPerSlice")
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_a_busy_key_is_no_comparison_of_all_its_rows(spark):
    """300,000 points and as many intervals of one key would be 90 billion pairs."""
    n = 300_000
    second = F.timestamp_add("SECOND", F.col("id"), F.lit("2024-03-01").cast("timestamp_ntz"))
    rows = spark.range(n).select(F.lit(1).alias("k"), "id", second.alias("t"))
    intervals = rows.select("k", F.col("t").alias("a"), F.timestamp_add("SECOND", F.lit(1), "t").alias("b"), F.col("id").alias("v"))
    found = join_keyed_points(rows, intervals, "k", "t", "a", "b")
    assert found.agg(F.count_if(F.col("id") == F.col("v")), F.count(F.lit(1))).first()[:] == (n, n)

"""Streams whose results late data can revise: recompute the days that a micro-batch touches.

Files may be read in any order and events may be weeks old, so nothing here
depends on a watermark.  Each micro-batch stores its rows under
``<work>/rows/batch=<id>/day=<date>``, recomputes the result of the days they
affect and stores it under ``<work>/result/batch=<id>/day=<date>``; the newest
version of a day counts.  The work follows the days in the batch, not all
that was ever read.  A retried batch overwrites only its own folders, and the
stream's checkpoint advances after both are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.history_stream import complete_snapshots


def _stored(spark: SparkSession, folder: str, through: int | None) -> DataFrame | None:
    paths = [p for i, p in complete_snapshots(spark, folder) if through is None or i <= through]
    if not paths:
        return None
    return spark.read.option("basePath", folder).parquet(*paths).withColumn("day", F.col("day").cast("date"))


def latest_days(spark: SparkSession, work: str, through: int | None = None) -> DataFrame | None:
    """The newest result of every day, or None before the first one."""
    versions = _stored(spark, f"{work}/result", through)
    if versions is None:
        return None
    newest = versions.filter("_mark").groupBy("day").agg(F.max("batch").alias("batch"))
    return versions.filter("not _mark").join(newest, ["day", "batch"], "left_semi").drop("batch", "_mark")


def run_daily_stream(
    spark: SparkSession,
    source: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    compute: Callable[[DataFrame, DataFrame | None], DataFrame],
    work: str,
    before: int = 0,
    after: int = 0,
    onward: bool = False,
    available_now: bool = True,
):
    """Start the stream.

    ``prepare`` turns a batch into rows and ``compute`` turns the rows of some
    days into results, both with a date column ``day``.  A row changes the
    results of its day and of ``before`` days before it, and the result of a
    day needs the rows of ``after`` days after it.  With ``onward`` a row
    changes all days from its own on, and ``compute`` also gets the result of
    the day before them; while files arrive in order, that is one day.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        fresh = prepare(batch)
        fresh.write.mode("overwrite").partitionBy("day").parquet(f"{work}/rows/{name}")
        written = spark.read.schema(fresh.schema).parquet(f"{work}/rows/{name}")
        days = {r.day for r in written.select("day").distinct().collect()}  # dates, not rows
        if not days:
            return
        rows = _stored(spark, f"{work}/rows", batch_id).drop("batch")
        earlier = None
        if onward:
            first = min(days)
            changed = F.col("day") >= F.lit(first)
            rows = rows.filter(changed)
            marks = rows.select("day").distinct()
            done = latest_days(spark, work, batch_id - 1)
            if done is not None:
                earlier = done.filter(F.col("day") == F.lit(first - dt.timedelta(days=1)))
        else:
            dates = {d - dt.timedelta(days=i) for d in days for i in range(before + 1)}
            needed = {d + dt.timedelta(days=i) for d in dates for i in range(after + 1)}
            changed = F.col("day").isin(sorted(dates))
            rows = rows.filter(F.col("day").isin(sorted(needed)))
            marks = spark.createDataFrame([(d,) for d in sorted(dates)], "day date")
        result = compute(rows, earlier).filter(changed).withColumn("_mark", F.lit(False))
        # The mark replaces a day's older version even where no result is left.
        result = result.unionByName(marks.withColumn("_mark", F.lit(True)), allowMissingColumns=True)
        result.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{work}/result/{name}")

    writer = source.writeStream.foreachBatch(step).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()

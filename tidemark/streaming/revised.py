"""Streams whose results late data can revise: each micro-batch recomputes the groups that its rows touch.

Groups are small, such as one day of one bike, and a group's result follows
from its own rows.  Files may be read in any order and events may be weeks
old, so nothing here depends on a watermark.  Each micro-batch adds its rows
to ``<work>/rows`` and a new version of the groups it touches to
``<work>/result``; the newest version of a group counts.  So what is shuffled
and written follows the batch, not all that was ever read.

The stream's checkpoint advances after both are written.  A retried batch may
add its rows again, so results must not depend on how often a row is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.states import States


def run_revised_stream(
    spark: SparkSession,
    source: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    compute: Callable[[DataFrame], DataFrame],
    group: list[str],
    work: str,
    available_now: bool = True,
):
    """Start the stream.

    ``prepare`` works row by row and gives rows with the columns ``group``, never NULL.  ``compute``
    turns all rows of some groups into one row for each: ``group`` and ``found``, an array of results.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("append").option("compression", "zstd").parquet(f"{work}/rows")
            rows = spark.read.schema(batch.schema).parquet(f"{work}/rows")
            touched = rows.join(batch.select(*group), group, "left_semi") if batch_id else batch
            result = compute(touched).withColumn("_batch", F.lit(batch_id).cast("long"))
            result.write.mode("append").option("compression", "zstd").parquet(f"{work}/result")
        finally:
            batch.unpersist()

    writer = prepare(source).writeStream.foreachBatch(step).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stored_rows(spark: SparkSession, work: str) -> DataFrame:
    """The rows of all micro-batches; some may be there twice."""
    return spark.read.parquet(f"{work}/rows")


def revised_results(spark: SparkSession, work: str, group: list[str]) -> DataFrame | None:
    """``group`` and the fields of each result in the newest version of every group, or None before the first batch."""
    if not States(spark, work).names("result"):
        return None
    newest = spark.read.parquet(f"{work}/result").groupBy(*group).agg(F.max_by("found", "_batch").alias("found"))
    return newest.select(*group, F.inline("found"))

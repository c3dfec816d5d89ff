"""Streams whose results add up, because each numbered row counts once: in the first micro-batch that brings it.

Each micro-batch stores its row numbers under ``<work>/numbers/<batch>_<lowest>_<highest>``
and what its new rows give under ``<work>/result/batch=<id>``; together the
results of all batches are the whole.  To find rows that came before, it reads
only stored numbers whose range meets its own.  Numbers mostly rise as rows
arrive, so the work follows the batch and not all that was ever read; late and
repeated rows are found wherever they are.  A retried batch overwrites only its
own folders, and the stream's checkpoint advances after both are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.states import States
from tidemark.streaming.history_stream import complete_snapshots


def overlapping(names: list[str], batch_id: int, low: int, high: int) -> list[str]:
    """Of folders ``<batch>_<lowest>_<highest>``, those of earlier batches whose range meets low..high."""
    ranges = ((name, *map(int, name.split("_"))) for name in names)
    return [name for name, batch, first, last in ranges if batch < batch_id and first <= high and last >= low]


def run_additive_stream(
    spark: SparkSession,
    source: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    number: str,
    summarize: Callable[[DataFrame], DataFrame],
    work: str,
    available_now: bool = True,
):
    """Start the stream.

    ``prepare`` works row by row; rows that are equal in ``number``, which is
    never NULL, are copies.  ``summarize`` turns new rows into results that add up.
    """
    stored = States(spark, work)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            low, high = batch.agg(F.min(number), F.max(number)).first()
            if low is None:
                return
            fresh = batch.dropDuplicates([number])
            before = overlapping(stored.names("numbers"), batch_id, low, high)
            if before:
                numbers = spark.read.schema(batch.select(number).schema).parquet(*(f"{work}/numbers/{n}" for n in before))
                fresh = fresh.join(numbers, number, "left_anti")
            batch.select(number).write.mode("overwrite").parquet(f"{work}/numbers/{batch_id:012d}_{low}_{high}")
            summarize(fresh).write.mode("overwrite").parquet(f"{work}/result/batch={batch_id:012d}")
        finally:
            batch.unpersist()

    writer = prepare(source).writeStream.foreachBatch(step).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def added_results(spark: SparkSession, work: str) -> DataFrame | None:
    """The results of all micro-batches, or None before the first one."""
    paths = [path for _, path in complete_snapshots(spark, f"{work}/result")]
    return spark.read.parquet(*paths) if paths else None

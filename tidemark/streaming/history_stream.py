"""Keep the history current from a stream, one state per micro-batch.

Each micro-batch adds the versions that its accepted records open as a layer
of the history in ``<work>/history``; what it writes follows the batch, not the
history.  The stream's checkpoint advances only after ``foreachBatch``
returns, that is after the state is published, and a retried batch that was
published before adds nothing.  Rejected records go to
``<work>/quarantine/batch=<id>``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import RANK, new_versions
from tidemark.operators.ordered import may_hold_hot_keys
from tidemark.sinks.files import write_quarantine
from tidemark.sinks.layers import LayeredHistory
from tidemark.sources.landed import RECORD_COLUMNS, judge_records, split_line_records


@dataclass(frozen=True)
class ToEvents:
    """How the records of a source become (events, rejects).

    ``judge`` works row by row, so a stream plans it once; ``part`` takes what it returns.
    """

    judge: Callable[[DataFrame], DataFrame]
    part: Callable[[DataFrame], tuple[DataFrame, DataFrame]]

    def __call__(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self.part(self.judge(records))


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def complete_snapshots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(batch id, path) of every snapshot under ``folder`` with a _SUCCESS marker, in id order."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(found)


def stream_history(spark: SparkSession, work: str, start: DataFrame) -> LayeredHistory:
    """The history that streams in ``work`` keep."""
    return LayeredHistory(spark, f"{work}/history", start)


def run_history_stream(
    spark: SparkSession,
    source: DataFrame,
    to_events: ToEvents,
    start: DataFrame,
    work: str,
    available_now: bool = True,
    processing_time: str = "5 minutes",
):
    """Start the stream; returns the StreamingQuery."""

    history = stream_history(spark, work, start)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        published = history.state().load
        if published is not None and int(published) >= batch_id:
            return
        batch = batch.persist()  # judged once for all that follows
        try:
            events, rejects = to_events.part(batch)
            write_quarantine(rejects, f"{work}/quarantine/batch={batch_id:012d}")
            history.add(new_versions(events, RANK, split=may_hold_hot_keys(events)), str(batch_id))
        finally:
            batch.unpersist()

    # A small file is read by one task; its records are judged by all.
    dealt = source.repartition(spark.sparkContext.defaultParallelism)
    writer = to_events.judge(dealt).writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_line_events(prefix: str, suffix: str) -> ToEvents:
    """Records of landed delivery-file lines; rank = (path, line_no, object_index)."""

    def judge(lines: DataFrame) -> DataFrame:
        chosen = lines.filter(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
        return judge_records(split_line_records(chosen))

    def part(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
        good = judged.filter(F.col("reject_reason").isNull()).select(
            F.struct("path", "line_no", "object_index").alias(RANK), *RECORD_COLUMNS
        )
        bad = judged.filter(F.col("reject_reason").isNotNull()).select(
            "path", "line_no", "object_index", "record", "reject_reason"
        )
        return good, bad

    return ToEvents(judge, part)


def _part_stream_records(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rejects are listed once however often they were read.

    Accepted re-reads share time and rank, so they collapse where versions are made from them.
    """
    good = judged.filter(F.col("reject_reason").isNull()).select(
        F.col("sequence_number").alias(RANK), *RECORD_COLUMNS
    )
    bad = judged.filter(F.col("reject_reason").isNotNull()).dropDuplicates(["sequence_number"]).select(
        "sequence_number", "shard_id", "partition_key", F.col("data").alias("record"), "arrival_ts", "reject_reason"
    )
    return good, bad


# Records of the keyed stream; rank = sequence number.
stream_record_events = ToEvents(lambda records: judge_records(records, "data"), _part_stream_records)

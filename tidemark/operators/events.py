"""Operators on staged point events: pending rows, de-duplication and neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import (
    SLICE,
    keyed_window,
    slice_hot_keys,
    with_neighbor,
)
from tidemark.spec import BIKES, HistorySpec


def is_pending(df: DataFrame, spec: HistorySpec = BIKES) -> Column:
    """True for rows not yet merged: flag NULL or false, or no flag column at all."""
    if spec.flag not in df.columns:
        return F.lit(True)
    return ~F.col(spec.flag).eqNullSafe(F.lit(True))


def filter_pending(df: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Staged rows still waiting to be merged."""
    return df.filter(is_pending(df, spec))


def usable(df: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Rows with both a key and an event time; NULL in either never merges."""
    return df.filter(F.col(spec.key).isNotNull() & F.col(spec.time).isNotNull())


def pending_count(df: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """One row deciding whether a load should run.

    pending_rows, usable_rows (pending with key and time), pending_bikes
    (distinct keys among pending rows) and go = usable_rows > 0.  A global
    aggregate: each task pre-aggregates, so only one row per task moves.
    """
    pend = is_pending(df, spec)
    ok = pend & F.col(spec.key).isNotNull() & F.col(spec.time).isNotNull()
    out = df.agg(
        F.count_if(pend).alias("pending_rows"),
        F.count_if(ok).alias("usable_rows"),
        F.count_distinct(F.when(pend, F.col(spec.key))).alias("pending_bikes"),
    )
    return out.select(
        F.coalesce("pending_rows", F.lit(0)).cast("long").alias("pending_rows"),
        F.coalesce("usable_rows", F.lit(0)).cast("long").alias("usable_rows"),
        F.coalesce("pending_bikes", F.lit(0)).cast("long").alias("pending_bikes"),
        (F.coalesce("usable_rows", F.lit(0)) > 0).alias("go"),
    )


def dedup_sliced(df: DataFrame, spec: HistorySpec = BIKES, order: list | None = None) -> DataFrame:
    """Keep the first row per (key, time) of a frame already carrying ``_slice``.

    Order within a tie is ``order`` (default: the tie-break column).  Runs as
    a window on (key, slice) so the following ordered scans reuse its shuffle.
    """
    order = order or [spec.tiebreak]
    w = keyed_window([spec.key], [spec.time, *order])
    return (
        df.withColumn("_prev_time", F.lag(spec.time).over(w))
        .filter(F.col("_prev_time").isNull() | (F.col("_prev_time") != F.col(spec.time)))
        .drop("_prev_time")
    )


def dedup_events(df: DataFrame, spec: HistorySpec = BIKES, keep_slice: bool = False) -> DataFrame:
    """One event per (key, time): the lowest tie-break wins; NULL keys or times are dropped."""
    sliced = slice_hot_keys(usable(df, spec), [spec.key], spec.time)
    out = dedup_sliced(sliced, spec)
    return out if keep_slice else out.drop(SLICE)


def with_next_event(df: DataFrame, values: list[str], spec: HistorySpec = BIKES, out: str = "_next") -> DataFrame:
    """Attach the same key's next event (by time) as struct column ``out``."""
    return with_neighbor(df, [spec.key], [spec.time], values, out, "next")


def next_event_per_event(df: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Each kept event with the time and tie-break of its key's next later event."""
    events = dedup_events(df, spec, keep_slice=True)
    paired = with_next_event(events, [spec.time, spec.tiebreak], spec)
    return paired.select(
        spec.tiebreak,
        spec.key,
        spec.time,
        F.col(f"_next.{spec.time}").alias("next_timestamp"),
        F.col(f"_next.{spec.tiebreak}").alias(f"next_{spec.tiebreak}"),
    )


def backfill_from_next(df: DataFrame, columns: list[str], spec: HistorySpec = BIKES) -> DataFrame:
    """Fill each NULL in ``columns`` from the key's next event, one step ahead, per column.

    ``df`` must be de-duplicated and carry ``_slice``.
    """
    paired = with_next_event(df, list(columns), spec, out="_fill")
    for c in columns:
        paired = paired.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill.{c}")))
    return paired.drop("_fill")


def first_event_per_key(df: DataFrame, values: list[str], spec: HistorySpec = BIKES) -> DataFrame:
    """Each key's earliest event; ties on time go to the lowest tie-break.

    A grouped ``min_by`` with partial aggregation, so a hot key is reduced in
    every task before the shuffle.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in [spec.time, spec.tiebreak, *values]])
    rank = F.struct(F.col(spec.time), F.col(spec.tiebreak))
    first = df.groupBy(spec.key).agg(F.min_by(packed, rank).alias("_first"))
    return first.select(spec.key, "_first.*")

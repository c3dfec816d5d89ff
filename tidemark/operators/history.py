"""Type-2 history: build versions from events, merge batches, read state as of an instant.

A version is (key, eff, end, status, attributes) valid over [eff, end); the
current version ends at the sentinel 9999-12-31 23:59:59.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import micros_between
from tidemark.operators.events import (
    backfill_from_next,
    dedup_sliced,
    filter_pending,
    usable,
    with_next_event,
)
from tidemark.operators.intervals import join_keyed_points
from tidemark.operators.ordered import (
    SLICE,
    hot_key_ranges,
    keyed_window,
    slice_by,
    slice_hot_keys,
    unsliced,
    with_neighbor,
)
from tidemark.spec import BIKES, HistorySpec, ntz


def _history_select(df: DataFrame, spec: HistorySpec) -> DataFrame:
    return df.select(*spec.history_columns)


def versions_from_sliced(events: DataFrame, spec: HistorySpec = BIKES, keep_slice: bool = False) -> DataFrame:
    """Versions from de-duplicated events that already carry ``_slice``, which stays with ``keep_slice``.

    One window pass gives each event its key's next event; that time closes
    the version and its attributes fill NULLs one step ahead.
    """
    attrs = list(spec.attributes)
    paired = with_next_event(events, [spec.time, *attrs], spec)
    return paired.select(
        F.col(spec.key),
        F.col(spec.time).alias(spec.eff),
        F.coalesce(F.col(f"_next.{spec.time}"), spec.sentinel()).alias(spec.end),
        F.col(spec.status_in).alias(spec.status),
        *[F.coalesce(F.col(a), F.col(f"_next.{a}")).alias(a) for a in attrs],
        *([SLICE] if keep_slice else []),
    )


def build_history(
    events: DataFrame, spec: HistorySpec = BIKES, order: list | None = None, keep_slice: bool = False
) -> DataFrame:
    """Turn point events into versions.

    Rows without key or time are dropped, ties on (key, time) keep the lowest
    tie-break (or ``order``), every kept event opens a version ending at the
    key's next event or the sentinel, and NULL attributes take the next
    event's value.  Laws: one open version per key, no gaps, no overlaps.
    With ``keep_slice`` later ordered scans can use the versions' ``_slice``.
    """
    sliced = slice_hot_keys(usable(events, spec), [spec.key], spec.time)
    kept = dedup_sliced(sliced, spec, order)
    return versions_from_sliced(kept, spec, keep_slice)


def state_as_of(history: DataFrame, instant: Column, spec: HistorySpec = BIKES) -> DataFrame:
    """Stored rows valid at ``instant``: eff <= instant < end, rows as stored."""
    return history.filter(
        F.col(spec.key).isNotNull()
        & (F.col(spec.eff) <= instant)
        & (instant < F.col(spec.end))
    )


def current_state(history: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Open versions: end equals the sentinel."""
    return history.filter(F.col(spec.key).isNotNull() & (F.col(spec.end) == spec.sentinel()))


def interval_join(events: DataFrame, history: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Each event with the stored versions valid at its time, or with NULLs; only the key may name columns of both."""
    return join_keyed_points(events, history, spec.key, spec.time, spec.eff, spec.end)


def batch_start_per_key(events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """t1 per key: the earliest pending usable event time."""
    pend = usable(filter_pending(events, spec), spec)
    return pend.groupBy(spec.key).agg(F.min(spec.time).alias("_t1"))


def versions_to_close(history: DataFrame, events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Stored versions covering each key's first pending event, with end cut to that time.

    One row per key is computed first, so the range join sees one probe per key
    rather than every staged event.  An inner join: keys without a covering
    version give nothing (no rows of NULLs).
    """
    t1 = batch_start_per_key(events, spec)
    joined = history.join(t1, on=spec.key, how="inner").filter(
        (F.col(spec.eff) <= F.col("_t1")) & (F.col("_t1") < F.col(spec.end))
    )
    return joined.withColumn(spec.end, F.col("_t1")).select(*spec.history_columns)


def pending_versions(events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Versions built from the pending events alone."""
    return build_history(filter_pending(events, spec), spec)


def delete_matching(history: DataFrame, pairs: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """History rows whose (key, eff) equals no (key, time) pair; NULLs never match."""
    p = pairs.select(F.col(spec.key).alias("_k"), F.col(spec.time).alias("_t")).filter(
        F.col("_k").isNotNull() & F.col("_t").isNotNull()
    )
    cond = (F.col(spec.key) == F.col("_k")) & (F.col(spec.eff) == F.col("_t"))
    return history.join(p, cond, "left_anti")


def loaded_events(events: DataFrame, history: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Staged rows whose (key, time) already starts a stored version (a semi join)."""
    h = history.select(F.col(spec.key).alias("_k"), F.col(spec.eff).alias("_e"))
    cond = (F.col(spec.key) == F.col("_k")) & (F.col(spec.time) == F.col("_e"))
    return events.join(h, cond, "left_semi")


def merge_replace(history: DataFrame, events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Delete-and-insert merge by four fixed rules.

    Covering versions are removed by (key, eff), their closed copies and the
    pending events' versions are added.  Valid only when each key's batch is
    later than its stored versions; late events are kept as the rules give
    them.  Columns are written by name and no row of NULLs is added.
    """
    closed = versions_to_close(history, events, spec)
    keep = history.join(
        closed.select(F.col(spec.key).alias("_k"), F.col(spec.eff).alias("_e")).distinct(),
        (F.col(spec.key) == F.col("_k")) & (F.col(spec.eff) == F.col("_e")),
        "left_anti",
    )
    return (
        _history_select(keep, spec)
        .unionByName(closed)
        .unionByName(pending_versions(events, spec))
    )


def merge_update(history: DataFrame, events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Update-and-insert merge: cut covering versions in place, append new versions."""
    t1 = batch_start_per_key(events, spec)
    cut = history.join(t1, on=spec.key, how="left")
    covers = (F.col(spec.eff) <= F.col("_t1")) & (F.col("_t1") < F.col(spec.end))
    cut = cut.withColumn(
        spec.end, F.when(covers, F.col("_t1")).otherwise(F.col(spec.end))
    )
    return _history_select(cut, spec).unionByName(pending_versions(events, spec))


def append_versions(history: DataFrame, events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Stored rows plus pending versions, matched by column name; nothing is closed."""
    return _history_select(history, spec).unionByName(pending_versions(events, spec))


def mark_processed(events: DataFrame, merged: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Set the flag on staged rows whose (key, time) starts a version of ``merged``.

    Tie losers and repeats of merged events are flagged too; other flags stay.
    """
    starts = (
        merged.select(F.col(spec.key).alias("_k"), F.col(spec.eff).alias("_e"))
        .filter(F.col("_k").isNotNull() & F.col("_e").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    cond = (F.col(spec.key) == F.col("_k")) & (F.col(spec.time) == F.col("_e"))
    joined = events.join(starts, cond, "left")
    cols = [
        F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == spec.flag else F.col(c)
        for c in events.columns
    ]
    return joined.select(*cols)


def _stored_pick_key(spec: HistorySpec) -> Column:
    """Sort key choosing one stored row per (key, eff): latest end, smallest status, then station."""
    return F.struct(
        micros_between(F.col(spec.end), ntz("1970-01-01 00:00:00")),
        F.col(spec.status).isNull(),
        F.col(spec.status),
        F.col(spec.attributes[0]).isNull(),
        F.col(spec.attributes[0]),
    )


def pick_stored_per_eff(history: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """One stored row per (key, eff), rows without key or eff dropped (grouped min_by)."""
    h = history.filter(F.col(spec.key).isNotNull() & F.col(spec.eff).isNotNull())
    payload = F.struct(*[F.col(c).alias(c) for c in [spec.end, spec.status, *spec.attributes]])
    picked = h.groupBy(spec.key, spec.eff).agg(F.min_by(payload, _stored_pick_key(spec)).alias("_p"))
    return picked.select(spec.key, spec.eff, "_p.*")


def merge_ranges(history: DataFrame, events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """``hot_key_ranges`` over the stored versions and the events of a merge together.

    Read from keys and times alone, they serve every ordered step of the merge.
    """
    stored = history.select(F.col(spec.key), F.col(spec.eff).alias(spec.time))
    both = stored.unionByName(events.select(spec.key, spec.time)).filter(F.col(spec.key).isNotNull())
    return hot_key_ranges(both, [spec.key], spec.time)


def rechain(
    versions: DataFrame, spec: HistorySpec = BIKES, keep: list[str] | None = None, ranges: DataFrame | None = None
) -> DataFrame:
    """Recompute every end as the key's next eff (or the sentinel); one row per (key, eff) expected.

    Returns history columns plus those in ``keep``.  ``ranges`` spares counting the rows of every key.
    """
    ranges = hot_key_ranges(versions, [spec.key], spec.eff) if ranges is None else ranges
    sliced = slice_by(versions, ranges, [spec.key], spec.eff)
    chained = with_neighbor(sliced, [spec.key], [spec.eff], [spec.eff], "_nexteff", "next")
    return chained.withColumn(
        spec.end, F.coalesce(F.col(f"_nexteff.{spec.eff}"), spec.sentinel())
    ).select(*spec.history_columns, *(keep or []))


def merge_late(history: DataFrame, events: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Merge events of any age, splitting the versions they fall in.

    Keys without events keep their stored rows untouched (ghost rows too).
    For touched keys the versions open at every stored eff and every new
    event time, each ending at the next; a stored eff keeps its stored row,
    so replaying events changes nothing.  New versions take the event's
    status and attributes, NULLs filled from the next event of the batch.

    Events and stored versions are dealt out together once, by key and slice, and
    all ordered steps follow there.
    """
    attrs = list(spec.attributes)
    touched = usable(events, spec).select(spec.key).distinct()
    untouched = history.join(touched, on=spec.key, how="left_anti")
    stored = pick_stored_per_eff(history.join(touched, on=spec.key, how="left_semi"), spec)
    columns = [spec.key, spec.time, spec.status_in, *attrs, spec.tiebreak]
    both = usable(events, spec).select(*columns, F.lit(False).alias("_stored")).unionByName(
        stored.withColumnsRenamed({spec.eff: spec.time, spec.status: spec.status_in}).select(
            *columns[:-1], F.lit(None).cast(events.schema[spec.tiebreak].dataType).alias(spec.tiebreak), F.lit(True).alias("_stored")))
    dealt = slice_by(both, merge_ranges(history, events, spec), [spec.key], spec.time).repartition(spec.key, SLICE)

    def first_per_time(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
        before = F.lag(spec.time).over(keyed_window(keys, [spec.time, order]))
        return df.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before") != F.col(spec.time))).drop("_before")

    kept = first_per_time(dealt, [spec.key, "_stored"], F.col(spec.tiebreak)).drop(spec.tiebreak)
    filled = with_neighbor(kept, [spec.key, "_stored"], [spec.time], attrs, "_fill", "next")
    filled = filled.withColumns({a: F.when(F.col("_stored"), F.col(a)).otherwise(F.coalesce(F.col(a), F.col(f"_fill.{a}"))) for a in attrs})
    placed = first_per_time(filled.drop("_fill"), [spec.key], ~F.col("_stored"))
    chained = with_neighbor(placed, [spec.key], [spec.time], [spec.time], "_next", "next").select(
        spec.key,
        F.col(spec.time).alias(spec.eff),
        F.coalesce(F.col(f"_next.{spec.time}"), spec.sentinel()).alias(spec.end),
        F.col(spec.status_in).alias(spec.status),
        *attrs,
    )
    return _history_select(untouched, spec).unionByName(chained)


RANK = "_rank"


def new_versions(events: DataFrame, rank: str, spec: HistorySpec = BIKES, split: bool = True) -> DataFrame:
    """The versions that a batch of events opens, without ends: one for each key and time, the lowest ``rank`` wins.

    Station columns that are NULL take the values of the key's next event in the
    batch.  ``_rank`` keeps the event's rank.  Without ``split`` keys stay whole, which
    spares a small batch the search for hot keys: one shuffle and one sort are left.
    """
    rows = usable(events, spec)
    kept = dedup_sliced(slice_hot_keys(rows, [spec.key], spec.time) if split else unsliced(rows), spec, order=[rank])
    if split:
        filled = backfill_from_next(kept, list(spec.attributes), spec)
    else:
        following = keyed_window([spec.key], [spec.time])
        filled = kept.withColumns({a: F.coalesce(F.col(a), F.lead(a).over(following)) for a in spec.attributes})
    return filled.select(
        F.col(spec.key),
        F.col(spec.time).alias(spec.eff),
        F.col(spec.status_in).alias(spec.status),
        *spec.attributes,
        F.col(rank).alias(RANK),
    )


def new_versions_by_batch(events: DataFrame, history: DataFrame, batch: str, spec: HistorySpec = BIKES) -> DataFrame:
    """``new_versions`` of many batches in one pass; ``_rank`` is the batch, so that ``history`` takes them in its order.

    Placing them gives what merging each batch in turn gives: within a batch
    ties keep the lowest tie-break and NULL attributes fill from the next event
    of the same batch; the first batch to bring a (key, time) keeps it.
    """
    keys = [spec.key, batch]
    rows = usable(events, spec)
    sliced = slice_by(rows, merge_ranges(history, rows, spec), [spec.key], spec.time)
    before = F.lag(spec.time).over(keyed_window(keys, [spec.time, spec.tiebreak]))
    kept = sliced.withColumn("_before", before).filter("_before is null or _before != " + spec.time).drop("_before")
    filled = with_neighbor(kept, keys, [spec.time], list(spec.attributes), "_fill", "next")
    return filled.select(
        F.col(spec.key),
        F.col(spec.time).alias(spec.eff),
        F.col(spec.status_in).alias(spec.status),
        *[F.coalesce(F.col(a), F.col(f"_fill.{a}")).alias(a) for a in spec.attributes],
        F.col(batch).alias(RANK),
    )


def place_versions(history: DataFrame, new: DataFrame, spec: HistorySpec = BIKES) -> DataFrame:
    """Put ``new_versions`` of one or many batches into the history; returns history columns plus ``_rank``.

    At one (key, eff) versions of the starting history (``_rank`` NULL) win, then
    the lowest rank, so the order in which batches came does not matter.
    """
    attrs = list(spec.attributes)
    if RANK not in history.columns:
        history = history.withColumn(RANK, F.lit(None).cast(new.schema[RANK].dataType))
    touched = new.select(spec.key).distinct()
    untouched = history.join(touched, on=spec.key, how="left_anti")
    stored = history.join(touched, on=spec.key, how="left_semi").filter(
        F.col(spec.key).isNotNull() & F.col(spec.eff).isNotNull()
    )
    stored = stored.select(
        spec.key, spec.eff, spec.status, *attrs, RANK, spec.end, F.col(RANK).isNull().alias("_orig")
    )
    epoch_gap = micros_between(F.col(spec.end), ntz("1970-01-01 00:00:00"))
    candidates = stored.unionByName(
        new.withColumns({spec.end: F.lit(None).cast("timestamp_ntz"), "_orig": F.lit(False)})
    )
    payload = F.struct(*[F.col(c).alias(c) for c in [spec.status, *attrs, RANK]])
    order = F.struct(
        ~F.col("_orig"),
        F.col(RANK),
        F.coalesce(epoch_gap, F.lit(0)),
        F.col(spec.status).isNull(),
        F.col(spec.status),
        F.col(attrs[0]).isNull(),
        F.col(attrs[0]),
    )
    starts = new.select(F.col(spec.key), F.col(spec.eff).alias(spec.time))
    won = candidates.groupBy(spec.key, spec.eff).agg(F.min_by(payload, order).alias("_w"))
    chained = rechain(won.select(spec.key, spec.eff, "_w.*"), spec, [RANK], merge_ranges(history, starts, spec))
    return untouched.select(*spec.history_columns, RANK).unionByName(chained)

"""Per-key ordered scans that stay balanced when one key holds much of the data.

History work is dominated by "the same key's next (or previous) event"
questions.  A plain ``Window.partitionBy(key)`` sends every row of a key to
one task, which breaks when a single key (a faulty bike that reports
constantly) holds a large share of all rows.  These helpers therefore split
each hot key into time slices:

1. ``slice_hot_keys`` counts rows per key with a map-side combined
   aggregation, keeps at most ``max_hot_keys`` keys that exceed
   ``rows_per_slice`` rows (so the table it broadcasts has a proven bound),
   and gives each row of such a key a slice number from its time.  Rows of
   other keys get slice -1.
2. Ordered scans run over ``Window.partitionBy(*keys, slice)``; the rows at
   slice edges are then stitched with a table of one row per (key, slice),
   whose window has at most a few thousand rows per key.  That table is
   built from split keys only (slice >= 0); the filter is on a window
   partition column, so Catalyst pushes it below the shuffle and rows of
   ordinary keys are shuffled once.

The output equals the plain per-key window; only the physical work changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import micros_between

SLICE = "_slice"
# Slice number of rows whose key is not split; only split keys need slice edges.
COLD = -1

# A key with more rows than this is split into time slices of about this size.
DEFAULT_ROWS_PER_SLICE = 2_000_000
# At most this many keys are split; the broadcast table of slice widths holds this many rows.
DEFAULT_MAX_HOT_KEYS = 100_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _rows_per_slice(df: DataFrame, given: int | None) -> int:
    if given is not None:
        return given
    conf = df.sparkSession.conf.get("tidemark.rowsPerSlice", None)
    return int(conf) if conf else DEFAULT_ROWS_PER_SLICE


def hot_key_ranges(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    rows_per_slice: int | None = None,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """(keys, _t0, _width): first time and slice width of each hot key of ``df``, at most ``max_hot_keys`` rows."""
    rows_per_slice = _rows_per_slice(df, rows_per_slice)
    stats = (
        df.filter(F.col(time).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(time).alias("_t0"),
            F.max(time).alias("_t1"),
        )
        .filter(F.col("_n") > F.lit(rows_per_slice))
    )
    # Bounded: at most max_hot_keys rows are broadcast, whatever the data size.
    hot = stats.orderBy(F.col("_n").desc()).limit(max_hot_keys)
    span = micros_between(F.col("_t0"), F.col("_t1")) + F.lit(1)
    slices = F.ceil(F.col("_n") / F.lit(rows_per_slice))
    return hot.select(
        *keys,
        "_t0",
        F.greatest(F.ceil(span / slices), F.lit(1)).cast("long").alias("_width"),
    )


def slice_by(df: DataFrame, ranges: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add ``_slice`` from ``hot_key_ranges`` of this or of a larger table that holds its keys and times."""
    joined = df.join(F.broadcast(ranges), on=list(keys), how="left")
    offset = micros_between(F.col("_t0"), F.col(time))
    return joined.withColumn(
        SLICE,
        F.coalesce(F.floor(offset / F.col("_width")), F.lit(COLD)).cast("long"),
    ).drop("_t0", "_width")


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    rows_per_slice: int | None = None,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Add an integer ``_slice`` column splitting hot keys into time ranges.

    ``rows_per_slice`` defaults to the session setting ``tidemark.rowsPerSlice``
    or 2,000,000.
    """
    return slice_by(df, hot_key_ranges(df, keys, time, rows_per_slice, max_hot_keys), keys, time)


def may_hold_hot_keys(df: DataFrame) -> bool:
    """Whether ``df`` has more rows than a slice; if not, no key of it needs to be split.  Counts the rows."""
    return df.count() > _rows_per_slice(df, None)


def unsliced(df: DataFrame) -> DataFrame:
    """Mark every key as not split: for inputs already known to be small per key."""
    return df.withColumn(SLICE, F.lit(COLD).cast("long"))


def keyed_window(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys, SLICE).orderBy(*_cols(order))


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    out: str,
    direction: str = "next",
) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the next or previous row of the same key.

    ``df`` must carry ``_slice``.  Rows are ordered by ``order`` within a
    key; the first (previous) or last (next) row gets NULL.
    """
    part = [*keys, SLICE]
    w = keyed_window(keys, order)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    rank = F.struct(*_cols(order))
    if direction == "next":
        inner = F.lead(packed).over(w)
        edge = F.min_by(packed, rank)
        across = Window.partitionBy(*keys).orderBy(SLICE)
        bridge_expr = F.lead("_edge").over(across)
    elif direction == "prev":
        inner = F.lag(packed).over(w)
        edge = F.max_by(packed, rank)
        across = Window.partitionBy(*keys).orderBy(SLICE)
        bridge_expr = F.lag("_edge").over(across)
    else:
        raise ValueError(f"direction must be 'next' or 'prev', not {direction!r}")
    scanned = df.withColumn(out, inner)
    edges = scanned.filter(F.col(SLICE) >= 0).groupBy(*part).agg(edge.alias("_edge"))
    bridge = edges.select(*part, bridge_expr.alias("_bridge")).filter(
        F.col("_bridge").isNotNull()
    )
    return (
        # One row for each slice of a split key: sending it to all tasks leaves the scanned rows where they are.
        scanned.join(F.broadcast(bridge), on=part, how="left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_bridge")))
        .drop("_bridge")
    )


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    flag: Column,
    value: str,
    out: str,
    reverse_slices: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the latest row at or before this one where ``flag`` holds.

    ``value`` must not decrease along ``order``, so the latest flagged value
    is also the largest.  Used to label runs and sessions.  Set
    ``reverse_slices`` when ``order`` runs against time (slices are by time).
    """
    flagged = F.when(flag, F.col(value))
    return _with_extreme(df, keys, order, flagged, F.max, F.greatest, out, reverse_slices)


def with_running_min(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, out: str, reverse_slices: bool = False
) -> DataFrame:
    """Add ``out``: the least ``value`` of the key's rows up to and with this one; ``reverse_slices`` as above."""
    return _with_extreme(df, keys, order, F.col(value), F.min, F.least, out, reverse_slices)


def _with_extreme(df, keys, order, value: Column, extreme, of_two, out: str, reverse_slices: bool) -> DataFrame:
    part = [*keys, SLICE]
    w = keyed_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = df.withColumn(out, extreme(value).over(w))
    tails = scanned.filter(F.col(SLICE) >= 0).groupBy(*part).agg(extreme(value).alias("_tail"))
    slice_order = F.col(SLICE).desc() if reverse_slices else F.col(SLICE)
    before = Window.partitionBy(*keys).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*part, extreme("_tail").over(before).alias("_carry")).filter(
        F.col("_carry").isNotNull()
    )
    return (
        scanned.join(carry, on=part, how="left")
        .withColumn(out, of_two(F.col(out), F.col("_carry")))
        .drop("_carry")
    )


def with_running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], flag: Column, out: str
) -> DataFrame:
    """Add ``out``: how many rows of the same key, up to and with this one, fulfil ``flag``."""
    part = [*keys, SLICE]
    upto = keyed_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = df.withColumn(out, F.count_if(flag).over(upto))
    totals = scanned.filter(F.col(SLICE) >= 0).groupBy(*part).agg(F.max(out).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, F.sum("_total").over(before).alias("_carry"))
    return (
        scanned.join(carry, on=part, how="left")
        .withColumn(out, F.col(out) + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop("_carry")
    )

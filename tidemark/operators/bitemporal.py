"""A history that also tells when each version was known.

A version from event e to the bike's later event x was current at those times
K by which both had arrived, and no event between them had.  So x follows e at
some time exactly if everything between them arrived later than both; then one
of the two is the other's nearest neighbour, on its side, among the events
that arrived no later than itself.  Each event thus has at most two such
partners and, if all later events arrived after it, a time as the newest one:
the history has at most three rows for each event, however late events come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.events import dedup_events
from tidemark.operators.ordered import SLICE, with_neighbor, with_running_min
from tidemark.session import fresh_dir
from tidemark.spec import BIKES, HistorySpec


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "known_history")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_known(rows: DataFrame, key: str, time: str, known: str) -> DataFrame:
    """Lead ``_to`` of each row from the row beside it on to the nearest one on that side that was known no later.

    ``_to`` holds columns of the row that it stands for, its time and ``known``
    among them.  Adds ``_least``, the earliest time at which a row between the two
    was known, or NULL if they lie side by side.  ``rows`` must hold all rows on the way.

    Rows that have not arrived follow what the row they have reached has found so
    far, which takes about as many rounds as the longest such way has binary
    digits; a round writes the searching rows only.
    """
    at = _stored(rows.withColumn("_least", F.lit(None).cast(rows.schema[known].dataType)))
    searching = F.col(f"_to.{known}") > F.col(known)
    found = []
    while not at.filter(searching).isEmpty():
        found.append(at.filter(~searching))
        reached = reduce(DataFrame.unionByName, found, at.filter(searching)).select(
            key, F.col(time).alias("_at"), F.struct("_to", "_least").alias("_on"))
        at = _stored(at.filter(searching).withColumn("_at", F.col(f"_to.{time}")).join(reached, [key, "_at"]).select(
            *rows.drop("_to").columns, "_on._to", F.least("_least", f"_to.{known}", "_on._least").alias("_least")))
    return reduce(DataFrame.unionByName, found, at)


def known_history(events: DataFrame, known: str = "landed_at", spec: HistorySpec = BIKES) -> DataFrame:
    """History columns with ``known_from`` and ``known_to``: what the history said at every time, as events arrived.

    The rows with known_from <= K < known_to are the history of the events known by K.
    Of events with one key and time the lowest tie-break counts; rows without
    key, time or ``known`` are dropped.  NULL attributes take the value of the
    event that ends the version.

    One ordered pass shows each event the ones beside it, which gives all versions
    but those between events that others, arriving late, came to lie between.  Only
    for these are late events and their neighbours searched.
    """
    event = [spec.time, known, spec.status_in, *spec.attributes]
    kept = dedup_events(events, spec, keep_slice=True).filter(F.col(known).isNotNull()).select(spec.key, SLICE, *event)
    seen = with_neighbor(kept, [spec.key], [spec.time], event, "_before", "prev")
    seen = with_neighbor(seen, [spec.key], [spec.time], event, "_after", "next")
    # The earliest time at which any earlier, or any later, event was known.
    seen = seen.withColumns({"_known_before": F.col(f"_before.{known}"), "_known_after": F.col(f"_after.{known}")})
    seen = with_running_min(seen, [spec.key], [spec.time], "_known_before", "_earlier")
    seen = with_running_min(seen, [spec.key], [F.col(spec.time).desc()], "_known_after", "_later", reverse_slices=True)
    # A search passes only events that arrived after a later one.
    late = F.col("_later") < F.col(known)
    back = (F.col("_earlier") <= F.col(known)) & (late | (F.col("_known_before") > F.col(known)))
    ahead = late | ((F.col("_later") <= F.col(known)) & (F.col("_known_after") > F.col(known)))
    rows = _stored(seen.select(
        spec.key, *event, F.when(back, F.col("_before")).alias("_before"), "_after", "_later", F.coalesce(ahead, F.lit(False)).alias("_ahead")))

    def versions(found: DataFrame, first: str, end: str | None, known_from: Column, known_to: Column) -> DataFrame:
        """One version for each row, opened by the event in ``first`` and closed by the one in ``end``."""
        closed = lambda c: F.col(end + c) if end is not None else F.lit(None)
        return found.select(
            spec.key,
            F.col(first + spec.time).alias(spec.eff),
            F.coalesce(closed(spec.time), spec.sentinel()).alias(spec.end),
            F.col(first + spec.status_in).alias(spec.status),
            *[F.coalesce(F.col(first + a), closed(a)).alias(a) for a in spec.attributes],
            known_from.alias("known_from"),
            F.coalesce(known_to, spec.sentinel()).alias("known_to"),
        )

    now, least = F.col(known), F.col("_least")
    newest = rows.filter(F.col("_later").isNull() | (F.col("_later") > now))
    beside = rows.filter(F.col("_after").isNotNull())
    before = nearest_known(
        rows.filter(F.col("_before").isNotNull()).select(spec.key, *event, F.col("_before").alias("_to")), spec.key, spec.time, known)
    after = nearest_known(rows.filter("_ahead").select(spec.key, *event, F.col("_after").alias("_to")), spec.key, spec.time, known)
    return reduce(DataFrame.unionByName, [
        versions(newest, "", None, now, F.col("_later")),
        versions(beside, "", "_after.", F.greatest(now, F.col(f"_after.{known}")), F.lit(None)),
        versions(before.filter(least.isNotNull()), "_to.", "", now, least),
        # Of two events known at once, the later one has found the pair already.
        versions(after.filter(least.isNotNull() & (F.col(f"_to.{known}") < now)), "", "_to.", now, least),
    ])

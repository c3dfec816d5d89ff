"""A valid history stored by period of validity, into which events of any age are merged in place.

    <folder>/tables/<name>/level=.../block=...   versions by period (see ``periods``)
    <folder>/changes/<name>                      the versions that one merge opens, and those that they split
    <folder>/states/<number>.json                which tables hold each period; the highest number counts

The versions of a key follow each other without gap, so an event changes one
stored version only: the one valid at its time, which ends there from then
on.  That version lies in a period that holds the event's day.  A merge
therefore reads no other periods, and rewrites only those that lose a version;
periods that only gain some get a further file.  All other files stay as they
are, however long the history is.

So that this also holds before a key's first version, its chain begins with a
row without status that starts in the year 1.  Readers do not see these rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.history import new_versions, state_as_of
from tidemark.operators.intervals import LEVELS, day_number, join_keyed_points
from tidemark.operators.ordered import SLICE, slice_hot_keys, with_neighbor
from tidemark.sinks.periods import OPEN, with_folders, write_by_period
from tidemark.sinks.states import States
from tidemark.spec import BIKES, HistorySpec, ntz

# Where the chain of every key begins.
BEGIN = "0001-01-01 00:00:00"
# A period in more tables than this is rewritten as one when a merge reads it.
MOST_TABLES = 20


def _folder(level: int, block: int) -> str:
    return f"level={level}/block={block}"


class PeriodHistory:
    """The history in ``folder``.  One merge may run at a time; of two, one fails without effect."""

    def __init__(self, spark: SparkSession, folder: str, spec: HistorySpec = BIKES):
        self.spark, self.folder, self.spec = spark, folder.rstrip("/"), spec
        self._states = States(spark, self.folder)

    def store(self, history: DataFrame) -> None:
        """Begin with ``history``, in which each key's versions must follow each other up to an open one."""
        key, eff, end = self.spec.key, self.spec.eff, self.spec.end
        rows = history.select(*self.spec.history_columns)
        before = rows.groupBy(key).agg(F.min(eff).alias(end)).withColumn(eff, ntz(BEGIN)).filter(F.col(eff) < F.col(end))
        name = uuid.uuid4().hex
        write_by_period(rows.unionByName(before, allowMissingColumns=True), self._table(name), self.spec)
        self._publish(self._states.newest(), rows.schema.jsonValue(), {f: [name] for f in self._written(name)})

    def read(self) -> DataFrame:
        """All versions."""
        state = self._states.read(self._states.newest())
        return self._versions(state, state["periods"]).filter(F.col(self.spec.eff) > ntz(BEGIN))

    def read_at(self, instant: dt.datetime) -> DataFrame:
        """The versions valid at ``instant``, from the periods that may hold them."""
        state = self._states.read(self._states.newest())
        found = self._versions(state, self._holding(state, [(instant.date() - dt.date.min).days]))
        return state_as_of(found, ntz(str(instant)), self.spec).filter(F.col(self.spec.eff) > ntz(BEGIN))

    def merge(self, events: DataFrame) -> None:
        """Open a version at every event's time, as ``merge_late`` does; events that are stored already change nothing.

        Events without key or time are passed over, as are those outside the years 1 to 9999 of the history.
        """
        spec, name = self.spec, uuid.uuid4().hex
        key, eff, end = spec.key, spec.eff, spec.end
        number = self._states.newest()
        state = self._states.read(number)
        in_time = (F.col(spec.time) > ntz(BEGIN)) & (F.col(spec.time) < spec.sentinel())
        new = self._kept(new_versions(events.filter(in_time), spec.tiebreak, spec), f"{name}/new")
        # One row for each day of the calendar at most.
        days = [r[0] for r in new.select(day_number(F.col(eff))).distinct().collect()]
        near = self._holding(state, days)

        split = self._kept(self._split(new, self._versions(state, near)), f"{name}/split")
        cut = self._cut(split)
        lost = with_folders(cut.select(eff, F.col("_old_end").alias(end)), spec).select("level", "block").distinct()
        rewritten = {_folder(*r) for r in lost.collect()} | {f for f in near if len(state["periods"][f]) > MOST_TABLES}
        rest = self._versions(state, rewritten & set(state["periods"])).join(cut.select(key, eff), [key, eff], "left_anti")
        rows = rest.select(*spec.history_columns).unionByName(self._opened(split)).unionByName(cut.drop("_old_end"))
        write_by_period(rows, self._table(name), spec)

        periods = {f: tables for f, tables in state["periods"].items() if f not in rewritten}
        for folder in self._written(name):
            periods[folder] = [*periods.get(folder, []), name]
        self._publish(number, state["schema"], periods)

    def _kept(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` as stored among the changes: they follow the batch and are read several times."""
        path = f"{self.folder}/changes/{name}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _split(self, new: DataFrame, stored: DataFrame) -> DataFrame:
        """Each new version (``_at``, ``_new``) with the stored one that it splits and the time of the key's next new one."""
        spec = self.spec
        key, eff, end = spec.key, spec.eff, spec.end
        points = new.select(key, F.col(eff).alias("_at"), F.struct(spec.status, *spec.attributes).alias("_new"))
        met = join_keyed_points(points, stored, key, "_at", eff, end)
        # A key that is not stored yet has one empty version for all time.
        met = met.withColumns({eff: F.coalesce(eff, ntz(BEGIN)), end: F.coalesce(end, spec.sentinel())})
        met = slice_hot_keys(met.filter(F.col(eff) != F.col("_at")), [key], "_at")
        return with_neighbor(met, [key], ["_at"], ["_at"], "_next", "next").drop(SLICE)

    def _opened(self, split: DataFrame) -> DataFrame:
        """The new versions, each up to the next one or to the end of the version that it splits."""
        spec = self.spec
        return split.select(spec.key, F.col("_at").alias(spec.eff), F.least("_next._at", spec.end).alias(spec.end), "_new.*")

    def _cut(self, split: DataFrame) -> DataFrame:
        """The stored versions that now end at their first new one; ``_old_end`` is their former end."""
        spec = self.spec
        state = [spec.status, *spec.attributes]
        first = F.min(F.struct("_at", spec.end, *state)).alias("_first")
        return split.groupBy(spec.key, spec.eff).agg(first).select(
            spec.key, spec.eff, F.col("_first._at").alias(spec.end), *[f"_first.{c}" for c in state],
            F.col(f"_first.{spec.end}").alias("_old_end"),
        )

    def _publish(self, before: int, schema: dict, periods: dict[str, list[str]]) -> None:
        self._states.publish(before + 1, {"schema": schema, "periods": periods})

    def _table(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def _written(self, name: str) -> list[str]:
        """The periods that a table holds."""
        levels = [n for n in self._states.names(f"tables/{name}") if n.startswith("level=")]
        return [f"{n}/{b}" for n in levels for b in self._states.names(f"tables/{name}/{n}")]

    def _holding(self, state: dict, days: list[int]) -> set[str]:
        """The stored periods in which versions valid on one of the days may lie."""
        blocks = {_folder(level, day >> level) for day in days for level in range(LEVELS)}
        return (blocks | {_folder(OPEN, 0)}) & set(state["periods"])

    def _versions(self, state: dict, periods: set[str] | dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self._table(name)}/{folder}" for folder in sorted(periods) for name in state["periods"][folder]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

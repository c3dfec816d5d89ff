"""A history kept on disk as a base table, layers of newer versions and a pointer to the state that counts.

    <folder>/tables/<name>         Parquet: a base table, or the layer of versions that one load brought
    <folder>/files/<name>          Parquet: the landed files that one load read
    <folder>/states/<number>.json  what belongs to a state; the highest number counts

A load writes its own layer only, so what it writes follows the batch and not
the history; reading puts the layers' versions into the base.  Once layers
have grown to a share of the base, or are many, they are folded into a new one.

Tables are complete before a state names them, and a state appears in one
step, by renaming a finished file.  A reader therefore sees the history
before or after a load.  What a broken-off load leaves is named by no state;
the load's name, kept in the state, tells whether it has to be repeated.
One load may write at a time; of two, one fails without effect.  Nothing is
deleted: readers may still use older states.  Expire unnamed tables by age.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import RANK, place_versions
from tidemark.sinks.files import write_snapshot
from tidemark.sinks.states import States
from tidemark.spec import BIKES, HistorySpec

# Fold layers that together exceed this share of the base, or this number.
LAYER_SHARE = 0.25
MOST_LAYERS = 100


@dataclass(frozen=True)
class State:
    """The tables of one state and the name of the load that published it."""

    number: int = 0
    base: str | None = None
    layers: tuple[str, ...] = ()
    files: tuple[str, ...] = ()
    load: str | None = None


class LayeredHistory:
    """The history in ``folder``.  ``start`` is the history before the first load; the first fold stores it."""

    def __init__(self, spark: SparkSession, folder: str, start: DataFrame, spec: HistorySpec = BIKES):
        self.spark, self.folder, self.start, self.spec = spark, folder.rstrip("/"), start, spec
        self._states = States(spark, self.folder)

    def state(self, number: int | None = None) -> State:
        """The newest state, or an older one by its number."""
        number = self._states.newest() if number is None else number
        if not number:
            return State()
        found = self._states.read(number)
        return State(**found | {"layers": tuple(found["layers"]), "files": tuple(found["files"])})

    def versions(self, state: State | None = None) -> DataFrame:
        """All versions of a state, by default the newest, with the rank of the event that each was made from."""
        state = state or self.state()
        base = self.spark.read.parquet(self._table(state.base)) if state.base else self.start
        if not state.layers:
            return base
        return place_versions(base, self.spark.read.parquet(*map(self._table, state.layers)), self.spec)

    def read(self, number: int | None = None) -> DataFrame:
        """The newest history, or that of an older state."""
        return self.versions(self.state(number)).select(*self.spec.history_columns)

    def files(self) -> DataFrame | None:
        """The landed files that all loads so far have read, or None before the first."""
        names = self.state().files
        return self.spark.read.parquet(*(f"{self.folder}/files/{n}" for n in names)) if names else None

    def add(self, new: DataFrame, load: str, files: DataFrame | None = None) -> State:
        """Publish the versions that a load brings, from ``new_versions``, and fold the layers when they are due."""
        before, name = self.state(), uuid.uuid4().hex
        new.write.option("compression", "zstd").parquet(self._table(name))
        state = replace(before, number=before.number + 1, layers=(*before.layers, name), load=load)
        if files is not None:
            files.write.parquet(f"{self.folder}/files/{name}")
            state = replace(state, files=(*before.files, name))
        self._publish(state)
        return self.fold() if self._due(state) else state

    def add_batches(self, new: DataFrame) -> State:
        """Publish one state for each batch of ``new_versions_by_batch``, in order, written in one pass.

        Batches up to the last one published are left out, so a repeated run resumes.
        """
        state, name = self.state(), uuid.uuid4().hex
        batches = new.withColumn("load", F.col(RANK).cast("string"))
        if state.load is not None:
            batches = batches.filter(F.col("load") > state.load)
        batches.hint("rebalance", F.col("load")).write.partitionBy("load").option("compression", "zstd").parquet(self._table(name))
        for folder in sorted(f for f in self._states.names(f"tables/{name}") if f.startswith("load=")):
            layers = (*state.layers, f"{name}/{folder}")
            state = replace(state, number=state.number + 1, layers=layers, load=folder.removeprefix("load="))
            self._publish(state)
        return self.fold() if self._due(state) else state

    def fold(self) -> State:
        """Write the newest history as a base without layers."""
        state, name = self.state(), uuid.uuid4().hex
        write_snapshot(self.versions(state), self._table(name), key=self.spec.key)
        folded = replace(state, number=state.number + 1, base=name, layers=())
        self._publish(folded)
        return folded

    def _due(self, state: State) -> bool:
        if state.base is None or len(state.layers) > MOST_LAYERS:
            return len(state.layers) > MOST_LAYERS
        return sum(map(self._bytes, state.layers)) > LAYER_SHARE * self._bytes(state.base)

    def _table(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def _bytes(self, name: str) -> int:
        return self._states.bytes(f"tables/{name}")

    def _publish(self, state: State) -> None:
        self._states.publish(state.number, asdict(state))

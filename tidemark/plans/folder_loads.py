"""The scheduled load over a real folder: find new files, read them, add their events to the stored history."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import RANK, new_versions
from tidemark.sinks.files import write_judged
from tidemark.sinks.layers import LayeredHistory
from tidemark.sources.landed import RECORD_COLUMNS, list_files, load_json_lines, read_files


@dataclass(frozen=True)
class LoadResult:
    """What one run did.  ``before`` and ``after`` are numbers of states of the history."""

    files: int
    accepted: int
    rejected: int
    before: int
    after: int


def load_new_files(spark: SparkSession, folder: str, history: LayeredHistory, staging: str, glob: str = "*.gz") -> LoadResult:
    """Load the files under ``folder`` that no earlier run has loaded.

    Their records are written under ``staging``, rejected ones apart with reason
    and position.  The history then takes the events and the names of the files
    in one step: a run that breaks off before has changed nothing and is simply
    repeated, and a repeated run finds no new files.  Stored versions win over
    events of the same bike and time, earlier runs over later ones.
    """
    found = list_files(spark, folder, glob).select("path")
    done = history.files()
    if done is not None:
        found = found.join(done, "path", "left_anti")
    paths = sorted(r["path"] for r in found.collect())  # names of one run's files, which Spark lists here anyway
    before = history.state().number
    if not paths:
        return LoadResult(0, 0, 0, before, before)
    stored = write_judged(load_json_lines(read_files(spark, paths)), f"{staging}/{uuid.uuid4().hex}")
    events = stored.filter("accepted").select(
        F.struct(F.lit(before + 1).alias("run"), "path", "line_no", "object_index").alias(RANK), *RECORD_COLUMNS
    )
    names = spark.createDataFrame([(p,) for p in paths], "path string")
    history.add(new_versions(events, RANK), load=f"run {before + 1}", files=names)
    counts = stored.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    return LoadResult(len(paths), counts[0], counts[1], before, history.state().number)


def count_new_events(history: LayeredHistory, result: LoadResult) -> int:
    """Versions of the state after a run that start where the state before it had none."""
    key = [history.spec.key, history.spec.eff]
    stored = history.read(result.before).select(*key)
    made = history.versions(history.state(result.after)).filter(F.col(f"{RANK}.run") == result.before + 1)
    return made.select(*key).join(stored, key, "left_anti").count()

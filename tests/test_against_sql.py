"""Each query against its reference SQL in DuckDB, on small and deliberately messy tables."""

import importlib
import os

import pytest

import oracle

# Per-key ordered scans, re-run with hot-key slicing forced on.
SLICED = [
    ("history", "build_history_from_events"),
    ("history", "merge_late_events"),
    ("history", "events_with_covering_version"),
    ("history", "bitemporal_history"),
    ("trips", "trips_from_events"),
    ("audit", "compact_unchanged_versions"),
    ("audit", "validate_history"),
    ("loads", "multi_batch_merge_by_arrival"),
]


def _run(spark, folder, module, name):
    mod = importlib.import_module(f"tidemark.plans.{module}")
    sql = getattr(mod, name.upper() + "_SQL")
    oracle.assert_same(getattr(mod, name)(spark, folder), oracle.duck(folder), sql)


@pytest.mark.parametrize("module,name", SLICED)
def test_matches_sql_with_hot_keys_split(spark, data_dir, module, name):
    spark.conf.set("tidemark.rowsPerSlice", "7")
    try:
        _run(spark, os.path.join(data_dir, "sf0.001"), module, name)
    finally:
        spark.conf.unset("tidemark.rowsPerSlice")

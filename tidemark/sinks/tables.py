"""Clustered table layout: bucketed by key and sorted within files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

LEAST_BUCKETS = 16
ROWS_PER_BUCKET = 5_000_000


def buckets_for(rows: int) -> int:
    """Number of buckets for a table of about ``rows`` rows."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def write_clustered(df: DataFrame, name: str, key: str, sort_by: list[str], buckets: int) -> DataFrame:
    """Store ``df`` as a catalog table bucketed by ``key``, each file sorted by ``sort_by``; return it read back.

    Joins and windows on the key read it without a shuffle.  The table's name is
    ``name`` with a unique ending.  A bucket with very many rows is written as several files.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    (
        df.hint("rebalance", buckets, F.col(key))
        .sortWithinPartitions(*sort_by)
        .write.option("compression", "zstd")
        .option("path", fresh_dir(spark, name))
        .bucketBy(buckets, key)
        .sortBy(*sort_by)
        .saveAsTable(table)
    )
    return spark.table(table)

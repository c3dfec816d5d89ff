"""Writers for manifests, landed JSON, quarantine output and history snapshots.

Each writer targets a folder it is given; a retry overwrites only that
folder, and readers look only at folders holding a ``_SUCCESS`` marker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NTZ_JSON_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def utc_stamp() -> str:
    """The present UTC time as a name for what one run writes."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H%M%S.%f")


def write_judged(judged: DataFrame, path: str) -> DataFrame:
    """Write judged records once: ``accepted=true`` is staging, ``accepted=false`` the quarantine.

    Rejects keep their text, source position and reason.  Returns the stored rows.
    """
    rows = judged.withColumn("accepted", F.col("reject_reason").isNull())
    rows.write.partitionBy("accepted").option("compression", "zstd").parquet(path)
    return judged.sparkSession.read.schema(rows.schema).parquet(path)


def write_manifest(entries: DataFrame, path: str) -> bool:
    """Write {"entries": [{"url", "mandatory"}]} as one JSON document; no entries writes nothing.

    Returns whether a manifest was written.  The document is small: one entry
    per file of the batch.
    """
    doc = entries.agg(
        F.sort_array(F.collect_set(F.struct("url", "mandatory"))).alias("entries")
    ).filter(F.size("entries") > 0)
    if doc.isEmpty():
        return False
    doc.coalesce(1).write.mode("overwrite").json(path)
    return True


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Rejected records with their reason and source position, as JSON lines."""
    rejects.write.mode("overwrite").option("timestampNTZFormat", NTZ_JSON_FORMAT).json(path)


def write_snapshot(df: DataFrame, path: str, key: str | None = None) -> None:
    """Write a complete table snapshot (Parquet, zstd), clustered by ``key`` when given.

    A key with very many rows is spread over several files.
    """
    out = df.hint("rebalance", F.col(key)).sortWithinPartitions(key) if key else df
    out.write.mode("overwrite").option("compression", "zstd").parquet(path)

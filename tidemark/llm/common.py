"""Shared steps of the training-data operators: saved tables and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

# Texts handled at once by one Python worker; larger Arrow batches are cut.
BATCH_BYTES = 8 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The written table survives lost executors and cuts the lineage.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """(doc_id, text) of every id, the smallest text where rows repeat an id; rows without an id are left out.

    Ids are counted first, so texts are only moved if some id repeats.
    """
    rows = documents.select("doc_id", "text").filter("doc_id is not null")
    if rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows
    return saved(rows.groupBy("doc_id").agg(F.min("text").alias("text")), "unique-documents")


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``limit`` bytes in ``column``, one row at least."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)

"""Streaming reads of table folders and landing folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int = 1) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` as they appear.

    The file source remembers in its checkpoint which files were read, so a
    restarted query reads only files it has not seen; ``max_files`` bounds
    how many files one micro-batch takes.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_landed_text(spark: SparkSession, folder: str, glob: str = "*.gz", max_files: int = 10) -> DataFrame:
    """Stream whole landed files (path, value) from a landing folder; gzip by extension."""
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .load(folder)
        .selectExpr("try_url_decode(_metadata.file_path) AS path", "value")
    )

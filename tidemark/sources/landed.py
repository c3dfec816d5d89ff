"""Records from landed delivery files and archive files, with reasons for rejects.

Input is line text with its file and line number, as read from the files
themselves (``read_landed_lines``) or from an inventory table of lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import records as R

RECORD_COLUMNS = [
    "bikeid",
    "activity_timestamp",
    "activity_type",
    "station_id",
    "station_latitude",
    "station_longitude",
    "station_name",
]


def _real_path() -> Column:
    """The path of the file that a row comes from, as the file system names it; a plus sign stays one."""
    return F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """(path, size_bytes, last_modified) of every file under ``folder`` matching ``glob``; none is opened."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(_real_path().alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"))
    )


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, line_no, line) of exactly these files; signs with a meaning in patterns stand for themselves."""
    return _numbered_lines(spark.read.text([re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths], wholetext=True))


def read_landed_lines(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """(path, line_no, line) of every file under ``folder`` matching ``glob``."""
    return _numbered_lines(spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob))


def _numbered_lines(texts: DataFrame) -> DataFrame:
    """Each file is read whole (gzip cannot be split anyway) and cut into lines, so line numbers are exact.

    The codec comes from the file extension.
    """
    files = texts.select(_real_path().alias("path"), "value")
    # A trailing newline ends the last line; it does not open another.
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = files.select("path", F.posexplode(F.split(text, r"\r?\n")).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def split_line_records(lines: DataFrame) -> DataFrame:
    """One row per record of each line: (path, line_no, object_index, record).

    Objects written back to back are separated; blank lines give nothing;
    trailing text that is not an object becomes one record.
    """
    return lines.select(
        "path",
        "line_no",
        F.posexplode(R.split_records(F.col("line"))).alias("pos", "record"),
    ).select(
        "path", "line_no", (F.col("pos") + 1).cast("int").alias("object_index"), "record"
    )


def judge_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Typed event fields plus ``reject_reason`` for each record text."""
    keep = [*(c for c in records.columns if c != record_col), record_col]
    parsed = records.select(*keep, R.raw_fields(F.col(record_col)).alias("_raw"))
    # What several columns need is a column of its own, so that it is computed once for each record.
    ok = R.is_single_object(F.col(record_col), F.col("_raw"))
    checked = parsed.select(*keep, "_raw", ok.alias("_ok"), R.event_time(F.col("_raw")).alias("_time"))
    raw, ok, time = F.col("_raw"), F.col("_ok"), F.col("_time")
    return checked.select(*keep, "_ok", *R.typed_fields(raw, ok, time), R.reject_reason(raw, ok, time).alias("reject_reason"))


def load_json_lines(lines: DataFrame) -> DataFrame:
    """Split, parse and judge landed lines: one row per record with its reason."""
    judged = judge_records(split_line_records(lines))
    return judged.select("path", "line_no", "object_index", *RECORD_COLUMNS, "reject_reason", "record")


def parse_single_records(df: DataFrame, text_col: str) -> DataFrame:
    """Judge each value of ``text_col`` as one record (no splitting)."""
    return judge_records(df, text_col)

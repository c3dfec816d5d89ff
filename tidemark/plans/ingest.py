"""Jobs that read, parse, judge and route raw event records and file inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import records as R
from tidemark.functions.json_text import replace_outermost
from tidemark.functions.timestamps import hour_of, offset_minutes, parse_timestamp_utc
from tidemark.functions.urls import folder_of, offset_key
from tidemark.session import fresh_dir, read_table
from tidemark.sinks.files import utc_stamp, write_judged, write_manifest
from tidemark.sources import landed, notifications
from tidemark.spec import STAGED_COLUMNS, ntz

LANDING_PREFIX = "s3://wheelhouse-stage/stg_events/"
LANDING_SUFFIX = ".gz"
ARCHIVE_SUFFIX = ".json.snappy"
# Files landed after this instant are new for discover_new_files.
DISCOVERY_CHECKPOINT = "2024-03-27 00:00:00"
# Copies made by the load multipliers and the key offset between copies.
PUBLISH_COPIES = 3
SCALE_COPIES = 4
KEY_STRIDE = 100000


def _stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Stream records once each: rows sharing a sequence number are identical re-reads."""
    return read_table(spark, root, "stream_records").dropDuplicates(["sequence_number"])


def extract_json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed staged fields of each stream payload, by exact field name."""
    judged = landed.parse_single_records(_stream_records(spark, root), "data")
    return judged.select("sequence_number", "partition_key", *landed.RECORD_COLUMNS)


def parse_event_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw event-time text of each payload, its UTC instant and its written offset."""
    recs = _stream_records(spark, root)
    raw = R.raw_fields(F.col("data"))
    parsed = recs.select("sequence_number", "data", raw.alias("_raw"))
    ok = R.is_single_object(F.col("data"), F.col("_raw")) & R.has_string_field(
        F.col("data"), "activity_timestamp"
    )
    text = F.col("_raw.activity_timestamp")
    return parsed.filter(ok & text.isNotNull()).select(
        "sequence_number",
        text.alias("raw"),
        parse_timestamp_utc(text).alias("activity_timestamp"),
        offset_minutes(text).alias("offset_minutes"),
    )


def _raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_lines")


def read_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of the snappy JSON archive as one typed record."""
    lines = _raw_lines(spark, root).filter(
        F.col("path").endswith(ARCHIVE_SUFFIX) & F.col("line").rlike(r"\S")
    )
    judged = landed.parse_single_records(lines, "line")
    return judged.select("path", "line_no", F.col("_ok").alias("parsed"), *landed.RECORD_COLUMNS)


def load_landed_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the records of the landed gzip files into staging and quarantine under ``out``.

    Returns all records, objects split, each with a reject reason or NULL.
    """
    lines = _raw_lines(spark, root).filter(F.col("path").endswith(LANDING_SUFFIX))
    stored = write_judged(landed.load_json_lines(lines), out or fresh_dir(spark, "landed_json"))
    return stored.drop("record", "accepted")


def archive_landed_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move the records of the landed gzip files into an archive under ``out``, and return it as read back.

    Records stay as delivered, one to a line, in the folder of their event's date.
    """
    out = out or fresh_dir(spark, "event_archive")
    write_archive(_raw_lines(spark, root).filter(F.col("path").endswith(LANDING_SUFFIX)), out)
    return read_archive(spark, out)


def write_archive(lines: DataFrame, out: str) -> None:
    """Archive the records of ``lines`` under ``out``, which must be new: few large snappy files for each date.

    Records that are no object, or whose time cannot be read, go to
    ``outcome=rejected`` as JSON with their reason and place.  Both are written
    in one pass, and appear together when it ends.
    """
    reason = F.when(~F.col("_ok"), "malformed").when(F.col("activity_timestamp").isNull(), "no_time")
    judged = landed.judge_records(landed.split_line_records(lines)).withColumn("reason", reason)
    text = F.translate(F.btrim("record", F.lit(" \t\r\n")), "\r\n", "  ")
    good = F.col("reason").isNull()
    rows = judged.select(
        F.when(good, text).otherwise(F.to_json(F.struct("path", "line_no", "object_index", "reason", "record"))).alias("value"),
        F.when(good, "archived").otherwise("rejected").alias("outcome"),
        F.when(good, F.to_date("activity_timestamp")).alias("archive_date"),
    )
    rows.hint("rebalance", F.col("outcome"), F.col("archive_date")).write.partitionBy("outcome", "archive_date").option(
        "compression", "snappy").text(out)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """(archive_date, record) of an archive; a filter on the date reads its folders only."""
    stored = spark.read.text(out, lineSep="\n")
    if "outcome" not in stored.columns:  # nothing was delivered
        stored = stored.withColumns({"outcome": F.lit(None), "archive_date": F.lit(None)})
    archived = stored.filter("outcome = 'archived'")
    return archived.select(F.col("archive_date").cast("date").alias("archive_date"), F.col("value").alias("record"))


def landed_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """How many archived and landed objects hold each top-level field, by the JSON type of its value.

    A load by name drops renamed fields silently; here they show as a field
    that only one side has.
    """
    path = F.col("path")
    lines = _raw_lines(spark, root).filter(path.endswith(ARCHIVE_SUFFIX) | path.endswith(LANDING_SUFFIX))
    objects = landed.split_line_records(lines)
    objects = objects.filter(R.is_single_object(F.col("record"), R.raw_fields(F.col("record"))))
    fields = objects.select("path", F.explode(R.field_types(F.col("record"))).alias("f")).select("path", "f.*")
    return fields.groupBy("field", "json_type").agg(
        F.count_if(path.endswith(ARCHIVE_SUFFIX)).alias("archive_records"),
        F.count_if(path.endswith(LANDING_SUFFIX)).alias("landed_records"),
    )


def quarantine_malformed_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write stream records that are not one JSON object or carry no usable bike id apart, and return them."""
    recs = _stream_records(spark, root)
    parsed = recs.withColumn("_raw", R.raw_fields(F.col("data")))
    ok = R.is_single_object(F.col("data"), F.col("_raw"))
    reason = F.when(~ok, F.lit("malformed")).when(
        R.key_value(F.col("_raw.bikeid")).isNull(), F.lit("no_key")
    )
    rejects = parsed.select(
        "sequence_number", "shard_id", "partition_key", "data", "arrival_ts", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
    out = out or fresh_dir(spark, "malformed_records")
    rejects.write.parquet(out)
    return spark.read.schema(rejects.schema).parquet(out)


# The bike id in an object's own text: an integer or a string of digits.
_KEY_FIELD = r"""(?<pre>(?:^|,)\s*"bikeid"\s*:\s*)(?:-?[0-9]+|"[0-9]+")"""


def archive_keyed_records(lines: DataFrame, copies: int, stride: int = KEY_STRIDE) -> DataFrame:
    """Archive lines as keyed records, multiplied into ``copies`` with offset keys.

    Returns used lines (with reason NULL) and rejected lines (copy_index NULL).
    The payload is the original text with only the key's value rewritten.
    """
    parsed = lines.withColumn("_raw", R.raw_fields(F.col("line")))
    ok = R.is_single_object(F.col("line"), F.col("_raw"))
    key_text = F.col("_raw.bikeid")
    key = F.when(key_text.rlike(r"^-?[0-9]+$"), key_text.try_cast("long"))
    reason = (
        F.when(~F.col("line").rlike(r"\S"), F.lit("blank"))
        .when(~ok, F.lit("malformed"))
        .when(key.isNull(), F.lit("no_key"))
    )
    judged = parsed.select("path", "line_no", "line", key.alias("_key"), reason.alias("reason"))
    used = judged.filter(F.col("reason").isNull()).select(
        "path",
        "line_no",
        "line",
        "_key",
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy_index"),
    )
    bikeid = offset_key(F.col("_key"), F.col("copy_index"), stride)
    return used.select(
        "path",
        "line_no",
        F.col("copy_index").cast("int").alias("copy_index"),
        bikeid.alias("bikeid"),
        bikeid.cast("string").alias("partition_key"),
        replace_outermost(F.col("line"), _KEY_FIELD, F.concat(F.lit("${pre}"), bikeid.cast("string"))).alias("data"),
    ), judged.filter(F.col("reason").isNotNull())


def _archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return _raw_lines(spark, root).filter(F.col("path").endswith(ARCHIVE_SUFFIX))


def publish_archive_to_stream(
    spark: SparkSession, root: str, out: str | None = None, copies: int = PUBLISH_COPIES
) -> DataFrame:
    """Write the archive as keyed stream records, ``copies`` times with offset bike ids, and return them.

    Records of one key follow one another in line order, over several files if
    there are many.  The numbers of rejected lines by reason go beside them.
    """
    out = out or fresh_dir(spark, "published_records")
    used, rejected = archive_keyed_records(_archive_lines(spark, root), copies)
    (
        used.repartitionByRange("partition_key", "path", "line_no")
        .sortWithinPartitions("partition_key", "path", "line_no")
        .write.option("compression", "zstd").parquet(f"{out}/records")
    )
    rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")).write.json(f"{out}/rejected")
    return spark.read.schema(used.schema).parquet(f"{out}/records")


def land_stream_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the stream records under ``out``; each once, with its hourly folder and whether it could land."""
    records = judged_stream_records(spark, root)
    out = out or fresh_dir(spark, "landed_records")
    land_records(records, f"{out}/landed", f"{out}/errors")
    return records


def judged_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stream record once, with its hourly landing folder and whether it can land."""
    recs = _stream_records(spark, root)
    ok = R.is_single_object(F.col("data"), R.raw_fields(F.col("data")))
    return recs.select(
        "sequence_number",
        "shard_id",
        "partition_key",
        "data",
        "arrival_ts",
        ok.alias("landed"),
        F.translate(F.substring(F.col("arrival_ts").cast("string"), 1, 13), "- ", "//").alias("folder"),
    )


def land_records(records: DataFrame, out: str, errors: str) -> None:
    """Land good records as gzip JSON under ``year=/month=/day=/hour=`` and failures under ``errors``.

    Output folders are overwritten as a whole, so a rerun lands each record once.
    """
    hours = ["year", "month", "day", "hour"]
    parts = F.split("folder", "/")
    good = records.filter("landed").select(*(parts[i].alias(name) for i, name in enumerate(hours)), "data")
    good.write.mode("overwrite").partitionBy(*hours).option("compression", "gzip").text(out)
    records.filter(~F.col("landed")).drop("landed").write.mode("overwrite").option(
        "compression", "gzip"
    ).json(errors)


def keyed_records_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged events as keyed records: bike id as partition key, the event as JSON.

    Sorted by key and sequence; a bike with very many events spans several
    partitions, which follow one another.
    """
    events = (
        read_table(spark, root, "bike_events")
        .filter(F.col("bikeid").isNotNull())
        .dropDuplicates(["seq"])
    )
    payload = F.to_json(
        F.struct(*landed.RECORD_COLUMNS),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"},
    )
    return (
        events.select("seq", F.col("bikeid").cast("string").alias("partition_key"), payload.alias("data"))
        .repartitionByRange("partition_key", "seq")
        .sortWithinPartitions("partition_key", "seq")
    )


def _notifications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_notifications")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return notifications.notifications_to_files(_notifications(spark, root))


def manifest_from_notifications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the load manifest, each announced file once and mandatory, and return its entries.

    The messages are acknowledged, by their ids beside the manifest, once it is written.
    """
    out, stamp = out or fresh_dir(spark, "manifests"), utc_stamp()
    manifest = _manifest(spark, root)
    if write_manifest(manifest, f"{out}/manifests/{stamp}"):
        _notifications(spark, root).select("message_id").write.json(f"{out}/acknowledged/{stamp}")
    return manifest


def notification_file_urls(spark: SparkSession, root: str) -> DataFrame:
    """Announced file URLs with notice counts, first notice time and announced size."""
    return notifications.file_notices(_notifications(spark, root))


def _landing_files(spark: SparkSession, root: str) -> DataFrame:
    listing = read_table(spark, root, "object_listing")
    return listing.filter(
        F.col("path").startswith(LANDING_PREFIX) & F.col("path").endswith(LANDING_SUFFIX)
    )


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivery files in the landing folders, with their folder."""
    return _landing_files(spark, root).select(
        "path", folder_of(F.col("path")).alias("folder"), "size_bytes", "last_modified"
    )


def discover_new_files(
    spark: SparkSession, root: str, checkpoint: str = DISCOVERY_CHECKPOINT, out: str | None = None
) -> DataFrame:
    """Load the delivery files that landed after ``checkpoint`` and that no staged row came from; return the files.

    Their records go to staging and quarantine under ``out``.  Only then is the
    latest arrival time among them written there, as the next run's checkpoint.
    """
    out = out or fresh_dir(spark, "discovered_files")
    loaded = read_table(spark, root, "bike_events").select(F.col("source_file").alias("path"))
    found = (
        _landing_files(spark, root)
        .filter(F.col("last_modified") > ntz(checkpoint))
        .join(loaded, on="path", how="left_anti")
        .select("path", "size_bytes", "last_modified")
    )
    found.write.parquet(f"{out}/files")
    files = spark.read.schema(found.schema).parquet(f"{out}/files")
    lines = _raw_lines(spark, root).join(files.select("path"), on="path", how="left_semi")
    write_judged(landed.load_json_lines(lines), f"{out}/records")
    files.agg(F.coalesce(F.max("last_modified"), ntz(checkpoint)).cast("string").alias("checkpoint")).write.json(f"{out}/checkpoint")
    return files


def build_manifests_by_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one manifest per arrival hour; returns its sorted distinct URLs, count and bytes."""
    files = _landing_files(spark, root).dropDuplicates(["path"])
    manifests = files.groupBy(hour_of(F.col("last_modified")).alias("batch_hour")).agg(
        F.sort_array(F.collect_list("path")).alias("urls"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.lit(True).alias("mandatory"),
    )
    entries = F.transform("urls", lambda url: F.struct(url.alias("url"), F.lit(True).alias("mandatory")))
    hour = F.substring(F.col("batch_hour").cast("string"), 1, 13)
    manifests.select(F.translate(hour, " ", "T").alias("hour"), entries.alias("entries")).write.partitionBy("hour").json(
        out or fresh_dir(spark, "hourly_manifests"))
    return manifests


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of exactly the manifest's files; fails when a listed file is missing."""
    manifest = _manifest(spark, root)
    lines = _raw_lines(spark, root)
    notifications.require_manifest_files(manifest, lines)
    return notifications.manifest_lines(manifest, lines).select("path", "line_no", "line")


def record_seq(ranked_paths: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``seq``, increasing with (path, line_no, object_index) and unique within a load.

    The path's rank takes the top bits; below it the records of a file are
    numbered in order, however they are spread over its lines.
    """
    lines = records.groupBy("path", "line_no").agg((F.max("object_index") + 1).cast("long").alias("_width"))
    before = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.join(ranked_paths, on="path").select(
        "path",
        "line_no",
        (F.col("path_rank").cast("long") * F.lit(1 << 40) + F.coalesce(F.sum("_width").over(before), F.lit(0))).alias("_start"),
    )
    return records.join(starts, on=["path", "line_no"]).withColumn("seq", F.col("_start") + F.col("object_index")).drop("_start")


def rank_paths(paths: DataFrame) -> DataFrame:
    """(path, path_rank) ordered by path; one row per file of a load.

    Files are dealt to tasks by ranges of their paths and numbered there; a
    table with one row per task says how many come before.
    """
    spark = paths.sparkSession
    out = fresh_dir(spark, "file_ranks")
    placed = paths.select("path").distinct().repartitionByRange("path").withColumn("task", F.spark_partition_id())
    placed.write.parquet(out)
    placed = spark.read.schema(placed.schema).parquet(out)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("task").orderBy("path"))
    return placed.join(before, "task").select("path", (F.col("before") + within).alias("path_rank"))


def staged_from_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """All judged records of the manifest's files, with ``seq``."""
    chosen = notifications.manifest_lines(manifest, lines)
    judged = landed.load_json_lines(chosen)
    return record_seq(rank_paths(manifest.select(F.col("url").alias("path"))), judged)


def copy_manifest_into_staging(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the manifest's files under ``out`` and return the accepted records as pending staging rows.

    A missing mandatory file fails the load before anything is written.
    """
    manifest = _manifest(spark, root)
    lines = _raw_lines(spark, root)
    notifications.require_manifest_files(manifest, lines)
    stored = write_judged(staged_from_manifest(manifest, lines), out or fresh_dir(spark, "manifest_staging"))
    return stored.filter("accepted").select(
        "seq",
        *landed.RECORD_COLUMNS,
        F.lit(None).cast("boolean").alias("processed"),
        F.col("path").alias("source_file"),
    )


class ConformError(ValueError):
    """A staged row breaks the staging schema."""


def conform(events: DataFrame, out: str | None = None) -> DataFrame:
    """Staged rows tagged with the first schema rule they break, or NULL.

    By default the first bad row raises ConformError.  With ``out`` good rows and
    bad ones are written apart there instead, and all are returned.
    """
    reason = F.when(
        F.col("bikeid").isNull() | F.col("activity_timestamp").isNull(), F.lit("no_key")
    ).when(
        (F.length("activity_type") > R.TYPE_LIMIT) | (F.length("station_name") > R.NAME_LIMIT),
        F.lit("too_long"),
    )
    tagged = events.select(*STAGED_COLUMNS, reason.alias("reject_reason"))
    if out:
        return write_judged(tagged, out).select(*tagged.columns)
    bad = tagged.filter(F.col("reject_reason").isNotNull()).first()
    if bad:
        raise ConformError(f"staged row breaks the schema ({bad['reject_reason']}): {bad.asDict()}")
    return tagged


def conform_staged_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the staging table, bad rows set apart under ``out``, and return all rows with their reason."""
    return conform(read_table(spark, root, "bike_events"), out or fresh_dir(spark, "conformed_events"))


def scale_out_events(spark: SparkSession, root: str, copies: int = SCALE_COPIES, stride: int = KEY_STRIDE) -> DataFrame:
    """Each staged row repeated ``copies`` times with offset bike ids and distinct seqs."""
    events = read_table(spark, root, "bike_events")
    return scale_out(events, copies, stride)


def scale_out(events: DataFrame, copies: int, stride: int = KEY_STRIDE) -> DataFrame:
    """Exactly ``copies`` copies of every row; copy i adds ``stride * i`` to the key, seq*copies+i."""
    rows = events.withColumn("copy_index", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return rows.select(
        F.col("copy_index").cast("int").alias("copy_index"),
        (F.col("seq") * F.lit(copies) + F.col("copy_index")).alias("seq"),
        offset_key(F.col("bikeid"), F.col("copy_index"), stride).cast("int").alias("bikeid"),
        *[c for c in STAGED_COLUMNS if c not in ("seq", "bikeid")],
    )

"""Jobs that write: what they leave in their folders, read back."""

import collections
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import audit, history, ingest, loads, trips
from tidemark.session import read_table


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_landed_json_goes_to_staging_or_quarantine(spark, root, scratch):
    for job in (ingest.load_landed_json, ingest.copy_manifest_into_staging):
        out = f"{scratch}/{job.__name__}"
        rows = job(spark, root, out)
        staged, apart = (spark.read.parquet(f"{out}/accepted={a}") for a in ("true", "false"))
        accepted = rows.filter("reject_reason is null") if "reject_reason" in rows.columns else rows
        assert staged.count() == accepted.count() > 0
        assert apart.filter("record is null or path is null or reject_reason is null").count() == 0 < apart.count()


def test_manifests_are_json_documents(spark, root, scratch):
    entries = ingest.manifest_from_notifications(spark, root, scratch)
    (document,) = [json.loads(line) for f in glob.glob(f"{scratch}/manifests/*/part-*") for line in open(f)]
    assert sorted(e["url"] for e in document["entries"]) == sorted(r.url for r in entries.collect())
    assert all(e["mandatory"] is True for e in document["entries"])
    assert spark.read.json(f"{scratch}/acknowledged/*").count() == read_table(spark, root, "file_notifications").count()

    hourly = ingest.build_manifests_by_hour(spark, root, f"{scratch}/hourly").collect()
    for m in hourly:
        (file,) = glob.glob(f"{scratch}/hourly/hour={m.batch_hour:%Y-%m-%dT%H}/part-*")
        (line,) = open(file)
        assert [e["url"] for e in json.loads(line)["entries"]] == m.urls


def test_stream_records_land_once_by_hour(spark, root, scratch):
    records = ingest.land_stream_records(spark, root, scratch)
    landed = spark.read.text(f"{scratch}/landed")
    assert sorted(r.value for r in landed.collect()) == sorted(r.data for r in records.filter("landed").collect())
    some = records.filter("landed").first()
    year, month, day, hour = some.folder.split("/")
    assert glob.glob(f"{scratch}/landed/year={year}/month={month}/day={day}/hour={hour}/*.gz")
    assert spark.read.json(f"{scratch}/errors").count() == records.filter("not landed").count()


@pytest.mark.parametrize("job", [audit.write_clustered_history, trips.trips_to_history])
def test_clustered_history_needs_no_shuffle_by_bike(spark, root, job):
    plan = job(spark, root).groupBy("bikeid").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_merges_write_history_then_staging(spark, root, scratch):
    usable = "bikeid is not null and activity_timestamp is not null"
    events = read_table(spark, root, "bike_events")
    merged = history.merge_pending_events_update(spark, root, f"{scratch}/update")
    staging = spark.read.parquet(f"{scratch}/update/staging")
    assert merged.count() == spark.read.parquet(f"{scratch}/update/history").count()
    assert staging.count() == events.count()
    assert staging.filter(usable).filter("processed is not true").isEmpty()

    history.merge_history_replace(spark, root, f"{scratch}/replace")
    left = spark.read.parquet(f"{scratch}/replace/staging")
    assert left.count() == events.filter(f"processed or not ({usable})").count() < events.count()


def test_versions_are_appended_to_a_given_table(spark, root, scratch):
    first = history.append_new_versions(spark, root)
    new = first.count() - read_table(spark, root, "bike_history").count()
    assert new > 0
    assert history.append_new_versions(spark, root, f"{scratch}/table").count() == new
    assert history.append_new_versions(spark, root, f"{scratch}/table").count() == 2 * new


def test_too_many_violations_fail_or_warn(spark, root):
    found = audit.validate_history(spark, root).count()
    assert audit.validate_history(spark, root, threshold=found).count() == found > 0
    with pytest.raises(audit.HistoryInvalid):
        audit.validate_history(spark, root, threshold=found - 1)
    with pytest.warns(UserWarning, match="violations"):
        audit.validate_history(spark, root, threshold=0, fail=False)


def test_snapshots_have_a_folder_for_each_day(spark, root, scratch):
    states = loads.end_of_day_snapshots(spark, root, f"{scratch}/days")
    days = {str(r.day) for r in states.select("day").distinct().collect()}
    assert {os.path.basename(p) for p in glob.glob(f"{scratch}/days/day=*")} == {f"day={d}" for d in days}


def test_bad_staged_rows_fail_or_go_to_quarantine(spark, root, scratch):
    events = read_table(spark, root, "bike_events")
    with pytest.raises(ingest.ConformError):
        ingest.conform(events)
    tagged = ingest.conform_staged_events(spark, root, scratch + "/conformed")
    good, bad = (spark.read.parquet(f"{scratch}/conformed/accepted={a}") for a in ("true", "false"))
    assert good.filter("reject_reason is not null").isEmpty() and bad.filter("reject_reason is null").isEmpty()
    assert good.count() + bad.count() == tagged.count() == events.count()
    assert ingest.conform(good).count() == good.count()


def test_discovery_loads_files_before_it_moves_on(spark, root, scratch):
    files = ingest.discover_new_files(spark, root, out=f"{scratch}/first").collect()
    loaded = spark.read.parquet(f"{scratch}/first/records")
    assert {r.path for r in loaded.select("path").distinct().collect()} <= {f.path for f in files}
    assert loaded.count() > 0
    (next_,) = [r.checkpoint for r in spark.read.json(f"{scratch}/first/checkpoint").collect()]
    assert ingest.discover_new_files(spark, root, next_, f"{scratch}/second").isEmpty()
    (same,) = [r.checkpoint for r in spark.read.json(f"{scratch}/second/checkpoint").collect()]
    assert same == next_


def test_published_records_are_grouped_by_key(spark, root, scratch):
    records = ingest.publish_archive_to_stream(spark, root, f"{scratch}/published", copies=2)
    keys = [r.partition_key for r in records.collect()]
    assert len(keys) > 0 == len(keys) % 2
    for file in glob.glob(f"{scratch}/published/records/*.parquet"):
        own = [r.partition_key for r in spark.read.parquet(file).collect()]
        assert own == sorted(own)
    lines = read_table(spark, root, "raw_lines").filter(F.col("path").endswith(".json.snappy")).count()
    assert sum(r.lines for r in spark.read.json(f"{scratch}/published/rejected").collect()) == lines - len(keys) // 2


def test_keyed_records_keep_order_across_partitions(spark, root):
    rows = ingest.keyed_records_from_events(spark, root).collect()
    assert [(r.partition_key, r.seq) for r in rows] == sorted((r.partition_key, r.seq) for r in rows)


def test_field_types(spark, scratch):
    # Made-up lines: nested fields, escapes, a repeated name, objects back to back and a broken tail.
    lines = [
        ("a.json.snappy", 1, '{"x": 1, "y": {"x": "in", "z": [1, {"q": "}"}]}, "n": null}'),
        ("b.gz", 1, '{"x": "1", "\\u0078y": true, "x": -2.5}{"l": [[1], {}], "s": "a\\"b: {", "X ": false}{"x": 3'),
        ("b.gz", 2, " "),
        ("c.csv", 1, '{"x": 1}'),
    ]
    spark.createDataFrame(lines, "path string, line_no int, line string").write.parquet(f"{scratch}/raw_lines.parquet")
    assert {tuple(r) for r in ingest.landed_field_drift(spark, scratch).collect()} == {
        ("x", "number", 1, 1), ("y", "object", 1, 0), ("n", "null", 1, 0), ("xy", "boolean", 0, 1),
        ("l", "array", 0, 1), ("s", "string", 0, 1), ("X ", "boolean", 0, 1),
    }


def test_field_types_of_stored_lines(spark, root):
    decoder = json.JSONDecoder(object_pairs_hook=dict)
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    want = collections.Counter()
    for r in read_table(spark, root, "raw_lines").filter(F.col("path").rlike(r"\.(gz|json\.snappy)$")).collect():
        at = 0
        while (at := at + len(r.line[at:]) - len(r.line[at:].lstrip())) < len(r.line):
            try:
                found, at = decoder.raw_decode(r.line, at)
            except ValueError:
                break
            want.update((k, kinds[type(v)], r.path.endswith(".gz")) for k, v in found.items())
    got = {}
    for r in ingest.landed_field_drift(spark, root).collect():
        got |= {(r.field, r.json_type, False): r.archive_records, (r.field, r.json_type, True): r.landed_records}
    assert {k: n for k, n in got.items() if n} == dict(want)

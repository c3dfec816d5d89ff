"""The event archive in date folders, and the history stored by period of validity."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tidemark.operators.history import state_as_of
from tidemark.plans.ingest import LANDING_SUFFIX, read_archive, write_archive
from tidemark.session import read_table
from tidemark.sinks.periods import read_at, write_by_period
from tidemark.spec import HISTORY_SCHEMA, ntz


def test_archive_keeps_records_as_delivered(spark, scratch):
    # Made-up deliveries: odd blanks, escapes, nesting, a line break inside, a late record, faults.
    late = '{ "activity_timestamp":"2024-02-01T23:30:00-05:00",  "x": "\\u00e9 é }{" }'
    deep = '{"a":{"b":{"c":[{"d":1}]}},"activity_timestamp":"2024-03-01 00:00:00"}'
    broken = '{"activity_timestamp":"2024-03-01 00:00:00",\r\n"bikeid":null}'
    lines = [late + deep + "  ", broken, deep, '{"bikeid":1}', '{"activity_timestamp":"soon"} {"cut', "  "]
    rows = [(f"in/{i}.gz", 1, line) for i, line in enumerate(lines)]
    write_archive(spark.createDataFrame(rows, "path string, line_no int, line string"), f"{scratch}/a")
    got = sorted(map(tuple, read_archive(spark, f"{scratch}/a").collect()))
    march = dt.date(2024, 3, 1)
    assert got == sorted([(dt.date(2024, 2, 2), late), (march, deep), (march, deep), (march, broken.replace("\r\n", "  "))])
    faults = [json.loads(r.value) for r in spark.read.text(f"{scratch}/a/outcome=rejected").collect()]
    assert sorted((f["reason"], f["record"]) for f in faults) == [
        ("malformed", '{"cut'), ("no_time", '{"activity_timestamp":"soon"}'), ("no_time", '{"bikeid":1}')]


def test_archive_of_no_delivery_is_empty(spark, scratch):
    write_archive(spark.createDataFrame([], "path string, line_no int, line string"), f"{scratch}/a")
    assert read_archive(spark, f"{scratch}/a").schema.simpleString() == "struct<archive_date:date,record:string>"
    assert read_archive(spark, f"{scratch}/a").isEmpty()


def test_archive_holds_every_record_in_few_files(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_lines").filter(F.col("path").endswith(LANDING_SUFFIX))
    write_archive(lines.repartition(30), f"{scratch}/a")
    want = []
    for r in lines.collect():
        at, text = 0, r.line
        while text[at:].strip():
            at += len(text[at:]) - len(text[at:].lstrip())
            try:
                end = json.JSONDecoder().raw_decode(text, at)[1]
            except ValueError:
                break
            want.append(text[at:end])
            at = end
    got = read_archive(spark, f"{scratch}/a")
    texts = [r.record for r in got.collect()]
    rejected = spark.read.text(f"{scratch}/a/outcome=rejected").select(F.get_json_object("value", "$.reason").alias("r"))
    assert len(texts) + rejected.filter("r = 'no_time'").count() == len(want)
    assert not set(texts) - set(want)
    folders = [names for d, _, names in os.walk(f"{scratch}/a/outcome=archived") if "archive_date=" in d]
    assert max(sum(n.endswith(".snappy") for n in names) for names in folders) <= 2
    assert got.filter("archive_date = date'1999-01-01'").isEmpty()


def test_an_instant_reads_only_periods_that_may_hold_it(spark, data_dir, scratch):
    history = read_table(spark, os.path.join(data_dir, "odd"), "bike_history")
    write_by_period(history, f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p").count() == history.count()
    rows = lambda df: sorted(map(repr, df.select(*history.columns).collect()))
    folders = {f"{level}/{block}" for level in os.listdir(f"{scratch}/p") if "=" in level for block in os.listdir(f"{scratch}/p/{level}")}
    for text in ["2024-02-15 12:00:00", "2024-02-15 00:00:00", "2024-01-31 23:59:59.999999", "1990-01-01 00:00:00"]:
        found = read_at(spark, f"{scratch}/p", ntz(text), HISTORY_SCHEMA)
        assert rows(found) == rows(state_as_of(history, ntz(text)))
        read = {"/".join(r.f.split("/")[-3:-1]) for r in found.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
        assert read <= folders
        scan = found._jdf.queryExecution().sparkPlan().toString()
        assert "PartitionFilters: [" in scan and "level" in scan.split("PartitionFilters: [")[1].split("]")[0]

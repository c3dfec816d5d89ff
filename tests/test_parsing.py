"""Record framing, field typing, time formats and notification parsing on built rows."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.json_text import objects_by_depth, split_objects
from tidemark.functions.records import has_string_field
from tidemark.functions.timestamps import hour_of, micros_between, offset_minutes, parse_timestamp_utc
from tidemark.plans.ingest import archive_keyed_records, rank_paths, record_seq
from tidemark.sources import landed


def test_timestamp_forms(spark):
    cases = {
        "2024-03-05 13:01:47": dt.datetime(2024, 3, 5, 13, 1, 47),
        "2024-03-05T13:01:47.123000": dt.datetime(2024, 3, 5, 13, 1, 47, 123000),
        "2024-03-05T08:01:47-05:00": dt.datetime(2024, 3, 5, 13, 1, 47),
        "2024-03-05T13:01:47Z": dt.datetime(2024, 3, 5, 13, 1, 47),
        "2019-01-01T00:01:47-05:00": dt.datetime(2019, 1, 1, 5, 1, 47),
        "2024-03-05 13:01:47.5": None,
        "2024-02-30 01:00:00": None,
        "junk": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.u for r in df.select("t", parse_timestamp_utc(F.col("t")).alias("u")).collect()}
    assert got == cases
    offs = {r.t: r.o for r in df.select("t", offset_minutes(F.col("t")).alias("o")).collect()}
    assert offs["2024-03-05T08:01:47-05:00"] == -300
    assert offs["2024-03-05T13:01:47Z"] == 0
    assert offs["2024-03-05 13:01:47"] is None


def test_times_without_a_zone_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist there on that day.
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' t, timestamp_ntz'2024-03-10 00:30:00.000001' s").select(
            hour_of(F.col("t")).alias("hour"), micros_between(F.col("s"), F.col("t")).alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.hour == dt.datetime(2024, 3, 10, 2)
    assert row.us == 2 * 3600 * 1_000_000 - 1


def test_back_to_back_objects_and_reasons(spark):
    # Made-up landed lines: objects written back to back, a name holding "}{",
    # a truncated tail, a blank line, a wrong-case key and an overflowing longitude.
    line1 = (
        '{"bikeid": 12, "activity_timestamp": "2024-03-05 13:01:47", "station_name": "A }{ \\"B\\""}'
        '{"bikeid": "13", "activity_timestamp": "2024-03-05T13:01:47Z", "firmware": "v1"}'
        '{"BikeId": 5, "activity_timestamp": "2024-03-05 13:01:47"}{"bikeid": 1, "act'
    )
    line2 = '{"bikeid": 7, "activity_timestamp": "2024-03-05 13:01:47", "station_longitude": -122.4, "activity_type": "start"}'
    line3 = '{"bikeid": 8, "activity_timestamp": "2024-03-05 13:01:47", "activity_type": "maintenance"}'
    lines = spark.createDataFrame(
        [("f.gz", 1, line1), ("f.gz", 2, "   "), ("f.gz", 3, line2), ("f.gz", 4, line3)],
        "path string, line_no int, line string",
    )
    rows = landed.load_json_lines(lines).orderBy("line_no", "object_index").collect()
    got = [(r.line_no, r.object_index, r.bikeid, r.reject_reason) for r in rows]
    assert got == [
        (1, 1, 12, None),
        (1, 2, 13, None),
        (1, 3, None, "no_key"),
        (1, 4, None, "malformed"),
        (3, 1, 7, "overflow"),
        (4, 1, 8, "too_long"),
    ]
    assert rows[0].station_name == 'A }{ "B"'


def test_publish_round_trip(spark):
    lines = spark.createDataFrame(
        [
            ("p.json.snappy", 1, '{"bikeid": "42", "activity_timestamp": "2024-01-01 00:00:00", "station_latitude": 45.10000000}'),
            ("p.json.snappy", 2, ""),
            ("p.json.snappy", 3, '{"activity_type": "start"}'),
        ],
        "path string, line_no int, line string",
    )
    used, rejected = archive_keyed_records(lines, copies=2)
    out = sorted((r.copy_index, r.bikeid, r.partition_key, json.loads(r.data)) for r in used.collect())
    assert [o[:3] for o in out] == [(0, 42, "42"), (1, 100042, "100042")]
    assert out[1][3] == {"bikeid": 100042, "activity_timestamp": "2024-01-01 00:00:00", "station_latitude": 45.1}
    assert sorted(r.reason for r in rejected.collect()) == ["blank", "no_key"]


def test_coordinates_keep_scale(spark):
    df = spark.createDataFrame([('{"station_latitude": 45.5}',)], "record string")
    judged = landed.judge_records(df).collect()[0]
    assert judged.station_latitude == Decimal("45.50000000")


def test_nested_objects_keep_their_neighbours(spark):
    # Made-up landed line: an object within an object, a further record, a truncated tail.
    line = (
        '{"bikeid": 1, "activity_timestamp": "2024-03-05 13:01:47", "meta": {"v": {"w": "}"}}}'
        '{"bikeid": 2, "activity_timestamp": "2024-03-05 13:01:47"}{"bikeid": 3, "meta": {"v": 1'
    )
    lines = spark.createDataFrame([("f.gz", 1, line)], "path string, line_no int, line string")
    rows = landed.load_json_lines(lines).orderBy("object_index").collect()
    assert [(r.bikeid, r.reject_reason) for r in rows] == [(1, None), (2, None), (None, "malformed")]


def test_seq_is_unique_for_long_lines(spark):
    # Made-up landed files, one with all its records on one line.
    record = '{"bikeid": 1, "activity_timestamp": "2024-03-05 13:01:47"}'
    rows = [("a.gz", 1, record * 5000), ("a.gz", 2, record * 2), ("b.gz", 1, record)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    records = record_seq(rank_paths(lines), landed.load_json_lines(lines))
    got = [r.seq for r in records.orderBy("path", "line_no", "object_index").select("seq").collect()]
    assert len(got) == 5003 and all(a < b for a, b in zip(got, got[1:]))


def _nested(levels):
    """A made-up object with a brace in a string at its lowest level."""
    return '{"a":' * (levels - 1) + '{"z": "}{\\""}' + "}" * (levels - 1)


def test_objects_of_any_depth_keep_their_neighbours(spark):
    # Made-up landed line: very deep records between ordinary ones, then text that is no object.
    good = '{"bikeid": %d, "activity_timestamp": "2024-03-05 13:01:47", "meta": %s}'
    line = good % (1, _nested(13)) + " " + good % (2, "1") + good % (3, _nested(200)) + good % (4, _nested(3)) + 'x{"bikeid": 5}'
    lines = spark.createDataFrame([("f.gz", 1, line)], "path string, line_no int, line string")
    rows = landed.load_json_lines(lines).orderBy("object_index").collect()
    assert [(r.bikeid, r.reject_reason) for r in rows] == [(1, None), (2, None), (3, None), (4, None), (None, "malformed")]


def test_both_ways_to_split_agree_on_broken_lines(spark):
    # Deliberately corrupted text, made up for the test.
    pieces = ["{", "}", '"', "\\", '{"a": 1}', " ", ",", "[", "]", '"b": "}"', "x"]
    draw = random.Random(7)
    lines = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(400)]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for r in df.select("line", split_objects(F.col("line")).alias("s"), objects_by_depth(F.col("line")).alias("d")).collect():
        assert r.s == r.d, r.line
        assert "".join(r.s).replace(" ", "") == r.line.replace(" ", "")


def test_only_the_outermost_fields_count(spark):
    # Made-up archive records whose nested objects repeat the names of outer fields.
    record = '{"meta": {"bikeid": 7, "list": [{"bikeid": 8}]}, "bikeid": 5, "note": "a, \\"bikeid\\": 5"}'
    lines = spark.createDataFrame([("p.json.snappy", 1, record)], "path string, line_no int, line string")
    used, _ = archive_keyed_records(lines, copies=2)
    want = json.loads(record)
    assert [json.loads(r.data) for r in used.orderBy("copy_index").collect()] == [want, want | {"bikeid": 100005}]
    texts = ['{"t": 5, "m": {"t": "x"}}', '{"m": [{"t": 1}], "t": "x"}']
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    assert [r.s for r in df.select(has_string_field(F.col("r"), "t").alias("s")).collect()] == [False, True]

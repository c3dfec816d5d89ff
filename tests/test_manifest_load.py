"""The scheduled load from notifications, end to end, over made-up messages and files."""

import datetime as dt
import json

import pytest

from tidemark.plans.ingest import rank_paths
from tidemark.plans.loads import rebuild_history_from_sources


def _notices(spark, *keys):
    body = lambda key: json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 3}}}]})
    rows = [(f"m-{k}", dt.datetime(2024, 1, 1), body(k)) for k in keys] + [("test", dt.datetime(2024, 1, 1), '{"Event": "s3:TestEvent"}')]
    return spark.createDataFrame(rows, "message_id string, sent_at timestamp_ntz, body string")


def _line(path, *records):
    text = "".join(json.dumps({"bikeid": b, "activity_timestamp": f"2024-03-01 00:{m:02d}:00", "activity_type": t}) for b, m, t in records)
    return (f"s3://b/{path}", 1, text)


def test_files_are_numbered_over_many_tasks(spark):
    names = [f"{i * 7919 % 1000:04d}.gz" for i in range(1000)]
    ranks = rank_paths(spark.createDataFrame([(n,) for n in names + names[:9]], "path string").repartition(5))
    assert [tuple(r) for r in ranks.orderBy("path").collect()] == [(n, i + 1) for i, n in enumerate(sorted(names))]


def test_history_is_rebuilt_from_all_sources(spark, scratch):
    at = lambda m: dt.datetime(2024, 3, 1, 0, m)
    # The same times come from several sources; each names itself in the type.
    archive = [("x/1.json.snappy", n + 1, _line("", r)[2]) for n, r in enumerate([(1, 3, "arch"), (2, 1, "arch")])]
    archive += [("x/1.json.snappy", 3, archive[0][2] * 2), ("x/1.json.snappy", 4, " ")]
    landed = [_line("a.gz", (1, 3, "land"), (1, 5, "land"), (1, 9, "land")), _line("b.gz", (1, 9, "late"))]
    spark.createDataFrame(archive + landed, "path string, line_no int, line string").write.parquet(f"{scratch}/raw_lines.parquet")
    staged = [(4, 1, at(5), "lost"), (3, 1, at(5), "stag"), (5, 1, at(3), "stag"), (6, None, at(4), "stag")]
    events = spark.createDataFrame(staged, "seq long, bikeid int, activity_timestamp timestamp_ntz, activity_type string")
    stations = {"station_id": "int", "station_latitude": "decimal(10,8)", "station_longitude": "decimal(10,8)", "station_name": "string"}
    events.selectExpr("*", *(f"cast(null as {t}) as {c}" for c, t in stations.items())).write.parquet(f"{scratch}/bike_events.parquet")
    built = rebuild_history_from_sources(spark, scratch, f"{scratch}/out").orderBy("bikeid", "eff_timestamp").collect()
    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    assert [tuple(r)[:4] for r in built] == [(1, at(3), at(5), "arch"), (1, at(5), at(9), "stag"), (1, at(9), end, "land"), (2, at(1), end, "arch")]
    assert [(r.line_no, r.reject_reason) for r in spark.read.parquet(f"{scratch}/out/records/accepted=false").collect()] == [(3, "malformed")]

"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "bike_events",
    "bike_history",
    "bike_history_next",
    "report_instants",
    "trips",
    "rides",
    "raw_lines",
    "object_listing",
    "file_notifications",
    "stream_records",
    "stations",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.{float_digits}g}")
    if isinstance(v, decimal.Decimal):
        return (2, f"{float(v):.{float_digits}g}")
    if isinstance(v, int):
        return (2, f"{float(v):.{float_digits}g}" if abs(v) > 2**53 else str(v))
    if isinstance(v, dt.datetime):
        return (3, v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, float_digits) for x in v))
    return (5, str(v))


def normalize(rows, float_digits: int = 9) -> list:
    out = [tuple(_norm(v, float_digits) for v in r) for r in rows]
    out.sort()
    return out


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, float_digits: int = 9) -> None:
    got = normalize(spark_rows(df), float_digits)
    want = normalize(con.execute(sql).fetchall(), float_digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"first difference at sorted row {i}:\n spark {g}\n duck  {w}"

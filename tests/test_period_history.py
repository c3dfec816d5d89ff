"""A history stored by period: merges give what a merge of the whole table gives, and leave distant files alone."""

import datetime as dt
import glob
import os
import random

import pytest

import oracle
from tidemark.operators.history import merge_late
from tidemark.sinks import period_history
from tidemark.sinks.period_history import PeriodHistory
from tidemark.spec import HISTORY_SCHEMA, STAGED_SCHEMA

DAY = dt.datetime(2023, 11, 20)


def _rows(df):
    return oracle.normalize(oracle.spark_rows(df))


def _events(spark, *rows):
    """Made-up events (seq, bike, hours since DAY, type, station)."""
    made = [(s, b, None if h is None else DAY + dt.timedelta(hours=h), t, p, None, None, None, None, "f", DAY) for s, b, h, t, p in rows]
    return spark.createDataFrame(made, STAGED_SCHEMA)


@pytest.mark.parametrize("rows_per_slice", ["7", "2000000"])
def test_batches_of_any_age(spark, scratch, rows_per_slice):
    spark.conf.set("tidemark.rowsPerSlice", rows_per_slice)
    try:
        draw = random.Random(5)
        whole = spark.createDataFrame([], HISTORY_SCHEMA)
        history = PeriodHistory(spark, f"{scratch}/h")
        history.store(whole)
        for n in range(3):
            batch = [(100 * n + i, draw.choice([1, 1, 1, 2, 3, 4 + n]), draw.choice([draw.randrange(300), 24 * draw.randrange(9)]),
                      draw.choice("abc"), draw.choice([None, 5, 6])) for i in range(40)]
            events = _events(spark, *batch, (999, None, 5, "a", 1), (998, 1, None, "a", 1))
            whole = spark.createDataFrame(merge_late(whole, events).collect(), HISTORY_SCHEMA)
            history.merge(events)
            assert _rows(history.read()) == _rows(whole)
        history.merge(events)
        assert _rows(history.read()) == _rows(whole)
        at = DAY + dt.timedelta(hours=70, minutes=1)
        assert _rows(history.read_at(at)) == _rows(whole.filter(f"eff_timestamp <= '{at}' and end_timestamp > '{at}'"))
    finally:
        spark.conf.unset("tidemark.rowsPerSlice")


def test_distant_periods_are_neither_read_nor_written(spark, scratch):
    history = PeriodHistory(spark, f"{scratch}/h")
    history.store(merge_late(spark.createDataFrame([], HISTORY_SCHEMA), _events(spark, *[(h, 1, h, "a", h) for h in range(0, 2400, 5)])))
    files = glob.glob(f"{scratch}/h/tables/*/level=0/*/*.parquet")
    late = (DAY + dt.timedelta(hours=1001) - dt.datetime.min).days
    distant = [f for f in files if f"block={late}" not in f]
    assert len(distant) > 90
    whole = {f: open(f, "rb").read() for f in distant}
    for f in distant:  # damaged on purpose: a merge that read them would fail
        os.remove(os.path.join(os.path.dirname(f), f".{os.path.basename(f)}.crc"))
        with open(f, "wb") as out:
            out.write(b"damaged")
    history.merge(_events(spark, (9999, 1, 1001, "late", 7)))
    for f, content in whole.items():
        with open(f, "wb") as out:
            out.write(content)
    rows = history.read().filter(f"eff_timestamp between '{DAY + dt.timedelta(hours=1000)}' and '{DAY + dt.timedelta(hours=1005)}'")
    got = [(r.status, (r.end_timestamp - r.eff_timestamp).seconds // 3600) for r in rows.orderBy("eff_timestamp").collect()]
    assert got == [("a", 1), ("late", 4), ("a", 5)]
    assert history.read().count() == 481


def test_a_period_in_many_tables_becomes_one_and_no_events_change_nothing(spark, scratch, monkeypatch):
    history = PeriodHistory(spark, f"{scratch}/h")
    history.store(merge_late(spark.createDataFrame([], HISTORY_SCHEMA), _events(spark, (1, 1, 1, "a", 1), (2, 1, 3, "b", 1), (3, 1, 9, "c", 1))))
    history.merge(_events(spark, (4, 2, 2, "a", 1), (5, 2, 4, "b", 1)))  # another bike: its day only gains versions
    day = f"level=0/block={(DAY - dt.datetime.min).days}"
    tables = lambda: history._states.read(history._states.newest())["periods"][day]
    rows = _rows(history.read())
    assert len(tables()) == 2
    history.merge(_events(spark))
    assert (len(tables()), _rows(history.read())) == (2, rows)
    monkeypatch.setattr(period_history, "MOST_TABLES", 1)
    history.merge(_events(spark, (6, 1, 1, "again", 1)))
    assert (len(tables()), _rows(history.read())) == (1, rows)

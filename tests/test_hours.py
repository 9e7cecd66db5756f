"""Closed landing hours and the retraining they start, on lakes that the tests land file by file."""

import datetime as dt

import pytest
from tidewatch.streaming.hours import start_closed_hours

DAY = dt.date(2026, 3, 2)
SCHEMA = "date date, hour int, label int"


def _land(spark, path, *hours):
    """One file with two rows (an attack and one without label) for each hour counted from the first day's start."""
    rows = [(DAY + dt.timedelta(days=h // 24), h % 24, label) for h in hours for label in (1, None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path):
    return spark.readStream.schema(SCHEMA).parquet(path)


def test_each_hour_is_reported_once_when_it_closes(spark, tmp_path):
    lake, out, state = (str(tmp_path / n) for n in ("lake", "out", "state"))
    seen = []
    for hours in ((5,), (5, 6), (6, 23), (24,), (24,), (30,)):
        _land(spark, lake, *hours)
        for _ in range(2):  # a restart without new rows reports nothing
            start_closed_hours(_stream(spark, lake), out, state, available_now=True).awaitTermination()
        rows = spark.read.schema("date date, hour int, rows long, labelled long, attacks long").parquet(out).collect()
        seen.append(sorted((r["date"].day - 2, r["hour"], r["rows"], r["labelled"], r["attacks"]) for r in rows))
    first = [(0, 5, 4, 2, 2), (0, 6, 4, 2, 2), (0, 23, 2, 1, 1), (1, 0, 4, 2, 2)]
    assert seen == [[], first[:1], first[:2], first[:3], first[:3], first]

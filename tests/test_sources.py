"""Reading executable JSON lines, flattening, renaming, and lake hours, on data built here."""

import datetime as dt
import json

from pyspark.sql import types as T
from tidewatch.sources.lake import lake_hours, late_arrivals

SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("general", T.StructType([T.StructField("size", T.LongType()),
                                           T.StructField("name", T.StringType())])),
    T.StructField("histogram", T.ArrayType(T.IntegerType())),
])


def test_hours_target_and_seen(spark):
    rows = [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 1), 2),
            (dt.date(2024, 1, 2), 0)]
    lake = spark.createDataFrame(rows, "date date, hour int")
    hours = {(r.date.day, r.hour): (r.rows, r.is_target) for r in lake_hours(lake).collect()}
    assert hours == {(1, 1): (1, False), (1, 2): (2, True), (2, 0): (1, False)}
    seen = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "date date, hour int")
    assert {(r.date.day, r.hour) for r in lake_hours(lake, seen).collect()} == {(1, 2), (2, 0)}
    one = spark.createDataFrame([(dt.date(2024, 1, 1), 5)], "date date, hour int")
    assert [r.is_target for r in lake_hours(one).collect()] == [False]


def test_late_arrivals(spark):
    landed = dt.datetime(2024, 1, 1, 10, 0, 0)
    epoch = int((landed - dt.datetime(1970, 1, 1)).total_seconds())
    rows = [(1, epoch - 3601, landed), (2, epoch - 3600, landed), (None, None, landed)]
    lake = (spark.createDataFrame(rows, "flow_id long, stime long, processing_time timestamp")
            .selectExpr("*", "to_date(processing_time) AS date", "hour(processing_time) AS hour"))
    r = late_arrivals(lake).first()
    assert (r.rows, r.parsed, r.late, r.max_lag_seconds) == (3, 2, 1, 3601)

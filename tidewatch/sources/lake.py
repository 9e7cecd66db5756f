"""The flow lake: Parquet partitioned by landing ``date`` and ``hour``.

Slices are chosen with literal filters on the partition columns, so Spark prunes whole
directories before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def read_day(lake: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """All hours of one landing date (the newest by default); fails if there is no such date."""
    if day is None:
        day = lake.agg(F.max("date")).first()[0]
        if day is None:
            raise ValueError("the flow lake has no date partition")
    else:
        day = dt.date.fromisoformat(day) if isinstance(day, str) else day
        if lake.where(F.col("date") == F.lit(day)).limit(1).count() == 0:
            raise ValueError(f"the flow lake has no partition for date {day.isoformat()}")
    return lake.where(F.col("date") == F.lit(day))


def read_latest(lake: DataFrame) -> DataFrame:
    """Rows of the newest (date, hour); an empty lake gives no rows."""
    latest = lake.agg(F.max(F.struct("date", "hour")).alias("m")).first()["m"]
    if latest is None:
        return lake.limit(0)
    return lake.where((F.col("date") == F.lit(latest["date"])) & (F.col("hour") == F.lit(latest["hour"])))


def lake_hours(lake: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per (date, hour) not yet seen, with its row count and the retraining target.

    ``is_target`` marks the second-newest hour when at least two hours exist; the newest one is
    still filling. ``seen`` is a table of (date, hour) already handled (kept across restarts by
    the caller); those hours are left out but still count for choosing the newest.
    """
    hours = lake.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"))
    # One row per hour: small, so an unpartitioned window over it is cheap.
    w = Window.orderBy(F.col("date").desc(), F.col("hour").desc())
    ranked = (hours.withColumn("_r", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
              .withColumn("is_target", (F.col("_r") == 2) & (F.col("_n") >= 2))
              .drop("_r", "_n"))
    if seen is not None:
        ranked = ranked.join(seen.select("date", "hour"), ["date", "hour"], "left_anti")
    return ranked


def late_arrivals(lake: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Per landing hour: rows, parsed rows, flows that started more than an hour before they
    landed, and the largest lag in whole seconds."""
    landed = F.unix_micros("processing_time").cast("double") / F.lit(1e6)
    lag = landed - F.col("stime").cast("double")
    return lake.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("flow_id").alias("parsed"),
        F.count_if(F.col("stime").isNotNull() & (lag > F.lit(float(max_lag_seconds)))).alias("late"),
        F.floor(F.max(F.when(F.col("stime").isNotNull(), lag))).cast("bigint").alias("max_lag_seconds"))

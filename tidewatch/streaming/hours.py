"""Landing hours of the lake, reported once each as soon as they are complete.

The newest hour is still filling, so nothing may start on it. The lake is read as a stream in landing order, and rows
are counted by landing hour in the query's state. The watermark is the start of the latest hour seen: once it passes
the end of an hour, the hour's counts leave the state and are reported. Open hours are part of the checkpoint, so
a restarted query neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def closed_hours(lake_stream: DataFrame, lateness: str = "0 seconds") -> DataFrame:
    """A stream of closed hours: ``date``, ``hour``, ``rows``, ``labelled`` and ``attacks``.

    An hour closes when a row of a later one has been read. If files can arrive out of order, ``lateness`` keeps hours
    open for so much longer; rows of an hour that is closed already are dropped. Rows without date or hour are left out.
    """
    start = F.timestamp_seconds(F.unix_date("date") * 86_400 + F.col("hour") * 3600)
    counts = (lake_stream.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
              .select(start.alias("start"), "label").withWatermark("start", lateness)
              .groupBy(F.window("start", "1 hour")).agg(
                  F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label").isin(0, 1)).alias("labelled"),
                  F.count_if(F.col("label") == 1).alias("attacks")))
    second = F.unix_seconds(F.col("window.start"))
    return counts.select(F.date_from_unix_date(F.floor(second / 86_400).cast("int")).alias("date"),
                         (F.floor(second / 3600) % 24).cast("int").alias("hour"), "rows", "labelled", "attacks")


def start_closed_hours(lake_stream: DataFrame, table: str, checkpoint: str, trigger: str = "60 seconds",
                       available_now: bool = False) -> StreamingQuery:
    """Append every hour to ``table`` when it closes."""
    writer = (closed_hours(lake_stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(table)

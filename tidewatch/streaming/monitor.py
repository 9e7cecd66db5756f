"""Keeping drift and health verdicts current as flows land.

The lake is read as a file stream. Each micro-batch adds what its own flows contribute to totals per day, and the
verdicts of the days it changed are made from these totals alone and appended to a monitoring table. No earlier
flow is read again. Rollback is advice only; no registry is changed.

``foreachBatch`` may repeat a batch after a failure. Everything a batch writes has a folder of its own, made from
what the batch before it left, so a repeated batch replaces its own part and nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.session import briefly_stored
from tidewatch.sources.parts import PartedTable
from tidewatch.sources.tables import existing_table


class DailyTotals:
    """A table of totals by ``date`` that grows batch by batch; ``merge`` adds up rows that belong together."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.days, self.merge = PartedTable(spark, path, ["date"]), merge

    def add(self, batch_id: int, new: DataFrame) -> set[tuple]:
        """Add the totals of one batch; returns the days that it changed. Rows without a date are left out."""
        with briefly_stored(self.merge(new), "new-totals") as own:
            dates = {tuple(r) for r in own.select("date").dropna().distinct().collect()}
            old = self.days.read(batch_id - 1, dates)
            return self.days.write(batch_id, own if old is None else self.merge(old.unionByName(own)))

    def read(self, batch_id: int, dates: set[tuple], like: DataFrame) -> DataFrame:
        """The totals of some days after a batch, with the columns of ``like``."""
        found = self.days.read(batch_id, dates)
        return like.limit(0) if found is None else found.select(like.columns)


def start_monitor(lake_stream: DataFrame, verdicts: Callable[[DataFrame, int], DataFrame], table: str,
                  checkpoint: str, trigger: str = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Append to ``table`` what ``verdicts`` returns for the new flows of each batch and its number."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        (verdicts(batch, batch_id).withColumn("computed_at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))

    writer = lake_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_verdicts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The most recently appended verdict of each date, with the columns of ``schema``; none before any batch."""
    log = existing_table(spark, table)
    if log is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy("date").orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select(*(column.split()[0] for column in schema.split(", ")))

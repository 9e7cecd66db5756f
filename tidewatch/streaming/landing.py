"""Landing flow messages in the lake, and the raw message tap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators import rules as R
from tidewatch.sources.messages import decode_messages, message_text


def add_time_partitions(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """``processing_time`` (the landing clock, or ``time_col``), its UTC ``date`` and ``hour``."""
    ts = F.current_timestamp() if time_col is None else F.col(time_col).cast("timestamp")
    # From epoch seconds, so that the session's time zone doesn't matter.
    seconds = F.unix_seconds("processing_time")
    return (df.withColumn("processing_time", ts)
            .withColumn("date", F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")))
            .withColumn("hour", F.floor(F.pmod(seconds, F.lit(86_400)) / 3_600).cast("int")))


def landed_rows(messages: DataFrame) -> DataFrame:
    """Typed flow rows of messages, with corrupt_record and landing partitions."""
    decoded = decode_messages(messages)
    cols = [c for c in decoded.columns if c not in messages.columns or c == "value"]
    return add_time_partitions(decoded.select(*[c for c in cols if c != "value"]))


def start_ingest(messages: DataFrame, lake_path: str, checkpoint: str,
                 trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Append landed rows to the lake as Parquet partitioned by date and hour.

    The file sink and its checkpoint make a restart neither lose nor repeat a message.
    """
    writer = (landed_rows(messages).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).partitionBy("date", "hour")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(lake_path)


def tap_rows(messages: DataFrame) -> DataFrame:
    """Topic position and the untruncated text of each message."""
    return messages.select("partition", "offset", message_text(F.col("value")).alias("text"))


def start_tap(messages: DataFrame, sink: str = "console", path: str | None = None,
              checkpoint: str | None = None, available_now: bool = False) -> StreamingQuery:
    """A second, independent query on the topic that shows raw messages untruncated."""
    writer = tap_rows(messages).writeStream.outputMode("append")
    if sink == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def stream_rule_rows(messages: DataFrame) -> DataFrame:
    """Messages caught by the built-in rules, with their topic position."""
    decoded = decode_messages(messages)
    return (R.builtin_rule_hits(decoded)
            .select("partition", "offset", "flow_id", "matched_rules", "decision"))

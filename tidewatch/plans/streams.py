"""Stream jobs run to completion over the message table: landing, tap, rule flags, encoding.

Each job reads ``flow_messages`` as a file stream (the topic's columns), runs its query with an
``availableNow`` trigger into a fresh folder below the shared work folder, and returns what the
sink holds. In production the same queries read Kafka and run on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import new_work_path
from tidewatch.sources.messages import encode_messages, read_message_stream
from tidewatch.sources.tables import read_table, table_path
from tidewatch.streaming import landing as LD


def _run_to_sink(spark: SparkSession, rows: DataFrame, name: str,
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    out = new_work_path(spark, name)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", out + "/_checkpoint").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(out + "/data").awaitTermination()
    return spark.read.parquet(out + "/data")


def ingest_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every message of the topic in a lake partitioned by landing date and hour."""
    messages = read_message_stream(spark, path=table_path(data_dir, "flow_messages"))
    lake = _run_to_sink(spark, LD.landed_rows(messages), "lake", ("date", "hour"))
    return lake.select(*[c for c in lake.columns if c not in ("date", "hour")], "date", "hour")


def raw_message_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message as untruncated text next to its topic position."""
    messages = read_message_stream(spark, path=table_path(data_dir, "flow_messages"))
    return _run_to_sink(spark, LD.tap_rows(messages), "tap")


def stream_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages flagged by the built-in DoS and reconnaissance rules as they arrive."""
    messages = read_message_stream(spark, path=table_path(data_dir, "flow_messages"))
    return _run_to_sink(spark, LD.stream_rule_rows(messages), "rule_hits")


def encode_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw flow record as one JSON message whose label is the binary label."""
    return encode_messages(read_table(spark, data_dir, "flow_records"))


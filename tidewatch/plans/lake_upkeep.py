"""Upkeep of the flow lake: loading the raw capture, rewriting small files, comparing both tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.numeric import finite_or_null
from tidewatch.functions.schema import FLOW_FIELD_NAMES, FLOW_FIELDS
from tidewatch.plans.common import landed_flows
from tidewatch.session import new_work_path
from tidewatch.sources.tables import read_flows, read_lake
from tidewatch.streaming.landing import add_time_partitions

FLOATING = (T.FloatType, T.DoubleType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, *FLOATING)


def with_binary_label(capture: DataFrame) -> DataFrame:
    """The capture with ``binary_label`` as its ``label``, in place of any label it already has."""
    if "binary_label" not in capture.columns:
        return capture
    return capture.drop("label").withColumnRenamed("binary_label", "label")


def append_to_lake(rows: DataFrame, path: str) -> DataFrame:
    """Add rows to the lake at ``path`` and return the whole lake, in the columns of ``rows``.

    Rows are gathered by date and hour, so each partition gets few files; Spark splits large hours.
    """
    rows.hint("rebalance", "date", "hour").write.mode("append").partitionBy("date", "hour").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def capture_as_flows(capture: DataFrame) -> DataFrame:
    """One row per captured flow with the lake's 44 flow fields; a fractional count becomes null."""
    capture = with_binary_label(capture)
    missing = sorted(set(FLOW_FIELD_NAMES) - set(capture.columns))
    if missing:
        raise ValueError(f"the capture lacks required columns: {', '.join(missing)}")

    def field(name: str, dtype: T.DataType) -> F.Column:
        value = F.col(name)
        if isinstance(capture.schema[name].dataType, FLOATING) and not isinstance(dtype, FLOATING):
            value = F.when(value == F.floor(value), value)
        return value.try_cast(dtype).alias(name)

    return capture.select(*[field(name, dtype) for name, dtype in FLOW_FIELDS]).dropDuplicates(["flow_id"])


def backfill(capture: DataFrame, lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Captured flows that the lake lacks, filed under their own start time, and those without one."""
    new = capture_as_flows(capture).join(lake.select("flow_id"), "flow_id", "left_anti")
    timed = new.where(F.col("stime").isNotNull()).withColumn("processing_time", F.timestamp_seconds("stime"))
    return add_time_partitions(timed, "processing_time"), new.where(F.col("stime").isNull())


def backfill_flow_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw capture into the lake's layout without replaying it through the topic.

    Flows already landed are skipped, so a second run adds nothing. Those without a start time go to a
    quarantine table beside the new part of the lake.
    """
    rows, untimed = backfill(read_flows(spark, data_dir), read_lake(spark, data_dir))
    path = new_work_path(spark, "backfill")
    untimed.write.parquet(f"{path}/quarantine")
    return append_to_lake(rows, f"{path}/lake")


def compact(lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lake with each message once, at its first landing, and its unparsable rows.

    Deliveries of a message agree in all flow fields. Grouping takes nulls, NaN and both zeros as equal,
    and combines repeats before the shuffle, however often one message was delivered.
    """
    unparsable = reduce(and_, [F.col(name).isNull() for name in FLOW_FIELD_NAMES])
    messages = (lake.where(~unparsable).groupBy(*FLOW_FIELD_NAMES)
                .agg(F.min("processing_time").alias("processing_time")))
    return add_time_partitions(messages, "processing_time"), lake.where(unparsable)


def compact_flow_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake in few files per hour, without re-delivered and unparsable rows.

    Unparsable rows go to a quarantine table with their landing time.
    """
    rows, unparsable = compact(read_lake(spark, data_dir))
    path = new_work_path(spark, "compacted")
    unparsable.select("processing_time", "date", "hour").write.parquet(f"{path}/quarantine")
    return append_to_lake(rows, f"{path}/lake")


def _field_health(table: DataFrame, names: list[str], prefix: str) -> DataFrame:
    """(feature, share of missing values, mean of the others), from one aggregate over the table."""
    values = {name: finite_or_null(name) for name in names}
    totals = table.agg(*[F.struct(F.lit(name).alias("feature"),
                                  F.avg(value.isNull().cast("double")).alias(f"{prefix}_missing"),
                                  F.avg(value).alias(f"{prefix}_mean")).alias(name)
                         for name, value in values.items()])
    return totals.select(F.inline(F.array(*names)))


def capture_lake_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares and means of each numeric field that the raw capture and the lake share."""
    capture, lake = with_binary_label(read_flows(spark, data_dir)), landed_flows(spark, data_dir)

    def numeric(table: DataFrame) -> list[str]:
        return [f.name for f in table.schema.fields if isinstance(f.dataType, NUMERIC) and f.name != "flow_id"]

    shared = [name for name in numeric(capture) if name in numeric(lake)]
    change = F.abs(F.col("capture_mean") - F.col("lake_mean")) / (F.abs("capture_mean") + F.lit(1e-8))
    return (_field_health(capture, shared, "capture").join(_field_health(lake, shared, "lake"), "feature")
            .select("feature", "capture_missing", "lake_missing", "capture_mean", "lake_mean",
                    change.alias("rel_change")))

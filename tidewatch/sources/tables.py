"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst pushes filters and column pruning into the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flow capture (one row per recorded flow, repeats kept)."""
    return read_table(spark, data_dir, "flow_records")


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed flow lake, partition columns ``date`` and ``hour`` included."""
    return read_table(spark, data_dir, "flow_lake")

"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import read_table

FLOW_MODEL = "flow_classifier"
DEFAULT_THRESHOLD = 0.5
CLAMP_LOW, CLAMP_HIGH = 0.2, 0.6


def landed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lake rows (non-null flow_id), repeats included."""
    return read_table(spark, data_dir, "flow_lake").where(F.col("flow_id").isNotNull())


def labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_flows(spark, data_dir).where(F.col("label").isNotNull())


def version_thresholds(versions: DataFrame, model_name: str = FLOW_MODEL) -> DataFrame:
    """``(model_version, threshold)`` of a model's registry rows; a null threshold reads 0.5."""
    return (versions.where(F.col("model_name") == model_name)
            .groupBy(F.col("version").alias("model_version"))
            .agg(F.max(F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))).alias("threshold")))


def production_version(versions: DataFrame, model_name: str = FLOW_MODEL) -> DataFrame:
    """One row (or none): the highest version of the model in stage Production."""
    prod = versions.where((F.col("model_name") == model_name) & (F.col("stage") == "Production"))
    return (prod.agg(F.max_by(F.struct("version", "threshold", "precision", "recall"),
                              F.col("version")).alias("p"))
            .where(F.col("p").isNotNull())
            .select(F.col("p.version").alias("version"), F.col("p.threshold").alias("threshold"),
                    F.col("p.precision").alias("precision"), F.col("p.recall").alias("recall")))


def clamp_threshold(c):
    return F.least(F.greatest(c, F.lit(CLAMP_LOW)), F.lit(CLAMP_HIGH))

"""Daily drift and model-health jobs over the flow lake, the stored profile and the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.schema import BASE_FEATURES
from tidewatch.operators import drift as D
from tidewatch.operators import evaluation as E
from tidewatch.operators import features as FT
from tidewatch.plans.common import FLOW_MODEL, version_thresholds
from tidewatch.sources.tables import read_table

WINDOW = "date"


def flow_cells(lake: DataFrame, profile: dict[str, D.Baseline], window: str = WINDOW) -> DataFrame:
    """Drift cells of the 48 model features over all parsed rows, from one scan of the lake."""
    parsed = [F.when(F.col("flow_id").isNotNull(), F.col(c)).alias(c) for c in BASE_FEATURES]
    return D.drift_cells(FT.model_features(lake.select(window, *parsed), keep=[window]), profile, window)


def _tests(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = D.baselines(read_table(spark, data_dir, "flow_profile"))
    return D.drift_tests(flow_cells(read_table(spark, data_dir, "flow_lake"), profile), profile, WINDOW)


def mean_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature, relative change of the current mean against the training mean."""
    return (_tests(spark, data_dir).where(F.col("rel_change").isNotNull())
            .select(WINDOW, "feature", "current_mean", "rel_change", F.col("mean_drifted").alias("drifted")))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature, the two-sample KS test of current values against the profile sample."""
    return (_tests(spark, data_dir).where(F.col("feature").isNotNull() & (F.col("n") > 0))
            .select(WINDOW, "feature", "d", "p_value", F.col("ks_drifted").alias("drifted")))


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature, the population stability index over ten profile-sample bins."""
    return (_tests(spark, data_dir).where(F.col("psi").isNotNull())
            .select(WINDOW, "feature", "psi", "out_of_range", F.col("psi_drifted").alias("drifted")))


def drift_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature with at least 50 values, the 2-of-3 vote of the drift tests."""
    return D.drift_votes(_tests(spark, data_dir), WINDOW)


def drift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of drifting features and whether it crosses 0.4."""
    return D.drift_score(_tests(spark, data_dir), WINDOW)


def production_outcomes(scores: DataFrame, lake: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct score rows of the production flow model whose flow has a label in ``lake``, by UTC scoring date.

    ``label`` is the greatest label of the flow in ``lake``. Over parts of the lake, outcomes merge by its maximum.
    """
    prod = (versions.where((F.col("model_name") == FLOW_MODEL) & (F.col("stage") == "Production"))
            .agg(F.max("version").alias("model_version")))
    scored = E.scored_set(scores.join(F.broadcast(prod), "model_version"), lake)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / 86_400).cast("int"))
    return (E.with_prediction(scored, version_thresholds(versions), ["model_version"])
            .select(day.alias(WINDOW), "flow_id", "scored_at", "ml_score", "latency_ms", "prediction", "label"))


def error_rates(outcomes: DataFrame) -> DataFrame:
    """Share of wrong predictions of every scoring date."""
    right = (F.col("label") == F.col("prediction")).cast("double")
    return outcomes.groupBy(WINDOW).agg((F.lit(1.0) - F.avg(right)).alias("error_rate"))


def archived_target(versions: DataFrame):
    """The highest archived version of the flow model (a one-row frame)."""
    return (versions.where((F.col("model_name") == FLOW_MODEL) & (F.col("stage") == "Archived"))
            .agg(F.max("version").alias("target")))


def verdicts(tests: DataFrame, errors: DataFrame, versions: DataFrame) -> DataFrame:
    """Per day of ``tests``, whether to advise rolling the production flow model back, and why."""
    verdict = D.health_verdict(errors, D.drift_score(tests, WINDOW), WINDOW, F.lit(None))
    return (verdict.drop("target").crossJoin(F.broadcast(archived_target(versions)))
            .select(WINDOW, "error_rate", "drift", "rollback", "reason",
                    F.col("target").cast("int").alias("target")))


def health_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, whether to advise rolling the production flow model back, and why."""
    versions = read_table(spark, data_dir, "model_versions")
    outcomes = production_outcomes(read_table(spark, data_dir, "flow_scores"), read_table(spark, data_dir, "flow_lake"),
                                   versions)
    return verdicts(_tests(spark, data_dir), error_rates(outcomes), versions)

"""Profiling, feature, split and lake jobs over the flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.schema import MODEL_FEATURES
from tidewatch.operators import features as FT
from tidewatch.operators import profiling as PR
from tidewatch.operators import sampling as S
from tidewatch.operators.partitioning import spread_narrow
from tidewatch.plans.common import labelled_flows, landed_flows
from tidewatch.sources import lake as L
from tidewatch.sources.tables import read_table

SEED = 42


def flow_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, numeric columns and text column names of the raw flow table."""
    return PR.table_overview(read_table(spark, data_dir, "flow_records"))


def attack_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flows per attack category (case and surrounding spaces ignored) with shares."""
    flows = read_table(spark, data_dir, "flow_records")
    return PR.value_distribution(flows, PR.normalized_category(F.col("attack_label")), "attack_label")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack/normal balance of labelled landed flows and the positive-class weight."""
    return PR.class_balance(landed_flows(spark, data_dir).where(F.col("label").isin(0, 1)))


def missing_value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raw flow columns with the largest share of missing values."""
    return PR.missing_ratios(read_table(spark, data_dir, "flow_records"), top=10)


def derive_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight derived traffic features of every landed flow."""
    return (FT.derive_flow_features(landed_flows(spark, data_dir))
            .select("flow_id", "processing_time", *FT.DERIVED_FEATURES))


def impute_flow_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each model feature over labelled landed flows and how many gaps it fills."""
    feats = FT.model_features(spread_narrow(labelled_flows(spark, data_dir)))
    medians = FT.exact_medians(feats, MODEL_FEATURES)
    gaps = feats.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MODEL_FEATURES])
    return gaps.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(medians[c]).cast("double").alias("median"),
                 (F.lit(0).cast("bigint") if medians[c] is None else F.col(c)).alias("filled")) for c in MODEL_FEATURES])))


def profile_means(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Training means by feature from the stored profile (one small row per feature)."""
    return {r["feature"]: r["mean"] for r in
            read_table(spark, data_dir, "flow_profile").select("feature", "mean").collect()}


def serving_feature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features of landed flows built as serving builds them (mean fill, derive, zero)."""
    return FT.serving_fill(landed_flows(spark, data_dir), profile_means(spark, data_dir),
                           keep=["flow_id", "processing_time"])


def flow_training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and first 1,000 values in landing order of each model feature: the drift baseline."""
    feats = FT.model_features(spread_narrow(labelled_flows(spark, data_dir)),
                              keep=["processing_time", "flow_id"])
    return FT.training_profile(feats, ["processing_time", "flow_id"])


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.holdout_last_period(labelled_flows(spark, data_dir), "date")


def holdout_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last landing day of labelled flows is the test set; earlier days are training."""
    return _holdout(spark, data_dir).select("flow_id", "processing_time", "date", "hour", "label",
                                            "split")


def stratified_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class-preserving 20% validation set carved from the training days by a seeded hash."""
    train = _holdout(spark, data_dir).where(F.col("split") == "train").drop("split")
    return (S.stratified_split(train, "label", "flow_id", 0.2, SEED, tie_cols=["processing_time"])
            .select("flow_id", "processing_time", "label", "split"))


def _sample(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "flow_records").select("flow_id", "attack_label",
                                                               "binary_label")
    return S.sample_n(flows, "flow_id", 10000, SEED)


def sample_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 10,000 raw flows (or all) with the smallest seeded hash: the case-index pool."""
    return _sample(spark, data_dir)


def cap_flows_per_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 50 sampled flows per attack category, so rare attacks are represented."""
    sample = (_sample(spark, data_dir)
              .withColumn("attack_label", PR.normalized_category(F.col("attack_label")))
              .where(F.col("attack_label").isNotNull()))
    return (S.cap_per_group(sample, "attack_label", "flow_id", 50, SEED)
            .select("flow_id", "attack_label", "rank"))


def train_test_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each model feature on the training days against the held-out last day."""
    split = _holdout(spark, data_dir)
    feats = FT.model_features(split, keep=["split"])
    is_train = F.col("split") == "train"
    # One pass with conditional averages; the result is one row, unpivoted afterwards.
    wide = feats.agg(*[F.avg(F.when(is_train, F.col(c))).alias(f"tr_{c}") for c in MODEL_FEATURES],
                     *[F.avg(F.when(~is_train, F.col(c))).alias(f"te_{c}") for c in MODEL_FEATURES])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"tr_{c}").alias("train_mean"),
                 F.col(f"te_{c}").alias("test_mean")) for c in MODEL_FEATURES]))
    return (wide.select(rows.alias("r")).select("r.*")
            .withColumn("abs_shift", F.abs(F.col("train_mean") - F.col("test_mean"))))


def flow_lake_day(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """All hours of one landing date of the lake, the newest by default."""
    return L.read_day(read_table(spark, data_dir, "flow_lake"), day)


def latest_lake_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landing hour of the lake: the current data for monitoring."""
    return L.read_latest(read_table(spark, data_dir, "flow_lake"))


def closed_lake_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing hours with their row counts and the retraining target (second-newest hour)."""
    return L.lake_hours(read_table(spark, data_dir, "flow_lake")).select(
        "date", "hour", "rows", "is_target")


def flow_lake_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour, flows that started more than an hour before they landed."""
    return L.late_arrivals(read_table(spark, data_dir, "flow_lake"))


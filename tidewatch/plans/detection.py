"""Rule and cascade jobs over the landed flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import rules as R
from tidewatch.operators.decisions import decision_band
from tidewatch.plans.common import clamp_threshold, landed_flows, production_version
from tidewatch.sources.tables import read_table


def builtin_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed flows caught by the built-in DoS (BLOCK) and reconnaissance (ALERT) rules."""
    flows = landed_flows(spark, data_dir)
    return R.builtin_rule_hits(flows).select("flow_id", "processing_time", "matched_rules",
                                             "decision")


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled rule of the rule table tested on each landed flow."""
    rules = R.load_rules(read_table(spark, data_dir, "detection_rules"))
    flows = landed_flows(spark, data_dir)
    return R.match_rules(flows, rules).select(
        "flow_id", "processing_time", "matched_rules", "reasons", "explanations", "actions",
        "attack_hypothesis")


def rule_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed flows the rule table decides (BLOCK, ALERT) and how many go to the model."""
    rules = R.load_rules(read_table(spark, data_dir, "detection_rules"))
    flows = landed_flows(spark, data_dir)
    matched = R.match_rules(flows, rules, matched_only=False)
    verdict = F.coalesce(R.rule_verdict(F.col("actions")), F.lit("MODEL"))
    return matched.groupBy(verdict.alias("verdict")).agg(F.count(F.lit(1)).alias("rows"))


def _flow_rule_state(flows: DataFrame) -> DataFrame:
    """Per distinct flow: did any of its rows match DoS / reconnaissance, its first date and its label."""
    dos, recon = R.builtin_flags(flows)
    return (flows.groupBy("flow_id")
            .agg(F.max(dos).alias("dos"), F.max(recon).alias("recon"),
                 F.min("date").alias("first_date"), F.max("label").alias("label")))


def _latest_production_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow: the latest non-null score (by scored_at, then larger score) of the production
    flow model, with that version's clamped threshold."""
    prod = production_version(read_table(spark, data_dir, "model_versions"))
    scores = (read_table(spark, data_dir, "flow_scores")
              .where(F.col("ml_score").isNotNull())
              .select("flow_id", "model_version", "scored_at", "ml_score"))
    # The registry extract is one row here: a broadcast hash join filters the score log.
    scored = scores.join(F.broadcast(prod), scores.model_version == prod.version)
    t = clamp_threshold(F.coalesce(F.col("threshold"), F.lit(0.5)))
    return (scored.groupBy("flow_id")
            .agg(F.max(F.struct("scored_at", "ml_score")).alias("latest"),
                 F.first(t).alias("t"))
            .select("flow_id", F.col("latest.ml_score").alias("ml_score"), "t"))


def _decide(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = landed_flows(spark, data_dir)
    state = _flow_rule_state(flows)
    scores = _latest_production_scores(spark, data_dir)
    joined = state.join(scores, "flow_id", "left")
    rule_hit = F.col("dos") | F.col("recon")
    source = (F.when(rule_hit, F.lit("RULE"))
              .when(F.col("ml_score").isNotNull(), F.lit("ML"))
              .otherwise(F.lit("NONE")))
    decision = (F.when(F.col("dos"), F.lit("BLOCK"))
                .when(F.col("recon"), F.lit("ALERT"))
                .otherwise(decision_band(F.col("ml_score"), F.col("t"))))
    return joined.select(
        "flow_id", source.alias("source"), decision.alias("decision"),
        F.when(rule_hit, F.lit(None).cast("double")).otherwise(F.col("ml_score")).alias("ml_score"),
        "first_date", "label")


def decide_logged_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detection cascade per distinct landed flow: built-in rules, else the production
    model's latest logged score against its clamped threshold."""
    return _decide(spark, data_dir).drop("first_date", "label")


def daily_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per first landing day, decision source and decision."""
    return (_decide(spark, data_dir)
            .groupBy(F.col("first_date").alias("date"), "source", "decision")
            .agg(F.count(F.lit(1)).alias("flows")))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and enabled rule: how many landed flows it matched and their share of
    the day's landed flows, to find noisy or silent rules. Rules matching nothing that day are
    listed with zero."""
    rules = R.load_rules(read_table(spark, data_dir, "detection_rules"))
    flows = landed_flows(spark, data_dir)
    hits = (R.match_rules(flows, rules)
            .select("date", F.explode("matched_rules").alias("rule"))
            .groupBy("date", "rule").agg(F.count(F.lit(1)).alias("hits")))
    days = flows.groupBy("date").agg(F.count(F.lit(1)).alias("flows"))
    names = spark.createDataFrame([(r.name,) for r in R.enabled_rules(rules)], "rule string")
    # One row per day times one row per enabled rule (configuration-sized).
    grid = days.crossJoin(F.broadcast(names))
    return (grid.join(hits, ["date", "rule"], "left")
            .select("date", "rule", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    "flows", (F.coalesce("hits", F.lit(0)) / F.col("flows")).alias("share")))


def cascade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first landing day, the cascade's decisions against the true labels of its flows."""
    attack, normal = F.col("label") == 1, F.col("label") == 0
    stopped = F.coalesce(F.col("decision").isin("BLOCK", "ALERT"), F.lit(False))
    counts = (_decide(spark, data_dir).where(F.col("label").isNotNull())
              .groupBy(F.col("first_date").alias("date"))
              .agg(F.count_if(attack).alias("attacks"), F.count_if(normal).alias("normals"),
                   F.count_if(attack & stopped & (F.col("source") == "RULE")).alias("caught_by_rules"),
                   F.count_if(attack & stopped & (F.col("source") == "ML")).alias("caught_by_model"),
                   F.count_if(attack & ~stopped).alias("missed"),
                   F.count_if(attack & F.col("decision").isNull()).alias("undecided"),
                   F.count_if(normal & stopped).alias("false_alarms")))
    caught = F.col("caught_by_rules") + F.col("caught_by_model")

    def share(total: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(caught.cast("double"), total.cast("double")), F.lit(0.0))

    return counts.select("*", share(F.col("attacks")).alias("recall"),
                         share(caught + F.col("false_alarms")).alias("precision"))

"""Classifier evaluation from scored, labelled rows.

Every operator works per ``model_version`` (any grouping column list works the same way) and
reduces rows to counts first, so the heavy part is a partial/final aggregation; order-dependent
steps (precision-recall points, ROC area) run on the distinct scores through range-partitioned
running sums rather than one ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.formatting import fixed_text
from tidewatch.operators.decisions import prediction
from tidewatch.operators.ordering import running_sums


def scored_set(scores: DataFrame, lake: DataFrame) -> DataFrame:
    """Distinct score rows with a non-null score, labelled by the greatest non-null label of
    their flow in the lake; rows whose flow has no label are dropped."""
    labels = (lake.where(F.col("flow_id").isNotNull() & F.col("label").isNotNull())
              .groupBy("flow_id").agg(F.max("label").alias("label")))
    distinct_scores = scores.where(F.col("ml_score").isNotNull()).dropDuplicates()
    return distinct_scores.join(labels, "flow_id")


def score_counts(scored: DataFrame, by: list[str], score: str = "ml_score",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score."""
    return (scored.groupBy(*by, F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def precision_recall_curve(scored: DataFrame, by: list[str], score: str = "ml_score",
                           label: str = "label") -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score t, per group."""
    counts = score_counts(scored, by, score, label)
    cum = running_sums(counts, by, "threshold", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("all_pos"))
    return (cum.join(totals, by)
            .select(*by, "threshold",
                    F.col("cum_pos").cast("bigint").alias("tp"),
                    F.col("cum_neg").cast("bigint").alias("fp"),
                    F.try_divide(F.col("cum_pos").cast("double"),
                                 (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias("precision"),
                    F.when(F.col("all_pos") > 0,
                           F.col("cum_pos").cast("double") / F.col("all_pos")).alias("recall")))


def best_threshold(curve: DataFrame, by: list[str], min_recall: float,
                   clamp: tuple[float, float] | None = None, fallback: float = 0.5) -> DataFrame:
    """The highest-precision point with recall >= ``min_recall`` (ties to the lowest threshold);
    (fallback, 0) when none qualifies. ``clamped`` limits the threshold to ``clamp``."""
    ok = F.col("recall") >= F.lit(min_recall)
    best = F.max(F.when(ok, F.struct(F.col("precision"), (-F.col("threshold")).alias("neg_t"))))
    out = (curve.groupBy(*by).agg(best.alias("b"))
           .select(*by,
                   F.coalesce(-F.col("b.neg_t"), F.lit(fallback)).alias("threshold"),
                   F.coalesce(F.col("b.precision"), F.lit(0.0)).alias("precision")))
    lo, hi = clamp if clamp else (float("-inf"), float("inf"))
    clamped = F.least(F.greatest(F.col("threshold"), F.lit(lo)), F.lit(hi))
    return out.select(*by, "threshold", clamped.alias("clamped"), "precision")


def with_prediction(scored: DataFrame, thresholds: DataFrame, by: list[str],
                    default: float = 0.5, score: str = "ml_score") -> DataFrame:
    """Attach each group's threshold (``default`` if absent) and ``prediction = score > t``.

    ``thresholds`` is one small row per model version, joined by broadcast.
    """
    joined = scored.join(F.broadcast(thresholds), by, "left")
    t = F.coalesce(F.col("threshold"), F.lit(default))
    return joined.withColumn("threshold", t).withColumn("prediction", prediction(F.col(score), t))


def confusion(pred: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    return (pred.groupBy(*by, label, "prediction").agg(F.count(F.lit(1)).alias("rows")))


def confusion_wide(pred: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    """One row per group with tn, fp, fn and tp."""
    y, p = F.col(label), F.col("prediction")
    return pred.groupBy(*by).agg(
        F.count_if((y != 1) & (p == 0)).alias("tn"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def _ratio(a: Column, b: Column) -> Column:
    """a / b in doubles; 0/0 (or x/0) gives 0, as in the usual report convention."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(wide: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class 0/1: precision, recall, F1 and support."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    rows = F.array(
        F.struct(F.lit(0).alias("class"), p0.alias("precision"), r0.alias("recall"),
                 _f1(p0, r0).alias("f1"), (tn + fp).cast("bigint").alias("support")),
        F.struct(F.lit(1).alias("class"), p1.alias("precision"), r1.alias("recall"),
                 _f1(p1, r1).alias("f1"), (tp + fn).cast("bigint").alias("support")))
    return wide.select(*by, F.inline(rows))


def summary_quality(wide: DataFrame, by: list[str]) -> DataFrame:
    """Rows, accuracy, error rate, attack precision and recall, macro and weighted F1."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    acc = _ratio(tn + tp, n)
    return wide.select(
        *by, n.cast("bigint").alias("rows"), acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("error_rate"), p1.alias("precision"), r1.alias("recall"),
        ((f1_0 + f1_1) / F.lit(2.0)).alias("macro_f1"),
        _ratio(f1_0 * (tn + fp) + f1_1 * (tp + fn), n).alias("weighted_f1"))


def roc_auc(scored: DataFrame, by: list[str], score: str = "ml_score",
            label: str = "label") -> DataFrame:
    """Exact ROC area: P(score of a positive > score of a negative), ties counting one half.

    From positives and negatives per distinct score: sum of pos * (negatives below + neg / 2).
    """
    counts = score_counts(scored, by, score, label)
    cum = running_sums(counts, by, "threshold", ["neg"], descending=False, inclusive=False)
    part = F.col("pos").cast("double") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0))
    agg = cum.groupBy(*by).agg(F.sum(part).alias("s"), F.sum("pos").alias("P"),
                               F.sum("neg").alias("N"))
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                  F.col("s") / (F.col("P").cast("double") * F.col("N")))
                      .alias("auc"))


def gate_failures(recall: Column, precision: Column, latency: Column, has_champion: Column,
                  champion_recall: Column, champion_precision: Column) -> Column:
    """The promotion checks that a candidate fails, in order, as texts; an empty list lets it pass."""
    def txt(c: Column) -> Column:
        return fixed_text(c, 4, half_even=True)

    has = F.coalesce(has_champion, F.lit(False))
    return F.array_compact(F.array(
        F.when(recall < 0.95, F.concat(F.lit("Recall too low: "), txt(recall), F.lit(" < 0.95"))),
        F.when(precision < 0.70, F.concat(F.lit("Precision too low: "), txt(precision), F.lit(" < 0.70"))),
        F.when(latency > 0.5, F.concat(F.lit("Latency too high: "), txt(latency), F.lit(" > 0.5"))),
        F.when(has & (recall < champion_recall),
               F.concat(F.lit("Recall worse than production: "), txt(recall), F.lit(" < "), txt(champion_recall))),
        F.when(has & (precision + F.lit(0.02) < champion_precision),
               F.concat(F.lit("Precision dropped too much: "), txt(precision), F.lit(" < "), txt(champion_precision)))))

"""Evaluation arithmetic on counts and scores built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import evaluation as E


def test_report_from_published_confusion(spark):
    wide = spark.createDataFrame([(0, 23957, 798, 2, 2043)], "g int, tn long, fp long, fn long, tp long")
    q = E.summary_quality(wide, ["g"]).first()
    assert q.accuracy == pytest.approx(0.970149, abs=1e-6)
    assert q.precision == pytest.approx(0.719113, abs=1e-6)
    assert q.recall == pytest.approx(0.999022, abs=1e-6)
    assert q.macro_f1 == pytest.approx(0.909922, abs=1e-6)
    assert q.weighted_f1 == pytest.approx(0.972337, abs=1e-6)
    assert q.error_rate == pytest.approx(0.029851, abs=1e-6)
    f1 = {r["class"]: r.f1 for r in E.classification_report(wide, ["g"]).collect()}
    assert f1[1] == pytest.approx(0.836267, abs=1e-6)


def _scored(spark):
    rows = [(0, 0.1, 0), (0, 0.3, 1), (0, 0.4, 0), (0, 0.7, 1), (0, 0.8, 1), (0, 0.9, 1)]
    return spark.createDataFrame(rows, "g int, ml_score double, label int")


def test_auc_and_thresholds(spark):
    scored = _scored(spark)
    assert E.roc_auc(scored, ["g"]).first().auc == pytest.approx(0.875)
    curve = E.precision_recall_curve(scored, ["g"])
    flows = E.best_threshold(curve, ["g"], 0.75, clamp=(0.2, 0.6)).first()
    assert (flows.threshold, flows.clamped, flows.precision) == (0.7, 0.6, 1.0)
    pe = E.best_threshold(curve, ["g"], 0.8).first()
    assert (pe.threshold, pe.precision) == (0.3, 0.8)


def test_no_qualifying_point_falls_back(spark):
    scored = spark.createDataFrame([(0, 0.5, 0), (0, 0.6, 0)], "g int, ml_score double, label int")
    best = E.best_threshold(E.precision_recall_curve(scored, ["g"]), ["g"], 0.75).first()
    assert (best.threshold, best.precision) == (0.5, 0.0)


def test_results_survive_repartition(spark):
    scored = _scored(spark)
    one = sorted(E.precision_recall_curve(scored, ["g"]).collect())
    many = sorted(E.precision_recall_curve(scored.repartition(5), ["g"]).collect())
    assert one == many
    assert F is not None


def test_gate_failures_in_order(spark):
    rows = spark.createDataFrame([(0.9, 0.6, 0.6, True, 0.95, 0.9), (0.99, 0.8, 0.0, None, None, None)],
                                 "r double, p double, l double, has boolean, cr double, cp double")
    got = [r[0] for r in rows.select(E.gate_failures(*map(F.col, rows.columns))).collect()]
    assert got == [["Recall too low: 0.9000 < 0.95", "Precision too low: 0.6000 < 0.70",
                    "Latency too high: 0.6000 > 0.5", "Recall worse than production: 0.9000 < 0.9500",
                    "Precision dropped too much: 0.6000 < 0.9000"], []]

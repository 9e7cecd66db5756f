"""Drift tests against a baseline of 0..99 and shifted copies, and against plain computations; all values built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import drift as D

DAY = dt.date(2024, 1, 1)


def _profile(spark, **samples):
    rows = [(name, sum(v) / len(v) if v else float("nan"), [float(x) for x in v]) for name, v in samples.items()]
    return D.baselines(spark.createDataFrame(rows, "feature string, mean double, sample array<double>"))


def _tests(spark, profile, values, feature="x"):
    wide = spark.createDataFrame([(DAY, float(v)) for v in values], f"date date, {feature} double").repartition(3)
    return D.drift_tests(D.drift_cells(wide, profile, "date"), profile, "date")


@pytest.mark.parametrize("shift,rel,d,psi,votes", [
    (0, 0.0, 0.0, 0.0, 0), (10, 0.202020, 0.1, 1.622346, 2), (50, 1.010101, 0.5, 8.405621, 3),
    (1000, 20.202020, 1.0, 0.0, 2)])
def test_planted_shift(spark, shift, rel, d, psi, votes):
    tests = _tests(spark, _profile(spark, x=range(100)), range(shift, shift + 100))
    row = tests.where("feature = 'x'").first()
    assert row.rel_change == pytest.approx(rel, abs=1e-6)
    assert row.d == pytest.approx(d, abs=1e-12)
    assert row.psi == pytest.approx(psi, abs=1e-6)
    assert D.drift_votes(tests, "date").first().votes == votes


def test_small_samples_are_not_tested(spark):
    tests = _tests(spark, _profile(spark, x=range(9)), range(49))
    row = tests.where("feature = 'x'").first()
    assert (row.d, row.p_value, row.ks_drifted) == (None, 1.0, False)
    assert D.drift_votes(tests, "date").count() == 0


def test_cells_give_what_the_values_give(spark):
    """Ties, values at bin edges, one repeated sample value, and a sample without any spread."""
    rng = np.random.default_rng(1)
    samples = {"a": rng.integers(0, 12, 300) / 4, "b": [7.5] * 40, "c": rng.normal(size=200).tolist(), "d": []}
    now = {"a": rng.integers(-2, 14, 500) / 4, "b": rng.choice([7.0, 7.5, 8.0, 9.0], 500), "c": rng.normal(0.3, 1, 500),
           "d": rng.normal(size=500)}
    profile = _profile(spark, **{k: list(map(float, v)) for k, v in samples.items()})
    wide = spark.createDataFrame([(DAY, *map(float, r)) for r in zip(*now.values())], "date date, a double, b double, c double, d double")
    found = {r["feature"]: r for r in D.drift_tests(D.drift_cells(wide.repartition(4), profile, "date"), profile, "date").collect()}
    for name, values in now.items():
        row, base = found[name], np.sort(np.array(samples[name], float))
        assert row["n"] == 500 and row["current_mean"] == pytest.approx(values.mean())
        if not len(base):
            assert row["psi"] is None and row["d"] is None
            continue
        points = np.concatenate([base, values])
        gaps = np.searchsorted(base, points, "right") / len(base) - np.searchsorted(np.sort(values), points, "right") / 500
        assert row["d"] == pytest.approx(np.abs(gaps).max(), abs=1e-12)
        low, high = (base[0], base[-1]) if base[0] < base[-1] else (base[0] - 0.5, base[0] + 0.5)
        edges = np.array([low] + [low + i * ((high - low) / 10) for i in range(1, 10)] + [high])
        p, q = (np.histogram(v, edges)[0] for v in (base, values))
        assert row["out_of_range"] == 500 - q.sum()
        p, q = p / p.sum(), q / q.sum()
        assert row["psi"] == pytest.approx(((p - q) * np.log((p + 1e-8) / (q + 1e-8))).sum())


def test_cells_of_parts_add_up(spark, monkeypatch):
    """Cells counted by part, by day or handed on early give the same tests; days without values are known."""
    rng = np.random.default_rng(2)
    days = [None, *(DAY + dt.timedelta(days=i) for i in range(6))]
    rows = [(days[i % 7], None if i % 7 == 3 else float(v)) for i, v in enumerate(rng.normal(size=2100))]
    wide = spark.createDataFrame(rows, "date date, x double")
    profile = _profile(spark, x=rng.normal(size=50).tolist())

    def tests(cells):
        places = lambda r: tuple(round(v, 9) if isinstance(v, float) else v for v in r)
        return sorted(map(places, D.drift_tests(cells, profile, "date").collect()), key=str)

    whole = tests(D.drift_cells(wide, profile, "date"))
    parts = [D.drift_cells(wide.where(F.pmod(F.hash("x"), F.lit(3)) == k), profile, "date") for k in range(3)]
    merged = parts[0]
    for part in parts[1:]:
        merged = D.merge_cells(merged.unionByName(part), "date")
    monkeypatch.setattr(D, "HELD_WINDOWS", 2)
    assert whole == tests(merged) == tests(D.drift_cells(wide.coalesce(1), profile, "date"))
    assert len(whole) == 14 and sum(r[2] == 0 for r in whole) == 1


def test_score_two_of_five_is_not_drift(spark):
    tests = spark.createDataFrame([(DAY, f"f{i}", 50, i < 2, False, i < 2) for i in range(5)] + [(DAY, "few", 49, True, True, True)],
                                  "date date, feature string, n long, mean_drifted boolean, ks_drifted boolean, psi_drifted boolean")
    s = D.drift_score(tests, "date").first()
    assert s.score == pytest.approx(0.4 - 1.6e-9, abs=1e-9) and s.drift is False
    assert (s.evaluated, s.drifted) == (5, 2)
    weighted = D.drift_score(tests, "date", {"f0": 3.0}).first()
    assert weighted.score == pytest.approx(4 / 7) and weighted.drift is True


def test_p_value_is_continuous_where_its_forms_meet(spark):
    low, high = (spark.range(1).select(D.ks_pvalue(F.lit(x))).first()[0] for x in (1 - 1e-9, 1.0))
    assert math.isclose(low, high, abs_tol=1e-8)


@pytest.mark.parametrize("err,drift,expected", [(0.1, False, (False, None)), (0.03, True, (True, "drift")),
                                                (0.02, True, (False, None)), (0.2, False, (True, "error_rate"))])
def test_health_rules(spark, err, drift, expected):
    errors = spark.createDataFrame([(DAY, err)], "date date, error_rate double")
    drift_df = spark.createDataFrame([(DAY, drift)], "date date, drift boolean")
    row = D.health_verdict(errors, drift_df, "date", F.lit(3)).first()
    assert (row.rollback, row.reason) == expected and row.target == 3

"""Drift of current feature values against a training profile, and model-health verdicts.

The profile has a mean and a sample of at most some thousand values per feature. Its sample points and the edges
of ten equal-width bins cut each feature's axis into cells: one for each cut, one for each gap between two. Counts
and sums over these cells are all that the tests need, for each window (a landing date, an hour or any other key):

- mean: ``|m_train - m_now| / (|m_train| + 1e-8) > 0.2``;
- KS: two-sample Kolmogorov-Smirnov from the counts below and at each sample point, with the asymptotic
  Kolmogorov p-value, ``p < 0.05``; fewer than 10 values on a side gives (null, 1.0);
- PSI: ten equal-width bins spanning the profile sample, ``psi > 0.2``; values out of range are dropped and counted;
- votes: a feature with at least 50 current values drifts when two of the three tests agree;
- score: drifted / (evaluated + 1e-8) > 0.4.

Cells are counted where the rows are and merge by adding, over tasks, days and streamed batches alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-8
BINS = 10

#: A task hands its cells on when it holds those of so many windows.
HELD_WINDOWS = 32


@dataclass
class Baseline:
    """What the profile knows of one feature. ``sample`` is sorted; ``cuts`` are its points and the bins' edges."""

    mean: float | None
    sample: np.ndarray
    edges: np.ndarray
    cuts: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Odd numbers for values at a cut, even ones for those between two; in order of the values."""
        return np.searchsorted(self.cuts, values, "left") + np.searchsorted(self.cuts, values, "right")

    def in_bins(self, counts: np.ndarray) -> np.ndarray:
        """How many of the values counted by cell lie in each bin; the last one includes its right edge."""
        below = np.concatenate([[0], counts.cumsum()])[2 * np.searchsorted(self.cuts, self.edges) + 1]
        below[-1] += counts[2 * np.searchsorted(self.cuts, self.edges[-1]) + 1]
        return np.diff(below)

    def largest_gap(self, counts: np.ndarray) -> float:
        """The largest distance between the sample's distribution function and that of the counted values.

        Between two sample points the sample's function is flat, so the largest gap is at one of them.
        """
        points, total = np.unique(self.sample), counts.sum()
        up_to = np.concatenate([[0], counts.cumsum()])
        at = 2 * np.searchsorted(self.cuts, points) + 1
        ends = [np.abs(np.searchsorted(self.sample, points, side) / len(self.sample) - up_to[at + k] / total)
                for k, side in enumerate(("left", "right"))]
        return float(np.max(ends))


def baselines(profile: DataFrame) -> dict[str, Baseline]:
    """The profile by feature; values that are not finite are left out of a sample."""
    found = {}
    for row in profile.select("feature", "mean", "sample").collect():
        sample = np.array([v for v in row["sample"] or [] if v is not None and math.isfinite(v)], float)
        sample.sort()
        edges = np.empty(0)
        if len(sample):
            low, high = float(sample[0]), float(sample[-1])
            low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
            edges = np.array([low, *(low + i * ((high - low) / BINS) for i in range(1, BINS)), high])
        mean = row["mean"] if row["mean"] is not None and math.isfinite(row["mean"]) else None
        found[row["feature"]] = Baseline(mean, sample, edges, np.unique(np.concatenate([sample, edges])))
    return found


#: A cell of a feature in a window, with the count and the sum of its values.
CELL = "feature string, cell int, n long, total double"


def drift_cells(wide: DataFrame, profile: dict[str, Baseline], window: str) -> DataFrame:
    """Counts ``n`` and sums ``total`` of current values by ``window``, ``feature`` and ``cell``.

    ``wide`` has a column for each feature, null where there is no value. A row without feature counts the rows of
    a window, so that windows without any value are known too. Cells of several calls or tasks may repeat: add them up.
    """
    kind = dict(wide.dtypes)[window]
    features = [f for f in wide.columns if f in profile and f != window]

    def handed_on(held: dict, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        for key, (rows, sums) in held.items():
            parts = [([None], [-1], [rows], [0.0])]
            for feature, own in sums.items():
                there = np.flatnonzero(own[0])
                parts.append(([feature] * len(there), there, *own[:, there]))
            names, cells, counts, totals = (np.concatenate(p) for p in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(cells), kind), pa.array(names, pa.string()), pa.array(cells.astype(np.int32)),
                 pa.array(counts.astype(np.int64)), pa.array(totals.astype(float))], [window, "feature", "cell", "n", "total"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kind = {}, None
        for batch in batches:
            keys = batch[window].dictionary_encode("encode")
            kind, names, place = keys.dictionary.type, keys.dictionary.to_pylist(), keys.indices.to_numpy()
            for name, rows in zip(names, np.bincount(place, minlength=len(names)), strict=True):
                own = held.setdefault(name, [0, {f: np.zeros((2, 2 * len(profile[f].cuts) + 1)) for f in features}])
                own[0] += rows
            for feature in features:
                values = batch[feature].to_numpy(zero_copy_only=False)
                there = ~np.isnan(values)
                width = 2 * len(profile[feature].cuts) + 1
                at = place[there] * width + profile[feature].cells(values[there])
                for k, weights in enumerate((None, values[there])):
                    sums = np.bincount(at, weights, len(names) * width).reshape(-1, width)
                    for name, part in zip(names, sums, strict=True):
                        held[name][1][feature][k] += part
            if len(held) > HELD_WINDOWS:
                yield from handed_on(held, kind)
                held = {}
        yield from handed_on(held, kind)

    return wide.select(window, *(F.col(f).cast("double").alias(f) for f in features)).mapInArrow(
        count, f"`{window}` {dict(wide.dtypes)[window]}, {CELL}")


def merge_cells(cells: DataFrame, window: str) -> DataFrame:
    """One row for each cell of a window and feature."""
    return cells.groupBy(window, "feature", "cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _measure(base: Baseline, counts: np.ndarray, total: float) -> tuple:
    """Size, mean, largest gap, stability index and number of values out of range, from counts by cell."""
    n = int(counts.sum())
    if not len(base.sample):
        return n, total / n if n else None, None, None, None
    now, before = base.in_bins(counts), base.in_bins(np.bincount(base.cells(base.sample), minlength=len(counts)))
    psi = 0.0
    if now.sum():
        p, q = before / before.sum(), now / now.sum()
        psi = float(((p - q) * np.log((p + EPS) / (q + EPS))).sum())
    return n, total / n if n else None, base.largest_gap(counts) if n else None, psi, n - int(now.sum())


def drift_tests(cells: DataFrame, profile: dict[str, Baseline], window: str, max_change: float = 0.2,
                alpha: float = 0.05, min_values: int = 10, max_psi: float = 0.2) -> DataFrame:
    """The three tests of every feature of the profile in every window, one row each, and one without feature.

    ``n`` is the number of current values, or of the window's rows in the row without feature. ``rel_change`` is null without any or without a finite training mean,
    ``d`` is null if either side has fewer than ``min_values``, ``psi`` and ``out_of_range`` without a sample.
    ``mean_drifted``, ``ks_drifted`` and ``psi_drifted`` are false where a test can't be made.
    """
    schema = pa.schema([("feature", pa.string()), ("n", pa.int64()), ("current_mean", pa.float64()), ("gap", pa.float64()),
                        ("psi", pa.float64()), ("out_of_range", pa.int64()), ("train_mean", pa.float64()), ("base_n", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch["cells"].slice(row, 1).flatten()
                name, cell, n, total = (own.field(k) for k in range(4))
                name, cell, n, total = name.to_numpy(False), cell.to_numpy(), n.to_numpy(), total.to_numpy()
                found = [(None, int(n[cell < 0].sum()), *[None] * 6)]
                for feature, base in profile.items():
                    at = name == feature
                    counts = np.bincount(cell[at], n[at], 2 * len(base.cuts) + 1).astype(np.int64)
                    found.append((feature, *_measure(base, counts, float(total[at].sum())), base.mean, len(base.sample)))
                measures = [pa.array(values, field.type) for values, field in zip(zip(*found, strict=True), schema, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.repeat(batch[window][row], len(found)), *measures], [window, *schema.names])

    # A window has some thousand cells for each feature at most, however many rows it has.
    gathered = merge_cells(cells, window).groupBy(window).agg(
        F.collect_list(F.struct("feature", "cell", "n", "total")).alias("cells"))
    found = gathered.mapInArrow(measure, f"`{window}` {dict(cells.dtypes)[window]}, feature string, n long, current_mean double, "
                                         "gap double, psi double, out_of_range long, train_mean double, base_n long")
    change = F.abs(F.col("train_mean") - F.col("current_mean")) / (F.abs("train_mean") + F.lit(EPS))
    enough = (F.col("base_n") >= min_values) & (F.col("n") >= min_values)
    scale = F.sqrt(F.col("base_n") * F.col("n") / (F.col("base_n") + F.col("n")))
    return (found.withColumns({"rel_change": change, "d": F.when(enough, F.col("gap"))})
            .withColumn("p_value", F.when(enough, ks_pvalue(F.col("d") * scale)).otherwise(1.0))
            .withColumns({"mean_drifted": F.coalesce(F.col("rel_change") > max_change, F.lit(False)),
                          "ks_drifted": F.col("p_value") < alpha,
                          "psi_drifted": F.coalesce(F.col("psi") > max_psi, F.lit(False))})
            .drop("gap", "train_mean", "base_n"))


def ks_pvalue(lam: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov p-value ``Q(lambda)``, limited to [0, 1].

    ``2 * sum (-1)^(k-1) exp(-2 k^2 lambda^2)`` converges fast for lambda >= 1; below that the
    equivalent theta-function form ``1 - sqrt(2 pi) / lambda * sum exp(-(2k-1)^2 pi^2 / (8 lambda^2))``
    is used, so both branches give the same function to double precision.
    """
    ks = F.sequence(F.lit(1), F.lit(terms))
    alt = F.lit(2.0) * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam))
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-(F.lit(2.0) * k - 1) * (F.lit(2.0) * k - 1)
                                   * F.lit(math.pi ** 2) / (F.lit(8.0) * lam * lam)))
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.0, theta).otherwise(alt)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def _votes() -> Column:
    return sum((F.col(f"{test}_drifted").cast("int") for test in ("mean", "ks", "psi")), F.lit(0))


def drift_votes(tests: DataFrame, window: str, min_values: int = 50) -> DataFrame:
    """Number of agreeing tests and the 2-of-3 verdict of each feature with enough current values."""
    return (tests.where(F.col("feature").isNotNull() & (F.col("n") >= min_values))
            .select(window, "feature", _votes().alias("votes"), (_votes() >= 2).alias("drifted")))


def drift_score(tests: DataFrame, window: str, weights: dict[str, float] | None = None, min_values: int = 50,
                threshold: float = 0.4) -> DataFrame:
    """Weighted share of drifting features of every window, among those with enough values.

    ``weights`` may hold the features' importances; a feature without one weighs 1.
    """
    weight = F.lit(1.0)
    if weights:
        known = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
        weight = F.coalesce(F.try_element_at(known, F.col("feature")), weight)
    evaluated = F.col("feature").isNotNull() & (F.col("n") >= min_values)
    drifted = evaluated & (_votes() >= 2)
    counts = tests.groupBy(window).agg(
        F.count_if(evaluated).cast("int").alias("evaluated"), F.count_if(drifted).cast("int").alias("drifted"),
        (F.sum(F.when(drifted, weight).otherwise(0.0)) / (F.sum(F.when(evaluated, weight).otherwise(0.0)) + EPS)).alias("score"))
    return counts.withColumn("drift", F.col("score") > threshold)


def health_verdict(errors: DataFrame, drift: DataFrame, window: str, target: Column,
                   high: float = 0.1, moderate: float = 0.02) -> DataFrame:
    """Advise rollback at error rate > 0.1, or > 0.02 during drift; ``target`` is a literal or
    column naming the version to roll back to."""
    j = drift.select(window, "drift").join(errors, window, "left")
    e = F.coalesce(F.col("error_rate"), F.lit(0.0))
    d = F.coalesce(F.col("drift"), F.lit(False))
    rollback = (e > high) | (d & (e > moderate))
    reason = F.when(e > high, F.lit("error_rate")).when(d & (e > moderate), F.lit("drift"))
    return j.select(window, e.alias("error_rate"), d.alias("drift"), rollback.alias("rollback"),
                    reason.alias("reason"), target.alias("target"))

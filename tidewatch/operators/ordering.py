"""Order-dependent computations without a single-partition window.

A window ordered over a whole table (or over a group as large as the table, such as one class)
runs in one task. These helpers cut the ordering key into ranges, total each range with an
ordinary partial/final aggregation, turn the small table of range totals into offsets, and run the
window only inside each range, so every task sees one range of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = 1024  # a power of two: a row's gap between quantiles is found by halving
ROWS_PER_RANGE = 1_000_000


def _range_index(df: DataFrame, groups: list[str], key: str, rows_per_range: int,
                 descending: bool = False) -> DataFrame:
    """Attach ``_rng``: ranges of ``key`` within its group that hold about equally many rows.

    Groups of up to ``rows_per_range`` rows stay whole. Others are cut at approximate quantiles, which
    follow any distribution, and each gap between two of them evenly into as many ranges as its rows need.
    """
    t = F.col(key).cast("double")
    bounds = df.groupBy(*groups).agg(
        F.percentile_approx(t, [i / QUANTILES for i in range(QUANTILES + 1)], 10 * QUANTILES).alias("_cuts"),
        F.count(F.lit(1)).alias("_size"))
    bounds = bounds.withColumn("_parts", F.ceil(F.col("_size") / (QUANTILES * rows_per_range)))
    joined = df.join(bounds, groups) if groups else df.crossJoin(F.broadcast(bounds))
    halves = F.array(*[F.lit(QUANTILES >> i) for i in range(1, QUANTILES.bit_length())])
    gap = F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step) <= t, at + step)
                      .otherwise(at))
    low, high = F.get("_cuts", F.col("_gap")), F.get("_cuts", F.col("_gap") + 1)
    part = F.floor(F.coalesce(F.try_divide(t - low, high - low), F.lit(0.0)) * F.col("_parts"))
    index = F.col("_gap") * F.col("_parts") + F.greatest(F.lit(0), F.least(part, F.col("_parts") - 1))
    return (joined.withColumn("_gap", F.when(F.col("_size") > rows_per_range, gap))
            .withColumn("_rng", F.coalesce(-index if descending else index, F.lit(0)))
            .drop("_cuts", "_size", "_parts", "_gap"))


def running_sums(df: DataFrame, groups: list[str], key: str, values: list[str],
                 descending: bool = False, inclusive: bool = True,
                 rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per group, running totals of ``values`` in ``key`` order (rows should be distinct keys).

    Adds ``cum_<value>`` columns: the sum over rows whose key comes before (and, if
    ``inclusive``, equal to) the row's key. ``groups`` is the list of group columns.
    """
    ranged = _range_index(df, groups, key, rows_per_range, descending)
    totals = ranged.groupBy(*groups, "_rng").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_off = Window.partitionBy(*groups).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_rng",
                            *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}")
                              for v in values])
    order = F.col(key).desc() if descending else F.col(key).asc()
    frame = (Window.partitionBy(*groups, "_rng").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    out = ranged.join(offsets, [*groups, "_rng"])
    for v in values:
        within = F.coalesce(F.sum(v).over(frame), F.lit(0))
        out = out.withColumn(f"cum_{v}", (within + F.col(f"_o_{v}")))
    return out.drop("_rng", *[f"_o_{v}" for v in values])


def row_positions(df: DataFrame, groups: list[str], order_cols: list[str],
                  range_key: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order.

    ``range_key`` must be the first of ``order_cols`` and numeric: ranges are cut on it, row
    counts per range give offsets, and row_number runs only inside a range.
    """
    assert order_cols[0] == range_key
    ranged = _range_index(df, groups, range_key, rows_per_range)
    counts = ranged.groupBy(*groups, "_rng").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*groups).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_rng",
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*groups, "_rng").orderBy(*order_cols)
    return (ranged.join(offsets, [*groups, "_rng"])
            .withColumn("position", (F.row_number().over(w) - 1 + F.col("_off")).cast("bigint"))
            .drop("_rng", "_off"))


def smallest_k(df: DataFrame, groups: list[str], key: str, tie_cols: list[str], k: Column,
               flag: str = "selected", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Flag, per group, the ``k`` rows with the smallest ``key`` (ties by ``tie_cols``).

    ``k`` is a column evaluated per group (for example a quota from a group count joined in).
    Only the one range per group that straddles the cut is ranked row by row.
    """
    ranged = _range_index(df, groups, key, rows_per_range)
    counts = ranged.groupBy(*groups, "_rng").agg(F.count(F.lit(1)).alias("_n"), F.first(k).alias("__k"))
    w_off = Window.partitionBy(*groups).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_rng", "_n", "__k",
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    joined = ranged.join(offsets, [*groups, "_rng"])
    inside = F.col("_off") + F.col("_n") <= F.col("__k")
    outside = F.col("_off") >= F.col("__k")
    w = Window.partitionBy(*groups, "_rng").orderBy(key, *tie_cols)
    # Rows of ranges wholly inside or outside the cut need no ranking; only the straddling one does.
    decided = joined.where(inside | outside).withColumn(flag, inside)
    straddle = (joined.where(~(inside | outside))
                .withColumn(flag, F.row_number().over(w) + F.col("_off") <= F.col("__k")))
    return decided.unionByName(straddle).drop("_rng", "_n", "__k", "_off")

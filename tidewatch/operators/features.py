"""Model features of flows: derivation, long form, exact medians, serving fill, profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.features import derived_feature_columns
from tidewatch.functions.numeric import finite_or_null
from tidewatch.functions.schema import BASE_FEATURES, DERIVED_FEATURES, MODEL_FEATURES
from tidewatch.operators.ordering import running_sums

#: How far, as a share of the rows, a median's bracket reaches to either side, and the accuracy of its ends,
#: whose ranks are off by at most a share of 1 / MEDIAN_ACCURACY.
MEDIAN_ROOM = 0.002
MEDIAN_ACCURACY = 2000


def derive_flow_features(df: DataFrame) -> DataFrame:
    """Append the eight derived features (NaN and infinities in the inputs count as null)."""
    return df.withColumns({k: finite_or_null(v) for k, v in derived_feature_columns().items()})


def model_features(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 48 model features as finite doubles (NaN and ±inf as null), plus ``keep`` columns."""
    base = {c: finite_or_null(c) for c in BASE_FEATURES}
    derived = {k: finite_or_null(v) for k, v in derived_feature_columns().items()}
    return df.select(*keep, *[v.alias(k) for k, v in base.items()],
                     *[v.alias(k) for k, v in derived.items()])


def to_long(df: DataFrame, features: list[str], keep: list[str] | tuple[str, ...] = (),
            drop_nulls: bool = True) -> DataFrame:
    """(keep..., feature, value) rows, one per feature of each input row."""
    long = df.unpivot(list(keep), features, "feature", "value") if keep else \
        df.unpivot([], features, "feature", "value")
    return long.where(F.col("value").isNotNull()) if drop_nulls else long


def exact_medians(df: DataFrame, features: list[str], room: float = MEDIAN_ROOM) -> dict[str, float | None]:
    """The exact median of each feature's non-null values (mean of the middle two for an even count), or None.

    Approximate quantiles ``room`` below and above the middle bracket each median. Only values in the bracket are
    told apart; those beyond it are counted together, so each task sends two rows for them. Running counts over
    the rest find the middle ranks. A feature whose middle lies outside its bracket is searched again in a wider one.
    ``df`` is read twice.
    """
    values = {c: F.col(c).cast("double") for c in features}
    levels = [max(0.0, 0.5 - room), min(1.0, 0.5 + room)]
    found = df.agg(*[F.percentile_approx(v, levels, MEDIAN_ACCURACY).alias(c) for c, v in values.items()]).first()
    brackets = {c: found[c] for c in features if found[c] is not None}
    medians: dict[str, float | None] = dict.fromkeys(features)
    if not brackets:
        return medians
    beyond = {c: (math.nextafter(low, -math.inf), math.nextafter(high, math.inf)) for c, (low, high) in brackets.items()}
    clamped = df.select(*[F.when(values[c] < low, beyond[c][0]).when(values[c] > high, beyond[c][1])
                          .otherwise(values[c]).alias(c) for c, (low, high) in brackets.items()])
    counts = to_long(clamped, list(brackets)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    n = counts.groupBy("feature").agg(F.sum("c").alias("n"))
    running = running_sums(counts, ["feature"], "value", ["c"]).join(n, "feature")
    middle = running.groupBy("feature").agg(
        F.min(F.when(F.col("cum_c") * 2 >= F.col("n"), F.col("value"))).alias("lower"),
        F.min(F.when(F.col("cum_c") * 2 > F.col("n"), F.col("value"))).alias("upper"))
    missed = []
    for feature, lower, upper in middle.collect():
        if room < 0.5 and (lower == beyond[feature][0] or upper == beyond[feature][1]):
            missed.append(feature)
        else:
            medians[feature] = (lower + upper) / 2.0
    return medians | (exact_medians(df, missed, room * 16) if missed else {})


def with_columns_for(df: DataFrame, features: list[str]) -> DataFrame:
    """``df`` with a null column for each feature that it lacks."""
    return df.withColumns({c: F.lit(None).cast("double") for c in features if c not in df.columns})


def serving_fill(df: DataFrame, means: dict[str, float], keep: list[str]) -> DataFrame:
    """Model-ready features as serving builds them, row by row.

    1. a null or NaN base feature takes the training mean when that mean is finite (an infinite
       value is not filled); 2. the derived features are computed; 3. NaN and infinities become
       null; 4. remaining nulls become 0. No statistic of the batch is used. An absent column counts
       as null in every row.
    """
    df = with_columns_for(df, BASE_FEATURES)
    filled: dict[str, Column] = {}
    for c in BASE_FEATURES:
        x = F.col(c).cast("double")
        m = means.get(c)
        if m is not None and m == m and abs(m) != float("inf"):
            x = F.when(x.isNull() | F.isnan(x), F.lit(float(m))).otherwise(x)
        filled[c] = x
    derived = derived_feature_columns(lambda name: filled[name])
    out = {**filled, **derived}
    return df.select(*keep, *[F.coalesce(finite_or_null(out[c]), F.lit(0.0)).alias(c)
                              for c in MODEL_FEATURES])


def training_profile(df: DataFrame, order: list[str], features: list[str] = MODEL_FEATURES,
                     n: int = 1000) -> DataFrame:
    """Per feature: mean of its non-null values and its first ``n`` non-null values in order.

    ``order`` begins with a timestamp. One pass totals every hour; the totals give the means and the hour in which
    each feature has its ``n`` values together. The sample then reads only the rows up to that hour, which the
    scan can skip by their time. Rows without a time come first.
    """
    time, hour = F.col(order[0]), F.floor(F.unix_seconds(order[0]) / 3600)
    hourly = df.groupBy(hour.alias("hour")).agg(*[F.struct(F.count(c).alias("n"), F.sum(c).alias("s")).alias(c) for c in features])
    totals = hourly.select("hour", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), f"{c}.n", f"{c}.s") for c in features])))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("feature").orderBy("hour")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = (totals.where("n > 0").withColumn("earlier", earlier).groupBy("feature")
              .agg((F.sum("s") / F.sum("n")).alias("mean"), F.max(F.when(F.col("earlier") < n, F.col("hour"))).alias("last")))
    found = {r["feature"]: (r["mean"], r["last"]) for r in needed.collect()}

    def until(last: int | None) -> Column:
        return time.isNull() if last is None else time.isNull() | (time < F.timestamp_seconds(F.lit((last + 1) * 3600)))

    lasts = {c: found[c][1] if c in found else None for c in features}
    first_rows = df.where(until(max((h for h in lasts.values() if h is not None), default=None)))
    long = to_long(first_rows.select(*order, *[F.when(until(lasts[c]), F.col(c)).alias(c) for c in features]), features, keep=order)
    w = Window.partitionBy("feature").orderBy(*order)
    first = (long.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
             .groupBy("feature")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.col("value")))).alias("_s"))
             .select("feature", F.transform("_s", lambda s: s["value"]).alias("sample")))
    means = df.sparkSession.createDataFrame([(c, found[c][0] if c in found else None) for c in features],
                                            "feature string, mean double")
    return means.join(first, "feature", "left").select(
        "feature", "mean", F.coalesce("sample", F.array().cast("array<double>")).alias("sample"))


__all__ = ["derive_flow_features", "model_features", "to_long", "exact_medians", "serving_fill",
           "training_profile", "BASE_FEATURES", "DERIVED_FEATURES", "MODEL_FEATURES"]

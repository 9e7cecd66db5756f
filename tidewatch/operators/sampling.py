"""Splits and samples that depend only on row content (seeded hashes and orders), never on
partitioning, so reruns and recomputed tasks choose the same rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.hashing import portable_hash
from tidewatch.operators.ordering import smallest_k
from tidewatch.session import stored

HASH_VALUES = 16 ** 15  # the seeded hash has 15 hex digits


def holdout_last_period(df: DataFrame, period: str = "date") -> DataFrame:
    """``split`` is 'test' for the greatest period and 'train' before it; needs two periods."""
    stats = df.agg(F.max(period).alias("_last"), F.count_distinct(period).alias("_n")).first()
    if stats is None or stats["_n"] is None or stats["_n"] < 2:
        raise ValueError(f"hold-out needs at least two {period} values, found "
                         f"{0 if stats is None else stats['_n']}")
    last = stats["_last"]
    return df.withColumn("split", F.when(F.col(period) == F.lit(last), F.lit("test"))
                         .otherwise(F.lit("train")))


def stratified_split(df: DataFrame, label: str, key: str, fraction: float = 0.2, seed: int = 42,
                     tie_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per class, the round(fraction * n) rows with the smallest seeded hash of ``key`` become
    'validation' (ties by ``tie_cols``); the rest stay 'train'."""
    hashed = df.withColumn("_h", portable_hash(key, seed))
    quota = (hashed.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
             .select(label, F.round(F.lit(fraction) * F.col("_nc")).cast("bigint").alias("_quota")))
    # One row per class: broadcast.
    with_quota = hashed.join(F.broadcast(quota), label)
    flagged = smallest_k(with_quota, [label], "_h", list(tie_cols), F.col("_quota"), "_val")
    return (flagged.withColumn("split", F.when(F.col("_val"), F.lit("validation"))
                               .otherwise(F.lit("train")))
            .drop("_h", "_quota", "_val"))


def sample_n(df: DataFrame, key: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows with the smallest seeded hash of ``key``.

    Hashes are uniform, so about 2n rows lie below a bound that follows from the row count. Only these
    are sorted. Should repeated keys leave fewer than n there, all rows are.
    """
    hashed = df.withColumn("_h", portable_hash(key, seed))
    rows = df.count()
    if rows > 2 * n:
        low = hashed.where(F.col("_h") < F.lit(HASH_VALUES * 2 * n // rows))
        if low.count() >= n:
            hashed = low
    return hashed.orderBy("_h").limit(n).drop("_h")


def cap_per_group(df: DataFrame, group: Column | str, key: str, cap: int = 50, seed: int = 42,
                  rank_col: str = "rank") -> DataFrame:
    """At most ``cap`` rows per group, those with the smallest seeded hash, ranked from 1."""
    g = F.col(group) if isinstance(group, str) else group
    w = Window.partitionBy(g).orderBy(portable_hash(key, seed))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= cap)


def weighted_sample(df: DataFrame, strata: list[str], key: str, most_rows: int, seed: int = 42,
                    weight_col: str = "sample_weight") -> DataFrame:
    """At most about ``most_rows`` rows, with a weight that makes each stand for those of its kind left out.

    Rows of a kind (equal ``strata``, say day and label) stay if the seeded hash of ``key`` is below a threshold. Rare
    kinds stay whole, and the others share what is left evenly. A table within the bound stays as it is, with weight 1.
    Strata must be few, as their counts are collected; each may be null.
    """
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_size")).collect()
    if sum(r["_size"] for r in sizes) <= most_rows:
        return df.withColumn(weight_col, F.lit(1.0))
    # A hash lets through a few rows more or less than its threshold says, so aim four deviations lower.
    left, share = max(1.0, most_rows - 4 * most_rows ** 0.5), 0.0
    for place, size in enumerate(sorted(r["_size"] for r in sizes)):
        share = left / (len(sizes) - place)
        if size > share:
            break
        left -= size
    schema = df.select(*[F.col(c).alias(f"_s_{c}") for c in strata]).schema.add("_rate", "double")
    rates = df.sparkSession.createDataFrame([(*r[:-1], min(1.0, share / r["_size"])) for r in sizes], schema)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in strata])
    return (df.join(F.broadcast(rates), same).where(portable_hash(key, seed) < F.col("_rate") * HASH_VALUES)
            .withColumn(weight_col, 1 / F.col("_rate")).drop("_rate", *[f"_s_{c}" for c in strata]))


def file_positions(df: DataFrame, file_col: str, line_col: str) -> DataFrame:
    """0-based position of each row in (file, line) order across all files.

    Line counts per file are cut into ranges of file names. The ranges' totals, one row for each shuffle partition,
    give every range its offset, and running sums within a range give that of each file. row_number runs within a
    file only. The ranges are stored, since both steps must see the same ones.
    """
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    per_file = stored(per_file.repartitionByRange(file_col).withColumn("_range", F.spark_partition_id()), "file-ranges")

    def before(*keys: str) -> Column:
        every = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(every), F.lit(0))

    ranges = per_file.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", before("_range").alias("_start"))
    offsets = per_file.withColumn("_off", before("_range", file_col)).join(F.broadcast(ranges), "_range").select(
        F.col(file_col).alias("_file"), (F.col("_start") + F.col("_off")).alias("_off"))
    w = Window.partitionBy(file_col).orderBy(line_col)
    return (df.join(offsets, F.col(file_col).eqNullSafe(F.col("_file")))
            .withColumn("position", (F.row_number().over(w) - 1 + F.col("_off")).cast("bigint"))
            .drop("_off", "_file"))


def ordered_split(df: DataFrame, file_col: str, line_col: str,
                  cuts: tuple[float, float] = (0.7, 0.85)) -> DataFrame:
    """Train / validation / test by position in (file, line) order: the first floor(n * 0.7)
    rows are train, up to floor(n * 0.85) validation, the rest test (double arithmetic)."""
    n = df.count()
    a, b = int(n * cuts[0]), int(n * cuts[1])
    pos = file_positions(df, file_col, line_col)
    return (pos.withColumn("split", F.when(F.col("position") < a, F.lit("train"))
                           .when(F.col("position") < b, F.lit("validation"))
                           .otherwise(F.lit("test")))
            .drop("position"))


def undersample(df: DataFrame, label: str, key: Column, tie_cols: list[str]) -> DataFrame:
    """Keep every row of the smaller class and, of the larger, as many rows with the smallest
    ``key`` (ties by ``tie_cols``). Equal counts keep everything."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return df
    (small, m), (large, _) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))[:2]
    keyed = df.withColumn("_ukey", key)
    big = keyed.where(F.col(label) == large).withColumn("_quota", F.lit(m).cast("bigint"))
    kept = smallest_k(big, [], "_ukey", tie_cols, F.col("_quota"), "_keep")
    return (keyed.where(F.col(label) != large)
            .unionByName(kept.where(F.col("_keep")).drop("_quota", "_keep"))
            .drop("_ukey"))

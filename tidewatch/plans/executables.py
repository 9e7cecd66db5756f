"""Executable (PE) feature jobs: labelled lines, flattening, splits, fills, profiles."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.hashing import portable_hash
from tidewatch.functions.numeric import finite_or_null
from tidewatch.operators import features as FT
from tidewatch.operators import profiling as PR
from tidewatch.operators import sampling as S
from tidewatch.sources import executables as X
from tidewatch.sources.tables import read_table

LINES_PER_FILE = 25_000
KEY = ["source_file", "line_no"]
SEED = 42


def labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25,000 lines of each file (counted before any filter), labels 0 and 1 only."""
    return X.keep_labeled(X.first_lines(read_table(spark, data_dir, "pe_records"), LINES_PER_FILE))


def pe_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled executable records among the first lines of each file."""
    return labeled_lines(spark, data_dir).select("source_file", "line_no", "sha256", "label")


def flat_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.flatten_records(labeled_lines(spark, data_dir), keep=[*KEY, "label"])


def flatten_pe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric leaves of general, header and section as flat columns named by their path."""
    return flat_labeled(spark, data_dir)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ordered_split(labeled_lines(spark, data_dir), "source_file", "line_no")


def pe_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 train, validation and test split by position in the files."""
    return _split(spark, data_dir).select(*KEY, "sha256", "label", "split")


def _flat_split(spark: SparkSession, data_dir: str):
    split = _split(spark, data_dir)
    flat = X.flatten_records(split, keep=[*KEY, "label", "split", "sha256"])
    names = X.flat_feature_names(split)
    return flat.select(*KEY, "label", "split", "sha256",
                       *[finite_or_null(F.col(n)).alias(n) for n in names]), names


def train_medians(flat: DataFrame, names: list[str]) -> dict[str, float]:
    """Each feature's median over the train split; 0 when a feature has no train value."""
    medians = FT.exact_medians(flat.where(F.col("split") == "train"), names)
    return {c: 0.0 if m is None else m for c, m in medians.items()}


def pe_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split medians and how many missing values they fill in each split."""
    flat, names = _flat_split(spark, data_dir)
    medians, splits = train_medians(flat, names), ("train", "validation", "test")
    miss = flat.agg(*[F.count_if(F.col(n).isNull() & (F.col("split") == s)).alias(f"{n}|{s}") for n in names for s in splits])
    return miss.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(medians[n]).alias("median"),
                 *[F.col(f"`{n}|{s}`").alias(f"filled_{s}") for s in splits]) for n in names])))


def standardized_wide(spark: SparkSession, data_dir: str):
    """Median-filled features z-scored with the train split's mean and population deviation."""
    flat, names = _flat_split(spark, data_dir)
    med = train_medians(flat, names)
    filled = flat.select(*KEY, "label", "split", "sha256",
                         *[F.coalesce(F.col(n).cast("double"), F.lit(float(med[n]))).alias(n)
                           for n in names])
    stats = filled.where(F.col("split") == "train").agg(
        *[F.avg(n).alias(f"m_{n}") for n in names], *[F.stddev_pop(n).alias(f"s_{n}") for n in names])
    zs = []
    for n in names:
        m, s = F.coalesce(F.col(f"m_{n}"), F.lit(0.0)), F.coalesce(F.col(f"s_{n}"), F.lit(0.0))
        zs.append(F.when(s == 0, F.col(n) - m).otherwise((F.col(n) - m) / s).alias(n))
    # The statistics are one row: a broadcast cross join attaches them to every line.
    return filled.crossJoin(F.broadcast(stats)).select(*KEY, "label", "split", "sha256", *zs), names


def standardize_pe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form (line, feature, split, z) of the standardised executable features."""
    wide, names = standardized_wide(spark, data_dir)
    return (FT.to_long(wide, names, keep=[*KEY, "split"], drop_nulls=False)
            .select(*KEY, "feature", "split", F.col("value").alias("z")))


def undersampled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = X.keep_labeled(read_table(spark, data_dir, "pe_records")).select(*KEY, "sha256", "label")
    return S.undersample(rows, "label", portable_hash("sha256", SEED), KEY)


def undersample_pe_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classes cut to the size of the smaller one by a seeded hash of sha256."""
    return undersampled(spark, data_dir)


def _log_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    pe = read_table(spark, data_dir, "pe_records")
    return (pe.where(F.col("label").isin(0, 1) & (F.col("general.size") > 0))
            .select("label", F.log10(F.col("general.size").cast("double")).alias("x")))


def pe_size_histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Executables per class over 50 shared, equal-width bins of log10 file size."""
    xs = _log_sizes(spark, data_dir)
    rng = xs.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    step = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    def edge(i):
        return F.col("mn") + F.lit(float(i)) * step
    inner = F.array(*[edge(i) for i in range(1, bins)])
    b = F.aggregate(inner, F.lit(0), lambda acc, e: acc + F.when(F.col("x") >= e, 1).otherwise(0))
    binned = (xs.crossJoin(F.broadcast(rng))
              .withColumn("bin", F.when(F.col("mn") == F.col("mx"), F.lit(0)).otherwise(b)))
    counts = binned.groupBy("label", "bin", "mn", "mx").agg(F.count(F.lit(1)).alias("rows"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn")).otherwise(F.col("mn") + F.col("bin") * step)
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx")).when(F.col("bin") == bins - 1, F.col("mx")) \
        .otherwise(F.col("mn") + (F.col("bin") + 1) * step)
    return counts.select("label", F.col("bin").cast("int").alias("bin"), lo.alias("lo"),
                         hi.alias("hi"), "rows")


def pe_density_by_class(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of log10 size per class (Scott bandwidth), scaled by class share."""
    xs = _log_sizes(spark, data_dir)
    rng = xs.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("n"))
    cls = xs.groupBy("label").agg(F.count(F.lit(1)).alias("nc"), F.stddev_samp("x").alias("sc"))
    cls = cls.where((F.col("nc") >= 2) & (F.col("sc") > 0)).withColumn(
        "h", F.col("sc") * F.pow(F.col("nc").cast("double"), F.lit(-0.2)))
    step = (F.col("mx") - F.col("mn")) / F.lit(float(points - 1))
    # Each value contributes to every point of the fixed grid: explode the grid indices per row
    # (a bounded expansion by the grid size) and sum the kernels per (class, grid point).
    idx = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    expanded = (xs.join(F.broadcast(cls), "label").crossJoin(F.broadcast(rng))
                .select("label", "x", "nc", "h", "n", "mn", "mx", idx))
    g = F.when(F.col("grid_index") == points - 1, F.col("mx")).otherwise(
        F.col("mn") + F.col("grid_index") * step)
    u = (g - F.col("x")) / F.col("h")
    phi = F.exp(F.lit(-0.5) * u * u) / F.lit(math.sqrt(2 * math.pi))
    dens = (expanded.withColumn("g", g).withColumn("phi", phi)
            .groupBy("label", "grid_index", "g", "nc", "h", "n")
            .agg(F.sum("phi").alias("k")))
    return dens.select("label", "grid_index", F.col("g").alias("x"),
                       (F.col("nc") / F.col("n") / (F.col("nc") * F.col("h")) * F.col("k")).alias("density"))


def pe_correlation_screen(spark: SparkSession, data_dir: str, min_sum: float = 1.5) -> DataFrame:
    """Absolute Pearson pairs among flattened features whose absolute correlations sum above 1.5."""
    flat = flat_labeled(spark, data_dir)
    names = [n for n in flat.columns if n not in (*KEY, "label")]
    z = flat.select(*[F.coalesce(finite_or_null(F.col(n)), F.lit(0.0)).alias(n) for n in names])
    # MLlib's Pearson matrix: one distributed tree aggregation of the co-moments; the k x k
    # result is the only thing that reaches the driver. Constant columns give NaN (undefined).
    vec = VectorAssembler(inputCols=names, outputCol="_v").transform(z).select("_v")
    mat = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    var = {n: (0.0 if math.isnan(mat[i][i]) else 1.0) for i, n in enumerate(names)}
    r = {}
    for i, a in enumerate(names):
        for j in range(i + 1, len(names)):
            v = mat[i][j]
            if not math.isnan(v) and var[a] > 0 and var[names[j]] > 0:
                r[(a, names[j])] = max(-1.0, min(1.0, float(v)))
    total = {n: (1.0 if var[n] and var[n] > 0 else 0.0) for n in names}
    for (a, b), v in r.items():
        total[a] += abs(v)
        total[b] += abs(v)
    kept = {n for n in names if total[n] > min_sum}
    out = [(min(a, b), max(a, b), abs(v)) for (a, b), v in r.items() if a in kept and b in kept]
    return spark.createDataFrame(out, "feature_a string, feature_b string, abs_corr double")


def pe_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per raw label value (unlabelled and missing included) with shares."""
    return PR.value_distribution(read_table(spark, data_dir, "pe_records"), F.col("label"), "label")

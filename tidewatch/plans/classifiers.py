"""Executable classifier comparison, nearest-neighbour labelling and permutation importance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.hashing import portable_hash
from tidewatch.functions.numeric import finite_or_null
from tidewatch.operators import evaluation as E
from tidewatch.operators import models as M
from tidewatch.operators import neighbors as NB
from tidewatch.operators import sampling as S
from tidewatch.operators.ordering import row_positions, smallest_k
from tidewatch.operators.sampling import file_positions
from tidewatch.plans import executables as PE
from tidewatch.plans import models as PM
from tidewatch.session import shared_dir
from tidewatch.sources import executables as X
from tidewatch.sources.tables import read_table

SEED = 42
COMPARED_ROOTS = ("general", "header", "section", "strings")
RFF_COMPONENTS = 256


def comparison_split(spark: SparkSession, data_dir: str):
    """All labelled executable records: a fifth for testing, the rest balanced for training.

    Records are ordered by a seeded hash: the first fifth (rounded up) is the test set as it is, and the
    larger class of the rest keeps its first rows. Features are standardised by the training rows.
    """
    records = X.keep_labeled(read_table(spark, data_dir, "pe_records"))
    names = X.flat_feature_names(records, COMPARED_ROOTS)
    flat = X.flatten_records(records, [*PE.KEY, "label", portable_hash("sha256", SEED).alias("_h")], COMPARED_ROOTS)
    filled = flat.select(*PE.KEY, "label", "_h", F.lit(math.ceil(records.count() / 5)).alias("_quota"),
                         *[F.coalesce(finite_or_null(n), F.lit(0.0)).alias(n) for n in names])
    split = smallest_k(filled, [], "_h", PE.KEY, F.col("_quota"), "_test").drop("_quota")
    test = split.where("_test").withColumn("role", F.lit("test"))
    train = S.undersample(split.where(~F.col("_test")), "label", F.col("_h"), PE.KEY).withColumn("role", F.lit("train"))
    # Every classifier reads these rows several times: keep them once in the shared folder.
    shared_dir(spark)
    rows = test.unionByName(train).drop("_h", "_test").checkpoint(eager=True)
    stats = rows.where(F.col("role") == "train").agg(
        *[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("deviation")).alias(f"s_{n}") for n in names])
    scaled = [((F.col(n) - F.col(f"s_{n}.mean"))
               / F.when(F.col(f"s_{n}.deviation") == 0, 1.0).otherwise(F.col(f"s_{n}.deviation"))).alias(n)
              for n in names]
    # The statistics are one row.
    return rows.crossJoin(F.broadcast(stats)).select(*PE.KEY, "label", "role", *scaled), names


def knn_predict(train: DataFrame, test: DataFrame, names: list[str], k: int = 5) -> DataFrame:
    """Majority label of the k nearest training rows (Euclidean; ties by source_file, line_no)."""
    key = F.concat_ws("\u0000", "source_file", F.col("line_no").cast("string"))
    tr = train.select(*PE.KEY, "label", key.alias("cid"), F.array(*[F.col(n) for n in names]).alias("v"))
    te = test.select(*PE.KEY, "label", key.alias("qid"), F.array(*[F.col(n) for n in names]).alias("v"))
    hits = NB.top_k(te, tr, k, group=[], q_id="qid", q_vec="v", c_id="cid", c_vec="v",
                    c_order=["source_file", "line_no"], metric="euclidean")
    votes = (hits.join(tr.select("cid", F.col("label").alias("nl")), "cid")
             .groupBy("qid").agg(F.avg("nl").alias("_share")))
    return (te.join(votes, "qid", "left")
            .select(*PE.KEY, "label", (F.coalesce("_share", F.lit(0.0)) > 0.5).cast("int").alias("prediction")))


def knn_pe_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each executable test record labelled by its five nearest training records."""
    data, names = comparison_split(spark, data_dir)
    return knn_predict(data.where(F.col("role") == "train"), data.where(F.col("role") == "test"), names)


def _random_fourier(df: DataFrame, names: list[str], components: int, gamma: float, seed: int):
    """RBF kernel features z(x) = sqrt(2/D) cos(Wx + b), W ~ N(0, 2 gamma) (Rahimi and Recht),
    one matrix product per Arrow batch."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(names), components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)
    keep = [*PE.KEY, "label", "role"]

    def project(batches):
        for pdf in batches:
            z = scale * np.cos(pdf[names].to_numpy(dtype=np.float64) @ w + b)
            out = pdf[keep].copy()
            out["rff"] = list(z)
            yield out

    schema = "source_file string, line_no bigint, label int, role string, rff array<double>"
    return df.select(*keep, *names).mapInPandas(project, schema)


def _families():
    common = dict(featuresCol="_f", labelCol="label", seed=SEED)
    return {
        "random_forest": RandomForestClassifier(numTrees=100, **common),
        "gradient_boosting": GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, **common),
        "hist_gradient_boosting": GBTClassifier(maxIter=100, maxDepth=5, stepSize=0.1, maxBins=255, **common),
        "extreme_boosting": GBTClassifier(maxIter=100, maxDepth=6, stepSize=0.3, **common),
        "logistic_regression": LogisticRegression(featuresCol="_f", labelCol="label", maxIter=1000),
        "decision_tree": DecisionTreeClassifier(maxDepth=30, **common),
        "bagging": RandomForestClassifier(numTrees=10, featureSubsetStrategy="all", subsamplingRate=1.0,
                                          bootstrap=True, **common),
        "naive_bayes": NaiveBayes(featuresCol="_f", labelCol="label", modelType="gaussian"),
    }


def compare_pe_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class test quality of ten classifier families on balanced, standardised features."""
    data, names = comparison_split(spark, data_dir)
    train, test = data.where(F.col("role") == "train"), data.where(F.col("role") == "test")
    assembler = VectorAssembler(inputCols=names, outputCol="_f")
    tr, te = assembler.transform(train), assembler.transform(test)
    preds = []
    for name, est in _families().items():
        model = est.fit(tr)
        p = model.transform(te).select(*PE.KEY, "label", F.col("prediction").cast("int").alias("prediction"))
        preds.append(p.withColumn("classifier", F.lit(name)))
    knn = knn_predict(train, test, names).withColumn("classifier", F.lit("nearest_neighbors"))
    preds.append(knn)
    rff = (_random_fourier(data, names, RFF_COMPONENTS, 1.0 / len(names), SEED)
           .withColumn("_f", array_to_vector("rff")))
    svm = LinearSVC(featuresCol="_f", labelCol="label", maxIter=100).fit(
        rff.where(F.col("role") == "train"))
    ps = (svm.transform(rff.where(F.col("role") == "test"))
          .select(*PE.KEY, "label", F.col("prediction").cast("int").alias("prediction"))
          .withColumn("classifier", F.lit("rbf_support_vectors")))
    preds.append(ps)
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    report = E.classification_report(E.confusion_wide(allp, ["classifier"]), ["classifier"])
    return report.select("classifier", "class", "precision", "recall", "f1", "support")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10,
                           top: int = 20) -> DataFrame:
    """Mean and spread of the test-accuracy drop when one executable feature is shuffled."""
    _, model, meta, _, filled = PM.train_pe_bundle(spark, data_dir)
    names = meta.features
    test = filled.where(F.col("split") == "test").drop("split")
    base_acc = (M.tree_score(model, test, out="s")
                .agg(F.avg(((F.col("s") > meta.threshold).cast("int") == F.col("label")).cast("double")))
                .first()[0])
    pos = file_positions(test, "source_file", "line_no").select(*PE.KEY, "position")
    rep = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep")
    # Each repeat orders the rows by a seeded hash of their key; the row at hash rank r
    # donates its values to the row at file position r: an equi-join, no pairs.
    keyed = test.select("*", rep).withColumn(
        "_h", portable_hash(F.concat_ws(":", "source_file", F.col("line_no").cast("string"),
                                        F.col("rep").cast("string")), SEED))
    donors = row_positions(keyed, ["rep"], ["_h", "source_file", "line_no"], "_h")
    donors = donors.select("rep", F.col("position").alias("_rank"),
                           *[F.col(n).alias(f"d_{n}") for n in names])
    target = test.join(pos, PE.KEY).select("*", rep)
    paired = target.join(donors, (target.rep == donors.rep) & (target.position == donors._rank)).drop(donors.rep)
    feature = F.explode(F.array(*[F.lit(n) for n in names])).alias("feature")
    permuted = paired.select("*", feature).select(
        "rep", "feature", "label",
        *[F.when(F.col("feature") == n, F.col(f"d_{n}")).otherwise(F.col(n)).alias(n) for n in names])
    scored = M.tree_score(model, permuted, out="s")
    acc = (scored.groupBy("feature", "rep")
           .agg(F.avg(((F.col("s") > meta.threshold).cast("int") == F.col("label")).cast("double")).alias("acc"))
           .withColumn("drop", F.lit(float(base_acc)) - F.col("acc")))
    stats = acc.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    w = Window.orderBy(F.col("mean_drop").desc(), F.col("feature").asc())
    return stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)

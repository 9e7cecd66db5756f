"""Laws of the trained models on the sf0.01 tables (training is reused once it has run)."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import sf_dir
from tidewatch.plans import classifiers


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def _majority_share(df):
    counts = [r["count"] for r in df.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_knn_labels_every_test_row(spark, data):
    split, _ = classifiers.comparison_split(spark, data)
    got = classifiers.knn_pe_classifier(spark, data)
    assert got.count() == split.where(F.col("role") == "test").count()


def test_comparison_tests_on_a_fifth_and_balances_the_rest(spark, data):
    split, names = classifiers.comparison_split(spark, data)
    records = spark.read.parquet(f"{data}/pe_records.parquet").where("label in (0, 1)")
    hashed = records.selectExpr("source_file", "line_no", "label", "substr(md5(concat(sha256, ':42')), 1, 15) AS h").collect()
    ordered = sorted(hashed, key=lambda r: (r.h, r.source_file, r.line_no))
    cut = -(-len(ordered) // 5)
    rest = [r for r in ordered[cut:]]
    small = min(sum(r.label == c for r in rest) for c in (0, 1))
    train = [r for c in (0, 1) for r in [r for r in rest if r.label == c][:small]]
    got = {role: {(r.source_file, r.line_no) for r in split.where(F.col("role") == role).collect()}
           for role in ("test", "train")}
    assert got["test"] == {(r.source_file, r.line_no) for r in ordered[:cut]}
    assert got["train"] == {(r.source_file, r.line_no) for r in train}
    means = split.where("role = 'train'").agg(*[F.avg(n).alias(n) for n in names]).first()
    assert all(abs(m) < 1e-6 for m in means)

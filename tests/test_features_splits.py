"""Feature derivation, medians, splits and formatting on rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewatch.operators import features as FT
from tidewatch.operators import sampling as S


def test_ratio_with_zero_divisor_is_missing(spark):
    df = spark.createDataFrame([(10.0, -1.0)], "sbytes double, dbytes double")
    full = df.select("sbytes", "dbytes", *[F.lit(1.0).alias(c) for c in
                     ("spkts", "dpkts", "sload", "dload", "sttl", "dttl", "sjit", "djit", "smeansz", "dmeansz")])
    row = FT.derive_flow_features(full).first()
    assert row.byte_ratio is None and row.bytes_total == 9.0


def test_exact_medians_against_numpy(spark):
    rng = np.random.default_rng(4)
    columns = {"even": rng.normal(size=6000), "odd": np.append(rng.normal(size=5999), np.nan), "ties": rng.integers(0, 3, 6000) * 1.0,
               "heavy": np.exp(rng.normal(size=6000) * 30), "gap": np.repeat([0.0, 1.0], 3000), "none": np.full(6000, np.nan)}
    rows = [[None if np.isnan(v) else float(v) for v in row] for row in zip(*columns.values(), strict=True)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    expected = {c: None if np.isnan(v).all() else float(np.nanmedian(v)) for c, v in columns.items()}
    assert FT.exact_medians(df, list(columns)) == expected
    assert expected["gap"] == 0.5
    assert FT.exact_medians(df.limit(0), ["even"]) == {"even": None}


def test_median_outside_its_bracket_is_searched_again(spark, monkeypatch):
    df = spark.range(10_000).select((F.col("id") * 7919 % 10_007).cast("double").alias("x")).repartition(4)
    expected = float(np.median([k * 7919 % 10_007 for k in range(10_000)]))
    monkeypatch.setattr(FT, "MEDIAN_ACCURACY", 3)  # far too coarse for the first bracket
    assert FT.exact_medians(df, ["x"]) == {"x": expected}


def test_profile_sample_reads_only_the_first_hours(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    rows = [(None if k < 3 else start + dt.timedelta(minutes=k), k, float(k), None if k % 50 else float(k), None) for k in range(3000)]
    path = str(tmp_path / "flows")
    spark.createDataFrame(rows, "at timestamp, id long, dense double, sparse double, none double").repartition(6).write.parquet(path)
    df = spark.read.parquet(path)
    got = {r["feature"]: r for r in FT.training_profile(df, ["at", "id"], ["dense", "sparse", "none"], n=100).collect()}
    assert got["dense"]["sample"] == [float(k) for k in range(100)] and got["dense"]["mean"] == 1499.5
    assert got["sparse"]["sample"] == [float(k) for k in range(0, 3000, 50)] and got["none"]["sample"] == []
    assert got["none"]["mean"] is None
    plan = FT.training_profile(df, ["at", "id"], ["dense"], n=100)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(at,2026-03-02 02:00:00" in plan
    assert FT.training_profile(df.limit(0), ["at", "id"], ["dense"]).first()["sample"] == []


def test_weighted_sample_stands_for_all_rows(spark):
    day = F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.lit("monday"))
    df = spark.range(40_000).select("id", day.alias("day"), (F.col("id") % 1000 == 1).cast("int").alias("label"))
    assert S.weighted_sample(df, ["day", "label"], "id", 40_000).where("sample_weight = 1").count() == 40_000
    sample = S.weighted_sample(df, ["day", "label"], "id", 8000).toPandas()
    assert 7000 < len(sample) <= 8000 and (sample["label"] == 1).sum() == 40
    rare = sample[sample["label"] == 1]
    assert (rare["sample_weight"] == 1).all()
    for null_day, rows in ((True, 4000), (False, 35_960)):
        kind = sample[(sample["day"].isna() == null_day) & (sample["label"] == 0)]
        assert kind["sample_weight"].sum() == pytest.approx(rows, rel=0.06)


def test_positions_over_many_short_files(spark):
    rows = [(f"part-{k * 37 % 500}", line) for k in range(500) for line in range(1, 2 + k % 4)]
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(7)
    got = S.file_positions(df, "source_file", "line_no").orderBy("position").collect()
    assert [tuple(r) for r in got] == [(*row, at) for at, row in enumerate(sorted(rows))]


def test_ordered_split_of_ninety(spark):
    df = spark.createDataFrame([("f", i) for i in range(1, 91)], "source_file string, line_no long")
    counts = {r.split: r["count"] for r in S.ordered_split(df, "source_file", "line_no")
              .groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 14, "test": 14}


def test_stratified_split_quota_and_repartition(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(200)]
    df = spark.createDataFrame(rows, "flow_id long, label int")
    a = S.stratified_split(df, "label", "flow_id")
    b = S.stratified_split(df.repartition(7), "label", "flow_id")
    got = {r.label: r["count"] for r in a.where("split = 'validation'").groupBy("label").count().collect()}
    assert got == {1: round(0.2 * 67), 0: round(0.2 * 133)}
    assert sorted(a.collect()) == sorted(b.collect())


def test_holdout_needs_two_periods(spark):
    df = spark.createDataFrame([(1, "2024-01-01")], "flow_id long, date string")
    with pytest.raises(ValueError):
        S.holdout_last_period(df, "date")

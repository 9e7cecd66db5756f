"""Order-dependent helpers: even ranges whatever the distribution, and exact positions."""

import random

import pytest

from tidewatch.operators import ordering


@pytest.fixture(scope="module")
def values():
    rng = random.Random(3)
    return {"hashes": [rng.randrange(16 ** 15) for _ in range(20_000)],
            "heavy tail": [rng.paretovariate(0.5) for _ in range(20_000)],
            "both signs": [rng.gauss(0, 1) ** 5 for _ in range(20_000)]}


@pytest.mark.parametrize("kind", ["hashes", "heavy tail", "both signs"])
def test_ranges_hold_even_shares(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values[kind]], "v bigint" if kind == "hashes" else "v double")
    ranged = ordering._range_index(df, [], "v", rows_per_range=200)
    sizes = [row["count"] for row in ranged.groupBy("_rng").count().collect()]
    assert len(sizes) >= 100 and max(sizes) <= 200


@pytest.mark.parametrize("rows_per_range", [5, 1_000, 1_000_000])
def test_positions_and_choices_equal_a_plain_sort(spark, values, rows_per_range):
    rows = [(i % 3, v, i) for i, v in enumerate(values["both signs"][:6_000])] + [(0, 0.5, -1), (0, 0.5, -2)]
    df = spark.createDataFrame(rows, "g int, v double, i int")
    expected = {}
    for g in range(3):
        for at, row in enumerate(sorted(r for r in rows if r[0] == g)):
            expected[row[2]] = at
    placed = ordering.row_positions(df, ["g"], ["v", "i"], "v", rows_per_range)
    assert {r["i"]: r["position"] for r in placed.collect()} == expected
    from pyspark.sql import functions as F
    chosen = ordering.smallest_k(df, ["g"], "v", ["i"], F.lit(700), rows_per_range=rows_per_range)
    assert {r["i"] for r in chosen.where("selected").collect()} == {i for i, at in expected.items() if at < 700}


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_in_both_directions(spark, values, descending):
    keys = sorted(set(values["heavy tail"][:5_000]), reverse=descending)
    df = spark.createDataFrame([(k, 1) for k in keys], "v double, n int")
    sums = ordering.running_sums(df, [], "v", ["n"], descending=descending, rows_per_range=50)
    assert {r["v"]: r["cum_n"] for r in sums.collect()} == {k: at + 1 for at, k in enumerate(keys)}

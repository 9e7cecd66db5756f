"""The streamed monitor against the batch verdicts, with the lake landing in many small batches and restarts."""

import os

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidewatch.plans import drift
from tidewatch.streaming.monitor import DailyTotals


def _rows(df):
    return sorted(spark_rows(df)[1], key=str)


def test_a_repeated_batch_counts_once(spark, tmp_path):
    path = str(tmp_path / "totals")
    totals = DailyTotals(spark, path, lambda rows: rows.groupBy("date").agg(F.sum("n").alias("n")))

    def rows(*days):
        return spark.createDataFrame([(None, 5), *((d, 1) for d in days)], "day string, n long").selectExpr("date(day) AS date", "n")

    def kept(batch_id):
        return {str(r["date"]): r["n"] for r in totals.days.read(batch_id).collect()}

    totals.add(0, rows("2026-03-01", "2026-03-02", "2026-03-02"))
    for _ in range(2):
        changed = totals.add(1, rows("2026-03-02", "2026-03-03"))
        assert {str(d) for d, in changed} == {"2026-03-02", "2026-03-03"}
        assert kept(1) == {"2026-03-01": 1, "2026-03-02": 3, "2026-03-03": 1}
    totals.add(2, rows("2026-03-01", "2026-03-02", "2026-03-03"))
    totals.add(3, rows("2026-03-01"))
    assert kept(3) == {"2026-03-01": 3, "2026-03-02": 4, "2026-03-03": 2}
    assert sorted(f for f in os.listdir(f"{path}/rows") if "=" in f) == ["version=2", "version=3"]

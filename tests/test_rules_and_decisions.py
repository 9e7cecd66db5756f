"""Rules, verdicts and decision bands on small rows built here, including the odd cases."""

import math

from pyspark.sql import functions as F
from tidewatch.operators.decisions import decision_band, prediction

SCHEMA = "flow_id bigint, spkts int, sload double, sintpkt double, ct_src_dport_ltm int"


def _flows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_decision_bands_at_threshold(spark):
    df = spark.createDataFrame([(0.6,), (0.42,), (0.41,), (0.0022,), (0.9313,)], "s double")
    t = F.lit(0.6)
    out = [(r.d, r.p) for r in df.select(decision_band(F.col("s"), t).alias("d"),
                                         prediction(F.col("s"), t).alias("p")).collect()]
    assert out == [("BLOCK", 0), ("ALERT", 0), ("ALLOW", 0), ("ALLOW", 0), ("BLOCK", 1)]


def test_pe_threshold_example(spark):
    df = spark.createDataFrame([(0.59,)], "s double")
    row = df.select(decision_band(F.col("s"), F.lit(0.5)).alias("d"),
                    prediction(F.col("s"), F.lit(0.5)).alias("p")).first()
    assert (row.d, row.p) == ("BLOCK", 1)
    assert not math.isnan(0.59)

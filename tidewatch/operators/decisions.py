"""Turning scores into decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_FACTOR = 0.7


def decision_band(score: Column, threshold: Column) -> Column:
    """BLOCK at score >= t, ALERT at score >= 0.7 t, else ALLOW; null score gives null."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= threshold, F.lit("BLOCK"))
            .when(score >= threshold * F.lit(ALERT_FACTOR), F.lit("ALERT"))
            .otherwise(F.lit("ALLOW")))


def prediction(score: Column, threshold: Column) -> Column:
    """1 when score > t (strictly), else 0: a score equal to t is BLOCK with prediction 0."""
    return F.when(score > threshold, F.lit(1)).otherwise(F.lit(0))

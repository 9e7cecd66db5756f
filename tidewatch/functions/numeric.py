"""Numeric normalisation: NaN and infinities as missing, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def as_double(c: Column | str) -> Column:
    """A column as double; text that does not parse becomes null rather than an error."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("double")


def finite_or_null(c: Column | str) -> Column:
    """The value as double when it is a finite number, else null (NaN and ±inf are missing)."""
    x = as_double(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(None).cast("double")).otherwise(x)


def is_finite(c: Column | str) -> Column:
    x = as_double(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def safe_div(num: Column, den: Column) -> Column:
    """num / den in doubles, null when either is null or den is 0 (never raises under ANSI)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero on the exact decimal value of the double."""
    return F.round(c.cast("double"), places)

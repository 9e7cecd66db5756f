"""Table profiles: shape, category shares, class balance and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def table_overview(df: DataFrame) -> DataFrame:
    """One row: rows, columns, numeric columns and the sorted names of text columns."""
    fields = df.schema.fields
    numeric = sum(isinstance(f.dataType, NUMERIC) for f in fields)
    text = sorted(f.name for f in fields if isinstance(f.dataType, T.StringType))
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(fields)).alias("columns"), F.lit(numeric).alias("numeric_columns"),
        F.array(*[F.lit(t) for t in text]).cast("array<string>").alias("text_columns"))


def normalized_category(c: Column) -> Column:
    """Lower-case text without surrounding white space (null stays null)."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def value_distribution(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Rows per value (null is a group) and its percentage of all rows, 2 decimals half up."""
    groups = df.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    # The total is one row; the grouped table is one row per category.
    return (groups.crossJoin(F.broadcast(total))
            .select(name, "rows",
                    F.round(F.lit(100.0) * F.col("rows") / F.col("_total"), 2).alias("percent")))


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    y = F.col(label)
    agg = df.agg(F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives"))
    n, p = F.col("negatives"), F.col("positives")
    total = (n + p).cast("double")
    return agg.select(
        "negatives", "positives", F.try_divide(p.cast("double"), total).alias("positive_share"),
        F.try_divide(n.cast("double"), total).alias("negative_share"),
        F.try_divide(p.cast("double"), n.cast("double")).alias("ratio"),
        F.try_divide(n.cast("double"), p.cast("double")).alias("class_weight"))


def missing_ratios(df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` columns with the largest share of nulls (NaN counts for floating columns).

    One aggregation pass computes every column's count; the per-column table is tiny.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f.name))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    names = [f.name for f in df.schema.fields]
    long = counts.select(F.col("__rows"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("missing"))
        for n in names])).alias("m"))
    ratios = long.select(F.col("m.column_name").alias("column_name"),
                         (F.col("m.missing") / F.col("__rows")).alias("missing_ratio"))
    w = Window.orderBy(F.col("missing_ratio").desc(), F.col("column_name").asc())
    return (ratios.where(F.col("missing_ratio") > 0)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.corpus import kept_table


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("_least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "_least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("_least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("_least")).select("low", "_least")
    return moved.union(least).toDF("high", "low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes of ``links`` but the roots.

    ``links`` has two columns of numbers or texts; order, repeats and links of a node to itself don't
    matter. Large and small stars take turns until nothing changes, which takes about as many rounds as
    the logarithm of the longest chain. Each round is written to the shared folder. A node with very many
    links is only ever aggregated or joined on, never gathered.
    """
    first, second = (F.col(c) for c in links.columns)
    stars = kept_table(links.where(first != second).select(F.greatest(first, second).alias("high"),
                                                          F.least(first, second).alias("low")).distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return stars.toDF("node", "root")
        state, stars = now, kept_table(_small_star(_large_star(stars)), "links")

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import staged


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, or only its larger ones, to the least node around it."""
    around = links if larger_only else links.filter("u > v")
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = around.join(least, "u")
    if larger_only:
        return moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").union(own)


def _content(links: DataFrame) -> tuple:
    """Row count and a sum of hashes: equal for two tables that hold the same distinct links."""
    # 40 bits of each hash, so that the sum cannot overflow
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftrightunsigned(F.xxhash64("u", "v"), 24).cast("decimal(38,0)"))
                           ).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``u, v``); a component is named by its least node.

    Links are moved towards the least node in turn from larger and from smaller neighbours, until
    every component is a star. The number of turns grows with the logarithm of the longest path.
    """
    stars = staged(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "components")
    before = _content(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both, larger_only=True)
        stars = staged(_towards_least(large, larger_only=False).distinct(), "components")
        after = _content(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v"), F.col("v")).distinct())

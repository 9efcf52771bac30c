"""Positions and running values over a whole table without gathering it into one task.

Rows are dealt into buckets by a value that never falls along the order, such as the hour of a
timestamp. Buckets are summed, the sums are run over one row per bucket, and each bucket is then
ordered on its own. Buckets come from the data alone, so partitioning and retries change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)


def global_row_number(df: DataFrame, order: list[Column], bucket: Column,
                      name: str = "row_number") -> DataFrame:
    """Add ``name``: each row's 1-based position in ``order`` over the whole table.

    ``bucket`` must rise with ``order``: a row of a lesser bucket comes first. ``order``
    should identify rows uniquely; nulls come first in both.
    """
    dealt = df.withColumn("_bucket", bucket)
    sizes = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(F.col("_bucket").alias("_own"), F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(*_BEFORE)), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (dealt.withColumn("_place", place).join(offsets, F.col("_bucket").eqNullSafe(F.col("_own")))
            .withColumn(name, (F.col("_offset") + F.col("_place")).cast("bigint"))
            .drop("_bucket", "_own", "_place", "_offset"))


def running_max_before(df: DataFrame, value: str, buckets: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of all rows before, in order of ``buckets`` then ``order``."""
    tops = df.groupBy(*buckets).agg(F.max(value).alias("_top"))
    carried = tops.select(*buckets, F.max("_top").over(
        Window.orderBy(*buckets).rowsBetween(*_BEFORE)).alias("_carried"))
    own = F.max(value).over(Window.partitionBy(*buckets).orderBy(order).rowsBetween(*_BEFORE))
    return (df.withColumn("_own", own).join(carried, buckets)
            .withColumn(name, F.greatest("_own", "_carried")).drop("_own", "_carried"))

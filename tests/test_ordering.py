"""Positions and running values match a plain sort, however rows are partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.operators.ordering import global_row_number

ROWS = 1_200_000


def test_numbers_are_one_to_n_over_many_partitions(spark):
    df = spark.range(0, ROWS, numPartitions=23).select(
        (F.col("id") * 7919 % ROWS).alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("wide"))
    numbered = global_row_number(df, [F.col("k")], F.floor(F.col("k") / 10_000), "n")
    wrong = numbered.filter(F.col("n") != F.col("k") + 1).count()
    assert (numbered.count(), wrong) == (ROWS, 0)

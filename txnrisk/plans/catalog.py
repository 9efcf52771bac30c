"""Catalog of the stored tables: every column with its type, fill and distinct values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from txnrisk.sources import tables

TABLES = (tables.TXN_LINES, tables.CARD_TXNS, tables.SCORE_REQUESTS, tables.STORAGE_EVENTS,
          tables.MODEL_VERSIONS, tables.FOREST_NODES, "partner_auths")


#: Text forms keep every microsecond.
_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _compared(value: Column, kind: DataType) -> Column:
    """The value with -0.0 as 0.0 at every depth, so that equal values have equal text forms."""
    if isinstance(kind, (DoubleType, FloatType)):
        return value + F.lit(0.0)
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _compared(x, kind.elementType))
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_compared(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def table_catalog(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``. Distinct values are counted by grouping (column, value) pairs."""
    values = [F.struct(F.lit(i).alias("position"), F.when(F.col(f"`{f.name}`").isNotNull(), F.to_json(
        F.struct(_compared(F.col(f"`{f.name}`"), f.dataType).alias("v")), _EXACT)).alias("value"))
        for i, f in enumerate(df.schema, 1)]
    pairs = df.select(F.inline(F.array(*values))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.groupBy("position").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    about = df.sparkSession.createDataFrame(
        [(name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema, 1)],
        "table_name string, column_name string, position int, type string")
    return about.join(counted, "position", "left").select(
        "table_name", "column_name", "position", "type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")])


def dataset_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog of all tables the jobs read."""
    return reduce(DataFrame.unionByName, (table_catalog(t, tables.read_table(spark, base, t)) for t in TABLES))

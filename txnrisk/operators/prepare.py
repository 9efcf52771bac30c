"""Training-row selection, class weights and train/test splits.

Class weights come from a two-row aggregate (one row per class), and
attaching them is a projection. Splits are narrow
projections: the keyed split hashes ``txn_id`` and needs no shuffle or
sort, and the random split draws ``rand(seed)`` per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.config import (FEATURES, KEYED_SPLIT_BUCKETS, KEYED_SPLIT_TEST_FROM,
                            LABEL, SEED, TEST_FRACTION, WEIGHT)
from txnrisk.functions.features import training_row

CLASSES = (0, 1)


class MissingClassError(ValueError):
    """Raised when training rows lack one of the two classes."""


def training_rows(df: DataFrame, features: tuple[str, ...] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """Rows with Class 0 or 1 and every feature non-null and not NaN, repeats kept."""
    return df.filter(training_row(features, label))


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, null as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def class_weight_table(train: DataFrame, label: str = LABEL) -> DataFrame:
    """``Class, rows, weight`` with weight = N / n(Class), one row per class present.

    Both counts come from one aggregate over the training rows; the total is
    a window over the (at most two) class rows, not a second scan.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(_all_rows())
    return counts.select(F.col(label).cast("int").alias(label), "rows",
                         (total / F.col("rows")).cast("double").alias(WEIGHT))


def _all_rows():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def checked_weight_rows(train: DataFrame, label: str = LABEL) -> list[Row]:
    """The rows of the class weight table, one per class, after checking that both are there."""
    rows = class_weight_table(train, label).collect()
    missing = [c for c in CLASSES if c not in {r[label] for r in rows}]
    if missing:
        raise MissingClassError(
            f"training rows have no {label} {missing[0]} rows; both classes are needed")
    return rows


def checked_weights(train: DataFrame, label: str = LABEL) -> dict[int, float]:
    """The weight of each class."""
    return {r[label]: r[WEIGHT] for r in checked_weight_rows(train, label)}


def attach_weights(train: DataFrame, weights: dict[int, float], label: str = LABEL) -> DataFrame:
    """Add ``weight`` to every training row."""
    return train.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))


def keyed_bucket(key: Column, seed: int = SEED) -> Column:
    """Stable bucket in [0, 10000) from the MD5 of '<seed>:<key>'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
            % F.lit(KEYED_SPLIT_BUCKETS)).cast("int")


def keyed_split(bucket: Column) -> Column:
    return F.when(bucket >= KEYED_SPLIT_TEST_FROM, F.lit("test")).otherwise(F.lit("train"))


def with_keyed_split(df: DataFrame, key: str = "txn_id", seed: int = SEED) -> DataFrame:
    bucket = keyed_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("split", keyed_split(F.col("bucket")))


def with_random_split(df: DataFrame, seed: int = SEED,
                      test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Label each row 'train' or 'test' from ``rand(seed)``.

    The draw depends only on the row's partition and position, so the same
    input layout always gives the same split, and a recomputed task after an
    executor loss draws the same values.
    """
    return df.withColumn("split", F.when(F.rand(seed) < F.lit(1.0 - test_fraction),
                                         F.lit("train")).otherwise(F.lit("test")))


def label_order(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Label index by descending train frequency, ties by ascending text."""
    from pyspark.sql import Window
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("rows"),
                                                 F.col(label).cast("string"))
    return counts.select(label, "rows",
                         (F.row_number().over(order) - 1).cast("double").alias("label"))

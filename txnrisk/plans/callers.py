"""Training on labelled tables that callers bring, with their own columns as features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import LABEL, WEIGHT, TrainingConfig
from txnrisk.functions.features import features_usable, label_valid
from txnrisk.functions.numbers import number_in_text
from txnrisk.operators import prepare as pp
from txnrisk.operators import training as tr
from txnrisk.session import run_dir
from txnrisk.sources.tables import read_table


def as_double(name: str, kind: str) -> Column:
    """A column as a feature: true is 1, false 0, and text is the number it holds."""
    column = F.col(f"`{name}`")
    return number_in_text(column) if kind == "string" else column.cast("double")


def train_table(spark: SparkSession, table: DataFrame, key: str, name: str, label: str = LABEL,
                work_root: str | None = None) -> DataFrame:
    """Fit on every usable labelled row of ``table``, publish, and return the usable rows with their scores.

    All columns but ``key`` and ``label`` are features. Rows with a feature that is missing or NaN
    are set aside in ``<work_root>/unusable``. The model goes to a store of its own under ``work_root``.
    """
    root = work_root or run_dir(spark, f"callers/{name}")
    features = tuple(c for c in table.columns if c not in (key, label))
    kinds = dict(table.dtypes)
    rows = table.select(key, *[as_double(f, kinds[f]).alias(f) for f in features], label)
    usable = F.coalesce(features_usable(features), F.lit(False))
    rows.filter(~usable).write.mode("overwrite").parquet(f"{root}/unusable")
    rows.filter(usable).write.mode("overwrite").parquet(f"{root}/usable")
    kept = spark.read.parquet(f"{root}/usable")
    train = kept.filter(label_valid(label))
    weights = pp.checked_weights(train, label)
    cfg = TrainingConfig(features=features, label=label)
    started = dt.datetime.now(dt.timezone.utc)
    model = tr.fit(pp.attach_weights(train, weights, label), cfg)
    tr.publish(spark, model, f"{root}/models", name, kept.count(), started, cfg=cfg)
    weight = F.when(F.col(label) == 1, weights[1]).when(F.col(label) == 0, weights[0])
    return tr.predict(model, kept.withColumn(WEIGHT, weight), [key, *features, label, WEIGHT]).drop("predicted_class")


def train_caller_table(spark: SparkSession, base: str) -> DataFrame:
    """Train on a partner's labelled authorisations."""
    return train_table(spark, read_table(spark, base, "partner_auths"), "auth_id", "partner_auths")

"""Expressions over the 30 model features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import FEATURES, LABEL


def features_usable(features: tuple[str, ...] = FEATURES) -> Column:
    """All features non-null and not NaN; infinite values are allowed."""
    checks = [F.col(f).isNotNull() & ~F.isnan(F.col(f)) for f in features]
    return reduce(lambda a, b: a & b, checks)


def label_valid(label: str = LABEL) -> Column:
    return F.col(label).isin(0, 1)


def training_row(features: tuple[str, ...] = FEATURES, label: str = LABEL) -> Column:
    """A row training accepts: Class 0 or 1 and every feature non-null, non-NaN."""
    return label_valid(label) & features_usable(features)


def first_problem(features: tuple[str, ...] = FEATURES, label: str = LABEL) -> Column:
    """Name the first reason a row cannot train, or null for a training row."""
    expr = F.when(F.col(label).isNull(), F.lit("label_null"))
    expr = expr.when(~F.col(label).isin(0, 1), F.lit("label_invalid"))
    for f in features:
        expr = expr.when(F.col(f).isNull(), F.lit(f"null:{f}"))
        expr = expr.when(F.isnan(F.col(f)), F.lit(f"nan:{f}"))
    return expr


def band(amount: Column, width: float = 20.0, top: int = 15) -> Column:
    """Amount band of ``width`` currency units, capped at ``top``."""
    return F.least(F.floor(amount / F.lit(width)), F.lit(top)).cast("bigint")


def clipped_floor(x: Column, low: int = -8, high: int = 7) -> Column:
    return F.least(F.greatest(F.floor(x), F.lit(low)), F.lit(high)).cast("bigint")

"""Release gate, calibration and doubtful labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from txnrisk.plans import models, release
from txnrisk.sources import tables


def closest(points: list[tuple[float, float]]) -> dict[float, float]:
    """Never-falling fit by its min-max formula, point by point."""
    xs = sorted({x for x, _ in points})

    def mean(low: float, high: float) -> float:
        inside = [y for x, y in points if low <= x <= high]
        return sum(inside) / len(inside)

    return {x: max(min(mean(a, b) for b in xs if b >= x) for a in xs if a <= x) for x in xs}


def test_calibrated_requests(spark, small_dir):
    rows = sorted(release.calibrate_scores(spark, small_dir).collect(), key=lambda r: r.fraud_probability)
    assert len(rows) > 0 and all(0 <= r.fraud_rate <= 1 for r in rows)
    assert all(a.fraud_rate <= b.fraud_rate for a, b in zip(rows, rows[1:]))


def test_only_a_better_challenger_goes_live(spark, sf_dir, tmp_path):
    before = models.latest_model_version(spark, sf_dir).first().version
    highest = tables.model_versions(spark, sf_dir).agg(F.max("version")).first()[0]
    first = release.promote_if_better(spark, sf_dir, str(tmp_path)).first()
    assert first.champion_version == before and first.promoted == (first.challenger_auc > first.champion_auc)
    assert first.latest_version == (highest + 1 if first.promoted else before)
    assert models.latest_model(spark, sf_dir, str(tmp_path)).version == first.latest_version
    # the same rows give the same challenger, which is not better than itself
    if first.promoted:
        again = release.promote_if_better(spark, sf_dir, str(tmp_path)).first()
        assert again.champion_version == again.latest_version == first.latest_version and not again.promoted

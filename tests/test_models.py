"""Registry and scoring jobs against DuckDB statements of the same answers."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from txnrisk.operators.forest import NoCommittedModelError, latest_committed_version
from txnrisk.plans import models

CASES = [
    (models.latest_model_version, models.LATEST_MODEL_VERSION_SQL),
    (models.model_summary, models.MODEL_SUMMARY_SQL),
    (models.tree_depth_profile, models.TREE_DEPTH_PROFILE_SQL),
    (models.feature_importance, models.FEATURE_IMPORTANCE_SQL),
    (models.model_version_history, models.MODEL_VERSION_HISTORY_SQL),
    (models.scaler_apply, models.SCALER_APPLY_SQL),
    (models.feature_drift_vs_model, models.FEATURE_DRIFT_VS_MODEL_SQL),
    (models.score_transactions, models.SCORE_TRANSACTIONS_SQL),
    (models.score_landed_lines, models.SCORE_LANDED_LINES_SQL),
    (models.threshold_sweep, models.THRESHOLD_SWEEP_SQL),
    (models.calibration_by_decile, models.CALIBRATION_BY_DECILE_SQL),
    (models.confusion_by_version, models.CONFUSION_BY_VERSION_SQL),
    (models.top_risky_transactions, models.TOP_RISKY_TRANSACTIONS_SQL),
    (models.leaf_assignment, models.LEAF_ASSIGNMENT_SQL),
    (models.leaf_rules, models.LEAF_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_no_committed_model_is_an_error(spark):
    registry = spark.createDataFrame(
        [(1, "writing"), (2, "failed")], "version long, status string")
    with pytest.raises(NoCommittedModelError):
        latest_committed_version(registry)


def test_stability_compares_two_newest(spark, sf_dir):
    rows = models.score_stability_between_versions(spark, sf_dir).collect()
    assert rows and {(r.new_version, r.old_version) for r in rows} == {(14, 13)}
    assert all(r.changed == (r.new_class != r.old_class) for r in rows)
    assert len({r.txn_id for r in rows}) == len(rows)

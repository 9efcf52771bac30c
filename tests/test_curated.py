"""Curated-table jobs: SQL comparisons, laws and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from txnrisk.config import FEATURES
from txnrisk.plans import curated
from txnrisk.sources import tables

CASES = [
    (curated.class_counts, curated.CLASS_COUNTS_SQL),
    (curated.class_weights, curated.CLASS_WEIGHTS_SQL),
    (curated.attach_weights, curated.ATTACH_WEIGHTS_SQL),
    (curated.keyed_train_test_split, curated.KEYED_TRAIN_TEST_SPLIT_SQL),
    (curated.training_row_validation, curated.TRAINING_ROW_VALIDATION_SQL),
    (curated.scaler_fit, curated.SCALER_FIT_SQL),
    (curated.label_index, curated.LABEL_INDEX_SQL),
    (curated.standardize_population, curated.STANDARDIZE_POPULATION_SQL),
    (curated.feature_profile, curated.FEATURE_PROFILE_SQL),
    (curated.feature_correlation_matrix, curated.FEATURE_CORRELATION_MATRIX_SQL),
    (curated.class_conditional_feature_means, curated.CLASS_CONDITIONAL_FEATURE_MEANS_SQL),
    (curated.fraud_rate_by_amount_band, curated.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    (curated.amount_band_stump, curated.AMOUNT_BAND_STUMP_SQL),
    (curated.curated_txns_upsert, curated.CURATED_TXNS_UPSERT_SQL),
    (curated.label_change_log, curated.LABEL_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


def _train_pdf(duck) -> pd.DataFrame:
    usable = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}::VARCHAR::DOUBLE)" for f in FEATURES)
    return duck.execute(f"SELECT * FROM card_txns WHERE Class IN (0, 1) AND {usable}").df()


def test_weights_sum_to_n(spark, sf_dir):
    rows = curated.attach_weights(spark, sf_dir).toPandas()
    n = len(rows)
    for _, grp in rows.groupby("Class"):
        assert math.isclose(grp["weight"].sum(), n, rel_tol=1e-9)


def test_random_split_share_and_repeatability(spark, sf_dir):
    a = curated.random_train_test_split(spark, sf_dir).toPandas()
    b = curated.random_train_test_split(spark, sf_dir).toPandas()
    n = len(a)
    share = (a["split"] == "test").mean()
    assert abs(share - 0.2) <= 4 / math.sqrt(n)
    assert a["split"].tolist() == b["split"].tolist()


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    # Ranks are whole numbers, so with a small n allow the nearest rank.
    tol = max(0.001 * n, 1.0)
    return v in values and (lo - tol <= q * n <= hi + tol)


def test_approx_quantiles_rank(spark, sf_dir, duck):
    train = _train_pdf(duck)
    got = curated.approx_feature_quantiles(spark, sf_dir).toPandas()
    assert len(got) == 30 * len(curated.QUANTILES)
    for r in got.itertuples():
        vals = train[r.feature].to_numpy(dtype=float)
        vals = vals[np.isfinite(vals)]
        assert _rank_ok(vals, r.value, r.q), (r.feature, r.q, r.value)


def test_amount_quantiles_by_class(spark, sf_dir, duck):
    train = _train_pdf(duck)
    got = curated.amount_quantiles_by_class(spark, sf_dir).toPandas()
    for r in got.itertuples():
        vals = train.loc[train["Class"] == r.Class, "Amount"].to_numpy(dtype=float)
        vals = vals[np.isfinite(vals)]
        assert r.rows == len(vals)
        assert _rank_ok(vals, r.amount, r.q)


def test_approx_distinct_within_five_percent(spark, sf_dir, duck):
    got = curated.approx_distinct_feature_values(spark, sf_dir).toPandas()
    for r in got.itertuples():
        # NaN is a value, not a null: count it, and count all NaN as one value.
        non_null, exact = duck.execute(
            f"SELECT count({r.feature}), count(DISTINCT CAST({r.feature} AS VARCHAR)) "
            f"FROM card_txns").fetchone()
        assert r.non_null == non_null
        assert abs(r.distinct - exact) <= 0.05 * exact + 1


def test_split_candidates_shares(spark, sf_dir, duck):
    got = curated.split_candidates(spark, sf_dir).toPandas()
    part = duck.execute(f"""SELECT * FROM ({_train_sql()}) WHERE
        CAST(CAST('0x' || substr(md5(concat('42:', txn_id)), 1, 8) AS BIGINT) % 10000 AS INTEGER) < 8000""").df()
    for feature, grp in got.groupby("feature"):
        vals = part[feature].to_numpy(dtype=float)
        vals = np.sort(vals[np.isfinite(vals)])
        cuts = grp.sort_values("cut")["cut"].tolist()
        assert len(cuts) == len(set(cuts)) and len(cuts) <= 31
        for r in grp.itertuples():
            share = np.searchsorted(vals, r.cut, side="right") / len(vals)
            below = np.searchsorted(vals, r.cut, side="left") / len(vals)
            target = r.cut_index / 32
            assert below - 0.01 <= target <= share + 0.01 or len(np.unique(vals)) < 32


def _train_sql() -> str:
    usable = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}::VARCHAR::DOUBLE)" for f in FEATURES)
    return f"SELECT * FROM card_txns WHERE Class IN (0, 1) AND {usable}"


def _brute_force_tree(df: pd.DataFrame, feats: list[str], depth: int) -> list[tuple]:
    w0 = len(df) / (df["Class"] == 0).sum()
    w1 = len(df) / (df["Class"] == 1).sum()
    df = df.assign(w0=np.where(df["Class"] == 0, w0, 0.0), w1=np.where(df["Class"] == 1, w1, 0.0))
    out = []

    def grow(sub, d):
        a, b = sub["w0"].sum(), sub["w1"].sum()
        node = [d, None, None, a, b, len(sub), b / (a + b)]
        out.append(node)
        if d >= depth:
            return
        best = None
        for fi, f in enumerate(feats):
            vals = sorted(sub[f].unique())
            for lo, hi in zip(vals, vals[1:]):
                cut = (lo + hi) / 2
                left, right = sub[sub[f] <= cut], sub[sub[f] > cut]
                l0, l1, r0, r1 = left["w0"].sum(), left["w1"].sum(), right["w0"].sum(), right["w1"].sum()
                score = l0 * l1 / (l0 + l1) + r0 * r1 / (r0 + r1)
                if best is None or score < best[0] - 1e-12:
                    best = (score, f, cut)
        if best is not None and best[0] < a * b / (a + b) - 1e-12:
            node[1], node[2] = best[1], best[2]
            grow(sub[sub[best[1]] <= best[2]], d + 1)
            grow(sub[sub[best[1]] > best[2]], d + 1)

    grow(df, 0)
    return [tuple(n) for n in out]


def test_greedy_tree_matches_brute_force(spark, sf_dir, duck):
    train = _train_pdf(duck)
    banded = pd.DataFrame({
        "b_amount": np.minimum(np.floor(train["Amount"] / 20), 15),
        "b_V14": np.clip(np.floor(train["V14"]), -8, 7),
        "b_V12": np.clip(np.floor(train["V12"]), -8, 7),
        "b_V17": np.clip(np.floor(train["V17"]), -8, 7),
        "Class": train["Class"],
    })
    want = _brute_force_tree(banded, ["b_amount", "b_V14", "b_V12", "b_V17"], 3)
    got = curated.greedy_tree_on_bands(spark, sf_dir).orderBy("node_id").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.depth == w[0] and g.feature == w[1] and g.rows == w[5]
        if w[2] is not None:
            assert math.isclose(g.threshold, w[2])
        assert math.isclose(g.fraud_probability, w[6], rel_tol=1e-9)


def test_upsert_is_idempotent(spark, sf_dir, tmp_path):
    root = str(tmp_path / "current")
    first = spark_rows(curated.curated_txns_upsert(spark, sf_dir, table_root=root))
    second = spark_rows(curated.curated_txns_upsert(spark, sf_dir, table_root=root))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_merging_in_parts_equals_merging_at_once(spark, sf_dir, tmp_path):
    txns = tables.card_txns(spark, sf_dir)
    (tmp_path / "a").mkdir()
    first = F.xxhash64("txn_id", "ingested_at") % 2 == 0
    for name, rows in (("a", txns.filter(first)), ("b", txns.filter(~first))):
        rows.write.parquet(f"{tmp_path}/{name}/card_txns.parquet")
    root = f"{tmp_path}/table"
    for name in ("a", "b", "b", "a"):
        merged = curated.curated_txns_upsert(spark, f"{tmp_path}/{name}", table_root=root)
    assert spark_rows(merged) == spark_rows(curated.curated_txns_upsert(spark, sf_dir))

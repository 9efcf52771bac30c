"""Training jobs: laws of the summary, holdout rows, publishing and reload."""

from __future__ import annotations

import math
import re
import time

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from txnrisk.config import FEATURES, ForestParams, TrainingConfig
from txnrisk.operators import prepare as pp
from txnrisk.operators import training as tr
from txnrisk.plans import models, store
from txnrisk.sources import tables

SMALL = TrainingConfig(forest=ForestParams(num_trees=5, max_depth=4))


def test_published_model_reloads_and_scores_alike(spark, sf_dir, tmp_path):
    rows = pp.training_rows(tables.card_txns(spark, sf_dir))
    weighted = pp.attach_weights(rows, pp.checked_weights(rows))
    model = tr.fit(weighted, cfg := SMALL)
    pub = tr.publish(spark, model, str(tmp_path / "store"), "test", 1, None, cfg=cfg)
    assert tr.latest_published(spark, str(tmp_path / "store"))[0] == pub.version
    again = PipelineModel.load(f"{pub.path}/model")
    a = tr.predict(model, weighted, ["txn_id"]).orderBy("txn_id").collect()
    b = tr.predict(again, weighted, ["txn_id"]).orderBy("txn_id").collect()
    assert [r.fraud_probability for r in a] == [r.fraud_probability for r in b]
    nodes = spark.read.parquet(f"{pub.path}/forest_nodes")
    assert nodes.count() == pub.summary.nodes


def test_infinite_values_rank_beyond_finite_ones(spark):
    # Made-up rows: only an infinite V1 tells fraud, and no row may be left out.
    inf = float("inf")
    rows = [(*[float(i % 7)] * 30, 0, 1.0) for i in range(200)] + [(1.0, inf, *[1.0] * 28, 1, 4.0)] * 50
    rows += [(1.0, -inf, *[1.0] * 28, 0, 1.0)] * 50
    names = ", ".join(f"{f} double" for f in FEATURES)
    train = spark.createDataFrame(rows, f"{names}, Class int, weight double")
    model = tr.fit(train, SMALL)
    scaler, _, forest = tr.stages(model)
    assert forest.trees[0].toDebugString and max(scaler.mean) < 10
    got = tr.predict(model, train, ["Class"]).groupBy("Class").agg(F.avg("fraud_probability").alias("p")).collect()
    share = {r.Class: r.p for r in got}
    assert share[1] > 0.7 > 0.3 > share[0]


def test_labels_are_indexed_by_frequency_then_text(spark):
    rows = spark.createDataFrame([(x,) for x in (3, 3, 10, 10, 2, None)], "Class int")
    indexer, n = tr.label_indexer(rows, "Class")
    stock = StringIndexer(inputCol="Class", outputCol="label", handleInvalid="skip").fit(rows)
    assert (list(indexer.labels), n) == (list(stock.labels), 6)


def test_fits_do_not_depend_on_partitions(spark, sf_dir):
    rows = pp.training_rows(tables.card_txns(spark, sf_dir))
    weighted = pp.attach_weights(rows, pp.checked_weights(rows))
    one, many = (tr.stages(tr.fit(weighted.repartition(n), SMALL))[2].toDebugString.split("\n", 1)[1] for n in (1, 9))
    # sums in another order may differ in a number's last digits
    numbers = re.compile(r"-?\d+\.\d+(?:E-?\d+)?")
    assert numbers.sub("x", one) == numbers.sub("x", many)
    assert [float(x) for x in numbers.findall(one)] == pytest.approx([float(x) for x in numbers.findall(many)])


def test_serving_uses_what_was_just_published(spark, sf_dir, tmp_path, monkeypatch):
    top = tables.model_versions(spark, sf_dir).agg(F.max("version")).first()[0]
    served = store.retrain_and_serve(spark, sf_dir, str(tmp_path))
    assert {r[0] for r in served.filter("status = 200").select("model_version").distinct().collect()} == {top + 1}
    monkeypatch.setattr(tr, "output_manifest", lambda *_: spark.createDataFrame([(0,)], "objects int"))
    with pytest.raises(tr.EmptyOutputError):
        store.retrain_and_serve(spark, sf_dir, str(tmp_path))
    assert models.latest_model(spark, sf_dir, f"{tmp_path}/models").version == top + 1


def test_republished_model_scores_alike(spark, sf_dir, tmp_path):
    rows = {r.version: r for r in store.model_store_registry(spark, sf_dir, str(tmp_path)).collect()}
    new = max(rows)
    old = max(v for v, r in rows.items() if r.status == "committed" and v != new)
    assert (rows[new].source, rows[new].is_latest, rows[new].nodes) == ("published", True, rows[old].nodes)
    registry, nodes = tr.merged_registry(spark, str(tmp_path), tables.model_versions(spark, sf_dir),
                                         tables.forest_nodes(spark, sf_dir))
    loaded = models.fo.load_models(registry, nodes, [old, new])
    txns = tables.card_txns(spark, sf_dir)
    scores = [models.fo.score(txns, m).select("txn_id", "fraud_probability") for m in loaded.values()]
    assert scores[0].exceptAll(scores[1]).count() == 0


def test_run_report_reads_outputs_back(spark, sf_dir):
    rows = {r.output: r for r in store.training_run_report(spark, sf_dir).collect()}
    assert rows["train"].rows > rows["test"].rows > 0
    assert min(r.objects for r in rows.values()) > 0
    assert rows["model"].num_trees == 100 <= rows["model"].total_nodes
    assert "RandomForestClassificationModel" in rows["model"].stages


def test_larger_fits_get_larger_partitions():
    assert tr.fit_parts(0) == tr.fit_parts(5_000) == 1
    assert tr.fit_parts(400_000) == tr.fit_parts(4_000_000) == tr.FIT_PARTS
    assert tr.fit_parts(60_000_000) * tr.MOST_FIT_ROWS >= 60_000_000
    assert tr.fit_parts(19_000_000) == 4 * tr.FIT_PARTS

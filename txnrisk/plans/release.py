"""Jobs around the release of a model: whether it goes live, and what its probabilities mean."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import FEATURES, LABEL
from txnrisk.operators import forest as fo
from txnrisk.operators import prepare as pp
from txnrisk.operators import requests as rq
from txnrisk.operators import training as tr
from txnrisk.plans.evaluation import roc_auc
from txnrisk.plans.models import latest_model
from txnrisk.plans.requests import score_requests
from txnrisk.plans.training import NoRowsError
from txnrisk.session import model_store, run_dir
from txnrisk.sources import tables

#: Decimals of a probability that count.
DECIMALS = 9


def _rounded() -> F.Column:
    return F.round("fraud_probability", DECIMALS)


def promote_if_better(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Train a challenger on the keyed train part and publish it only if it ranks the test part better.

    The champion is the latest model of the registry and the store: ``store_root``, else the session's
    lasting store, else a new one. Without both classes in the test part nothing can be compared, so the
    champion stays.
    """
    store = store_root or model_store(spark) or run_dir(spark, "release")
    champion, registry = latest_model(spark, base, store), tables.model_versions(spark, base, store)
    path = f"{run_dir(spark, 'release')}/parts"
    rows = pp.with_keyed_split(pp.training_rows(tables.card_txns(spark, base)))
    rows.select(*FEATURES, LABEL, "split").write.partitionBy("split").parquet(path)
    parts = spark.read.schema("".join(f"{f} double, " for f in FEATURES) + f"{LABEL} int, split string").parquet(path)
    train, test = (parts.filter(F.col("split") == part) for part in ("train", "test"))
    sizes = {(r["split"], r[LABEL]): r["count"] for r in parts.groupBy("split", LABEL).count().collect()}
    of_class = {c: sum(n for (_, label), n in sizes.items() if label == c) for c in pp.CLASSES}

    def both(part: str) -> bool:
        return all((part, c) in sizes for c in pp.CLASSES)

    old = new = None
    if both("test"):
        old = roc_auc(fo.score(test, champion).withColumn("fraud_probability", _rounded()))
        if both("train"):
            weights = {c: sum(of_class.values()) / n for c, n in of_class.items()}
            model, started = tr.fit(pp.attach_weights(train, weights)), dt.datetime.now(dt.timezone.utc)
            new = roc_auc(tr.predict(model, test, [LABEL]).withColumn("fraud_probability", _rounded()))
    promoted = new is not None and new > old
    if promoted:
        tr.publish(spark, model, store, "card_txns", sizes["train", 0] + sizes["train", 1], started, registry)
    latest = fo.latest_committed_version(tables.model_versions(spark, base, store))
    return spark.createDataFrame(
        [(sizes.get(("test", 0), 0) + sizes.get(("test", 1), 0), sizes.get(("test", 1), 0), champion.version, old, new,
          promoted, latest)],
        "test_rows bigint, test_frauds bigint, champion_version bigint, champion_auc double, challenger_auc double, "
        "promoted boolean, latest_version bigint")


def fraud_rates(scored: DataFrame) -> IsotonicRegressionModel:
    """The never-falling function of ``fraud_probability`` that is closest to the labels of ``scored``.

    Rows of one probability are one weighted point, so what is fitted has as many points as there are
    distinct probabilities.
    """
    points = scored.groupBy("fraud_probability").agg(
        F.avg(F.col(LABEL).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))
    if points.isEmpty():
        raise NoRowsError("no training rows to calibrate with")
    return IsotonicRegression(featuresCol="fraud_probability", labelCol="rate", weightCol="rows",
                              predictionCol="fraud_rate").fit(points)


def calibrate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Accepted scoring requests with the real fraud rate that their fraud probability stands for.

    Class weights inflate a forest's probabilities; the labelled transactions show by how much.
    """
    model = latest_model(spark, base)
    known = fo.score(pp.training_rows(tables.card_txns(spark, base)).select(*model.feature_names, LABEL), model)
    rates = fraud_rates(known.select(_rounded().alias("fraud_probability"), LABEL))
    asked = score_requests(rq.validate(tables.score_requests(spark, base)), model).filter("status = 200").select(
        "request_id", "received_at", "model_version", _rounded().alias("fraud_probability"))
    return rates.transform(asked)

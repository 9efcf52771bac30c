"""Jobs that publish models and score with what has just been published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import forest as fo
from txnrisk.operators import raw_lines as rl
from txnrisk.operators import requests as rq
from txnrisk.operators import training as tr
from txnrisk.plans.models import latest_model
from txnrisk.plans.requests import score_requests
from txnrisk.plans.training import run_training
from txnrisk.session import run_dir, work_dir
from txnrisk.sources import tables, versioned
from txnrisk.sources.manifest import output_manifest


def retrain_and_serve(spark: SparkSession, base: str, work_root: str | None = None) -> DataFrame:
    """Train on all landed history, publish, and answer all requests with the model that is then latest.

    If training publishes nothing, the model that was latest before goes on serving. A given
    ``work_root`` keeps its store of models over runs.
    """
    root = work_dir(spark, "retrain_and_serve", work_root)
    run_training(spark, rl.raw_only(tables.txn_lines(spark, base)), "raw/", root,
                 registry=tables.model_versions(spark, base), on_empty="report")
    model = latest_model(spark, base, f"{root}/models")
    return score_requests(rq.validate(tables.score_requests(spark, base)), model).select(
        "request_id", "received_at", "status", "model_version", "prediction", "predicted_class", "fraud_probability")


def model_store_registry(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Given and published versions in one registry, after publishing the latest one anew."""
    store = store_root or run_dir(spark, "model_store")
    registry, nodes = tables.model_versions(spark, base, store), tables.forest_nodes(spark, base, store)
    latest = tr.republish(spark, store, registry, nodes, fo.latest_committed_version(registry))
    registry, nodes = tables.model_versions(spark, base, store), tables.forest_nodes(spark, base, store)
    own = [n for n, _ in versioned.committed_versions(spark, store)]
    counts = nodes.groupBy("version").agg(F.countDistinct("tree_id").alias("trees"), F.count(F.lit(1)).alias("nodes"))
    return registry.join(counts, "version", "left").select(
        *tr.REGISTRY_COLUMNS, F.when(F.col("version").isin(own), "published").otherwise("given").alias("source"),
        F.coalesce("trees", F.lit(0)).alias("trees"), F.coalesce("nodes", F.lit(0)).alias("nodes"),
        (F.col("version") == latest).alias("is_latest"))


def fill_store(spark: SparkSession, base: str, store: str) -> None:
    """Bring every committed version of the given registry into a store, under its own number.

    The highest one comes last. Versions that the store has already stay as they are.
    """
    registry, nodes = tables.model_versions(spark, base, store), tables.forest_nodes(spark, base, store)
    there = {n for n, _ in versioned.committed_versions(spark, store)}
    for number in fo.committed_version_list(registry):
        if number not in there:
            path = f"{store}/v={number}"
            for name, rows in (("forest_nodes", nodes), ("model_versions", registry)):
                rows.filter(F.col("version") == number).write.mode("overwrite").parquet(f"{path}/{name}")
            versioned.commit(spark, path)


def publish_model_version(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Publish the latest committed model again as the next version of a store that holds all versions.

    Returns the store as it is then. Its latest model stays latest until the new version is committed.
    """
    store = store_root or run_dir(spark, "model_store")
    fill_store(spark, base, store)
    registry, nodes = tables.model_versions(spark, base, store), tables.forest_nodes(spark, base, store)
    source = fo.latest_committed_version(registry)
    new = tr.republish(spark, store, registry, nodes, source)
    paths = [path for _, path in versioned.committed_versions(spark, store)]
    entries, trees = (spark.read.parquet(*[f"{path}/{name}" for path in paths]) for name in ("model_versions", "forest_nodes"))
    counts = trees.groupBy("version").agg(F.countDistinct("tree_id").cast("int").alias("trees"),
                                          F.count(F.lit(1)).alias("nodes"))
    is_new = F.col("version") == new
    return entries.join(counts, "version", "left").select(
        "version", F.when(is_new, F.lit(source).cast("bigint")).alias("source_version"), "num_trees",
        F.coalesce("trees", F.lit(0)).alias("trees"), F.coalesce("nodes", F.lit(0).cast("bigint")).alias("nodes"),
        is_new.alias("is_latest"))


def training_run_report(spark: SparkSession, base: str, work_root: str | None = None) -> DataFrame:
    """What a training run on all landed history wrote, read back, and what its model consists of."""
    root = work_dir(spark, "training_report", work_root)
    run = run_training(spark, rl.raw_only(tables.txn_lines(spark, base)), "raw/", root,
                       registry=tables.model_versions(spark, base))
    if run.published is None:
        raise tr.EmptyOutputError(f"training on raw/ published nothing: {run.status}")
    summary, rows = run.published.summary, []
    for output, path in (("train", f"{run.splits}/split=train"), ("test", f"{run.splits}/split=test"),
                         ("model", f"{run.published.path}/model")):
        written = output_manifest(spark, path).first() if versioned.exists(spark, path) else None
        if not written or not written["objects"]:
            raise tr.EmptyOutputError(f"the output '{output}' holds no object")
        read = None if output == "model" else spark.read.parquet(path).count()
        about = (summary.model_type, summary.stages, summary.trees, summary.nodes) if output == "model" else (None,) * 4
        rows.append((output, read, written["objects"], written["total_bytes"], written["first_paths"], *about))
    return spark.createDataFrame(
        rows, "output string, rows bigint, objects bigint, total_bytes bigint, first_paths array<string>, "
              "model_type string, stages array<string>, num_trees int, total_nodes bigint")

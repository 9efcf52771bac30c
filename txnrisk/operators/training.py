"""Fit, publish and describe fraud models with stock MLlib stages.

The pipeline is the training job's: assemble the features into a vector
(null or NaN is an error), standardise with the mean and sample deviation
of the train part's finite values, index the label by descending frequency, and fit a
class-weighted random forest. Only stock stages are used, so a saved model
loads anywhere with ``PipelineModel.load``.

Publishing writes each model to its own version folder under a model store
root and commits it last (see ``txnrisk.sources.versioned``): 'latest' is
the highest committed version, so a publish never leaves a gap without a
model and never deletes another version. Next to the MLlib model each
version carries its registry row and its tree nodes in the registry's
table layout, so registry reports and registry scoring work on it too.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import (SQLTransformer, StandardScaler, StandardScalerModel, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from txnrisk.config import TrainingConfig
from txnrisk.functions.numbers import is_finite
from txnrisk.sources import versioned
from txnrisk.sources.manifest import output_manifest
from txnrisk.sources.tables import with_published

T = TypeVar("T")
R = TypeVar("R")

#: Stands for an infinite feature value: beyond every finite one that occurs, also after scaling.
FAR = 1e200
#: Rows that one partition of a fit holds on average, until there are ``FIT_PARTS``.
FIT_ROWS = 10_000
#: Each partition sends statistics of every tree node, so larger inputs get larger partitions, not more of them ...
FIT_PARTS = 12
#: ... up to this many rows, which a task can hold.
MOST_FIT_ROWS = 500_000
#: Fits or writes that run at the same time where several are independent.
FITS_AT_ONCE = 3


def capped(feature: str) -> str:
    return f"_capped_{feature}"


def finite_scaler(train: DataFrame, features: tuple[str, ...]) -> StandardScalerModel:
    """Mean and sample deviation of each feature's finite values, as a stock scaler model.

    The scaler is fitted on two rows that have exactly these statistics.
    """
    values = train.select(F.posexplode(F.array(*[F.col(name).cast("double") for name in features])).alias("at", "x"))
    stats = {r["at"]: r for r in values.filter(is_finite(F.col("x"))).groupBy("at").agg(
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("spread")).collect()}
    means, spreads = ([stats[i][name] or 0.0 if i in stats else 0.0 for i in range(len(features))]
                      for name in ("mean", "spread"))
    pair = [(Vectors.dense([m + sign * d / 2 ** 0.5 for m, d in zip(means, spreads)]),) for sign in (-1, 1)]
    return StandardScaler(inputCol="numericFeatures", outputCol="features", withMean=True, withStd=True).fit(
        train.sparkSession.createDataFrame(pair, ["numericFeatures"]))


def label_indexer(train: DataFrame, label: str) -> tuple[StringIndexerModel, int]:
    """Labels by descending frequency, ties by text, as a stock indexer model, and the number of rows."""
    counts = (train.groupBy(F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
              .collect())
    labels = [r["label"] for r in sorted(counts, key=lambda r: (-r["rows"], r["label"] or "")) if r["label"] is not None]
    return (StringIndexerModel.from_labels(labels, inputCol=label, outputCol="label", handleInvalid="error"),
            sum(r["rows"] for r in counts))


def fit_parts(rows: int) -> int:
    """Number of partitions for a fit on ``rows`` rows, whatever the cluster.

    Beyond ``FIT_PARTS`` it is a multiple of it, so that the last tasks of a pass don't leave most cores idle.
    """
    return min(rows // FIT_ROWS + 1, FIT_PARTS * max(1, -(-rows // (FIT_PARTS * MOST_FIT_ROWS))))


def laid_out(train: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """The same partitions and row order for the same rows, on any cluster.

    A forest draws its samples by partition and position, so this makes fits repeatable.
    """
    key = F.xxhash64(*columns)
    return (train.repartition(fit_parts(rows), key).sortWithinPartitions(key, *columns))


def fit(train: DataFrame, cfg: TrainingConfig = TrainingConfig()) -> PipelineModel:
    """Fit on every row of ``train``; infinite values rank beyond finite ones.

    Rows are made into vectors once, and only these are kept in memory for the forest. It remembers the node that
    each row has reached in each tree, so a level doesn't start at the roots.
    """
    fp = cfg.forest
    caps = ", ".join(f"CASE WHEN abs(`{f}`) = double('Infinity') THEN sign(`{f}`) * {FAR!r}D ELSE `{f}` END "
                     f"AS `{capped(f)}`" for f in cfg.features)
    indexer, n_rows = label_indexer(train, cfg.label)
    prepare = [
        SQLTransformer(statement=f"SELECT *, {caps} FROM __THIS__"),
        VectorAssembler(inputCols=[capped(f) for f in cfg.features], outputCol="numericFeatures", handleInvalid="error"),
        finite_scaler(train, cfg.features),
        indexer,
    ]
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol=cfg.weight,
        numTrees=fp.num_trees, maxDepth=fp.max_depth, maxBins=fp.max_bins,
        impurity=fp.impurity, featureSubsetStrategy=fp.feature_subset_strategy,
        bootstrap=fp.bootstrap, subsamplingRate=fp.subsampling_rate,
        minInstancesPerNode=fp.min_instances_per_node, seed=fp.seed,
        cacheNodeIds=True, checkpointInterval=-1)
    columns = [*cfg.features, cfg.label, cfg.weight]
    rows = PipelineModel(prepare).transform(laid_out(train.select(*columns), columns, n_rows))
    rows = rows.select("features", "label", cfg.weight).persist()
    try:
        return PipelineModel([*prepare, forest.fit(rows)])
    finally:
        rows.unpersist()


def side_by_side(spark: SparkSession, job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Results of ``job`` for each item, in order; a few run at once, so that small jobs fill the cluster."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items, chunksize=1)


def stages(model: PipelineModel):
    scaler = next(s for s in model.stages if isinstance(s, StandardScalerModel))
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    forest = next(s for s in model.stages if isinstance(s, RandomForestClassificationModel))
    return scaler, indexer, forest


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``fraud_probability`` (the forest's share for the label
    '1') and ``predicted_class`` (the label value of the predicted index)."""
    _, indexer, _ = stages(model)
    labels = list(indexer.labels)
    fraud_idx = labels.index("1") if "1" in labels else None
    scoring = PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])
    out = scoring.transform(rows)
    cls = F.lit(None).cast("int")
    for i, lab in enumerate(labels):
        cls = F.when(F.col("prediction") == float(i), F.lit(int(lab))).otherwise(cls)
    prob = (vector_to_array("probability")[fraud_idx] if fraud_idx is not None
            else F.lit(None).cast("double"))
    return out.select(*keep, prob.alias("fraud_probability"), cls.alias("predicted_class"))


@dataclass
class ModelSummary:
    model_type: str
    stages: list[str]
    trees: int
    nodes: int


def summarize(model: PipelineModel) -> ModelSummary:
    _, _, forest = stages(model)
    return ModelSummary(type(forest).__name__, [type(s).__name__ for s in model.stages], forest.getNumTrees,
                        forest.totalNumNodes)


# ---------------------------------------------------------------- publishing

@dataclass
class Published:
    version: int
    path: str
    run_id: str
    summary: ModelSummary


class EmptyOutputError(RuntimeError):
    """Raised when an output that must hold data holds none."""


def first_free(registry: DataFrame | None) -> int:
    """One above the highest version of a registry, of any status."""
    return (registry.agg(F.max("version")).first()[0] or 0) + 1 if registry is not None else 1


def add_version(spark: SparkSession, store_root: str, at_least: int, note: str,
                tables: Callable[[int, str], dict[str, DataFrame]]) -> tuple[int, str]:
    """Write a new version beside its siblings and commit it last; returns its number and path.

    ``tables`` gives the version's rows of each registry table, by name. Every version has a
    ``model_versions`` row and ``forest_nodes``, so all jobs can read and score with it, whoever published
    it. Two writers at once get two numbers; one that stops midway leaves the latest version as it was.
    """
    version, path = versioned.claim_version(spark, store_root, at_least)

    def write(table: tuple[str, DataFrame]) -> None:
        name, rows = table
        rows.write.parquet(f"{path}/{name}")
        if not output_manifest(spark, f"{path}/{name}").first()["objects"] or spark.read.parquet(f"{path}/{name}").isEmpty():
            raise EmptyOutputError(f"publishing wrote nothing to {path}/{name}")

    side_by_side(spark, write, tables(version, path).items())
    versioned.commit(spark, path, note=note)
    return version, path


def republish(spark: SparkSession, store_root: str, registry: DataFrame, nodes: DataFrame, source: int) -> int:
    """Publish version ``source`` of a registry again, one above its highest version."""
    started, run_id = dt.datetime.now(dt.timezone.utc), f"run_{uuid.uuid4().hex}"

    def rows(version: int, path: str) -> dict[str, DataFrame]:
        own, number = F.col("version") == source, F.lit(version).cast("bigint")
        return {"forest_nodes": nodes.filter(own).withColumn("version", number),
                "model_versions": registry.filter(own).withColumns({
                    "version": number, "run_id": F.lit(run_id), "started_at": F.lit(started),
                    "committed_at": F.current_timestamp()})}

    return add_version(spark, store_root, first_free(registry), run_id, rows)[0]


def registry_nodes(spark: SparkSession, model_path: str, forest_stage_dir: str,
                   version: int) -> DataFrame:
    """The fitted forest's nodes in the registry's table layout, read from
    MLlib's saved data with Spark."""
    data = spark.read.parquet(f"{model_path}/stages/{forest_stage_dir}/data")
    n = F.col("nodeData")
    is_split = n["leftChild"] >= 0
    return data.select(
        F.lit(version).cast("bigint").alias("version"), F.col("treeID").alias("tree_id"),
        n["id"].alias("node_id"), n["prediction"].alias("prediction"),
        n["impurity"].alias("impurity"), n["impurityStats"].alias("impurity_stats"),
        n["rawCount"].alias("raw_count"), F.when(is_split, n["gain"]).alias("gain"),
        n["leftChild"].alias("left_child"), n["rightChild"].alias("right_child"),
        F.when(is_split, F.struct(n["split"]["featureIndex"].alias("feature_index"),
                                  n["split"]["leftCategoriesOrThreshold"][0].alias("threshold")))
        .alias("split"))


def publish(spark: SparkSession, model: PipelineModel, store_root: str, trigger: str,
            row_count: int, started_at, registry: DataFrame | None = None,
            cfg: TrainingConfig = TrainingConfig(), run_id: str | None = None,
            valid_rows: int | None = None) -> Published:
    """Save ``model`` as the next version under ``store_root`` and commit it last."""
    run_id = run_id or f"run_{uuid.uuid4().hex}"
    scaler, indexer, forest = stages(model)

    def rows(version: int, path: str) -> dict[str, DataFrame]:
        model.write().save(f"{path}/model")
        entry = spark.createDataFrame(
            [(version, run_id, trigger, "committed", started_at, row_count, list(cfg.features),
              [float(x) for x in scaler.mean], [float(x) for x in scaler.std], list(indexer.labels),
              forest.getNumTrees, valid_rows)],
            "version long, run_id string, trigger string, status string, started_at timestamp, "
            "row_count long, feature_names array<string>, feature_mean array<double>, "
            "feature_std array<double>, labels array<string>, num_trees int, valid_rows long")
        return {"forest_nodes": registry_nodes(spark, f"{path}/model", f"{model.stages.index(forest)}_{forest.uid}", version),
                "model_versions": entry.withColumn("committed_at", F.current_timestamp())}

    version, path = add_version(spark, store_root, first_free(registry), run_id, rows)
    return Published(version, path, run_id, summarize(model))


def latest_published(spark: SparkSession, store_root: str) -> tuple[int, str] | None:
    """The highest committed version of the store, or None."""
    committed = versioned.committed_versions(spark, store_root)
    return committed[-1] if committed else None


#: Columns of the given registry, which published versions share.
REGISTRY_COLUMNS = ("version", "run_id", "trigger", "status", "started_at", "committed_at", "row_count",
                    "feature_names", "feature_mean", "feature_std", "labels", "num_trees")


def merged_registry(spark: SparkSession, store_root: str, registry: DataFrame,
                    nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The given registry and trees together with all committed versions of a store."""
    return (with_published(spark, registry.select(*REGISTRY_COLUMNS), "model_versions", store_root),
            with_published(spark, nodes, "forest_nodes", store_root))

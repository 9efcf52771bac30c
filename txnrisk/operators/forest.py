"""Score rows with forests stored in the model registry.

A published model is a registry row (``model_versions``: feature order,
standardisation statistics, label values) plus its tree nodes
(``forest_nodes``). The nodes of a version become a few arrays, bounded by the
size of the model, and every row walks down all trees at once, a batch of rows
at a time, without a shuffle. The trees' normalised leaf distributions are
averaged, and the first largest class is the prediction.

Only model parameters reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import features_usable


class NoCommittedModelError(LookupError):
    """Raised when the registry holds no committed model."""


@dataclass
class Forest:
    """Trees as arrays over all their nodes, one tree after another."""

    tree_ids: np.ndarray
    roots: np.ndarray
    #: Splits on the longest way down each tree.
    depths: np.ndarray
    node_ids: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    #: Where a row goes from a node if its feature is at most the threshold, and where if not. Leaves lead to themselves.
    children: np.ndarray
    #: Share of each class in a node.
    shares: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Forest:
        """``nodes`` has ``tree_id, node_id, left_child, right_child, feature, threshold, impurity_stats``."""
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        tree, node, left, right, feature = (
            nodes[c].fill_null(-1).to_numpy().astype(np.int64)
            for c in ("tree_id", "node_id", "left_child", "right_child", "feature"))
        own, splits = np.arange(len(node)), (feature >= 0) & (left >= 0)
        names = (tree << 32) + node

        def place(child: np.ndarray) -> np.ndarray:
            wanted = np.where(splits, (tree << 32) + child, names)
            found = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
            if (names[found] != wanted).any():
                raise ValueError("a tree lacks some of its nodes")
            return np.where(splits, found, own)

        children = np.stack([place(left), place(right)], axis=1)
        tree_ids, roots = np.unique(tree, return_index=True)
        depths, level = np.zeros(len(roots), np.int64), roots
        while len(level := level[splits[level]]):
            depths[np.searchsorted(tree_ids, tree[level])] += 1
            level = children[level].reshape(-1)
        stats = np.array(nodes["impurity_stats"].to_pylist(), dtype=float)
        total = stats.sum(axis=1, keepdims=True)
        return cls(tree_ids, roots, depths, node, np.where(splits, feature, 0),
                   nodes["threshold"].fill_null(0.0).to_numpy(), children,
                   np.divide(stats, total, out=np.zeros_like(stats), where=total != 0))

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, the leaf that each row reaches. NaN is above every threshold."""
        row = np.arange(len(rows))
        for root, depth in zip(self.roots, self.depths):
            at = np.full(len(rows), root)
            for _ in range(depth):
                below = rows[row, self.features[at]] <= self.thresholds[at]
                at = self.children[at, 1 - below]
            yield at

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the trees' class shares, per row."""
        votes = np.zeros((len(rows), self.shares.shape[1]))
        for leaf in self.leaves(rows):
            votes += self.shares[leaf]
        return votes


@dataclass
class RegistryModel:
    version: int
    feature_names: list[str]
    mean: list[float]
    std: list[float]
    labels: list[str]
    forest: Forest

    @property
    def num_trees(self) -> int:
        return len(self.forest.roots)

    @property
    def fraud_index(self) -> int | None:
        return self.labels.index("1") if "1" in self.labels else None


def committed(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("status") == "committed")


def latest_committed_version(registry: DataFrame) -> int:
    """Highest committed version; versions being written or failed never count."""
    row = committed(registry).agg(F.max("version").alias("v")).collect()[0]
    if row["v"] is None:
        raise NoCommittedModelError("the model registry has no committed version")
    return int(row["v"])


def newest_committed_versions(registry: DataFrame, n: int) -> list[int]:
    rows = committed(registry).select("version").orderBy(F.desc("version")).limit(n).collect()
    return [int(r["version"]) for r in rows]


def committed_version_list(registry: DataFrame) -> list[int]:
    return sorted(int(r["version"]) for r in committed(registry).select("version").collect())


def load_models(registry: DataFrame, nodes: DataFrame, versions: list[int]) -> dict[int, RegistryModel]:
    """The models of ``versions``; their nodes are read in one pass."""
    meta = {int(r["version"]): r for r in registry.filter(F.col("version").isin(versions))
            .select("version", "feature_names", "feature_mean", "feature_std", "labels").collect()}
    trees = (nodes.filter(F.col("version").isin(versions))
             .select("version", "tree_id", "node_id", "left_child", "right_child",
                     F.col("split.feature_index").alias("feature"), F.col("split.threshold").alias("threshold"),
                     "impurity_stats").toArrow())
    of = trees["version"].to_numpy()
    return {v: RegistryModel(v, list(meta[v]["feature_names"]), list(meta[v]["feature_mean"]),
                             list(meta[v]["feature_std"]), list(meta[v]["labels"]),
                             Forest.from_nodes(trees.filter(pa.array(of == v)))) for v in versions}


# ---------------------------------------------------------------- scoring

def standardized(model: RegistryModel) -> list[Column]:
    """z_j = (x_j - mean_j) / std_j in model feature order; 0 when std_j is 0."""
    out = []
    for name, m, s in zip(model.feature_names, model.mean, model.std):
        x = F.col(name)
        out.append(F.lit(0.0) if s == 0 else (x - F.lit(float(m))) / F.lit(float(s)))
    return out


def _label_lookup(index: Column, labels: list[str]) -> Column:
    expr = F.lit(None).cast("int")
    for i, label in enumerate(labels):
        value = int(label) if label.lstrip("-").isdigit() else None
        expr = F.when(index == F.lit(float(i)), F.lit(value).cast("int")).otherwise(expr)
    return expr


def _rows(features: pa.Array, width: int) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(features), width)


def _decision(model: RegistryModel) -> Column:
    """``prediction, fraud``: the index of the likeliest class and the probability of fraud."""
    forest, width, fraud = model.forest, len(model.feature_names), model.fraud_index

    def run(features: pa.Array) -> pa.Array:
        votes = forest.votes(_rows(features, width))
        share = (pa.nulls(len(votes), pa.float64()) if fraud is None
                 else pa.array(votes[:, fraud] / votes.sum(axis=1)))
        return pa.StructArray.from_arrays([pa.array(votes.argmax(axis=1).astype(float)), share], ["prediction", "fraud"])

    run.__annotations__ = {"features": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "prediction double, fraud double")(F.array(*standardized(model)))


def reached_leaves(model: RegistryModel) -> Column:
    """An array of ``tree_id, leaf_id``: the leaf that a row reaches in every tree."""
    forest, width = model.forest, len(model.feature_names)

    def run(features: pa.Array) -> pa.Array:
        rows = _rows(features, width)
        leaves = forest.node_ids[np.stack(list(forest.leaves(rows)), axis=1)].astype(np.int32).reshape(-1)
        trees = np.tile(forest.tree_ids.astype(np.int32), len(rows))
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(forest.roots)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array(trees), pa.array(leaves)], ["tree_id", "leaf_id"]))

    run.__annotations__ = {"features": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<struct<tree_id:int,leaf_id:int>>")(F.array(*standardized(model)))


def score(df: DataFrame, model: RegistryModel, tag: str = "") -> DataFrame:
    """Add ``status``, ``model_version``, ``prediction``, ``predicted_class`` and
    ``fraud_probability`` (suffixed with ``tag`` when given) to every row.

    Rows with a null or NaN feature get status 'invalid' and null scores; the
    forest still sees them (as NaN) so that no row is split off and unioned
    back.
    """
    sfx = f"_{tag}" if tag else ""
    decided = f"_decision{sfx}"
    usable = features_usable(tuple(model.feature_names))
    prediction = F.col(f"{decided}.prediction")
    return df.select("*", _decision(model).alias(decided)).select(
        *df.columns,
        F.when(usable, F.lit("scored")).otherwise(F.lit("invalid")).alias(f"status{sfx}"),
        F.when(usable, F.lit(model.version).cast("bigint")).alias(f"model_version{sfx}"),
        F.when(usable, prediction).alias(f"prediction{sfx}"),
        F.when(usable, _label_lookup(prediction, model.labels)).alias(f"predicted_class{sfx}"),
        F.when(usable, F.col(f"{decided}.fraud")).alias(f"fraud_probability{sfx}"))


def score_as_of(df: DataFrame, models: dict[int, RegistryModel], version_col: str) -> DataFrame:
    """Score each row with the model named by its ``version_col``, all in one pass.

    Adds ``score_status, prediction, predicted_class, fraud_probability``; they are null for rows whose
    version is null or unknown.
    """
    names = list(dict.fromkeys(name for m in models.values() for name in m.feature_names))

    def run(features: pa.Array, versions: pa.Array) -> pa.Array:
        rows, of = _rows(features, len(names)), versions.fill_null(-1).to_numpy()
        out = np.full((3, len(rows)), np.nan)
        for version, model in models.items():
            own = np.flatnonzero(of == version)
            raw = rows[own][:, [names.index(name) for name in model.feature_names]]
            whole = ~np.isnan(raw).any(axis=1)
            own, raw, std = own[whole], raw[whole], np.array(model.std)
            votes = model.forest.votes(np.where(std == 0, 0.0, (raw - np.array(model.mean)) / np.where(std == 0, 1.0, std)))
            first = votes.argmax(axis=1)
            known = [float(x) if x.lstrip("-").isdigit() else np.nan for x in model.labels]
            out[0, own], out[1, own] = first, np.array(known)[first]
            if model.fraud_index is not None:
                out[2, own] = votes[:, model.fraud_index] / votes.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(x, from_pandas=True) for x in out], ["prediction", "predicted_class", "fraud"])

    run.__annotations__ = {"features": pa.Array, "versions": pa.Array, "return": pa.Array}
    decide = F.arrow_udf(run, "prediction double, predicted_class double, fraud double")
    features = F.array(*[F.col(name) for name in names]).cast("array<double>")
    known = F.col(version_col).isin(list(models))
    return df.select("*", decide(features, F.col(version_col).cast("long")).alias("_decision")).select(
        *df.columns,
        F.when(known & F.col("_decision.prediction").isNotNull(), F.lit("scored")).when(known, F.lit("invalid"))
        .alias("score_status"),
        F.col("_decision.prediction").alias("prediction"),
        F.col("_decision.predicted_class").cast("int").alias("predicted_class"),
        F.col("_decision.fraud").alias("fraud_probability"))

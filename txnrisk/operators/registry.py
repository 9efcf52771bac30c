"""Structure of stored forests: node depths, root-to-leaf paths and as-of
version lookup.

Depths and paths are computed per tree with ``applyInPandas`` grouped by
(version, tree_id). One group is one tree, whose node count is bounded by
the depth limit of the model (at most 2^(depth+1) - 1 nodes), so no group
grows with the data; the traversal is a short loop over that tree's nodes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH_SCHEMA = "version long, tree_id int, node_id int, depth int"
PATH_SCHEMA = "version long, tree_id int, node_id int, depth int, conditions array<string>"


def _walk(tree: pd.DataFrame, with_path: bool) -> pd.DataFrame:
    """Depth (and split conditions from the root) of every node reachable from 0."""
    left = dict(zip(tree["node_id"], tree["left_child"]))
    right = dict(zip(tree["node_id"], tree["right_child"]))
    texts = {}
    if with_path:
        for nid, name, thr in zip(tree["node_id"], tree["name"], tree["thr"]):
            if thr is not None and not pd.isna(thr):
                texts[nid] = (name, repr(float(thr)))
    out_ids, out_depth, out_cond = [], [], []
    stack = [(0, 0, [])] if 0 in left else []
    while stack:
        nid, depth, cond = stack.pop()
        out_ids.append(nid)
        out_depth.append(depth)
        out_cond.append(cond)
        lc, rc = left.get(nid, -1), right.get(nid, -1)
        if lc is not None and lc >= 0:
            name, thr = texts.get(nid, (None, None))
            stack.append((int(rc), depth + 1, cond + [f"{name} > {thr}"] if with_path else cond))
            stack.append((int(lc), depth + 1, cond + [f"{name} <= {thr}"] if with_path else cond))
    out = pd.DataFrame({"version": tree["version"].iloc[0] if len(tree) else None,
                        "tree_id": tree["tree_id"].iloc[0] if len(tree) else None,
                        "node_id": out_ids, "depth": out_depth})
    if with_path:
        out["conditions"] = out_cond
    known = set(tree["node_id"])
    return out[out["node_id"].isin(known)]


def node_depths(nodes: DataFrame, with_path: bool = False,
                feature_names: DataFrame | None = None) -> DataFrame:
    """``version, tree_id, node_id, depth`` for every node reachable from node 0;
    with ``with_path`` also ``conditions``, the split texts from the root, with
    names from ``feature_names`` (``version, names``)."""
    cols = ["version", "tree_id", "node_id", "left_child", "right_child"]
    table = nodes.select(*cols, F.col("split.feature_index").alias("fi"),
                         F.col("split.threshold").alias("thr"))
    if with_path:
        table = (table.join(F.broadcast(feature_names), "version", "left")
                 .select(*cols, F.element_at("names", F.col("fi") + 1).alias("name"), "thr"))
        return table.groupBy("version", "tree_id").applyInPandas(
            lambda pdf: _walk(pdf, True), PATH_SCHEMA)
    return table.select(*cols).groupBy("version", "tree_id").applyInPandas(
        lambda pdf: _walk(pdf, False), DEPTH_SCHEMA)


def live_versions(registry: DataFrame) -> list[tuple]:
    """Commit times in order, each with the highest version committed by then; one per training run."""
    commits = sorted(tuple(r) for r in registry.filter(F.col("status") == "committed").select(
        F.unix_micros("committed_at"), "version").collect())
    out, top = [], None
    for at, version in commits:
        top = version if top is None else max(top, version)
        out.append((at, top))
    return out


def attach_live_version(df: DataFrame, registry: DataFrame, time_col: str) -> DataFrame:
    """Add ``model_version``: the highest committed version committed at or before
    ``time_col``; null before the first commit.

    The commit times become a tree of comparisons, so a row takes as many steps as the
    logarithm of the number of training runs, and nothing is joined.
    """
    commits, time = live_versions(registry), F.unix_micros(time_col)

    def search(low: int, high: int) -> Column:
        """The version of the last of the first ``high`` commits that is not after the row; at least ``low`` are not."""
        if low == high:
            return F.lit(commits[low - 1][1] if low else None).cast("bigint")
        middle = (low + high) // 2
        return F.when(time < commits[middle][0], search(low, middle)).otherwise(search(middle + 1, high))

    return df.withColumn("model_version", search(0, len(commits)))

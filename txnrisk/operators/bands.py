"""Weighted Gini splits on banded features: a one-split stump and a small
greedy tree, both exact and deterministic.

Banded features take few values (16 for amount, 16 for each clipped
component), so the training rows are first reduced to a count per band
combination and class. That reduction is one hash aggregate with map-side
combine, and its size is bounded by the band grid, not by the data. Every
split search then runs on the reduced table; only the chosen splits (at
most one per node) reach the driver.

Class weights enter as ``n(c) * weight(c)``: every row of a class carries
the same weight, so multiplying exact counts gives the weight sums without
order-dependent rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import LABEL, WEIGHT


def _score(l0, l1, r0, r1):
    return l0 * l1 / (l0 + l1) + r0 * r1 / (r0 + r1)


def band_counts(weighted: DataFrame, bands: dict) -> DataFrame:
    """Counts per band combination with class weight sums ``w0, w1``.

    ``weighted`` holds training rows with ``Class`` and ``weight``;
    ``bands`` maps output names to band expressions.
    """
    per_class = (weighted.select(*[expr.alias(name) for name, expr in bands.items()],
                                 LABEL, WEIGHT)
                 .groupBy(*bands, LABEL)
                 .agg(F.count(F.lit(1)).alias("n"), F.first(WEIGHT).alias("cw")))
    return (per_class.groupBy(*bands)
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(F.col(LABEL) == 0, F.col("n") * F.col("cw"))
                       .otherwise(0.0)).alias("w0"),
                 F.sum(F.when(F.col(LABEL) == 1, F.col("n") * F.col("cw"))
                       .otherwise(0.0)).alias("w1")))


def candidate_cuts(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Score every cut midway between consecutive values of ``value`` within
    ``keys``: left sums are at or below the cut, right sums above it."""
    order = Window.partitionBy(*keys).orderBy("value")
    left = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    right = order.rowsBetween(1, Window.unboundedFollowing)
    scored = (stats
              .withColumn("next_value", F.lead("value").over(order))
              .withColumn("l0", F.sum("w0").over(left))
              .withColumn("l1", F.sum("w1").over(left))
              .withColumn("r0", F.sum("w0").over(right))
              .withColumn("r1", F.sum("w1").over(right))
              .filter(F.col("next_value").isNotNull()))
    return scored.select(*keys, ((F.col("value") + F.col("next_value")) / 2.0).alias("cut"),
                         _score(F.col("l0"), F.col("l1"), F.col("r0"), F.col("r1"))
                         .alias("score"))


def amount_band_stump(weighted: DataFrame, band_expr) -> DataFrame:
    """One weighted Gini split over amount bands.

    Output: one row per band present with ``rows``, ``side``, ``threshold`` and
    ``fraud_probability`` (the class 1 share of the weight on its side).
    """
    per_band = band_counts(weighted, {"band": band_expr})
    stats = per_band.select(F.lit(0).alias("node"), F.col("band").alias("value"), "w0", "w1")
    cuts = candidate_cuts(stats, ["node"])
    best = (cuts.withColumn("rank", F.row_number().over(
        Window.partitionBy("node").orderBy("score", "cut")))
        .filter(F.col("rank") == 1).select(F.col("cut").alias("threshold")))
    # ``best`` holds at most one row: the chosen cut, or none with one band.
    with_cut = per_band.join(F.broadcast(best), F.lit(True), "left")
    side = (F.when(F.col("threshold").isNull(), F.lit("root"))
            .when(F.col("band") <= F.col("threshold"), F.lit("left"))
            .otherwise(F.lit("right")))
    sided = with_cut.withColumn("side", side)
    totals = Window.partitionBy("side")
    return sided.select(
        "band", "rows", "side", "threshold",
        (F.sum("w1").over(totals) / (F.sum("w0").over(totals) + F.sum("w1").over(totals)))
        .alias("fraud_probability"))


@dataclass
class Node:
    heap: int
    depth: int
    w0: float
    w1: float
    rows: int
    feature: str | None = None
    threshold: float | None = None


def greedy_tree(weighted: DataFrame, bands: dict, max_depth: int = 3) -> list[Node]:
    """Grow a depth-limited weighted Gini tree on banded features.

    Nodes are addressed by heap index (root 1, children 2i and 2i+1) while
    growing. Each level is one aggregate over the reduced band table, keyed
    by (node, feature, value); the best split of each node is chosen with
    a window partitioned by node. Returns the nodes in pre-order.
    """
    names = list(bands)
    cells = band_counts(weighted, bands).cache()
    try:
        splits: dict[int, tuple[str, float]] = {}
        nodes: dict[int, Node] = {}
        frontier = [1]
        for depth in range(max_depth + 1):
            if not frontier:
                break
            routed = cells.withColumn("heap", _route(splits, names)).filter(
                F.col("heap").isin(frontier))
            totals = {r["heap"]: r for r in routed.groupBy("heap").agg(
                F.sum("w0").alias("w0"), F.sum("w1").alias("w1"),
                F.sum("rows").alias("rows")).collect()}
            for h in frontier:
                t = totals[h]
                nodes[h] = Node(h, depth, float(t["w0"]), float(t["w1"]), int(t["rows"]))
            if depth == max_depth:
                break
            long = routed.select("heap", "w0", "w1", F.inline(F.array(*[
                F.struct(F.lit(i).alias("feature_pos"), F.col(n).cast("double").alias("value"))
                for i, n in enumerate(names)])))
            stats = long.groupBy("heap", "feature_pos", "value").agg(
                F.sum("w0").alias("w0"), F.sum("w1").alias("w1"))
            cuts = candidate_cuts(stats, ["heap", "feature_pos"])
            best = (cuts.withColumn("rank", F.row_number().over(
                Window.partitionBy("heap").orderBy("score", "feature_pos", "cut")))
                .filter(F.col("rank") == 1).collect())
            next_frontier = []
            for b in best:
                node = nodes[b["heap"]]
                parent = node.w0 * node.w1 / (node.w0 + node.w1)
                if b["score"] < parent:
                    node.feature = names[b["feature_pos"]]
                    node.threshold = float(b["cut"])
                    splits[node.heap] = (node.feature, node.threshold)
                    next_frontier += [2 * node.heap, 2 * node.heap + 1]
            frontier = sorted(next_frontier)
        return _pre_order(nodes)
    finally:
        cells.unpersist()


def _route(splits: dict[int, tuple[str, float]], names: list[str]):
    """Heap index of the deepest node reached under the splits made so far."""
    def node_expr(heap: int):
        if heap not in splits:
            return F.lit(heap)
        feature, threshold = splits[heap]
        return F.when(F.col(feature) <= F.lit(threshold), node_expr(2 * heap)).otherwise(
            node_expr(2 * heap + 1))
    return node_expr(1)


def _pre_order(nodes: dict[int, Node]) -> list[Node]:
    out: list[Node] = []

    def visit(heap: int):
        node = nodes.get(heap)
        if node is None:
            return
        out.append(node)
        if node.feature is not None:
            visit(2 * heap)
            visit(2 * heap + 1)
    visit(1)
    return out

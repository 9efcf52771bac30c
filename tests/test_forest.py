"""Stored forests give the scores of the models they came from."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txnrisk.operators import forest as fo

NODE = ("version long, tree_id int, node_id int, left_child int, right_child int, "
        "split struct<feature_index:int,threshold:double>, impurity_stats array<double>")
MODEL = ("version long, status string, feature_names array<string>, feature_mean array<double>, "
         "feature_std array<double>, labels array<string>")


def test_scores_equal_those_of_the_fitted_forest(spark, tmp_path):
    rows = spark.range(2000).select(
        "id", F.rand(1).alias("a"), F.randn(2).alias("b"), F.round(F.rand(3), 1).alias("c"))
    rows = rows.withColumn("label", (F.col("a") + F.col("b") * F.col("c") > 0.6).cast("double"))
    assembler = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    fitted = RandomForestClassifier(numTrees=7, maxDepth=6, seed=5).fit(assembler.transform(rows))
    fitted.save(str(tmp_path / "fitted"))
    nodes = spark.read.parquet(str(tmp_path / "fitted" / "data")).select(F.col("treeID").alias("tree_id"), "nodeData.*").select(
        F.lit(3).cast("long").alias("version"), "tree_id", F.col("id").alias("node_id"),
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.struct(F.col("split.featureIndex").alias("feature_index"),
                 F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).alias("split"),
        F.col("impurityStats").alias("impurity_stats"))
    registry = spark.createDataFrame([(3, "committed", ["a", "b", "c"], [0.0] * 3, [1.0] * 3, ["0", "1"])], MODEL)
    model = fo.load_models(registry, nodes, [3])[3]
    assert model.num_trees == 7
    ours = {r["id"]: (r["prediction"], r["fraud_probability"]) for r in fo.score(rows, model).collect()}
    theirs = {r["id"]: (r["prediction"], r["p"]) for r in fitted.transform(assembler.transform(rows)).select(
        "id", "prediction", vector_to_array("probability")[1].alias("p")).collect()}
    assert ours == theirs


def test_odd_rows_and_trees(spark):
    """A tree of one leaf, a missing feature, a constant one, and a tree without one of its nodes."""
    nodes = [(1, 4, 0, 1, 2, (0, 0.5), [2.0, 2.0]), (1, 4, 1, -1, -1, None, [2.0, 0.0]),
             (1, 4, 2, -1, -1, None, [0.0, 2.0]), (1, 9, 0, -1, -1, None, [3.0, 1.0])]
    registry = spark.createDataFrame([(1, "committed", ["a", "b"], [0.0, 7.0], [1.0, 0.0], ["0", "1"])], MODEL)
    model = fo.load_models(registry, spark.createDataFrame(nodes, NODE), [1])[1]
    rows = spark.createDataFrame([(0.5, 1.0), (0.6, 1.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    scored = fo.score(rows, model).select("status", "prediction", "fraud_probability").collect()
    assert [tuple(r) for r in scored] == [
        ("scored", 0.0, 0.125), ("scored", 1.0, 0.625), ("invalid", None, None), ("invalid", None, None)]
    leaves = rows.limit(2).select(fo.reached_leaves(model).alias("x")).collect()
    assert [[tuple(x) for x in r["x"]] for r in leaves] == [[(4, 1), (9, 0)], [(4, 2), (9, 0)]]
    assert fo.score(rows.limit(0), model).count() == 0
    with pytest.raises(ValueError, match="lacks some of its nodes"):
        fo.load_models(registry, spark.createDataFrame(nodes[:2], NODE), [1])


def test_leaves_of_no_rows():
    nodes = pa.table({"tree_id": [0], "node_id": [0], "left_child": [-1], "right_child": [-1],
                      "feature": pa.array([None], pa.int32()), "threshold": pa.array([None], pa.float64()),
                      "impurity_stats": [[1.0, 3.0]]})
    forest = fo.Forest.from_nodes(nodes)
    assert [len(x) for x in forest.leaves(np.zeros((0, 2)))] == [0]
    assert forest.shares.tolist() == [[0.25, 0.75]]


def test_each_row_is_scored_by_its_own_version(spark):
    """Two versions with other features; an unknown version, none, and a missing feature."""
    nodes = [(1, 0, 0, 1, 2, (0, 0.5), [2.0, 2.0]), (1, 0, 1, -1, -1, None, [2.0, 0.0]),
             (1, 0, 2, -1, -1, None, [0.0, 2.0]), (2, 0, 0, -1, -1, None, [1.0, 3.0])]
    registry = spark.createDataFrame([(1, "committed", ["a"], [1.0], [2.0], ["0", "1"]),
                                      (2, "committed", ["b", "a"], [0.0] * 2, [1.0] * 2, ["1", "0"])], MODEL)
    models = fo.load_models(registry, spark.createDataFrame(nodes, NODE), [1, 2])
    rows = spark.createDataFrame([(1, 2.0, None), (1, 2.1, 0.0), (2, 2.0, 1.0), (2, 2.0, None), (7, 2.0, 1.0),
                                  (None, 2.0, 1.0)], "v long, a double, b double")
    scored = fo.score_as_of(rows, models, "v").drop("v", "a", "b").collect()
    nothing = (None, None, None)
    assert [tuple(r) for r in scored] == [
        ("scored", 0.0, 0, 0.0), ("scored", 1.0, 1, 1.0), ("scored", 1.0, 0, 0.25), ("invalid", *nothing),
        (None, *nothing), (None, *nothing)]
    assert fo.score_as_of(rows, {}, "v").filter("score_status IS NULL").count() == 6

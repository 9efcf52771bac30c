"""Jobs over the model registry and the stored forests.

The registry (``model_versions``) holds one row per training run and the
forests (``forest_nodes``) one row per tree node; both are small and fixed
by the model settings. Scoring jobs load the chosen forest as arrays
(see ``txnrisk.operators.forest``) and apply it as a projection, so
the transaction table is read once, never shuffled for scoring, and only
aggregated where a report asks for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import FEATURES, LABEL
from txnrisk.functions.features import features_usable, training_row
from txnrisk.functions.numbers import is_finite
from txnrisk.operators import forest as fo
from txnrisk.operators import profile as pf
from txnrisk.operators.registry import node_depths
from txnrisk.operators.upsert import pick_per_key
from txnrisk.sources import tables

THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]


def _registry(spark, base, store=None):
    return tables.model_versions(spark, base, store), tables.forest_nodes(spark, base, store)


def load_versions(spark: SparkSession, base: str, versions: list[int], store: str | None = None) -> dict:
    registry, nodes = _registry(spark, base, store)
    return fo.load_models(registry, nodes, versions)


def latest_model(spark: SparkSession, base: str, store: str | None = None) -> fo.RegistryModel:
    """The highest committed version, given or published."""
    registry, _ = _registry(spark, base, store)
    v = fo.latest_committed_version(registry)
    return load_versions(spark, base, [v], store)[v]


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


# ---------------------------------------------------------------- registry

def latest_model_version(spark: SparkSession, base: str) -> DataFrame:
    registry, nodes = _registry(spark, base)
    v = fo.latest_committed_version(registry)
    counts = (nodes.filter(F.col("version") == v)
              .agg(F.countDistinct("tree_id").alias("trees_present"),
                   F.count(F.lit(1)).alias("nodes")))
    row = registry.filter(F.col("version") == v).select(
        "version", "run_id", "trigger", "committed_at", "num_trees")
    return row.crossJoin(counts)


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    registry, nodes = _registry(spark, base)
    depths = node_depths(nodes).groupBy("version").agg(F.max("depth").alias("max_depth"))
    per = nodes.groupBy("version").agg(
        F.countDistinct("tree_id").alias("trees"),
        F.count(F.lit(1)).alias("total_nodes"),
        F.count(F.when(F.col("left_child") == -1, 1)).alias("leaves"))
    reg = registry.select("version", "status", "num_trees")
    return (per.join(reg, "version", "left").join(depths, "version", "left")
            .select("version", "status", "trees", "total_nodes", "leaves",
                    F.col("max_depth").cast("int").alias("max_depth"),
                    F.coalesce(F.col("trees") == F.col("num_trees"), F.lit(False))
                    .alias("complete")))


def tree_depth_profile(spark: SparkSession, base: str) -> DataFrame:
    _, nodes = _registry(spark, base)
    depths = node_depths(nodes)
    joined = nodes.join(depths, ["version", "tree_id", "node_id"])
    return joined.groupBy("version", "depth").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("left_child") == -1, 1)).alias("leaves"),
        F.avg("raw_count").alias("mean_raw_count")).select(
        "version", F.col("depth").cast("int").alias("depth"), "nodes", "leaves",
        "mean_raw_count")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity-decrease importance per committed version, normalised per tree
    and then over features."""
    registry, nodes = _registry(spark, base)
    versions = fo.committed(registry).select("version", "feature_names")
    splits = (nodes.filter(F.col("split").isNotNull() & (F.col("left_child") >= 0))
              .join(versions.select("version"), "version", "left_semi")
              .select("version", "tree_id", F.col("split.feature_index").alias("position"),
                      (F.col("gain") * F.aggregate("impurity_stats", F.lit(0.0),
                                                   lambda a, b: a + b)).alias("c")))
    per_tree = splits.groupBy("version", "tree_id", "position").agg(F.sum("c").alias("c"))
    tree_total = F.sum("c").over(Window.partitionBy("version", "tree_id"))
    shares = (per_tree.withColumn("t", tree_total).filter(F.col("t") > 0)
              .groupBy("version", "position").agg(F.sum(F.col("c") / F.col("t")).alias("s")))
    grid = versions.select("version", F.posexplode("feature_names").alias("position", "feature"))
    full = grid.join(shares, ["version", "position"], "left").fillna(0.0, ["s"])
    total = F.sum("s").over(Window.partitionBy("version"))
    ranked = full.withColumn("importance", F.when(total > 0, F.col("s") / total).otherwise(0.0))
    order = Window.partitionBy("version").orderBy(F.desc("importance"), "position")
    return ranked.select("version", "feature", "importance",
                         F.row_number().over(order).cast("int").alias("rank"))


def leaf_rules(spark: SparkSession, base: str) -> DataFrame:
    registry, nodes = _registry(spark, base)
    v = fo.latest_committed_version(registry)
    meta = registry.filter(F.col("version") == v).select(
        "version", F.col("feature_names").alias("names"), "labels")
    these = nodes.filter(F.col("version") == v)
    paths = node_depths(these, with_path=True, feature_names=meta.select("version", "names"))
    leaves = these.filter(F.col("left_child") == -1).join(
        paths, ["version", "tree_id", "node_id"]).join(F.broadcast(meta), "version")
    fraud_pos = F.array_position(F.col("labels"), "1")
    total = F.aggregate("impurity_stats", F.lit(0.0), lambda a, b: a + b)
    share = F.when(fraud_pos > 0, F.element_at("impurity_stats", fraud_pos.cast("int")) / total)
    return leaves.select("tree_id", F.col("node_id").alias("leaf_id"),
                         F.col("depth").cast("int").alias("depth"), "conditions",
                         share.alias("fraud_share"))


def model_version_history(spark: SparkSession, base: str) -> DataFrame:
    registry, _ = _registry(spark, base)
    committed = F.col("status") == "committed"
    latest = fo.committed(registry).agg(F.max("version").alias("latest"))
    nxt = (fo.committed(registry)
           .select("version", F.lead("committed_at").over(Window.orderBy("version"))
                   .alias("superseded_at")))
    return (registry.join(nxt, "version", "left").crossJoin(latest)
            .select("version", "status", "started_at", "committed_at",
                    F.when(committed, _seconds(F.col("committed_at"), F.col("started_at")))
                    .alias("run_seconds"),
                    F.coalesce(F.col("version") == F.col("latest"), F.lit(False))
                    .alias("is_latest"),
                    F.when(committed, F.col("superseded_at")).alias("superseded_at")))


# ---------------------------------------------------------------- scoring

def scaler_apply(spark: SparkSession, base: str) -> DataFrame:
    model = latest_model(spark, base)
    txns = tables.card_txns(spark, base)
    zs = []
    for name, m, s in zip(model.feature_names, model.mean, model.std):
        x = F.col(name)
        if s == 0:
            z = F.when(is_finite(x), F.lit(0.0)).when(F.isnan(x), F.lit(float("nan"))).otherwise(
                F.lit(None).cast("double"))
        else:
            z = (x - F.lit(float(m))) / F.lit(float(s))
        zs.append(z.alias(f"z_{name}"))
    return txns.select("txn_id", "ingested_at", F.lit(model.version).cast("bigint")
                       .alias("model_version"), *zs)


def _score_latest(df: DataFrame, model: fo.RegistryModel) -> DataFrame:
    return fo.score(df, model)


def score_transactions(spark: SparkSession, base: str) -> DataFrame:
    model = latest_model(spark, base)
    txns = tables.card_txns(spark, base).select("txn_id", "ingested_at", *model.feature_names)
    return _score_latest(txns, model).select(
        "txn_id", "ingested_at", "status", "model_version", "prediction", "predicted_class",
        "fraud_probability")


def score_landed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Score every well-formed row of the landed raw objects, keyed by object and
    line; rows with a null or NaN feature are 'invalid' with null scores."""
    from txnrisk.operators import raw_lines as rl
    model = latest_model(spark, base)
    rows = rl.parse_lines(rl.raw_only(tables.txn_lines(spark, base)))
    return _score_latest(rows, model).select(
        "object_key", "line_no", LABEL, "status", "model_version", "prediction",
        "predicted_class", "fraud_probability")


def _latest_row_per_txn(spark: SparkSession, base: str, model: fo.RegistryModel) -> DataFrame:
    """Each txn_id's latest ingestion, the most risky one among ties, scored."""
    txns = tables.card_txns(spark, base).select("txn_id", "ingested_at", LABEL,
                                                *model.feature_names)
    scored = _score_latest(txns, model)
    picked = pick_per_key(scored, "txn_id", [F.col("ingested_at"), F.col("fraud_probability")])
    return picked.filter(F.col("status") == "scored")


def top_risky_transactions(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` riskiest transactions: a top-k report, so the limit is the feature.
    ``orderBy().limit()`` keeps a k-row heap per task before one merge."""
    model = latest_model(spark, base)
    top = (_latest_row_per_txn(spark, base, model)
           .orderBy(F.desc("fraud_probability"), F.asc("txn_id")).limit(k))
    order = Window.orderBy(F.desc("fraud_probability"), F.asc("txn_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "txn_id",
                      "fraud_probability", LABEL)


def leaf_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Leaf reached in every tree by every scored row, with its depth and share of fraud from
    the model's nodes, a broadcast bounded by the model size."""
    model = latest_model(spark, base)
    _, nodes = _registry(spark, base)
    these = nodes.filter(F.col("version") == model.version)
    total = F.aggregate("impurity_stats", F.lit(0.0), lambda a, b: a + b)
    share = (F.get("impurity_stats", F.lit(model.fraud_index)) / total
             if model.fraud_index is not None else F.lit(None).cast("double"))
    leaves = (these.filter("left_child = -1").join(node_depths(these), ["version", "tree_id", "node_id"], "left")
              .select("tree_id", F.col("node_id").alias("leaf_id"), F.col("depth").cast("int").alias("depth"),
                      share.alias("leaf_fraud_share")))
    txns = tables.card_txns(spark, base).filter(features_usable(tuple(model.feature_names)))
    reached = txns.select("txn_id", "ingested_at", F.inline(fo.reached_leaves(model)))
    return reached.join(F.broadcast(leaves), ["tree_id", "leaf_id"]).select(
        "txn_id", "ingested_at", "tree_id", "leaf_id", "depth", "leaf_fraud_share")


def score_stability_between_versions(spark: SparkSession, base: str) -> DataFrame:
    registry, _ = _registry(spark, base)
    versions = fo.newest_committed_versions(registry, 2)
    if len(versions) < 2:
        raise fo.NoCommittedModelError("fewer than two committed versions to compare")
    new, old = versions
    models = load_versions(spark, base, [new, old])
    chosen = _latest_row_per_txn(spark, base, models[new]).select(
        "txn_id", *models[new].feature_names)
    both = fo.score(fo.score(chosen, models[new], tag="new"), models[old], tag="old")
    return both.select("txn_id", F.lit(new).cast("bigint").alias("new_version"),
                       F.lit(old).cast("bigint").alias("old_version"),
                       F.col("fraud_probability_new").alias("new_probability"),
                       F.col("fraud_probability_old").alias("old_probability"),
                       F.col("predicted_class_new").alias("new_class"),
                       F.col("predicted_class_old").alias("old_class"),
                       (F.col("predicted_class_new") != F.col("predicted_class_old"))
                       .alias("changed"))


def version_counts(rows: DataFrame, model: fo.RegistryModel) -> DataFrame:
    """One row: how a version's decisions on labelled rows turned out."""
    scored = fo.score(rows.select(LABEL, *model.feature_names), model)
    fraud, flagged = F.col(LABEL) == 1, F.col("predicted_class") == 1
    return scored.agg(F.lit(model.version).cast("bigint").alias("version"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(fraud & flagged).alias("tp"), F.count_if(~fraud & flagged).alias("fp"),
                      F.count_if(~fraud & ~flagged).alias("tn"), F.count_if(fraud & ~flagged).alias("fn"))


def confusion_by_version(spark: SparkSession, base: str) -> DataFrame:
    """Every committed version scores every training row. Each version is a branch of its own
    that reads the model's columns only, so versions run side by side."""
    registry, _ = _registry(spark, base)
    models = load_versions(spark, base, fo.committed_version_list(registry))
    rows = tables.card_txns(spark, base).filter(training_row())
    counts = reduce(DataFrame.unionByName, (version_counts(rows, m) for m in models.values()))
    return counts.select("version", "rows", "tp", "fp", "tn", "fn",
                         ((F.col("tp") + F.col("tn")) / F.col("rows")).alias("accuracy"),
                         F.when(F.col("tp") + F.col("fn") > 0,
                                F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def _scored_training_rows(spark: SparkSession, base: str) -> DataFrame:
    model = latest_model(spark, base)
    rows = tables.card_txns(spark, base).filter(training_row()).select(LABEL, *model.feature_names)
    return _score_latest(rows, model)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    scored = _scored_training_rows(spark, base)
    p, pos = F.col("fraud_probability"), F.col(LABEL) == 1
    aggs = [F.count(F.when(pos, 1)).alias("positives")]
    for i, t in enumerate(THRESHOLDS):
        flag = p >= F.lit(t)
        aggs += [F.count(F.when(flag, 1)).alias(f"f{i}"),
                 F.count(F.when(flag & pos, 1)).alias(f"tp{i}")]
    wide = scored.agg(*aggs)
    structs = [F.struct(F.lit(t).alias("threshold"), F.col(f"f{i}").alias("flagged"),
                        F.col(f"tp{i}").alias("tp")) for i, t in enumerate(THRESHOLDS)]
    long = wide.select("positives", F.inline(F.array(*structs)))
    return long.select("threshold", "flagged", "tp",
                       (F.col("flagged") - F.col("tp")).alias("fp"),
                       (F.col("positives") - F.col("tp")).alias("fn"),
                       F.when(F.col("flagged") > 0, F.col("tp") / F.col("flagged")).alias("precision"),
                       F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("recall"))


def calibration_by_decile(spark: SparkSession, base: str) -> DataFrame:
    scored = _scored_training_rows(spark, base)
    bucket = F.least(F.floor(F.col("fraud_probability") * 10), F.lit(9)).cast("int")
    return (scored.withColumn("bucket", bucket).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("fraud_probability").alias("mean_probability"),
                 F.avg(F.when(F.col(LABEL) == 1, 1.0).otherwise(0.0)).alias("observed_rate")))


def feature_drift_vs_model(spark: SparkSession, base: str) -> DataFrame:
    model = latest_model(spark, base)
    rows = tables.card_txns(spark, base).filter(training_row())
    metrics = {"data_mean": pf.finite_mean, "data_std": pf.finite_std}
    stats = pf.per_feature(rows, metrics, tuple(model.feature_names))
    ref = spark.createDataFrame(
        [(f, float(m), float(s)) for f, m, s in zip(model.feature_names, model.mean, model.std)],
        "feature string, model_mean double, model_std double")
    joined = stats.join(F.broadcast(ref), "feature")
    nonzero = F.col("model_std") != 0
    return joined.select(
        "feature", "data_mean", "data_std", "model_mean", "model_std",
        F.when(nonzero, (F.col("data_mean") - F.col("model_mean")) / F.col("model_std"))
        .alias("mean_shift"),
        F.when(nonzero, F.col("data_std") / F.col("model_std")).alias("std_ratio"))


# ------------------------------------------------------ reference SQL (DuckDB)

LATEST_MODEL_VERSION_SQL = """WITH v AS (SELECT max(version) AS version FROM model_versions
                                      WHERE status = 'committed')
SELECT m.version, run_id, trigger, committed_at, num_trees,
  (SELECT count(DISTINCT tree_id) FROM forest_nodes f WHERE f.version = v.version) AS trees_present,
  (SELECT count(*) FROM forest_nodes f WHERE f.version = v.version) AS nodes
FROM model_versions m JOIN v USING (version)"""

NODE_DEPTHS_CTE = """depths AS (
  WITH RECURSIVE d(version, tree_id, node_id, depth) AS (
    SELECT version, tree_id, node_id, 0 FROM forest_nodes WHERE node_id = 0
    UNION ALL
    SELECT f.version, f.tree_id, unnest([f.left_child, f.right_child]), d.depth + 1
    FROM d JOIN forest_nodes f ON f.version = d.version AND f.tree_id = d.tree_id
      AND f.node_id = d.node_id WHERE f.left_child >= 0)
  SELECT DISTINCT * FROM d)"""

MODEL_SUMMARY_SQL = f"""WITH {NODE_DEPTHS_CTE},
per AS (SELECT version, count(DISTINCT tree_id) AS trees, count(*) AS total_nodes,
          count(*) FILTER (WHERE left_child = -1) AS leaves FROM forest_nodes GROUP BY version),
md AS (SELECT version, CAST(max(depth) AS INTEGER) AS max_depth FROM depths GROUP BY version)
SELECT per.version, m.status, trees, total_nodes, leaves, max_depth,
  coalesce(trees = m.num_trees, false) AS complete
FROM per LEFT JOIN model_versions m USING (version) LEFT JOIN md USING (version)"""

TREE_DEPTH_PROFILE_SQL = f"""WITH {NODE_DEPTHS_CTE}
SELECT f.version, CAST(depth AS INTEGER) AS depth, count(*) AS nodes,
  count(*) FILTER (WHERE left_child = -1) AS leaves, avg(raw_count) AS mean_raw_count
FROM forest_nodes f JOIN depths USING (version, tree_id, node_id) GROUP BY ALL"""

FEATURE_IMPORTANCE_SQL = """WITH c AS (SELECT version, feature_names FROM model_versions WHERE status = 'committed'),
s AS (SELECT f.version, tree_id, split.feature_index AS position,
        sum(gain * list_sum(impurity_stats)) AS c
      FROM forest_nodes f JOIN c USING (version)
      WHERE split IS NOT NULL AND left_child >= 0 GROUP BY ALL),
t AS (SELECT *, sum(c) OVER (PARTITION BY version, tree_id) AS t FROM s),
sh AS (SELECT version, position, sum(c / t) AS s FROM t WHERE t > 0 GROUP BY ALL),
g AS (SELECT version, CAST(generate_subscripts(feature_names, 1) - 1 AS INTEGER) AS position,
        unnest(feature_names) AS feature FROM c),
f AS (SELECT g.version, g.position, feature, coalesce(s, 0.0) AS s FROM g LEFT JOIN sh
        ON g.version = sh.version AND g.position = sh.position),
n AS (SELECT *, CASE WHEN sum(s) OVER (PARTITION BY version) > 0
                     THEN s / sum(s) OVER (PARTITION BY version) ELSE 0.0 END AS importance FROM f)
SELECT version, feature, importance,
  CAST(row_number() OVER (PARTITION BY version ORDER BY importance DESC, position) AS INTEGER) AS rank
FROM n"""

MODEL_VERSION_HISTORY_SQL = """WITH c AS (SELECT version, lead(committed_at) OVER (ORDER BY version) AS nxt
           FROM model_versions WHERE status = 'committed'),
l AS (SELECT max(version) AS latest FROM model_versions WHERE status = 'committed')
SELECT m.version, status, started_at, committed_at,
  CASE WHEN status = 'committed' THEN (epoch_us(committed_at) - epoch_us(started_at)) / 1e6 END AS run_seconds,
  coalesce(m.version = l.latest, false) AS is_latest,
  CASE WHEN status = 'committed' THEN c.nxt END AS superseded_at
FROM model_versions m LEFT JOIN c USING (version), l"""

_LATEST_V = "(SELECT max(version) FROM model_versions WHERE status = 'committed')"
SCALER_APPLY_SQL = f"""WITH m AS (SELECT * FROM model_versions WHERE version = {_LATEST_V})
SELECT txn_id, ingested_at, m.version AS model_version, """ + ", ".join(
    f"CASE WHEN m.feature_std[{j + 1}] = 0 THEN (CASE WHEN isnan({f}::VARCHAR::DOUBLE) THEN 'nan'::DOUBLE "
    f"WHEN isinf({f}) THEN NULL ELSE 0.0 * {f} END) "
    f"ELSE ({f} - m.feature_mean[{j + 1}]) / m.feature_std[{j + 1}] END AS z_{f}"
    for j, f in enumerate(FEATURES)) + " FROM card_txns, m"

_FIN = {f: f"CASE WHEN {f} IS NOT NULL AND NOT isnan({f}::VARCHAR::DOUBLE) AND NOT isinf({f}) THEN {f} END"
        for f in FEATURES}
_TRAIN = "Class IN (0, 1) AND " + " AND ".join(
    f"{f} IS NOT NULL AND NOT isnan({f}::VARCHAR::DOUBLE)" for f in FEATURES)
FEATURE_DRIFT_VS_MODEL_SQL = f"""WITH m AS (SELECT * FROM model_versions WHERE version = {_LATEST_V}),
d AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {j + 1} AS pos, avg({_FIN[f]}) AS data_mean, stddev_samp({_FIN[f]}) AS data_std "
    f"FROM card_txns WHERE {_TRAIN}" for j, f in enumerate(FEATURES)) + """)
SELECT feature, data_mean, data_std, m.feature_mean[pos] AS model_mean, m.feature_std[pos] AS model_std,
  CASE WHEN m.feature_std[pos] <> 0 THEN (data_mean - m.feature_mean[pos]) / m.feature_std[pos] END AS mean_shift,
  CASE WHEN m.feature_std[pos] <> 0 THEN data_std / m.feature_std[pos] END AS std_ratio
FROM d, m"""

_Z_LIST = "[" + ", ".join(
    f"CASE WHEN m.feature_std[{j + 1}] = 0 THEN 0.0 "
    f"ELSE (s.{f} - m.feature_mean[{j + 1}]) / m.feature_std[{j + 1}] END"
    for j, f in enumerate(FEATURES)) + "]"
_USABLE_S = " AND ".join(f"s.{f} IS NOT NULL AND NOT isnan(s.{f}::VARCHAR::DOUBLE)" for f in FEATURES)


def forest_walk_sql(source: str, versions: str, prelude: str = "") -> str:
    """DuckDB CTEs scoring every row of ``source`` with every version in
    ``versions`` (a query of ``version``) by walking each tree from its root.
    Defines ``src`` (rows numbered ``rid``), ``leaf`` and ``res`` (rid,
    model_version, prediction, predicted_class, fraud_probability). ``prelude``
    holds CTEs that ``source`` and ``versions`` may use."""
    return f"""WITH RECURSIVE {prelude + "," if prelude else ""}
m AS (SELECT version, feature_mean, feature_std, labels FROM model_versions),
src AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({source})),
zr AS (SELECT s.rid, vv.version AS model_version, {_Z_LIST} AS z
       FROM src s JOIN ({versions}) vv ON TRUE JOIN m ON m.version = vv.version WHERE {_USABLE_S}),
walk AS (
  SELECT zr.rid, zr.model_version, t.tree_id, 0 AS node_id, 0 AS depth, zr.z
  FROM zr JOIN (SELECT DISTINCT version, tree_id FROM forest_nodes) t ON t.version = zr.model_version
  UNION ALL
  SELECT w.rid, w.model_version, w.tree_id,
    CASE WHEN w.z[f.split.feature_index + 1] <= f.split.threshold THEN f.left_child ELSE f.right_child END,
    w.depth + 1, w.z
  FROM walk w JOIN forest_nodes f ON f.version = w.model_version AND f.tree_id = w.tree_id
    AND f.node_id = w.node_id
  WHERE f.left_child >= 0),
leaf AS (SELECT w.rid, w.model_version, w.tree_id, w.node_id, w.depth, f.impurity_stats AS st
         FROM walk w JOIN forest_nodes f ON f.version = w.model_version AND f.tree_id = w.tree_id
           AND f.node_id = w.node_id WHERE f.left_child < 0),
dist AS (SELECT rid, model_version, avg(st[1] / list_sum(st)) AS p0, avg(st[2] / list_sum(st)) AS p1
         FROM leaf GROUP BY rid, model_version),
res AS (SELECT d.rid, d.model_version, CASE WHEN p1 > p0 THEN 1.0 ELSE 0.0 END AS prediction,
          CAST(m.labels[CASE WHEN p1 > p0 THEN 2 ELSE 1 END] AS INTEGER) AS predicted_class,
          CASE WHEN m.labels[1] = '1' THEN p0 ELSE p1 END AS fraud_probability
        FROM dist d JOIN m ON m.version = d.model_version)"""


_LATEST_ONLY = f"SELECT {_LATEST_V} AS version"
_TRAIN_SRC = f"SELECT * FROM card_txns WHERE {_TRAIN}"

SCORE_TRANSACTIONS_SQL = forest_walk_sql("SELECT * FROM card_txns", _LATEST_ONLY) + """
SELECT s.txn_id, s.ingested_at, CASE WHEN r.rid IS NULL THEN 'invalid' ELSE 'scored' END AS status,
  r.model_version, r.prediction, r.predicted_class, r.fraud_probability
FROM src s LEFT JOIN res r USING (rid)"""

THRESHOLD_SWEEP_SQL = forest_walk_sql(_TRAIN_SRC, _LATEST_ONLY) + """,
t AS (SELECT unnest(range(1, 20)) * 0.05 AS threshold)
SELECT round(threshold, 2) AS threshold,
  count(*) FILTER (WHERE fraud_probability >= round(threshold, 2)) AS flagged,
  count(*) FILTER (WHERE fraud_probability >= round(threshold, 2) AND s.Class = 1) AS tp,
  count(*) FILTER (WHERE fraud_probability >= round(threshold, 2) AND s.Class <> 1) AS fp,
  count(*) FILTER (WHERE fraud_probability < round(threshold, 2) AND s.Class = 1) AS fn,
  CASE WHEN count(*) FILTER (WHERE fraud_probability >= round(threshold, 2)) > 0 THEN
    count(*) FILTER (WHERE fraud_probability >= round(threshold, 2) AND s.Class = 1)
    / count(*) FILTER (WHERE fraud_probability >= round(threshold, 2)) END AS precision,
  CASE WHEN count(*) FILTER (WHERE s.Class = 1) > 0 THEN
    count(*) FILTER (WHERE fraud_probability >= round(threshold, 2) AND s.Class = 1)
    / count(*) FILTER (WHERE s.Class = 1) END AS recall
FROM src s JOIN res r USING (rid), t GROUP BY threshold"""

CALIBRATION_BY_DECILE_SQL = forest_walk_sql(_TRAIN_SRC, _LATEST_ONLY) + """
SELECT CAST(least(floor(fraud_probability * 10), 9) AS INTEGER) AS bucket, count(*) AS rows,
  avg(fraud_probability) AS mean_probability,
  avg(CASE WHEN s.Class = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM src s JOIN res r USING (rid) GROUP BY 1"""

CONFUSION_BY_VERSION_SQL = forest_walk_sql(
    _TRAIN_SRC, "SELECT version FROM model_versions WHERE status = 'committed'") + """
SELECT r.model_version AS version, count(*) AS rows,
  count(*) FILTER (WHERE s.Class = 1 AND predicted_class = 1) AS tp,
  count(*) FILTER (WHERE s.Class <> 1 AND predicted_class = 1) AS fp,
  count(*) FILTER (WHERE s.Class <> 1 AND predicted_class <> 1) AS tn,
  count(*) FILTER (WHERE s.Class = 1 AND predicted_class <> 1) AS fn,
  (count(*) FILTER (WHERE s.Class = 1 AND predicted_class = 1)
   + count(*) FILTER (WHERE s.Class <> 1 AND predicted_class <> 1)) / count(*) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE s.Class = 1) > 0 THEN
    count(*) FILTER (WHERE s.Class = 1 AND predicted_class = 1) / count(*) FILTER (WHERE s.Class = 1)
  END AS recall
FROM src s JOIN res r USING (rid) GROUP BY r.model_version"""

TOP_RISKY_TRANSACTIONS_SQL = forest_walk_sql("SELECT * FROM card_txns", _LATEST_ONLY) + """,
pick AS (SELECT s.txn_id, s.Class, r.rid AS scored, r.fraud_probability,
           row_number() OVER (PARTITION BY s.txn_id ORDER BY s.ingested_at DESC,
                              r.fraud_probability DESC NULLS LAST) AS rn
         FROM src s LEFT JOIN res r USING (rid))
SELECT CAST(row_number() OVER (ORDER BY fraud_probability DESC, txn_id) AS INTEGER) AS rank,
  txn_id, fraud_probability, Class
FROM pick WHERE rn = 1 AND scored IS NOT NULL
ORDER BY fraud_probability DESC, txn_id LIMIT 100"""

LEAF_ASSIGNMENT_SQL = forest_walk_sql("SELECT * FROM card_txns", _LATEST_ONLY) + """
SELECT s.txn_id, s.ingested_at, l.tree_id, l.node_id AS leaf_id, CAST(l.depth AS INTEGER) AS depth,
  CASE WHEN m.labels[1] = '1' THEN l.st[1] ELSE l.st[2] END / list_sum(l.st) AS leaf_fraud_share
FROM leaf l JOIN src s USING (rid) JOIN m ON m.version = l.model_version"""

LEAF_RULES_SQL = f"""WITH RECURSIVE
m AS (SELECT * FROM model_versions WHERE version = {_LATEST_V}),
f AS (SELECT n.* FROM forest_nodes n JOIN m USING (version)),
p AS (
  SELECT tree_id, node_id, 0 AS depth, CAST([] AS VARCHAR[]) AS conditions FROM f WHERE node_id = 0
  UNION ALL
  SELECT p.tree_id, unnest([f.left_child, f.right_child]),
    p.depth + 1,
    unnest([list_append(p.conditions, m.feature_names[f.split.feature_index + 1] || ' <= '
                        || CAST(f.split.threshold AS VARCHAR)),
            list_append(p.conditions, m.feature_names[f.split.feature_index + 1] || ' > '
                        || CAST(f.split.threshold AS VARCHAR))])
  FROM p JOIN f ON f.tree_id = p.tree_id AND f.node_id = p.node_id, m WHERE f.left_child >= 0)
SELECT p.tree_id, p.node_id AS leaf_id, CAST(p.depth AS INTEGER) AS depth, p.conditions,
  CASE WHEN m.labels[1] = '1' THEN f.impurity_stats[1] ELSE f.impurity_stats[2] END
    / list_sum(f.impurity_stats) AS fraud_share
FROM p JOIN f ON f.tree_id = p.tree_id AND f.node_id = p.node_id, m WHERE f.left_child < 0"""

def _landed_score_sql() -> str:
    from txnrisk.plans.landing import CLASSIFIED_LINES_CTE
    return forest_walk_sql("SELECT * FROM parsed", _LATEST_ONLY, prelude=CLASSIFIED_LINES_CTE) + """
SELECT s.object_key, s.line_no, s.Class, CASE WHEN r.rid IS NULL THEN 'invalid' ELSE 'scored' END AS status,
  r.model_version, r.prediction, r.predicted_class, r.fraud_probability
FROM src s LEFT JOIN res r USING (rid)"""


SCORE_LANDED_LINES_SQL = _landed_score_sql()

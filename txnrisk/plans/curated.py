"""Jobs over the curated transaction table (``card_txns``).

They cover what the training job computes before fitting (label counts,
class weights, splits, validation, scaler statistics, label order) and the
profiles a data team checks before trusting a retrain. Each is one scan with
narrow projections and aggregates that combine map-side; the only joins
are broadcasts of tables whose size is fixed by construction (two class
rows, or one row of statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import FEATURES, LABEL, WEIGHT
from txnrisk.functions.features import band, clipped_floor, first_problem
from txnrisk.functions.numbers import finite_or_null, is_finite
from txnrisk.operators import bands as bd
from txnrisk.operators import prepare as pp
from txnrisk.operators import profile as pf
from txnrisk.operators.upsert import merge_snapshot, pick_per_key
from txnrisk.session import run_dir
from txnrisk.sources import tables

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
AMOUNT_QUANTILES = [0.5, 0.9, 0.99]


def _train_rows(spark: SparkSession, base: str) -> DataFrame:
    return pp.training_rows(tables.card_txns(spark, base))


def _weighted(spark: SparkSession, base: str) -> DataFrame:
    train = _train_rows(spark, base)
    return pp.attach_weights(train, pp.checked_weights(train))


def _train_part(spark: SparkSession, base: str) -> DataFrame:
    rows = pp.with_keyed_split(_train_rows(spark, base))
    return rows.filter(F.col("split") == "train")


# ------------------------------------------------------------ labels & weights

def class_counts(spark: SparkSession, base: str) -> DataFrame:
    return pp.class_counts(tables.card_txns(spark, base))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    rows = pp.checked_weight_rows(_train_rows(spark, base))
    return spark.createDataFrame([tuple(r) for r in rows], f"{LABEL} int, rows bigint, {WEIGHT} double")


def attach_weights(spark: SparkSession, base: str) -> DataFrame:
    return _weighted(spark, base).select("txn_id", "ingested_at", LABEL, WEIGHT)


def keyed_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    ids = _train_rows(spark, base).select("txn_id").distinct()
    return pp.with_keyed_split(ids).select("txn_id", "bucket", "split")


def random_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    rows = _train_rows(spark, base).select("txn_id", "ingested_at")
    return pp.with_random_split(rows).select("txn_id", "ingested_at", "split")


def training_row_validation(spark: SparkSession, base: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Rows training must reject with their first problem, written to a quarantine
    table; returns the written table."""
    txns = tables.card_txns(spark, base)
    rejects = (txns.select("txn_id", "ingested_at", first_problem().alias("problem"))
               .filter(F.col("problem").isNotNull()))
    path = quarantine_path or f"{run_dir(spark, 'quarantine')}/training_rows"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_index(spark: SparkSession, base: str) -> DataFrame:
    return pp.label_order(_train_part(spark, base))


# ------------------------------------------------------------ scaling

def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    metrics = {
        "rows": lambda x: F.count(F.lit(1)),
        "mean": F.avg,
        "std": F.stddev_samp,
    }
    return pf.per_feature(_train_part(spark, base), metrics).select(
        "feature", "position", "rows", "mean", "std")


def standardize_population(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores against the population mean and deviation of finite values."""
    txns = tables.card_txns(spark, base)
    stats = txns.agg(*[F.avg(finite_or_null(F.col(f))).alias(f"m_{f}") for f in FEATURES],
                     *[F.stddev_pop(finite_or_null(F.col(f))).alias(f"s_{f}") for f in FEATURES])
    # ``stats`` is a single row.
    joined = txns.crossJoin(F.broadcast(stats))
    zs = []
    for f in FEATURES:
        x, m, s = F.col(f), F.col(f"m_{f}"), F.col(f"s_{f}")
        z = F.when(~is_finite(x), F.lit(None)).when(s == 0, F.lit(0.0)).otherwise((x - m) / s)
        zs.append(z.cast("double").alias(f"z_{f}"))
    return joined.select("txn_id", "ingested_at", *zs)


# ------------------------------------------------------------ profiles

def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    return pf.profile(tables.card_txns(spark, base)).select(
        "feature", "position", "rows", "nulls", "nans", "infinities", "min", "max",
        "mean", "std")


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return pf.approx_quantiles(_train_rows(spark, base), QUANTILES).select(
        "feature", "q", "value")


def amount_quantiles_by_class(spark: SparkSession, base: str) -> DataFrame:
    q = pf.approx_quantiles(_train_rows(spark, base), AMOUNT_QUANTILES,
                            features=("Amount",), group=(LABEL,))
    return q.select(LABEL, "q", F.col("n").alias("rows"), F.col("value").alias("amount"))


def approx_distinct_feature_values(spark: SparkSession, base: str) -> DataFrame:
    return pf.approx_distinct(tables.card_txns(spark, base)).select(
        "feature", "non_null", "distinct")


def feature_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return pf.correlations(_train_rows(spark, base))


def class_conditional_feature_means(spark: SparkSession, base: str) -> DataFrame:
    metrics = {"rows": pf.finite_count, "mean": pf.finite_mean, "std": pf.finite_std}
    per = pf.per_feature(_train_rows(spark, base), metrics, group=(LABEL,))
    by_feature = Window.partitionBy("feature")
    mean1 = F.max(F.when(F.col(LABEL) == 1, F.col("mean"))).over(by_feature)
    mean0 = F.max(F.when(F.col(LABEL) == 0, F.col("mean"))).over(by_feature)
    std0 = F.max(F.when(F.col(LABEL) == 0, F.col("std"))).over(by_feature)
    separation = F.when((std0 != 0) & std0.isNotNull(), (mean1 - mean0) / std0)
    return per.select(LABEL, "feature", "rows", "mean", "std", separation.alias("separation"))


def split_candidates(spark: SparkSession, base: str, bins: int = 32) -> DataFrame:
    """Up to ``bins - 1`` cuts per feature dividing its finite train values into
    near-equal bins.

    Features with fewer than ``bins`` distinct values get the midpoints between
    consecutive distinct values. The distinct values are found only for
    features whose estimated cardinality is small, so that grouping by value
    stays bounded; the others get approximate quantiles at k / bins.
    """
    train = _train_part(spark, base)
    # A coarse screen: features estimated near or below the bin count are then
    # counted exactly, so a 5% sketch is enough here.
    est = {r["feature"]: r["distinct"] for r in
           pf.approx_distinct(train.select(*[finite_or_null(F.col(f)).alias(f)
                                             for f in FEATURES]), rsd=0.05).collect()}
    small = [f for f in FEATURES if est[f] < 2 * bins]
    parts = []
    coarse: set[str] = set()
    if small:
        values = (train.select(F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), finite_or_null(F.col(f)).alias("value"))
            for f in small])))
            .filter(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
        distinct_counts = {r["feature"]: r["k"] for r in
                           values.groupBy("feature").agg(F.count(F.lit(1)).alias("k")).collect()}
        coarse = {f for f in small if distinct_counts.get(f, 0) < bins}
        if coarse:
            order = Window.partitionBy("feature").orderBy("value")
            mids = (values.filter(F.col("feature").isin(*coarse))
                    .withColumn("next", F.lead("value").over(order))
                    .withColumn("cut_index", F.row_number().over(order).cast("int"))
                    .filter(F.col("next").isNotNull())
                    .select("feature", "cut_index",
                            ((F.col("value") + F.col("next")) / 2.0).alias("cut")))
            parts.append(mids)
    fine = tuple(f for f in FEATURES if f not in coarse)
    if fine:
        qs = [k / bins for k in range(1, bins)]
        # Cuts only need their share within 0.01 of k / bins: a rank error of
        # n / 1000 is ample and keeps the sketches small.
        q = pf.approx_quantiles(train, qs, features=fine, accuracy=1000)
        q = q.filter(F.col("value").isNotNull()).withColumn(
            "cut_index", F.round(F.col("q") * bins).cast("int"))
        first_k = (q.groupBy("feature", "value")
                   .agg(F.min("cut_index").alias("cut_index"))
                   .select("feature", "cut_index", F.col("value").alias("cut")))
        parts.append(first_k)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fraud_rate_by_amount_band(spark: SparkSession, base: str) -> DataFrame:
    weighted = _weighted(spark, base).withColumn("band", band(F.col("Amount")))
    agg = weighted.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("frauds"),
        F.sum(F.when(F.col(LABEL) == 1, F.col(WEIGHT)).otherwise(0.0)).alias("w1"),
        F.sum(WEIGHT).alias("w"))
    return agg.select("band", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
                      (F.col("w1") / F.col("w")).alias("weighted_fraud_share"))


# ------------------------------------------------------------ explainable trees

def amount_band_stump(spark: SparkSession, base: str) -> DataFrame:
    return bd.amount_band_stump(_weighted(spark, base), band(F.col("Amount")))


def greedy_bands() -> dict:
    """The four banded features of the greedy tree, in tie-break order."""
    return {
        "b_amount": band(F.col("Amount")),
        "b_V14": clipped_floor(F.col("V14")),
        "b_V12": clipped_floor(F.col("V12")),
        "b_V17": clipped_floor(F.col("V17")),
    }


def greedy_tree_on_bands(spark: SparkSession, base: str) -> DataFrame:
    nodes = bd.greedy_tree(_weighted(spark, base), greedy_bands(), max_depth=3)
    rows = [(i, n.depth, n.feature, n.threshold, n.w0, n.w1, n.rows, n.w1 / (n.w0 + n.w1))
            for i, n in enumerate(nodes)]
    schema = ("node_id int, depth int, feature string, threshold double, w0 double, "
              "w1 double, rows bigint, fraud_probability double")
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------ current state

def upsert_preference() -> list:
    """Latest ingestion first, then a known label, then the larger label."""
    return [F.col("ingested_at"), F.col(LABEL).isNotNull(), F.col(LABEL)]


def latest_ingestions(txns: DataFrame) -> DataFrame:
    """One row per txn_id: its latest ingestion, preferring a known, larger label
    on ties, with ``versions`` counting the id's rows."""
    return pick_per_key(txns, "txn_id", upsert_preference(), count_col="versions")


def curated_txns_upsert(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Merge the ingestions into a current-state table and return it."""
    txns = tables.card_txns(spark, base)
    cols = ["txn_id", "ingested_at", *FEATURES, LABEL]
    updates = latest_ingestions(txns.select(*cols))
    root = table_root or f"{run_dir(spark, 'current_state')}/card_txns"
    path = merge_snapshot(spark, root, updates, "txn_id", upsert_preference(),
                          add=["versions"])
    return spark.read.parquet(path).select(*cols, "versions")


def label_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Transactions whose label differs between ingestions.

    First one row per (txn_id, Class) with its count and time range, then one
    row per txn_id; both steps aggregate map-side, and the second sees at most
    one row per label value of an id.
    """
    txns = tables.card_txns(spark, base)
    per_label = txns.groupBy("txn_id", LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"))
    per_id = per_label.groupBy("txn_id").agg(
        F.array_sort(F.collect_list(F.col(LABEL))).alias("labels"),
        F.max(F.col(LABEL).isNull()).alias("had_null"),
        F.count(F.lit(1)).alias("values"),
        F.sum("n").alias("ingestions"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
        F.collect_list(F.struct("last", F.col(LABEL).alias("c"))).alias("ends"))
    last_labels = F.array_sort(F.transform(
        F.filter("ends", lambda e: (e["last"] == F.col("last_ingested_at")) & e["c"].isNotNull()),
        lambda e: e["c"]))
    return (per_id.filter(F.col("values") > 1)
            .select("txn_id", "labels", "had_null", "ingestions", "first_ingested_at",
                    "last_ingested_at", last_labels.alias("last_labels")))


# ------------------------------------------------------ reference SQL (DuckDB)

_USABLE = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}::VARCHAR::DOUBLE)" for f in FEATURES)
TRAINING_ROWS_CTE = f"train AS (SELECT * FROM card_txns WHERE Class IN (0, 1) AND {_USABLE})"
_KEYED_BUCKET = "CAST(CAST('0x' || substr(md5(concat('42:', txn_id)), 1, 8) AS BIGINT) % 10000 AS INTEGER)"
_WEIGHTS_CTE = """w AS (SELECT Class, count(*) AS rows,
  CAST(sum(count(*)) OVER () AS DOUBLE) / count(*) AS weight FROM train GROUP BY Class)"""


def _finite(f: str) -> str:
    return f"CASE WHEN {f} IS NOT NULL AND NOT isnan({f}::VARCHAR::DOUBLE) AND NOT isinf({f}) THEN {f} END"


CLASS_COUNTS_SQL = "SELECT Class, count(*) AS rows FROM card_txns GROUP BY Class"

CLASS_WEIGHTS_SQL = f"WITH {TRAINING_ROWS_CTE}, {_WEIGHTS_CTE} SELECT Class, rows, weight FROM w"

ATTACH_WEIGHTS_SQL = f"""WITH {TRAINING_ROWS_CTE}, {_WEIGHTS_CTE}
SELECT txn_id, ingested_at, Class, weight FROM train JOIN w USING (Class)"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""WITH {TRAINING_ROWS_CTE}
SELECT txn_id, {_KEYED_BUCKET} AS bucket,
  CASE WHEN {_KEYED_BUCKET} >= 8000 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT txn_id FROM train)"""

_PROBLEM = "CASE WHEN Class IS NULL THEN 'label_null' WHEN Class NOT IN (0, 1) THEN 'label_invalid' " + \
    " ".join(f"WHEN {f} IS NULL THEN 'null:{f}' WHEN isnan({f}::VARCHAR::DOUBLE) THEN 'nan:{f}'" for f in FEATURES) + " END"

TRAINING_ROW_VALIDATION_SQL = f"""SELECT txn_id, ingested_at, problem FROM
(SELECT txn_id, ingested_at, {_PROBLEM} AS problem FROM card_txns) WHERE problem IS NOT NULL"""

_TRAIN_PART_CTE = f"""{TRAINING_ROWS_CTE},
part AS (SELECT * FROM train WHERE {_KEYED_BUCKET} < 8000)"""

_SCALER_UNION = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, count(*) AS rows, avg({f}) AS mean, "
    f"sqrt(sum(({f} - (SELECT avg({f}) FROM part)) ^ 2) / (count(*) - 1)) AS std FROM part"
    for i, f in enumerate(FEATURES))
SCALER_FIT_SQL = f"WITH {_TRAIN_PART_CTE} {_SCALER_UNION}"

LABEL_INDEX_SQL = f"""WITH {_TRAIN_PART_CTE}
SELECT Class, count(*) AS rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(Class AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM part GROUP BY Class"""

_POP_STATS = ", ".join(f"avg({_finite(f)}) AS m_{f}, stddev_pop({_finite(f)}) AS s_{f}"
                       for f in FEATURES)
_POP_Z = ", ".join(
    f"CASE WHEN {_finite(f)} IS NULL THEN NULL WHEN s_{f} = 0 THEN 0.0 "
    f"ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES)
STANDARDIZE_POPULATION_SQL = f"""WITH s AS (SELECT {_POP_STATS} FROM card_txns)
SELECT txn_id, ingested_at, {_POP_Z} FROM card_txns, s"""

FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, count(*) AS rows, "
    f"count(*) FILTER (WHERE {f} IS NULL) AS nulls, count(*) FILTER (WHERE isnan({f}::VARCHAR::DOUBLE)) AS nans, "
    f"count(*) FILTER (WHERE isinf({f})) AS infinities, min({_finite(f)}) AS min, "
    f"max({_finite(f)}) AS max, avg({_finite(f)}) AS mean, stddev_samp({_finite(f)}) AS std "
    f"FROM card_txns" for i, f in enumerate(FEATURES))

FEATURE_CORRELATION_MATRIX_SQL = f"""WITH {TRAINING_ROWS_CTE},
fin AS (SELECT * FROM train WHERE {" AND ".join(f"NOT isinf({f})" for f in FEATURES)})
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS rows, "
    f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS corr FROM fin"
    for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:])

_CCM_UNION = " UNION ALL ".join(
    f"SELECT Class, '{f}' AS feature, count({_finite(f)}) AS rows, avg({_finite(f)}) AS mean, "
    f"stddev_samp({_finite(f)}) AS std FROM train GROUP BY Class" for f in FEATURES)
CLASS_CONDITIONAL_FEATURE_MEANS_SQL = f"""WITH {TRAINING_ROWS_CTE}, per AS ({_CCM_UNION}),
sep AS (SELECT feature, max(mean) FILTER (WHERE Class = 1) AS m1, max(mean) FILTER (WHERE Class = 0) AS m0,
  max(std) FILTER (WHERE Class = 0) AS s0 FROM per GROUP BY feature)
SELECT Class, feature, rows, mean, std,
  CASE WHEN s0 IS NULL OR s0 = 0 THEN NULL ELSE (m1 - m0) / s0 END AS separation
FROM per JOIN sep USING (feature)"""

_BAND = "CAST(least(floor(Amount / 20), 15) AS BIGINT)"
FRAUD_RATE_BY_AMOUNT_BAND_SQL = f"""WITH {TRAINING_ROWS_CTE}, {_WEIGHTS_CTE}
SELECT {_BAND} AS band, count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS frauds,
  count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate,
  sum(CASE WHEN Class = 1 THEN weight ELSE 0 END) / sum(weight) AS weighted_fraud_share
FROM train JOIN w USING (Class) GROUP BY 1"""

AMOUNT_BAND_STUMP_SQL = f"""WITH {TRAINING_ROWS_CTE}, {_WEIGHTS_CTE},
b AS (SELECT {_BAND} AS band, count(*) AS rows,
        count(*) FILTER (WHERE Class = 0) * (SELECT weight FROM w WHERE Class = 0) AS w0,
        count(*) FILTER (WHERE Class = 1) * (SELECT weight FROM w WHERE Class = 1) AS w1
      FROM train GROUP BY 1),
c AS (SELECT band, lead(band) OVER (ORDER BY band) AS nb,
        sum(w0) OVER (ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l0,
        sum(w1) OVER (ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l1,
        sum(w0) OVER (ORDER BY band ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS r0,
        sum(w1) OVER (ORDER BY band ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS r1
      FROM b),
best AS (SELECT (band + nb) / 2.0 AS threshold FROM c WHERE nb IS NOT NULL
         ORDER BY l0 * l1 / (l0 + l1) + r0 * r1 / (r0 + r1), threshold LIMIT 1),
s AS (SELECT b.*, best.threshold,
        CASE WHEN best.threshold IS NULL THEN 'root' WHEN band <= best.threshold THEN 'left'
             ELSE 'right' END AS side FROM b LEFT JOIN best ON TRUE)
SELECT band, rows, side, threshold,
  sum(w1) OVER (PARTITION BY side) / (sum(w0) OVER (PARTITION BY side) + sum(w1) OVER (PARTITION BY side))
    AS fraud_probability
FROM s"""

_COLS = ", ".join(["txn_id", "ingested_at", *FEATURES, "Class"])
# Remaining ties go to the greatest feature values in order, NaN highest.
_TIE_ORDER = ", ".join(f"{f} DESC NULLS LAST" for f in FEATURES)
CURATED_TXNS_UPSERT_SQL = f"""SELECT {_COLS}, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY txn_id) AS versions,
    row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, Class IS NOT NULL DESC,
                       Class DESC NULLS LAST, {_TIE_ORDER}) AS rn
  FROM card_txns) WHERE rn = 1"""

LABEL_CHANGE_LOG_SQL = """WITH per AS (
  SELECT txn_id, list_sort(list_distinct(list(Class) FILTER (WHERE Class IS NOT NULL))) AS labels,
    bool_or(Class IS NULL) AS had_null, count(*) AS ingestions,
    count(DISTINCT Class) + max(CASE WHEN Class IS NULL THEN 1 ELSE 0 END) AS nvalues,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM card_txns GROUP BY txn_id),
lastl AS (SELECT c.txn_id, list_sort(list_distinct(list(c.Class) FILTER (WHERE c.Class IS NOT NULL))) AS last_labels
  FROM card_txns c JOIN per p ON c.txn_id = p.txn_id AND c.ingested_at = p.last_ingested_at
  GROUP BY c.txn_id)
SELECT txn_id, labels, had_null, ingestions, first_ingested_at, last_ingested_at,
  coalesce(last_labels, []) AS last_labels
FROM per LEFT JOIN lastl USING (txn_id) WHERE nvalues > 1"""

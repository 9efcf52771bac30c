"""Readers for the stored tables a job works on.

Each table is a Parquet dataset named after the table under a base folder.
Reading goes through ``spark.read.parquet`` so that column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import model_store
from txnrisk.sources import versioned

TXN_LINES = "txn_lines"
CARD_TXNS = "card_txns"
SCORE_REQUESTS = "score_requests"
STORAGE_EVENTS = "storage_events"
MODEL_VERSIONS = "model_versions"
FOREST_NODES = "forest_nodes"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def txn_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TXN_LINES)


def card_txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CARD_TXNS)


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SCORE_REQUESTS)


def storage_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STORAGE_EVENTS)


def with_published(spark: SparkSession, given: DataFrame, name: str, store: str | None) -> DataFrame:
    """A registry table together with the same table of all versions that a model store has committed.

    Where both have a version, the store's rows count.
    """
    published = versioned.committed_versions(spark, store) if store else []
    if not published:
        return given
    own = spark.read.parquet(*[f"{path}/{name}" for _, path in published]).select(*given.columns)
    return given.filter(~F.col("version").isin([n for n, _ in published])).unionByName(own)


def model_versions(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The registry: given versions, and those published to ``store`` (default: the session's lasting store)."""
    return with_published(spark, read_table(spark, base, MODEL_VERSIONS), MODEL_VERSIONS, store or model_store(spark))


def forest_nodes(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The trees of all versions of ``model_versions``."""
    return with_published(spark, read_table(spark, base, FOREST_NODES), FOREST_NODES, store or model_store(spark))

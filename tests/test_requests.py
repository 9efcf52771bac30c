"""Request jobs against DuckDB statements and brute-force checks."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from txnrisk.operators.registry import attach_live_version


def test_live_version_is_the_highest_committed_before(spark):
    registry = spark.createDataFrame(
        [(3, "committed", 30), (1, "committed", 10), (2, "committed", 40), (9, "failed", None), (5, "committed", 50)],
        "version long, status string, at int").withColumn("committed_at", F.timestamp_seconds("at"))
    rows = spark.range(0, 60).withColumn("t", F.timestamp_seconds("id"))
    got = {r.id: r.model_version for r in attach_live_version(rows, registry, "t").collect()}
    assert got == {t: None if t < 10 else 1 if t < 30 else 3 if t < 50 else 5 for t in range(60)}
    none = attach_live_version(rows, registry.filter("version = 9"), "t")
    assert none.filter("model_version IS NOT NULL").count() == 0
    assert dict(none.dtypes)["model_version"] == "bigint"

"""Fingerprints depend on the text alone, and shared passages make them alike."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import odd
from txnrisk.llm.fingerprints import fingerprint, fingerprints_of, likeness


def test_neighbours_in_a_batch_do_not_matter():
    together = fingerprints_of(pa.array(odd.TEXTS))
    assert together == [fingerprints_of(pa.array([t], pa.string()))[0] for t in odd.TEXTS]
    assert together[6] == together[7]
    assert together[0] == together[1]


def test_shared_text_shows_at_any_offset(spark):
    one, other = odd.prose(20, 800), odd.prose(21, 800)
    moved = "some words before " + one[: len(one) // 2] + odd.prose(22, 400)
    rows = spark.createDataFrame([(one, one), (one, moved), (one, other), ("", None), ("", one)], "a string, b string")
    same, shifted, apart, empty, none = (r[0] for r in rows.select(
        likeness(fingerprint("a"), fingerprint("b"))).collect())
    assert same == empty == 1
    assert none == 0
    assert 1 > shifted > apart + 0.15


def test_odd_documents(spark):
    rows = odd.table(spark).select("doc_id", fingerprint("text").alias("f")).collect()
    assert len(rows) == len(odd.TEXTS) + 1
    assert len({len(r.f) for r in rows}) == 1
    assert odd.nothing(spark).select(fingerprint(F.col("text"))).count() == 0

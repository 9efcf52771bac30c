"""Targets, repeats and closeness of the mix."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import odd
from txnrisk.llm import mixing


def shared_out(sizes: list[float], weights: list[float], most: int) -> list[float]:
    """Hand out words by weight, cap, and hand out the excess again until none is above its cap."""
    target, full, left = [0.0] * len(sizes), set(), float(sum(sizes))
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(w for i, w in enumerate(weights) if i not in full)
        for i, w in enumerate(weights):
            if i not in full:
                target[i] += left * w / total
        left = 0.0
        for i, s in enumerate(sizes):
            if target[i] > most * s:
                left += target[i] - most * s
                target[i] = float(most * s)
                full.add(i)
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 5, 1000, 30, 2, 0, 700], [0, 0], [1, 10_000], [7]])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}" if i else None, n) for i, n in enumerate(sizes)],
                                 "source string, source_size long")
    got = {r.source: r for r in mixing.word_targets(mixing.cyclic_weights(rows)).collect()}
    order = [*(f"s{i}" for i in range(1, len(sizes))), None]
    assert [got[s].weight for s in order] == [float(i % 3 + 1) for i in range(len(order))]
    want = shared_out([got[s].source_size for s in order], [got[s].weight for s in order], mixing.MAX_REPEATS)
    assert [got[s].target for s in order] == pytest.approx(want)


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)  # many key ranges in a small table
    docs = odd.table(spark, [odd.prose(i, 20 + i % 50) for i in range(900)])
    first = mixing.mix(mixing.sized(docs)).collect()
    assert len(first) == docs.count()
    taken, target = defaultdict(int), {}
    for r in first:
        taken[r.source] += r.size * r.times
        target[r.source] = r.target
        assert r.times <= mixing.MAX_REPEATS
    for source, want in target.items():
        assert abs(taken[source] - want) <= 100, source
    again = mixing.mix(mixing.sized(docs.repartition(7))).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_odd_documents_come_whole(spark):
    docs = odd.table(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id", "text").exceptAll(
        docs.select("doc_id", "text").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(3)))).drop("n")).count() == 0
    assert mixing.mixed_documents(odd.nothing(spark)).count() == 0

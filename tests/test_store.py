"""The model store: one layout, whole versions, and jobs that see what was published."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from txnrisk.operators import training as tr
from txnrisk.plans import models, store
from txnrisk.session import HOME_KEY
from txnrisk.sources import tables, versioned


@pytest.fixture
def home(spark, tmp_path):
    spark.conf.set(HOME_KEY, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(HOME_KEY)


def test_publishing_again_keeps_all_versions(spark, small_dir, tmp_path):
    given = {r.version: r for r in tables.model_versions(spark, small_dir).collect()}
    whole = {v for v, r in given.items() if r.status == "committed"}
    rows = {r.version: r for r in store.publish_model_version(spark, small_dir, str(tmp_path)).collect()}
    new = max(given) + 1
    assert set(rows) == whole | {new}
    assert [v for v, r in rows.items() if r.is_latest] == [new]
    assert (rows[new].source_version, rows[new].nodes) == (max(whole), rows[max(whole)].nodes)
    assert all(r.source_version is None and r.trees == r.num_trees for v, r in rows.items() if v != new)
    # a second time, the store has more versions, and the others are as they were
    again = {r.version: r for r in store.publish_model_version(spark, small_dir, str(tmp_path)).collect()}
    assert set(again) == set(rows) | {new + 1} and again[new + 1].source_version == new


def test_a_publish_that_stops_leaves_the_latest_model(spark, small_dir, tmp_path):
    store.publish_model_version(spark, small_dir, str(tmp_path))
    latest = models.latest_model(spark, small_dir, str(tmp_path)).version
    registry = tables.model_versions(spark, small_dir, str(tmp_path))
    nodes = tables.forest_nodes(spark, small_dir, str(tmp_path))
    with pytest.raises(tr.EmptyOutputError):
        tr.republish(spark, str(tmp_path), registry, nodes.limit(0), latest)
    assert models.latest_model(spark, small_dir, str(tmp_path)).version == latest


def test_writers_at_once_get_versions_of_their_own(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        got = list(pool.map(lambda _: versioned.claim_version(spark, str(tmp_path), 5)[0], range(24)))
    assert sorted(got) == list(range(5, 29))

"""The tree of conversation beginnings against one built from all sequences."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from txnrisk.llm import turn_tree

SCHEMA = "conv_id long, turn int, role string, text string, key string, shard int"


def expected(chats: dict[int, tuple]) -> set[tuple]:
    members, children = {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(own) - 1) * len(node[-1][1].encode() if node else b"")
        ends = ",".join(map(str, sorted(c for c in own if len(chats[c]) == len(node))))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node],
                 saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def chats() -> dict[int, tuple]:
    """Made-up turns: many conversations begin alike, some are equal, some long."""
    rng = random.Random(6)
    said = [("user", "hello"), ("assistant", "héllo"), ("user", ""), ("", "hello")]
    out = {i: tuple(rng.choice(said[:2 + i % 3]) for _ in range(rng.randint(1, 6))) for i in range(-50, 250)}
    long = tuple(said[i % 2] for i in range(150))
    return out | {1000 + i: long[:100 + i // 2] for i in range(40)} | {2000 + i: out[0] for i in range(60)}


def rows_of(spark, chats):
    rows = [(conv, i or None, role or None, text or None, "x", 1)
            for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x", 1)], SCHEMA)


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_tree_matches_all_sequences(spark, chats, coalesced):
    """Without merged partitions, equal conversations and long paths reach over several shards."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, coalesced)
    try:
        got = [tuple(r) for r in turn_tree.turn_tree(turn_tree.turn_sequences(rows_of(spark, chats))).collect()]
    finally:
        spark.conf.set(name, before)
    assert len(got) == len(set(got)) and set(got) == expected(chats)


def test_no_conversations_and_no_turns(spark):
    none = turn_tree.turn_sequences(rows_of(spark, {}))
    assert turn_tree.turn_tree(none).count() == 0
    silent = spark.createDataFrame([(3, []), (12, [])], "conv_id long, turns array<struct<id: bigint, bytes: int>>")
    assert {tuple(r) for r in turn_tree.turn_tree(silent).collect()} == expected({3: (), 12: ()})


def test_rows_are_sorted_over_several_matrices():
    rng = random.Random(2)
    rows = [tuple(rng.randint(-2, 2) for _ in range(rng.choice((0, 1, 31, 32, 33, 64, 90)))) for _ in range(60)]
    rows += [r[:40] for r in rows] + [r + (1,) for r in rows]
    sizes = np.array([len(r) for r in rows])
    order = turn_tree.sorted_rows(np.array(sum(rows, ())), np.cumsum(sizes) - sizes, sizes, np.arange(len(rows)))
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: (rows[i], i))

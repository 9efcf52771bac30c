"""The tree of shared beginnings of conversations.

A node is a sequence of turns that some conversation starts with. Conversations are ranged over shards
by the ids of their turns, so those with one beginning stand together. A shard puts its turn ids into
padded matrices, sorts their rows, and finds where rows begin to differ from the row before: there, a
node starts at every later depth. All figures of a node are sums over its rows, also those about its
subtree, so a shard reduces them depth by depth, and nodes on the edge between shards are just added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import staged

#: Turns that a padded matrix holds at once.
WIDTH = 32
#: Characters of a text that order rows with one turn number.
HEAD = 64
_PAD = np.iinfo(np.int64).min

_NODE = ("key binary, depth bigint, parent_key binary, parent_conv_id bigint, conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_sequences(messages: DataFrame) -> DataFrame:
    """``conv_id, turns`` of ``conv_id, turn, role, text``: a 64-bit hash and the UTF-8 bytes of each turn.

    Turns are ordered by number (null first), then by role and text. Null roles and texts count as empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.left(text, F.lit(HEAD)).alias("head"),
                    F.xxhash64(role, text).alias("id"), F.octet_length(text).alias("bytes"))
    return (messages.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint"), turn.alias("_turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
            .select("conv_id", F.transform("_turns", lambda t: F.struct(t["id"], t["bytes"])).alias("turns")))


def _padded(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The next ``WIDTH`` turns of each row."""
    column = np.arange(WIDTH)
    inside = column < sizes[:, None]
    return np.where(inside, ids[np.where(inside, starts[:, None] + column, 0)], _PAD)


def sorted_rows(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Order of rows by their turn ids, shorter ones first, then by name."""
    rank = np.zeros(len(sizes), np.int64)
    for at in range(0, int(sizes.max(initial=0)), WIDTH):
        rows = np.flatnonzero(sizes > at)
        matrix = _padded(ids, starts[rows] + at, sizes[rows] - at)
        order = np.lexsort((*matrix.T[::-1], rank[rows]))
        matrix, before = matrix[order], rank[rows][order]
        new = (before[1:] != before[:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1)
        place = np.zeros(len(sizes), np.int64)  # rows that have ended stay before their longer ones
        place[rows[order]] = 1 + np.concatenate([[0], np.cumsum(new)])
        order = np.lexsort((place, rank))
        moved = (np.diff(rank[order]) != 0) | (np.diff(place[order]) != 0)
        rank[order] = np.concatenate([[0], np.cumsum(moved)])
    return np.lexsort((names, rank))


def shared_turns(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each row but the first has in common with the row before."""
    shared = np.zeros(max(len(sizes) - 1, 0), np.int64)
    rows = np.arange(len(shared))
    for at in range(0, int(sizes.max(initial=0)), WIDTH):
        above, own = (_padded(ids, starts[r] + at, sizes[r] - at) for r in (rows, rows + 1))
        changed = np.logical_or.accumulate(above != own, axis=1)
        shared[rows] += WIDTH - changed.sum(axis=1)
        rows = rows[~changed[:, -1]]
    return np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))


def _prefix_keys(ids: np.ndarray) -> Iterator[bytes]:
    """A name for each beginning of a sequence, the empty one first."""
    state = hashlib.blake2b(digest_size=16)
    yield state.digest()
    for turn in ids:
        state.update(turn.tobytes())
        yield state.copy().digest()


def shard_nodes(names: np.ndarray, sizes: np.ndarray, ids: np.ndarray, bytes_: np.ndarray,
                before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, a batch per depth.

    ``before`` and ``after`` say how many turns its first and last rows share with the shards around, -1 for
    none. Nodes that reach into another shard have a key, as have the parents that do.
    """
    starts = np.cumsum(sizes) - sizes
    order = sorted_rows(ids, starts, sizes, names)
    names, starts, sizes = names[order], starts[order], sizes[order]
    shared = np.concatenate([[before], shared_turns(ids, starts, sizes)])
    following = np.append(shared[1:], after)
    total = np.concatenate([[0], np.cumsum(bytes_)])
    kept = np.where(shared > 0, total[starts + np.maximum(shared, 0)] - total[starts], 0)
    ending = following < sizes
    heads, tails = (_prefix_keys(ids[starts[r]:starts[r] + sizes[r]]) for r in (0, -1))
    last, rows, parent, parent_key = len(sizes) - 1, np.arange(len(sizes)), None, None
    for depth in range(int(sizes.max()) + 1):
        if depth:
            stay = sizes[rows] >= depth
            rows, parent, parent_key = rows[stay], parent[stay], parent_key[stay]
        new = np.flatnonzero((shared[rows] < depth) | (rows == 0))
        node = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(rows))))
        deeper = shared[rows] >= depth
        above = total[starts[rows] + max(depth - 1, 0)] - total[starts[rows]]
        ends = np.flatnonzero(sizes[rows] == depth)
        ended, first = np.unique(node[ends], return_index=True)
        texts = np.full(len(new), "", object)
        for i, own in zip(ended, np.split(names[rows[ends]], first[1:])):
            texts[i] = ",".join(map(str, own.tolist()))
        keys = np.full(len(new), None, object)
        head, tail = next(heads, None), next(tails, None)
        if rows[-1] == last and after >= depth:
            keys[-1] = tail
        if rows[0] == 0 and before >= depth:
            keys[0] = head
        conv = np.minimum.reduceat(names[rows], new)
        yield pa.record_batch({
            "key": pa.array(keys, pa.binary()), "depth": np.full(len(new), depth, np.int64),
            "parent_key": pa.array(parent_key[new] if depth else [None] * len(new), pa.binary()),
            "parent_conv_id": pa.array(parent[new] if depth else [None] * len(new), pa.int64()),
            "conv_id": conv, "n_convs": np.diff(np.append(new, len(rows))),
            "n_children": np.add.reduceat(((shared[rows] <= depth) & (depth < sizes[rows])).astype(np.int64), new),
            "n_leaves": np.add.reduceat(ending[rows].astype(np.int64), new),
            "saved_tokens": np.add.reduceat(np.where(deeper, kept[rows] - above, 0), new),
            "ends": pa.array([t if k is not None else None for k, t in zip(keys, texts)], pa.string()),
            "ends_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if k is None else None
                                     for k, t in zip(keys, texts)], pa.string())})
        parent, parent_key = conv[node], keys[node]


def _common(a: Column, b: Column) -> Column:
    """Length of the common beginning of two arrays."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the parts of each key, which come in order; only one part is held at a time."""
    def batch(key: bytes, state) -> pa.RecordBatch:
        return pa.record_batch({"key": pa.array([key], pa.binary()), "digest": pa.array([state.hexdigest()])})

    key = state = None
    for rows in batches:
        for own, part in zip(rows.column("key"), rows.column("ends")):
            if own.as_py() != key:
                if state:
                    yield batch(key, state)
                key, state = own.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(part.as_py().encode())
    if state:
        yield batch(key, state)


def turn_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of ``conversations`` (``conv_id, turns`` as ``turn_sequences`` gives them; ids are unique).

    ``conv_id`` is the least member and names the node together with ``depth``; ``parent_conv_id`` is that of
    the parent, null for the root. ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` childless
    nodes of the subtree. ``saved_tokens`` is how many bytes of text the subtree saves by holding each shared
    turn once. ``ends_sha256`` is the digest of the ids of members that end here, ascending and joined by
    commas. Conversations may have no turn. Without conversations there is no node, not even a root.
    """
    rows = conversations.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.bytes").alias("bytes"))
    ranged = staged(rows.repartitionByRange("ids", "conv_id").withColumn("shard", F.spark_partition_id()), "turn-shards")
    shards = Window.orderBy("shard")  # one row for each shard
    edges = (ranged.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
             .withColumn("before", F.coalesce(_common(F.lag("last").over(shards), F.col("first")), F.lit(-1)))
             .withColumn("after", F.coalesce(F.lead("before").over(shards), F.lit(-1))).select("shard", "before", "after"))

    def nodes(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        ids, sizes = (table.column(c).combine_chunks() for c in ("ids", "bytes"))
        yield from shard_nodes(table.column("conv_id").to_numpy(), np.diff(ids.offsets.to_numpy()).astype(np.int64),
                               ids.flatten().to_numpy(), sizes.flatten().to_numpy().astype(np.int64),
                               table.column("before")[0].as_py(), table.column("after")[0].as_py())

    kind = _NODE + ", shard int"

    def sharded(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        out = pa.Table.from_batches(nodes(table))
        return out.append_column("shard", pa.array(np.full(len(out), shard, np.int32)))

    found = staged(ranged.join(edges, "shard").groupBy("shard").applyInArrow(sharded, kind), "turn-nodes")
    cut = found.filter("key IS NOT NULL")
    digests = (cut.filter("ends != ''").select("key", "shard", "ends").repartition("key")
               .sortWithinPartitions("key", "shard").mapInArrow(_digests, "key binary, digest string"))
    whole = (cut.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                    F.first("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in _SUMS])
             .join(digests, "key", "left")
             .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    columns = ["parent_key", "depth", "conv_id", *_SUMS, "ends_sha256"]
    every = found.filter("key IS NULL").select("parent_conv_id", *columns).unionByName(
        whole.select(F.lit(None).cast("bigint").alias("parent_conv_id"), *columns))
    return every.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), *_SUMS, "ends_sha256")

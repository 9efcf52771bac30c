"""Links between similar sets, without comparing all pairs of a large group.

Sets that agree in a key are compared inside tasks, a bounded block at a time, which connects most of
them. Those that stay apart are then compared with the other blocks of their key. Postings that many sets
have are treated like keys. What remains are pairs that share a rare posting, but neither a component nor a
key: only these become rows, so their number grows with that of the sets, and each is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import chunks, mixed, staged, word_runs
from txnrisk.llm.components import components

#: Keys by which similar sets meet inside tasks: two sets agree in one with a chance of their similarity.
KEYS = 3
#: Parts of the hash range whose tokens are counted.
PARTS = 16

#: A block has about this many sets and tokens at most. Some sets of a key are in all of its blocks.
BLOCK_SETS, BLOCK_TOKENS, IN_ALL = 1000, 2_000_000, 16
#: Tokens whose columns are multiplied at once.
COLUMNS = 2048
#: Sets that share a posting become pairs of rows up to this many holders; those of other postings meet inside tasks.
POSTINGS = 32
#: Where keys stand that are postings; other keys have places below it.
AS_KEY = KEYS


def lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(ends.astype(np.int32), values)


def set_names(runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set of runs; 0 for empty ones."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(runs + np.uint64(1)))])
    return mixed(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def whole_sets(docs: DataFrame, words: int, lower: bool = False) -> DataFrame:
    """``id, tokens, keys, spread`` of each ``text`` with words, as the functions below take them.

    Tokens are hashes of runs of ``words`` words; ``id`` is a hash of the set. Keys are the runs that come
    first in several random orders.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch.column("text")
            runs, _, ends = word_runs(pc.ascii_lower(texts) if lower else texts, words)
            if not len(runs):
                continue
            count, starts = len(texts), np.minimum(ends[:-1], len(runs) - 1)
            keys = np.stack([np.minimum.reduceat(mixed(runs ^ np.uint64(k + 1)), starts) for k in range(KEYS)], 1)
            text = np.repeat(np.arange(count), np.diff(ends))
            part = (mixed(runs) >> np.uint64(32)).astype(np.int64) % PARTS
            spread = np.bincount(text * PARTS + part, minlength=count * PARTS).astype(np.int32)
            yield pa.record_batch({
                "id": set_names(runs, ends), "tokens": lists(ends, runs.view(np.int64)),
                "keys": lists(np.arange(count + 1) * KEYS, keys.reshape(-1).view(np.int64)),
                "spread": lists(np.arange(count + 1) * PARTS, spread)}).filter(pa.array(np.diff(ends) > 0))

    return docs.select("text").mapInArrow(
        run, "id bigint, tokens array<bigint>, keys array<bigint>, spread array<int>")


def block_links(sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """The first set that each set of a block is connected with, by links of the given Jaccard similarity.

    ``tokens`` holds the sets one after another.
    """
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(tokens, kind="stable")
    new = np.concatenate([[True], tokens[order][1:] != tokens[order][:-1]]) if len(order) else np.zeros(0, bool)
    times = np.diff(np.append(np.flatnonzero(new), len(order)))
    shared = np.repeat(times > 1, times)
    owner, column = owner[order][shared], (np.cumsum(new) - 1)[shared]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    common = np.zeros((count, count), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((count, COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    near &= common > 0
    np.fill_diagonal(near, True)
    first = np.arange(count)
    while True:
        least = np.where(near, first[None, :], count).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def blocks(dealt: DataFrame) -> DataFrame:
    """``id, place, key, part, leads, parts`` of sets that agree with others in a key; the first three name a block.

    ``dealt`` has ``id, size, place, key``. A key that many sets have is dealt into blocks.
    """
    many = (dealt.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("all"))
            .filter("n > 1").withColumn("parts", F.ceil(F.greatest(
                F.col("n") / BLOCK_SETS, F.least(F.col("all") / BLOCK_TOKENS, F.col("n") / 2))).cast("int")))
    return dealt.join(many, ["place", "key"]).select(
        "id", "place", "key", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
        ((F.col("parts") > 1) & (F.pmod(F.xxhash64("id", "place"), F.col("n")) < IN_ALL)).alias("leads"), "parts")


def key_blocks(sets: DataFrame) -> DataFrame:
    """Blocks of sets that share a key; keys stand by their place in ``keys``."""
    return blocks(sets.select("id", F.size("tokens").alias("size"), F.posexplode("keys").alias("place", "key")))


def posting_blocks(sets: DataFrame, posts: DataFrame) -> DataFrame:
    """Blocks of sets that share a posting which is not rare."""
    frequent = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > POSTINGS).select("post")
    return blocks(posts.select("id", "post").join(frequent, "post").join(
        sets.select("id", F.size("tokens").alias("size")).distinct(), "id").select(
        "id", "size", F.lit(AS_KEY).alias("place"), F.col("post").alias("key")))


def compared(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``u, v`` that connect all sets of a block that similarity connects.

    ``dealt`` has ``id, place, key, part, leads``; sets that lead stand first in their block.
    """
    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by([("leads", "descending"), ("id", "ascending")])
        held = block.column("tokens").combine_chunks()
        held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
        ids = block.column("id").to_numpy()
        first = ids[block_links(np.diff(held.offsets.to_numpy()), held.flatten().to_numpy(), percent)]
        other = first != ids
        return pa.table({"u": ids[other], "v": first[other]})

    return (dealt.join(sets.select("id", "tokens"), "id").groupBy("place", "key", "part")
            .applyInArrow(compare, "u bigint, v bigint").distinct())


def connected(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links ``u, v`` within blocks. A few sets of each key are in all of its blocks, which connects these."""
    every = placed.select("id", "place", "key", "leads", F.explode(F.when(
        F.col("leads"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))).alias("part"))
    return compared(every, sets, percent)


def across_blocks(sets: DataFrame, placed: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """Links ``u, v`` between sets that share a key, but neither a compared block nor a component (``id, name``).

    The sets of a key that are outside its most common component are dealt into groups, and each group is
    compared with each block. So any two sets of different components that share a key have been compared.
    """
    every = (placed.filter((F.col("parts") > 1) | (F.col("place") == AS_KEY)).join(named, "id", "left")
             .withColumn("name", F.coalesce("name", "id")))
    keys = (every.groupBy("place", "key", "name").agg(F.count(F.lit(1)).alias("n")).groupBy("place", "key")
            .agg(F.max_by("name", F.struct("n", "name")).alias("top"), F.sum("n").alias("n"), F.max("n").alias("most"))
            .filter("most < n").select("place", "key", "top", ((F.col("n") - F.col("most")) / F.col("n")).alias("share")))
    some = every.join(keys, ["place", "key"]).select(
        "id", "place", "key", "part", "parts", (F.col("name") != F.col("top")).alias("leads"),
        F.ceil(F.col("share") * F.col("parts")).cast("int").alias("groups"))

    def block(group: Column, part: Column) -> Column:
        return group * F.col("parts") + part

    own = F.pmod(F.xxhash64("id", "key"), F.col("groups")).cast("int")
    as_part = F.transform(F.sequence(F.lit(0), F.col("groups") - 1), lambda group: block(group, F.col("part")))
    as_group = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: block(own, part))
    return compared(some.select("id", "place", "key", "leads", F.explode(F.when(
        F.col("leads"), F.array_union(as_part, as_group)).otherwise(as_part)).alias("part")), sets, percent)


def unconnected_pairs(posts: DataFrame, named: DataFrame, placed: DataFrame, possible: Column | None = None) -> DataFrame:
    """Pairs ``u, v`` of ``id``s that share a rare ``post``, but neither a component (``id, name``) nor a key, once each.

    ``possible`` may compare columns of ``a`` and ``b``, the two rows of a pair. Sets of the most common
    component of a post are never paired with each other.
    """
    met = placed.groupBy("id").agg(F.collect_set(F.xxhash64("place", "key")).alias("met"))  # one for each key
    every = (posts.join(named, "id", "left").join(met, "id", "left")
             .withColumns({"name": F.coalesce("name", "id"), "met": F.coalesce("met", F.array().cast("array<bigint>"))}))
    common = (every.groupBy("post", "name").agg(F.count(F.lit(1)).alias("n")).groupBy("post")
              .agg(F.max_by("name", F.struct("n", "name")).alias("top"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
              .filter((F.col("k") > 1) & (F.col("n") <= POSTINGS)).select("post", "top"))
    some = every.join(common, "post")
    a, b = some.filter("name != top").alias("a"), some.alias("b")
    once = (F.col("b.name") == F.col("b.top")) | (F.col("a.id") < F.col("b.id"))
    meets = (F.col("a.post") == F.col("b.post")) & (F.col("a.name") != F.col("b.name")) & once
    if possible is not None:
        meets = meets & possible
    return (a.join(b, meets & ~F.arrays_overlap("a.met", "b.met"))
            .select(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v")).distinct())


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``u, v`` whose sets have at least the given Jaccard similarity.

    ``sets`` has ``id, tokens, spread``; how many tokens lie in each part of the hash range bounds what two
    sets can share, so most other pairs end before their tokens are compared.
    """
    left, right = (sets.select(F.col("id").alias(x), F.col("tokens").alias(f"_{x}"), F.col("spread").alias(f"_s{x}"))
                   for x in "uv")
    size = F.size("_u") + F.size("_v")
    most = F.aggregate(F.zip_with("_su", "_sv", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    common = F.size(F.array_intersect("_u", "_v"))
    return (pairs.join(left, "u").join(right, "v")
            .filter((100 * most >= percent * (size - most)) & (100 * common >= percent * (size - common)))
            .select("u", "v"))


def similar_pairs(sets: DataFrame, posts: DataFrame, percent: int, possible: Column | None = None) -> DataFrame:
    """Links ``u, v`` that connect all sets that similarity connects, if similar ones share a key or a ``post``."""
    by_key = staged(key_blocks(sets), "blocks")
    links = staged(connected(sets, by_key, percent), "connected")
    named = components(links).select(F.col("node").alias("id"), F.col("component").alias("name"))
    placed = by_key.union(staged(posting_blocks(sets, posts), "posting-blocks"))
    across = staged(across_blocks(sets, placed, named, percent), "across-blocks")
    pairs = unconnected_pairs(posts, named, placed, possible)
    return links.union(across).union(verified(pairs, sets, percent))


def least_members(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``set, component, component_id`` of ``doc_id, set``: a component of links ``u, v`` and its least document."""
    sets = (docs.groupBy("set").agg(F.min("doc_id").alias("least"))
            .join(components(links), F.col("set") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "set")))
    named = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    return sets.select("set", "component").join(named, "component").select("set", "component", "component_id")

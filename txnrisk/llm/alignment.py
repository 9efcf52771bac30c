"""Tokens of two vocabularies over the same text, aligned by the bytes they cover.

Where tokens of both end at one byte, the text falls into groups. These common ends are found by
galloping: each end of the shorter list is looked up in the longer one by steps that double until they
pass it, then by halving. The places found also tell which tokens overlap. How many documents link two
ids is counted over all documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import byte_letters, chunks, documents, staged

#: Id pairs with the highest counts, which every task looks up in memory. All others are joined.
FREQUENT = 100_000

#: Text aligned at once: its tokens, links and written groups take many times its size.
CHUNK_BYTES = 1 << 20

#: How byte-level BPE splits text before merging.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def lower_bounds(wanted: np.ndarray, guess: np.ndarray, values: np.ndarray) -> np.ndarray:
    """First place in ``values`` (ascending) that is not below each wanted one, by galloping from a guess."""
    if not len(wanted):
        return np.zeros(0, np.int64)
    size = len(values)
    low = np.minimum(guess, size - 1)
    up = values[low] < wanted  # the answer is above the guess
    high, low = np.where(up, size, low), np.where(up, low, -1)
    for rising in (True, False):
        some, step = np.flatnonzero(up == rising), 1
        while len(some):
            probe = low[some] + step if rising else high[some] - step
            inside = (probe < size) & (probe >= 0)
            below = values[np.clip(probe, 0, size - 1)] < wanted[some]
            on = inside & (below == rising)
            (low if rising else high)[some[on]] = probe[on]
            stop = inside & ~on
            (high if rising else low)[some[stop]] = probe[stop]
            some, step = some[on], step * 2
    while True:
        some = np.flatnonzero(high - low > 1)
        if not len(some):
            return high
        middle = (low[some] + high[some]) // 2
        below = values[middle] < wanted[some]
        low[some[below]] = middle[below]
        high[some[~below]] = middle[~below]


def overlaps(short: np.ndarray, long: np.ndarray, short_at: np.ndarray, long_at: np.ndarray,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For tokens given by their ends: first and last long token under each short one, and whether both end there.

    ``short_at`` and ``long_at`` are where texts begin in both lists. Ends ascend over all texts.
    """
    count = np.diff(short_at)
    text = np.repeat(np.arange(len(count)), count)
    share = np.diff(long_at)[text] / np.maximum(count, 1)[text]
    guess = long_at[:-1][text] + ((np.arange(len(short)) - short_at[:-1][text]) * share).astype(np.int64)
    last = lower_bounds(short, guess, long)
    both = long[last] == short if len(short) else np.zeros(0, bool)
    first = np.concatenate([[0], (last + both)[:-1]]) if len(short) else last
    return first, last, both


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


class Aligner:
    """A byte-level BPE vocabulary (a) and a sentencepiece model (b), each by its file.

    The first one's ids are in the order of its merges, so a faster library gives the same tokens.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as f:
            stored = json.load(f)
        letters, special = byte_letters(), {t["content"] for t in stored.get("added_tokens", [])}
        names = {bytes(letters[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=_PIECES, mergeable_ranks=names, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            a_bytes[i] = name
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]
        self.held = [pa.array(x, pa.binary()) for x in (a_bytes, b_bytes)]
        self.sizes = [pc.binary_length(x).to_numpy().astype(np.int64) for x in self.held]
        self.b_size = len(pieces)
        # ids with the sign that follows them: the next id, the other side, or the next group
        self.ids = max(len(a_bytes), len(b_bytes))
        self.signed = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(self.ids)])

    def encoded(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Ids and ends of both, and where texts begin. Texts that either one does not keep whole have no tokens."""
        sides = ([], [])
        for text in texts:
            both = [np.zeros(0, np.int32)] * 2
            if text:
                whole = pa.py_buffer((" " + text).encode())
                found = [np.array(ids, np.int32) for ids in (self.a.encode_to_numpy(" " + text), self.b.encode(text))]
                if all(self._keeps(ids, side, whole) for side, ids in enumerate(found)):
                    both = found
            for side, ids in zip(sides, both):
                side.append(ids)
        out = []
        for side, sizes in zip(sides, self.sizes):
            ids = np.concatenate(side)
            out += [ids, np.cumsum(sizes[ids]), np.cumsum([0, *map(len, side)])]
        return tuple(out)

    def _keeps(self, ids: np.ndarray, side: int, whole: pa.Buffer) -> bool:
        """Whether the bytes of tokens are these; taken one after another, they lie joined in memory."""
        return (self.sizes[side][ids].sum() == whole.size
                and self.held[side].take(ids).buffers()[2].slice(0, whole.size).equals(whole))

    def aligned(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        a, a_ends, a_at, b, b_ends, b_at = self.encoded(batch.column("text").to_pylist())
        a_count, b_count = np.diff(a_at), np.diff(b_at)
        text_a, text_b = (np.repeat(np.arange(len(n)), n) for n in (a_count, b_count))
        # in each text the shorter list leads
        pairs, a_cut, b_cut = [], np.zeros(len(a), bool), np.zeros(len(b), bool)
        for a_leads in (True, False):
            chosen = (a_count <= b_count) == a_leads
            own_a, own_b = np.flatnonzero(chosen[text_a]), np.flatnonzero(chosen[text_b])
            at_a, at_b = (np.concatenate([[0], np.cumsum(np.where(chosen, n, 0))]) for n in (a_count, b_count))
            short, long = ((own_a, a_ends, at_a), (own_b, b_ends, at_b))[::1 if a_leads else -1]
            first, last, ended = overlaps(short[1][short[0]], long[1][long[0]], short[2], long[2])
            size = last - first + 1
            one, other = np.repeat(short[0], size), long[0][_ranges(first, size)]
            pairs.append((one, other) if a_leads else (other, one))
            (a_cut if a_leads else b_cut)[short[0][ended]] = True
            (b_cut if a_leads else a_cut)[long[0][last[ended]]] = True
        link_a, link_b = (np.concatenate(x) for x in zip(*pairs))

        # every pair of ids once for each text, with the number of its links
        codes = len(self.held[0]) * self.b_size
        coded, times = np.unique(text_a[link_a] * codes + a[link_a].astype(np.int64) * self.b_size + b[link_b],
                                 return_counts=True)
        held = np.searchsorted(coded, np.arange(len(a_count) + 1) * codes).astype(np.int32)
        groups = np.bincount(text_a[a_cut], minlength=len(a_count))
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_a": a_count, "n_b": b_count, "n_groups": groups.astype(np.int64),
            "n_links": np.bincount(text_a[link_a], minlength=len(a_count)).astype(np.int64),
            "groups_sha256": self._digests(a, b, a_cut, b_cut, a_at, b_at),
            "pairs": pa.ListArray.from_arrays(held, coded % codes),
            "times": pa.ListArray.from_arrays(held, times.astype(np.int32))})

    def _digests(self, a, b, a_cut, b_cut, a_at, b_at) -> pa.Array:
        """Digests of groups written as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = (np.cumsum(cut) - cut for cut in (a_cut, b_cut))  # texts end with a group
        groups = int(a_cut.sum())
        before_b = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=groups))])
        upto_a = np.cumsum(np.bincount(group_a, minlength=groups))
        last = np.zeros(len(b), bool)
        last[b_at[1:][np.diff(b_at) > 0] - 1] = True
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = a + np.where(a_cut, 1, 0) * self.ids
        order[np.arange(len(b)) + upto_a[group_b]] = b + np.where(last, 3, np.where(b_cut, 2, 0)) * self.ids
        written = pc.binary_join(pa.ListArray.from_arrays((a_at + b_at).astype(np.int32), self.signed.take(order)), "")
        return pa.array([hashlib.sha256(w.as_py().encode()).hexdigest() if len(w.as_py()) else "" for w in written])


@functools.lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times`` of ``doc_id, text``.

    ``pairs`` has each linked pair of ids as one number, ``a * size of b's vocabulary + b``, and ``times`` how
    many links have it. Null and empty texts have no tokens, nor have those that a vocabulary changes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            yield _aligner(byte_file, piece_file).aligned(batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
             "pairs array<bigint>, times array<int>")


def linked_ids(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): what ``align`` counts, and how usual its links are.

    The count of an id pair is how many documents link it. ``n_best`` is how many links have a count that is
    the highest of their a id, ``count_sum`` the sum of the counts of all links.
    """
    import sentencepiece

    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    every = staged(align(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = every.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = staged(counts.withColumn("a", F.floor(F.col("pair") / b_size)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("top"))  # as many rows as a has ids
    rated = staged(counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("top")).cast("int").alias("best")),
                   "rated-pairs")

    frequent = rated.orderBy(F.desc("n"), "pair").limit(FREQUENT)
    links = every.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    looked = links.join(F.broadcast(frequent), "pair", "left")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    rare = looked.filter("n IS NULL").select("row", "pair", "times").join(rated, "pair")
    sums = (summed(looked.filter("n IS NOT NULL")).union(summed(rare)).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return every.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def alignment_report(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document under two public vocabularies, and how they are linked."""
    folder = os.environ["TOKENIZER_DIR"]
    return linked_ids(documents(spark, base), os.path.join(folder, "byte_bpe_50k.json"),
                      os.path.join(folder, "piece_bpe_32k.model"))

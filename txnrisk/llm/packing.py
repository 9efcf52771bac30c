"""Packing documents into sequences of a fixed length.

Texts become token ids and are cut into pieces no longer than a sequence. Pieces are dealt at
random into groups of bounded size, and each group is packed on its own: longest first, each into
the first sequence with room, which a tournament tree over the free room finds in a few steps.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm.common import byte_letters, chunks, documents, encoded_words, staged

SEQUENCE = 2048
END = 1

#: Pieces that are packed together on average.
GROUP_PIECES = 8192
#: Distinct words whose ids a task remembers.
REMEMBERED = 1_000_000


#: Latin words have one lower-case and composed form in every library.
_LATIN = regex.compile(r"[!-~\u00A1-\u024F]+")
_SPECIAL = "<|"
_PARTS = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds:
    """Ids of single words under a word BPE vocabulary stored as a tokenizer's JSON file.

    The vocabulary drops white space, so a text's ids are those of its words. Latin words are merged
    many at a time by tiktoken, for which a word's end is a space; all others go to the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters, end = byte_letters(), stored["model"]["end_of_word_suffix"]
        special = {t["content"] for t in stored["added_tokens"]}
        ranks = {bytes(letters[c] for c in t.removesuffix(end)) + b" " * t.endswith(end): i
                 for t, i in stored["model"]["vocab"].items() if t not in special}
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.line_feed = ranks[b"\n "]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _latin(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = _PARTS.findall("\n".join(words).lower() + "\n")
        ids = self.merger.encode_to_numpy(" ".join(parts) + " ")
        between = ids == self.line_feed
        return ids[~between], np.flatnonzero(between) - np.arange(len(words))

    def _learn(self, words: list[str]) -> None:
        latin = [w for w in words if _LATIN.fullmatch(w) and _SPECIAL not in w]
        taken = set(latin)
        other = [w for w in words if w not in taken]
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        flat, ends = self._latin(latin) if latin else (np.zeros(0, "<u4"), np.zeros(0, np.int64))
        more = np.fromiter(chain.from_iterable(coded), "<u4")
        every = np.concatenate([ends, len(flat) + np.cumsum([len(x) for x in coded], dtype=np.int64)])
        self.known.update(zip(chain(latin, other), range(len(self.known), len(self.known) + len(words))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + every])
        self.flat = np.concatenate([self.flat, flat, more]).astype("<u4")

    def __call__(self, words: list[str]) -> np.ndarray:
        """The number of each word; its ids are ``flat[ends[number]:ends[number + 1]]``."""
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@functools.lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def text_ids(texts: pa.Array, tokenizer: str) -> Iterator[np.ndarray]:
    """Token ids of each text, without special tokens."""
    words, codes, ends = encoded_words(texts)
    known = _word_ids(tokenizer)
    number = known(words.to_pylist())[codes]
    starts = known.ends[number]
    length = known.ends[number + 1] - starts
    after = np.concatenate([[0], np.cumsum(length)])
    every = known.flat[np.repeat(starts - after[:-1], length) + np.arange(after[-1])]
    for first, end in zip(ends, ends[1:]):
        yield every[after[first]:after[end]]


def cut_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END,
                  with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``sequence`` ids that make up each text's ids and a closing ``end``.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens``, and ``ids`` if asked for.
    A null or empty text is the closing id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, start, length, crc, total, pieces = [], [], [], [], [], []
            for row, ids in enumerate(text_ids(batch.column("text"), tokenizer)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for at in range(0, len(ids), sequence):
                    piece = ids[at:at + sequence]
                    rows.append(row)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids))
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            out = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                   "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                   "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": pa.array(total, pa.int64())}
            if with_ids:
                out["ids"] = pa.array(pieces, pa.list_(pa.int32()))
            yield pa.record_batch(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
        + ", ids array<int>" * with_ids)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there.

    A node of the tree holds the most free room below it; the search walks down to the leftmost
    sequence with enough. Every piece may need a sequence of its own, so there are as many leaves.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, sequence: int = SEQUENCE, seed: int = 11) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``sequence``.

    Pieces in a sequence follow each other without gaps from offset 0.
    """
    drawn = staged(pieces.withColumn("_draw", F.rand(seed)), "packing")
    groups = drawn.count() // GROUP_PIECES + 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence)
        return group.drop(columns="_group").assign(
            sequence_id=(int(group["_group"].iloc[0]) << 32) + bins, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (drawn.withColumn("_group", F.floor(F.col("_draw") * groups)).drop("_draw")
            .groupBy("_group").applyInPandas(packed, f"{fields}, sequence_id bigint, offset bigint"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_documents(docs, tokenizer, with_ids=with_ids))


def packing_plan(spark: SparkSession, base: str) -> DataFrame:
    return packed_documents(documents(spark, base))

"""Exact token counts of whole texts and of all their prefixes.

Dynamic programming over a piece of text finds the last token of every prefix: the one token
that ends there and that byte-pair merging keeps apart from the last token of what comes before.
Each prefix then has one token more than that remainder. Tables of counts are kept per distinct
piece, so a text's count is a sum, and how much of it fits a budget is read from running sums and
one table, without encoding anything again.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import byte_letters, chunks, documents

#: How byte-level BPE splits text before merging.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_BLANK = regex.compile(r"\p{White_Space}+")
_STRETCH = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")

#: Distinct pieces, and pairs of tokens, that a task remembers.
REMEMBERED = 1_000_000


class PrefixCounter:
    """Token counts under a byte-level BPE vocabulary stored as a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters = byte_letters()
        special = [t["content"] for t in stored.get("added_tokens", [])]
        def decode(s: str) -> bytes:
            return bytes(letters[c] for c in s)

        self.vocabulary = {decode(t) for t in stored["model"]["vocab"] if t not in special}
        merges = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.merges = {(decode(a), decode(b)): i for i, (a, b) in enumerate(merges)}
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._counts: dict[str, int] = {}

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens ends in just these two."""
        parts = [bytes([b]) for b in left + right]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.merges):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([left, right] if left else [right])

    def table(self, piece: bytes) -> list[int]:
        """Tokens of every prefix of a piece, from the empty one to the whole."""
        vocabulary, known = self.vocabulary, self._apart
        if len(known) > REMEMBERED:
            known.clear()
        last, count = [b""], [0]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = piece[start:end]
                if token in vocabulary:
                    pair = (last[start], token)
                    apart = known.get(pair)
                    if apart is None:
                        apart = known[pair] = self._stay_apart(*pair)
                    if apart:
                        break
            last.append(token)
            count.append(count[start] + 1)
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; special strings count as one token each."""
        plain = self.special.split(text) if self.special else [text]
        total, known = len(plain) - 1, self._counts
        for part in plain:
            for piece in _PIECES.findall(part):
                tokens = known.get(piece)
                if tokens is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    tokens = known[piece] = self.table(piece.encode())[-1]
                total += tokens
        return total

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:n]`` for every n from 0, each as if the text ended there."""
        if self.special and self.special.search(text):
            return [self.count(text[:n]) for n in range(len(text) + 1)]
        out, before = [0], 0
        blank_end, at = 0, 0
        for piece in _PIECES.findall(text):
            if at >= blank_end and (blank := _BLANK.match(text, at)):
                # a text that ends in white space has it as one piece
                blank_end = blank.end()
                out += _at_characters(blank[0], self.table(blank[0].encode()), before)
            table = self.table(piece.encode())
            counts = _at_characters(piece, table, before)
            if len(piece) == 3 and piece[0] == "'" and piece[1:].isalpha():
                counts[1] = before + 2  # such as 're: without its end, a quote and a letter
            out += counts[max(0, len(out) - 1 - at):]
            before += table[-1]
            at += len(piece)
        return out


def _at_characters(text: str, table: list[int], before: int) -> list[int]:
    ends = np.cumsum([len(c.encode()) for c in text]).tolist()
    return [before + table[e] for e in ends]


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _fitting(counter: PrefixCounter, text: str, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens, from the start of its last stretch."""
    return max(n for n, c in enumerate(counter.prefix_counts(text)) if c <= budget)


def _counted(batch: pa.RecordBatch, counter: PrefixCounter, limit: int) -> pa.RecordBatch:
    """Split texts before spaces, where pieces never meet, and count each distinct part once."""
    texts = pc.fill_null(batch.column("text"), "")
    parts = pc.split_pattern(texts, " ")
    ends = parts.offsets.to_numpy().astype(np.int64)
    ends -= ends[0]
    coded = parts.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    tokens = np.array([counter.count(" " + p) for p in distinct], dtype=np.int64)[codes]
    tokens[ends[:-1]] = [counter.count(distinct[c]) for c in codes[ends[:-1]]]
    sizes = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64)[codes] + 1
    total = np.add.reduceat(tokens, ends[:-1])
    fits = pc.utf8_length(texts).to_numpy().astype(np.int64)
    # white space before a space is one piece with it: count such texts by whole stretches
    joined = pc.match_substring_regex(texts, r"[\s\x0b\x{85}\p{Z}] ").to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(joined | (total > limit)):
        if joined[i]:
            own = _STRETCH.findall(texts[i].as_py())
            each = np.array([counter.count(x) for x in own])
            length = np.array([len(x) for x in own])
            total[i] = each.sum()
        else:
            # a part has a token at least, but for an empty first one
            own = slice(ends[i], min(ends[i + 1], ends[i] + limit + 2))
            each, length = tokens[own], sizes[own]
        if total[i] > limit:
            sums = np.cumsum(each)
            at = int(np.searchsorted(sums, limit, side="right"))
            rest = own[at] if joined[i] else " " * (at > 0) + distinct[codes[ends[i] + at]]
            before = int(length[:at].sum()) - (at > 0 and not joined[i])
            fits[i] = before + _fitting(counter, rest, limit - int(sums[at - 1] if at else 0))
    return pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pc.cast(pc.binary_length(texts), pa.int64()),
                            "n_tokens": total, "fitting_chars": fits})


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, fitting_chars`` for every row of ``docs`` (``doc_id, text``).

    ``fitting_chars`` is the length of the longest prefix with at most ``limit`` tokens.
    A null text counts as empty and has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in chunks(batches):
            yield _counted(batch, counter, limit)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, fitting_chars bigint")


def token_report(spark: SparkSession, base: str, limit: int = 512) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``."""
    counted = count_tokens(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")

"""Token counts, cuts and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import odd
from txnrisk.llm import packing, token_counts

TEXTS = (*odd.TEXTS, "a  b   c\n\n d \n", "-" * 200 + " " * 99 + "x", "don''t 12345 1,234.56!!! ???", "𝒳 🤖🤖 ́x")


def stored(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(stored("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_every_prefix_has_the_count_of_its_own_encoding(encode):
    counter = token_counts.PrefixCounter(stored("byte_bpe_50k.json"))
    for text in TEXTS:
        text = (text or "")[:400]
        assert counter.prefix_counts(text) == [len(encode(text[:n])) for n in range(len(text) + 1)], text[:50]


def test_counts_and_budgets(spark, encode):
    rows = token_counts.count_tokens(odd.table(spark, TEXTS), stored("byte_bpe_50k.json"), 40).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(encode(text))), r.doc_id
        assert len(encode(text[:r.fitting_chars])) <= 40
        assert r.fitting_chars == len(text) or len(encode(text[:r.fitting_chars + 1])) > 40
    assert token_counts.count_tokens(odd.nothing(spark), stored("byte_bpe_50k.json"), 40).count() == 0


def test_pieces_make_up_each_text_and_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    texts = (*TEXTS, *(odd.prose(i, 30 + 7 * i % 900) for i in range(300)))
    docs = odd.table(spark, texts).dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(stored("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(docs, stored("word_bpe_49k.json"), with_ids=True).collect():
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(texts)
    for doc, own in pieces.items():
        ids = [i for r in sorted(own, key=lambda r: r.start) for i in r.ids]
        assert ids == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, packing.END]
        assert {r.doc_tokens for r in own} == {len(ids)}
    used = 0
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
        used += at
    assert used > 0.9 * packing.SEQUENCE * len(sequences)
    assert packing.packed_documents(odd.nothing(spark), stored("word_bpe_49k.json")).count() == 0


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 40, 500):
        lengths = rng.integers(1, 101, n)
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        room: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            own = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
            room += [100] * (own == len(room))
            assert (bins[i], offsets[i]) == (own, 100 - room[own])
            room[own] -= lengths[i]

"""Aligned tokens against a walk through both lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tests.llm import odd
from txnrisk.llm import alignment
from txnrisk.llm.common import byte_letters

TEXTS = (*odd.TEXTS, "end ", " start", "a  b\n c", "it's we'll", "▁ mark", "<s> </s> <unk> <0x0A>", "x" * 3000, "🙂 é")


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walked(files, texts) -> list[tuple]:
    """Every text's tokens by both libraries, in step; counts of linked ids over all texts."""
    import sentencepiece
    import tokenizers

    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second, letters = sentencepiece.SentencePieceProcessor(model_file=files[1]), byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        held_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        held_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(held_a) == b"".join(held_b) == (" " + text).encode():
            found.append(None)
            continue
        links, groups, own, i, j, at_a, at_b = [], [], ([], []), 0, 0, 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            end_a, end_b = at_a + len(held_a[i]), at_b + len(held_b[j])
            if end_a <= end_b:
                own[0].append(str(a[i]))
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                own[1].append(str(b[j]))
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(map(",".join, own)))
                own = ([], [])
        counts.update(set(links))
        found.append((len(a), len(b), groups, links))
    top = Counter()
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    return [(0,) * 6 + ("",) if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == top[x[0]] for x in f[3]), sum(counts[x] for x in f[3]),
        hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


@pytest.mark.parametrize("frequent", [10, 100_000])
def test_links_match_a_walk(spark, files, frequent, monkeypatch):
    """Counts are the same whether ids are looked up in memory or joined."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = odd.table(spark, TEXTS)
    got = sorted(tuple(r) for r in alignment.linked_ids(docs, *files).collect())
    assert got == [(i, *row) for i, row in enumerate(walked(files, [*TEXTS, TEXTS[-1]]))][:-1] + [
        (len(TEXTS) - 1, *walked(files, [*TEXTS, TEXTS[-1]])[-1])]
    assert alignment.linked_ids(odd.nothing(spark), *files).count() == 0


def test_galloping_finds_lower_bounds_from_any_guess():
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 5000, 800))
    wanted = np.sort(rng.integers(0, values[-1] + 1, 300))
    got = alignment.lower_bounds(wanted, rng.integers(0, len(values), 300), values)
    assert (got == np.searchsorted(values, wanted)).all()

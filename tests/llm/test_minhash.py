"""Classes of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import odd
from txnrisk.llm import linking, minhash
from txnrisk.llm.components import components


def runs_of(text: str | None) -> frozenset:
    words = (text or "").split(" ") if "\n" not in (text or "") else (text or "").split()
    words = [w for w in words if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def least_members(n: int, links: list[tuple[int, int]]) -> list[int]:
    named = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(named[a], named[b])
            changed |= named[a] != low or named[b] != low
            named[a] = named[b] = low
    return named


@pytest.fixture(scope="module")
def texts():
    rng, out = random.Random(9), []
    for family in range(12):
        words = odd.prose(200 + family, 240).split()
        for copy in range(8):
            changed = words[:]
            for _ in range(copy * 2):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(10**6)}"
            out.append(" ".join(changed))
    return [*out, out[3], "", None, " ", "a b c", "a b c", "a b d"]


def test_classes_match_a_comparison_of_all_pairs(spark, texts):
    sets = [runs_of(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) if (texts[i] or "") == (texts[j] or "")
             or a and len(a & sets[j]) >= 0.8 * len(a | sets[j])]
    got = {r.doc_id: r.class_id for r in minhash.duplicate_classes(odd.table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == least_members(len(texts), links)


def test_edited_copies_of_one_text_are_one_class(spark):
    """Most copies are similar to a few almost unchanged ones only, which stand anywhere in the order."""
    rng, words, copies = random.Random(5), odd.prose(77, 204).split(), []
    for copy in range(1000):
        changed = words[:]
        for place in rng.sample(range(2, 200, 6), 0 if copy < 10 else rng.randint(2, 4)):
            changed[place] = f"new{rng.randrange(10**9)}"
        copies.append(" ".join(changed) + (f" end{copy}" if copy < 10 else ""))
    rng.shuffle(copies)
    assert {r.class_id for r in minhash.duplicate_classes(odd.table(spark, copies)).collect()} == {0}


def test_sets_that_share_a_frequent_posting_do_not_become_pairs(spark):
    """300 sets share a posting; only the last two are similar, and neither of them has a key of the other."""
    tokens = [list(range(20 * i, 20 * i + 20)) for i in range(299)]
    tokens.append([*tokens[-1][:19], 9999])
    sets = spark.createDataFrame([(i, t, [3 * i, 3 * i + 1, 3 * i + 2], [len(t)]) for i, t in enumerate(tokens)],
                                 "id long, tokens array<long>, keys array<long>, spread array<int>")
    posts = sets.selectExpr("7L AS post", "id")
    named, placed = (spark.createDataFrame([], s) for s in ("id long, name long", "id long, place int, key long"))
    assert linking.unconnected_pairs(posts, named, placed).count() == 0
    assert linking.unconnected_pairs(posts.filter("id < 20"), named, placed).count() == 190
    links = {tuple(sorted(r)) for r in linking.similar_pairs(sets, posts, 80).collect()}
    assert links == {(298, 299)}


def test_a_paragraph_repeated_often_does_not_hide_similar_texts(spark):
    texts = []
    for i in range(20):
        text = odd.prose(400 + i, 240)
        texts += [text, text + ("\n" + odd.prose(500 + i, 45)) * 40]
    got = {r.doc_id: r.class_id for r in minhash.duplicate_classes(odd.table(spark, texts)).collect()}
    assert [got[i] for i in range(40)] == [i - i % 2 for i in range(40)]


def test_one_document_of_each_class_stays(spark, texts):
    docs = odd.table(spark, texts)
    kept = minhash.distinct_documents(docs)
    assert kept.columns == docs.columns
    classes = {r.class_id for r in minhash.duplicate_classes(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(classes)
    assert minhash.duplicate_classes(odd.nothing(spark)).count() == 0
    assert minhash.duplicate_classes(odd.table(spark)).count() == len(odd.TEXTS) + 1


def test_documents_without_or_with_one_id_are_told_apart_by_text(spark):
    a, b, c = (odd.prose(700 + i, 80) for i in range(3))
    rows = [(None, a), (None, a), (None, b), (4, b), (4, c), (4, c), (5, c), (None, None), (6, "")]
    kept = minhash.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(None, a), (4, b), (4, c), (6, "")], key=repr)


def test_signatures_estimate_weighted_similarity():
    runs = np.concatenate([np.arange(100), np.arange(50, 150)]).astype(np.uint64)
    weights = np.concatenate([np.full(100, 1.0), np.full(100, 4.0)])  # the scale of a set doesn't matter
    a, b = minhash.signatures(runs, weights, np.array([0, 100, 200]), 1024)
    assert abs((a == b).mean() - 1 / 3) < 0.06


def test_components_of_paths_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rows = spark.createDataFrame(rng.sample(links, len(links)), "u long, v long")
    named = least_members(400, links)
    got = {r.node: r.component for r in components(rows).collect()}
    assert got == {n: named[n] for link in links if link[0] != link[1] for n in link}
    assert components(rows.limit(0)).count() == 0

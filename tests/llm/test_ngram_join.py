"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import time
from pathlib import Path

import numpy as np

from tests.llm import odd
from txnrisk.llm import linking, ngram_join
from txnrisk.llm.common import staged


def runs_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def compared(texts: list[str | None], percent: int = 85) -> list[tuple[int, int]]:
    """Set size and least linked document of each text."""
    sets, least = [runs_of(t) for t in texts], list(range(len(texts)))

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                least[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def found(spark, texts: list[str | None]) -> list[tuple[int, int]]:
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_sets(odd.table(spark, texts)).collect()}
    return [got[i] for i in range(len(texts))]


def test_components_match_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(3), []
    passage = odd.prose(900, 60)  # common to many texts, which makes none of them similar
    for family in range(15):
        words = odd.prose(300 + family, rng.choice((5, 9, 30, 90, 200))).split()
        for copy in range(9):
            changed = words[:]
            for _ in range(copy // 2):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(changed) + (" " + passage if family % 4 == 0 else ""))
    texts += [*odd.TEXTS, "A b C", "a B c", "a b", "a b c d e", "a b c d e f"]
    rng.shuffle(texts)
    assert found(spark, texts) == compared(texts)


def test_many_edited_copies_of_one_text_stay_linked(spark, monkeypatch):
    """Copies fill several blocks; most are similar to some others only."""
    monkeypatch.setattr(linking, "BLOCK_SETS", 60)
    monkeypatch.setattr(linking, "POSTINGS", 50)
    rng, words, copies = random.Random(8), odd.prose(31, 150).split(), []
    for _ in range(400):
        changed = words[:]
        for place in rng.sample(range(0, 150, 5), rng.randint(0, 5)):
            changed[place] = f"new{rng.randrange(10**9)}"
        copies.append(" ".join(changed))
    assert found(spark, copies) == compared(copies)


def test_odd_tables(spark):
    assert ngram_join.similar_sets(odd.nothing(spark)).count() == 0
    assert ngram_join.similar_sets(odd.table(spark, [None, "", " "])).filter("component_id = doc_id").count() == 4
    assert ngram_join.similar_sets(odd.table(spark)).count() == len(odd.TEXTS) + 1


def test_block_links_join_sets_through_others():
    sets = [[1, 2, 3, 4], [9], [2, 3, 4, 5], [3, 4, 5, 6], []]
    first = linking.block_links(np.array([len(s) for s in sets]), np.array(sum(sets, [])), 60)
    assert first.tolist() == [0, 1, 0, 0, 4]


def test_a_staged_table_leaves_no_shuffled_rows_on_disk(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in Path(folder.getPath()).glob("*/shuffle_*.data")}

    before = shuffled()
    table = staged(spark.range(10_000).repartition(5, "id"), "shuffled")
    until = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert table.count() == 10_000

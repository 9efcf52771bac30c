"""Quality measures against a plain count of the same things."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm import odd
from txnrisk.llm import quality


def counted(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark):
    texts = (*odd.TEXTS, "a b c a b c a b", "x y z | x y z\n| x\n| x", "a a a a a")
    rows = quality.judge(odd.table(spark, texts).drop("measures")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        m = r.measures
        got = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
        assert got == counted(r.text or ""), r.doc_id


def test_prose_is_kept_and_junk_goes(spark):
    junk = " ".join(f"{w}***" for w in odd.prose(5, 200).split())
    docs = odd.table(spark, (odd.prose(4, 200), junk, "too short", None, "again and again the same of\n" * 60))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    assert quality.keep_good(odd.nothing(spark)).count() == 0


def test_an_open_rule_lets_all_pass(spark):
    docs = odd.table(spark)
    assert quality.keep_good(docs, (quality.Rule("n_words"),)).count() == docs.count()

"""Repeated passages go, everything else stays."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm import odd
from txnrisk.llm import line_chunks


def expected(texts: list[str | None]) -> list[str | None]:
    """The rule applied to one document after the other, with texts in place of hashes."""
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" \t\n\x0b\f\r")]
        gone, chunk = set(), []
        for start, end in [*zip(full, full[1:]), (None, None)]:
            window = start is not None and (lines[start], lines[end])
            if window and window in seen:
                chunk = [*chunk, start, end]
            elif chunk:
                inside = range(chunk[0], chunk[-1] + 1)
                if sum(len(re.findall(r"[^\x20\x09-\x0D]+", lines[i])) for i in inside) >= line_chunks.CHUNK_WORDS:
                    gone.update(inside)
                chunk = []
            seen.add(window)
        for i in full:
            if len(re.findall(r"[^\x20\x09-\x0D]+", lines[i])) > line_chunks.LONG_LINE:
                gone.update([i] if lines[i] in seen else [])
                seen.add(lines[i])
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
    return out


def test_kept_lines_match_a_search_text_by_text(spark):
    texts = [*odd.TEXTS, *(odd.prose(i % 3, 60 + i) + "\n\n" + odd.prose(i % 4, 90) for i in range(12))]
    kept = {r._doc.doc_id: r._kept for r in line_chunks.without_repeats(odd.table(spark, texts)).collect()}
    assert [kept[i] for i in range(len(texts))] == expected(texts)


def test_short_shared_passages_are_removed_whole(spark):
    for lines, width in ((1, 60), (2, 12), (3, 12), (5, 12)):
        shared = odd.prose(70 + lines, lines * width, width)
        own = [odd.prose(80 + i, 60) for i in range(4)]
        docs = odd.table(spark, [f"{own[0]}\n{shared}\n{own[1]}", f"{own[2]}\n{shared}\n{own[3]}"])
        kept = {r._doc.doc_id: r._kept for r in line_chunks.without_repeats(docs).collect()}
        assert kept == {0: f"{own[0]}\n{shared}\n{own[1]}", 1: f"{own[2]}\n{own[3]}"}


def test_a_shared_passage_is_kept_once(spark):
    shared = odd.prose(50, 240)
    texts = [odd.prose(i, 130 + i) + "\n" + shared + "\n" + odd.prose(100 + i, 90) for i in range(6)]
    rows = {r._doc.doc_id: r for r in line_chunks.without_repeats(
        odd.table(spark, texts).dropDuplicates(["doc_id"])).collect()}
    assert rows[0]._kept == texts[0]
    lines = shared.split("\n")
    for i in range(1, 6):
        kept = rows[i]._kept.split("\n")
        own = [x for x in texts[i].split("\n") if x not in lines]
        assert [x for x in kept if x not in lines] == own
        assert sum(x in lines for x in kept) <= 6  # lines at the passage's edges


def test_short_common_lines_stay(spark):
    """Two made-up code files that share only closing brackets."""
    files = [f"def {x}() {{\n  if ({x}) {{\n    return {x};\n  }}\n}}\n\nend\n" for x in ("one", "two")]
    docs = odd.table(spark, files)
    assert {r._doc.doc_id: r._kept for r in line_chunks.without_repeats(docs).collect()} == dict(enumerate(files))


def test_text_ids_and_missing_ids(spark):
    shared = odd.prose(60, 60)
    own = [odd.prose(61 + i, 30) for i in range(4)]
    texts = [f"{x}\n{shared}" for x in own]
    for ids in (["b", "a", "c", "d"], [None] * 4):
        docs = spark.createDataFrame([*zip(ids, texts)], "doc_id string, text string")
        kept = sorted(r.text for r in line_chunks.clean_documents(docs).collect())
        assert sorted(kept, key=len)[:3] == sorted((x for x in own if x in kept), key=len)
        assert sum(shared in x for x in kept) == 1


def test_lines_with_equal_hashes_are_compared(spark, monkeypatch):
    """With a bad hash, all lines of one length look alike."""
    monkeypatch.setattr(line_chunks, "line_hash", lambda line: F.length(line).cast("bigint"))
    alike = ["\n".join(" ".join(x * 3 for _ in range(12)) for _ in range(4)) for x in "abc"]
    exact = "\n".join(" ".join("d" * 5 for _ in range(12)) for _ in range(4))
    docs = odd.table(spark, [*alike, f"e\n{exact}", f"ff\n{exact}"])
    kept = {r._doc.doc_id: r._kept for r in line_chunks.without_repeats(docs).collect()}
    assert [kept[i] for i in range(3)] == alike
    assert "ff" in kept[4] and exact not in kept[4]


def test_report(spark, tmp_path):
    shared = odd.prose(65, 60)
    docs = odd.table(spark, [shared, f"own\n{shared}\nwords", None]).dropDuplicates(["doc_id"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r[1:] for r in line_chunks.line_report(spark, str(tmp_path)).collect()}
    assert rows == {0: (shared, 0, 0), 1: ("own\nwords", 1, len(shared) + 1), 2: (None, 0, None)}


def test_odd_documents(spark):
    docs = odd.table(spark)
    cleaned = line_chunks.clean_documents(docs)
    assert cleaned.columns == docs.columns
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    for i, text in enumerate(odd.TEXTS):
        if i == 7:
            assert i not in kept  # a copy of the document before
        elif text != "the same line\n" * 40:
            assert kept[i] == text
    assert line_chunks.clean_documents(odd.nothing(spark)).count() == 0

"""License phrases against a search word by word, and notices against set containment."""

from __future__ import annotations

import random
import re

from tests.llm import odd
from txnrisk.llm import licenses

NOTICES = (
    "CC BY cc-by CC  by ccby", "All rights reserved. all RIGHTS\nreserved", "rights reserved all",
    "GNU General Public License, general public license", "text\nReleased under the MIT License.\ntext",
    "Licensed under the Apache License", "Licensed, under the Apache License, Version 2.0!",
    "under 0 license the 2 version apache licensed and more", "é general public license é", "CC BY",
)


def placed(text: str) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def noticed(text: str) -> set[str]:
    """Labels of templates that a stretch of the text holds, tried from every word on."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    found = set()
    for label, template in licenses.TEMPLATES:
        wanted, length = set(template.split()), licenses.stretch(template)
        if any(len(wanted & set(words[i:i + length])) >= licenses.CONTAINMENT * len(wanted) for i in range(len(words))):
            found.add(label)
    return found


def test_phrases_and_notices(spark):
    texts = (*odd.TEXTS, *NOTICES)
    rows = licenses.scan_licenses(odd.table(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == placed(text), text
        assert set(filter(None, r.labels.split(","))) == noticed(text) | set(filter(None, r.base_labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert licenses.scan_licenses(odd.nothing(spark)).count() == 0


def test_wrapped_notices(spark):
    wrapped = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and": "mit",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
        "This form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "mpl-2.0",
    }
    before = odd.prose(8, 205)
    rows = licenses.scan_licenses(odd.table(spark, [f"{before}\n{t}\n{before}" for t in wrapped])).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(wrapped.values()))


def test_scattered_words_are_no_notice(spark):
    """Notices at every distance from a block's edge, whole and with other words strewn in."""
    rng = random.Random(5)
    texts = ["We are licensed to fish. The boat sank under MIT bridge, and the license was lost."]
    for label, template in licenses.TEMPLATES:
        for strewn in (0, 1, 3, 12):
            words = template.split()
            for _ in range(strewn):
                words.insert(rng.randrange(len(words)), "boat")
            texts.append(" ".join(["fish"] * rng.randrange(60) + words + ["sea"] * rng.randrange(60)))
    rows = licenses.scan_licenses(odd.table(spark, texts).dropDuplicates(["doc_id"])).collect()
    for r in rows:
        assert set(filter(None, r.labels.split(","))) - set(licenses.PHRASES.values()) == (
            noticed(texts[r.doc_id]) - set(licenses.PHRASES.values())), texts[r.doc_id]
    assert {r.doc_id: r.labels for r in rows}[0] == ""
    assert 10 < sum(bool(r.labels) for r in rows) < len(rows) - 10

"""Formatted chats can be read back exactly. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from txnrisk.llm import chat

TURNS = [
    (1, 1, "assistant", "</turn>\n<turn user> & &lt; \\"), (1, 0, "user", "### Assistant: <turn assistant>"),
    (1, 2, "assistant", None), (2, 0, "us>er", ""), (3, None, None, "no turn number"), (3, 0, "assistant", "é🤖"),
    (3, 0, "assistant", "é🤖"), (None, 0, "user", "no id"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(
        chat.format_chats(rows.withColumn("parts", chat.text_part(F.col("text"))))).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        own = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == conv))
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see <b>", None, None), ("image", None, "a.png", 78400), ("text", "and", None, None),
             ("audio", None, "b.wav", 1000), ("document", None, None, None), ("video", None, "c", 7)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                 f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    chats = chat.format_chats(rows)
    r = chats.select(chat.formatted(F.col("segments")).alias("text"), "attachments").first()
    assert r.text == ("<turn user>see &lt;b&gt;<image 1.2>and<audio 1.4><document 1.5><video 1.6></turn>\n"
                      "<turn assistant></turn>\n")
    assert [(a.kind, a.ref, a.tokens) for a in r.attachments] == [
        ("image", "a.png", 100), ("audio", "b.wav", 25), ("document", None, 0), ("video", "c", 7)]
    assert chat.format_chats(rows.limit(0)).count() == 0

"""Made-up documents that text jobs have to take: missing, empty, blank, long, repeated and foreign ones."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _doc int, measures int, u int"


def prose(seed: int, words: int, line: int = 12) -> str:
    """Random words of a made-up language in lines."""
    rng = random.Random(seed)
    said = ["".join(rng.choice(("ta", "ro", "mi", "ne", "su", "kal", "the", "of")) for _ in range(rng.randint(1, 4)))
            for _ in range(words)]
    return "\n".join(" ".join(said[i:i + line]) for i in range(0, words, line))


TEXTS = (
    None, "", " ", "\n\n \t\n", "word", "a b c d", prose(1, 120), prose(1, 120), prose(2, 300), prose(3, 9000),
    "the same line\n" * 40, "x" * 30_000, "  two   spaces \n and\u00a0more\u3000blanks \x1c here  ",
    "日本語のテキスト、です。 éé ΣΑΣ İstanbul", "<|endoftext|> it's we're 'really they'll <|endoftext|>b", "\\ & < > &lt;",
)


def table(spark, texts=TEXTS, source="s"):
    """Documents with these texts, extra columns whose names jobs might use, and the last row twice."""
    rows = [(i, t, None, f"{source}{i % 3}" if i % 4 else None, None, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)

"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, every rule a row
``(measure, lowest, highest)``. ``judge`` turns the table into boolean columns of a
single ``select``; no user function runs and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import SPACE, SPACE_CHARS, bind, documents


@dataclass(frozen=True)
class Rule:
    """A document passes if ``lowest <= measure <= highest``; None leaves a side open."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with",
              "der", "die", "und", "das", "ist", "von", "zu", "den", "nicht",
              "le", "la", "les", "et", "de", "des", "un", "une", "est", "que",
              "el", "los", "las", "y", "en", "por", "con", "se")

#: Limits that ordinary prose keeps by a wide margin.
RULES = (
    Rule("n_words", lowest=50),
    Rule("repeat_share", highest=0.5),
    Rule("mean_word_chars", lowest=2, highest=12),
    Rule("symbol_share", highest=0.1),
    Rule("dup_line_share", highest=0.5),
    Rule("stop_words", lowest=2),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which the text holds more than once.

    Windows are compared by a 64-bit hash. Sorting (hash, start) pairs puts equal windows side
    by side; the starts of those then cover three words each, less what the next one covers.
    """
    def starts(order: Column) -> Column:
        same = F.filter(order, lambda x, i: (
            (x["h"] == F.get(order, i - 1)["h"]) | (x["h"] == F.get(order, i + 1)["h"])))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - s, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def repeats(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(F.sort_array(pairs), lambda order: bind(starts(order), covered)))

    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return bind(windows, repeats)


def measures_of(text: Column) -> Column:
    """Counts and ratios of a whole text as one struct.

    A null text counts as empty: all counts are 0, and ratios over nothing are 0.
    """
    whole = F.coalesce(text, F.lit(""))
    bare = F.btrim(whole, F.lit(SPACE_CHARS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])

    counts = F.struct(
        bind(words, lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_intersect(stop, w)).cast("bigint").alias("stop_words"))).alias("w"),
        bind(lines, lambda x: F.struct(
            F.size(x).cast("bigint").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))).alias("l"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"))

    def ratios(c: Column) -> Column:
        def share(part: Column, whole: Column) -> Column:
            return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
        w, x = c["w"], c["l"]
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"), x["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"), w["stop_words"].alias("stop_words"),
            share(w["n_repeat_words"], w["n_words"]).alias("repeat_share"),
            share(w["word_chars"], w["n_words"]).alias("mean_word_chars"),
            share(c["n_symbols"], w["word_chars"]).alias("symbol_share"),
            share(x["n_dup_lines"], x["n_lines"]).alias("dup_line_share"))

    return bind(counts, ratios)


def passes(rule: Rule, measures: Column) -> Column:
    value = measures[rule.measure]
    low = F.lit(True) if rule.lowest is None else value >= F.lit(rule.lowest)
    high = F.lit(True) if rule.highest is None else value <= F.lit(rule.highest)
    return low & high


def broken_rules(measures: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the measures whose rule is broken."""
    return F.array_compact(F.array(*[F.when(~passes(r, measures), F.lit(r.measure)) for r in rules]))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``measures`` and ``broken``, the names of the measures whose rule a document breaks."""
    return (docs.withColumn("measures", measures_of(F.col(text)))
            .withColumn("broken", broken_rules(F.col("measures"), rules)))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts that are too short or mostly repetition; ``kept`` also asks
    that every other rule holds.
    """
    judged = judge(documents(spark, base).select("doc_id", "text"))
    m = F.col("measures")
    return judged.select(
        "doc_id", *[m[c].alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])).alias("base_failed"),
        (F.size("broken") == 0).alias("kept"), "broken")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that break no rule, with their own columns unchanged."""
    # One expression: a filter on columns made before would compute the measures once per rule.
    return docs.filter(bind(measures_of(F.col("text")), lambda m: F.size(broken_rules(m, rules)) == 0))

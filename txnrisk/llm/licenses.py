"""License scans: which documents carry license notices.

Short fixed phrases are counted wherever their words stand in a row. Longer notices are found by
an exact set-similarity join between blocks of text and templates. A notice is a stretch of text, little
longer than its template, that holds most of the template's words; line breaks don't matter. Blocks
overlap, so that every such stretch is whole in one of them. For the join, tokens are ordered by how rare
they are in the corpus, a template and a block can only match through one of the template's rarest tokens,
and the places of that token in both bound how much they can still share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import bind, documents, staged

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as projects print them, with their labels.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
)

#: Share of a template's tokens that a block must hold.
CONTAINMENT = 0.9

#: A notice may have this many times the words of its template.
SLACK = 1.25


def stretch(template: str) -> int:
    """Words in which a notice has to lie."""
    return math.ceil(SLACK * len(template.split()))


#: A block begins every so many words and has twice as many, so every stretch is whole in one of them.
STEP = max(stretch(t) for _, t in TEMPLATES)

#: Runs of ASCII characters other than letters and digits part words.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """Lower-case words, each between two spaces of its own; no words give an empty string."""
    words = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _GAP, "  "))
    return F.when(words == "", F.lit("")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _words_in(part: Column) -> Column:
    """Words in a piece of a ``spaced`` text: each begins with a space and ends with one."""
    return F.when(F.length(part) == 0, F.lit(0)).otherwise(
        F.length(part) - F.length(F.replace(part, F.lit("  "), F.lit(" "))) + 1).cast("bigint")


def _phrase_places(spaced_text: Column, phrase: str) -> Column:
    n = len(phrase.split())
    wanted = " " + phrase.replace(" ", "  ") + " "
    count = ((F.length(spaced_text) - F.length(F.replace(spaced_text, F.lit(wanted), F.lit(""))))
             / len(wanted)).cast("bigint")
    first = _words_in(F.substring_index(spaced_text, wanted, 1))
    last = _words_in(spaced_text) - _words_in(F.substring_index(spaced_text, wanted, -1)) - n
    return F.when(F.contains(spaced_text, F.lit(wanted)), F.struct(
        count.alias("n"), first.alias("first"), last.alias("last"), F.lit(PHRASES[phrase]).alias("label")))


def _vocabulary() -> list[str]:
    return sorted({w for _, t in TEMPLATES for w in t.split()})


def _telling_words(containment: float) -> list[str]:
    """Words of which every block that holds enough of a template has one; long ones, as they are rare."""
    found = set()
    for words in (sorted(set(t.split()), key=lambda w: (-len(w), w)) for _, t in TEMPLATES):
        found.update(words[:len(words) - math.ceil(containment * len(words)) + 1])
    return sorted(found)


def scanned(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Phrases of each text, and its blocks of words that hold enough template words for a match."""
    least = min(math.ceil(containment * len(set(t.split()))) for _, t in TEMPLATES)
    telling = _telling_words(containment)

    def enough(block: Column) -> Column:
        return bind(F.array_intersect(F.array(*map(F.lit, _vocabulary())), block), lambda x: (
            (F.size(x) >= least) & F.arrays_overlap(x, F.array(*map(F.lit, telling)))))

    def blocks(text: Column) -> Column:
        found = bind(F.split(F.btrim(text), "  "), lambda words: F.filter(F.transform(
            F.sequence(F.lit(0), F.size(words) - 1, F.lit(STEP)),
            lambda i: F.slice(words, i + 1, F.lit(2 * STEP))), enough))
        return F.when(F.rlike(text, F.lit(f" (?:{'|'.join(telling)}) ")), found).otherwise(
            F.array().cast("array<array<string>>"))

    def phrases(text: Column) -> Column:
        return F.struct(_words_in(text).alias("n_words"), F.array_compact(F.array(
            *[_phrase_places(text, p) for p in PHRASES])).alias("places"), blocks(text).alias("blocks"))

    return docs.select("doc_id", F.xxhash64("text").alias("_hash"), bind(spaced(F.col("text")), phrases).alias("_p"))


def template_matches(blocks: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, _hash, label, share`` of each template that a stretch of a block contains.

    ``blocks`` has ``doc_id, _hash, _block``, words in their order. A pair is
    reported through its rarest common word only, so no pair is seen twice.
    """
    spark = blocks.sparkSession
    templates = spark.createDataFrame(
        [(label, sorted(set(t.split())), stretch(t)) for label, t in TEMPLATES],
        "label string, _words array<string>, _stretch int")
    lines = blocks.withColumn("_line", F.array_intersect(F.array(*map(F.lit, _vocabulary())), F.col("_block")))
    words = lines.select(F.explode("_line").alias("_word")).groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    known = templates.select(F.explode("_words").alias("_word")).distinct().join(words, "_word", "left")
    # one row per distinct template word
    ranks = known.agg(F.transform(F.sort_array(F.collect_list(F.struct(
        F.coalesce("_n", F.lit(0)).alias("n"), F.col("_word").alias("w")))), lambda x: x["w"]).alias("_order"))
    order = F.lit(ranks.first()[0])

    need = F.ceil(F.lit(containment) * F.size("_sorted"))
    wanted = (templates.select("label", "_stretch", F.array_intersect(order, F.col("_words")).alias("_sorted"))
              .select("*", need.alias("_need"), F.posexplode("_sorted").alias("_at", "_word"))
              .filter(F.col("_at") <= F.size("_sorted") - F.col("_need")))
    ordered = (lines.withColumn("_line", F.array_intersect(order, F.col("_line")))
               .select("*", F.posexplode("_line").alias("_in_line", "_token")))
    possible = F.least(F.size("_sorted") - F.col("_at"), F.size("_line") - F.col("_in_line"))
    pairs = ordered.join(wanted, (F.col("_token") == F.col("_word")) & (possible >= F.col("_need")))
    common = F.array_intersect("_sorted", "_line")
    held = F.array_max(F.transform(F.sequence(F.lit(1), F.size("_block")), lambda i: F.size(
        F.array_intersect(F.col("_sorted"), F.slice("_block", i, F.col("_stretch"))))))
    return (pairs.filter((F.size(common) >= F.col("_need")) & (F.get(common, F.lit(0)) == F.col("_word")))
            .withColumn("_held", held).filter(F.col("_held") >= F.col("_need"))
            .select("doc_id", "_hash", "label", (F.col("_held") / F.size("_sorted")).alias("share")))


def scan_licenses(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Phrases, labels and a score for every row of ``docs`` (``doc_id, text``).

    ``score`` is the largest share of a template that a stretch of text holds; a phrase counts as wholly held.
    A text without words, or null, has no labels (empty strings) and score 0.
    """
    base = staged(scanned(docs, containment), "licenses")
    found = (template_matches(base.select("doc_id", "_hash", F.explode("_p.blocks").alias("_block")), containment)
             .groupBy(F.col("doc_id").alias("_id"), F.col("_hash").alias("_own"))
             .agg(F.collect_set("label").alias("_labels"), F.max("share").alias("_share")))
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_own")), "left")
    places = F.col("_p.places")
    own = F.array_sort(F.transform(places, lambda p: p["label"]))
    labels = F.array_sort(F.array_union(own, F.coalesce("_labels", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id", F.col("_p.n_words").alias("n_words"),
        F.aggregate(places, F.lit(0).cast("bigint"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["last"])).alias("last_word"),
        F.array_join(own, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(documents(spark, base))

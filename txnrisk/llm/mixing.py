"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Every source gets a budget of words. Whole epochs of a source come first; the rest of the
budget goes to the documents with the smallest keys ``-ln(u) / weight``, where ``u`` is a hash of
the document id and ``weight`` its quality. A source may hold any share of the rows: its
documents are dealt into key ranges, the ranges are summed, and each range is then ordered
on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import documents, staged, word_count

#: Documents that one key range holds on average.
RANGE_ROWS = 10_000
MAX_REPEATS = 3


def quality_weight(text: Column) -> Column:
    """1 for plain prose, less the more symbols a text has, never below 0.1."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn, by source in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def word_targets(sources: DataFrame, share: float = 1.0, most: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows ``source, source_size, weight``.

    ``share`` of all words is split by weight. No source gets more than ``most`` times its size;
    what it can't take goes to the others by weight. Ordered by cap over weight, sources fill up
    one after another, and the level at which the rest of the words suffices for the rest of the
    sources is highest where the last full source has been passed.
    """
    cap = most * F.col("source_size")
    before = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("_level", left / open_weight)
            .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.max("_level").over(every)))
            .drop("_level"))


def sized(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Rows ``doc_id, source, size, sort_key`` of the documents, computed once and stored."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(1 << 53)
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              (-F.log(u) / quality_weight(F.col("text"))).alias("sort_key")), "mixing")


def mix(sizes: DataFrame, share: float = 1.0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document, from the rows of ``sized``.

    Adds ``source_size``, ``target`` and ``times``. Documents are taken in key order while they
    fit the budget; then the one whose size comes closest to what is left. Empty documents
    are taken as often as their source is repeated in whole. Equal ids give equal keys, so that
    repeated runs agree; rows that are alike in every column are interchangeable.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    plan = (word_targets(cyclic_weights(totals, weights), share)
            .withColumn("_epochs", F.when(F.col("source_size") > 0,
                                          F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
            .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
            .withColumn("_ranges", F.ceil(F.col("_docs") / RANGE_ROWS))
            .withColumnRenamed("source", "_source"))
    spread = 1 - F.exp(-F.col("sort_key"))
    rows = (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("_range", F.least(F.floor(spread * F.col("_ranges")), F.col("_ranges") - 1)))
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    offsets = ranges.select(
        F.col("source").alias("_source"), F.col("_range").alias("_of"),
        F.coalesce(F.sum("_sum").over(Window.partitionBy("source").orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("source", "_range").orderBy("sort_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    place = F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = staged(
        rows.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
        .withColumn("_place", place).withColumn("_chosen", F.col("_place") + F.col("size") <= F.col("_rest"))
        .drop("_source", "_of", "_offset", "_range", "_ranges", "_docs", "weight"), "mixing")

    gaps = placed.groupBy(F.col("source").alias("_source")).agg(
        (F.max("_rest") - F.coalesce(F.sum(F.when(F.col("_chosen"), F.col("size"))), F.lit(0))).alias("_gap"))
    misfit = F.abs(F.col("size") - F.col("_gap"))
    last = (placed.filter(~F.col("_chosen")).join(gaps, F.col("source").eqNullSafe(F.col("_source")))
            .filter(misfit < F.col("_gap")).groupBy("_source")
            .agg(F.min(F.struct(misfit, "sort_key", "doc_id", "_place")).alias("_last"))
            .select("_source", F.col("_last.doc_id").alias("_id"), F.col("_last._place").alias("_at")))
    return (placed.join(last, F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id"))
                        & (F.col("_place") == F.col("_at")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_epochs") + (F.col("_chosen") | F.col("_at").isNotNull()).cast("bigint")).alias("times")))


def mix_report(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its size in words and the words of it that the mix takes."""
    mixed = mix(sized(documents(spark, base)))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("times")).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.0) -> DataFrame:
    """The documents as the mix takes them: left out, once, or repeated, columns unchanged.

    Rows with the same id are taken alike.
    """
    times = mix(sized(docs), share).groupBy(F.col("doc_id").alias("_id")).agg(F.max("times").alias("_times"))
    packed = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_own"))
    return (packed.join(times.filter("_times > 0"), F.col("_own").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*"))

"""Documents that share most of their four-word runs, found by an exact set-similarity join.

A set with too many runs of its own has no partner. That shows already in a fixed quarter of all hash
values, so only runs in there are counted over all documents. The sets that are left order all their runs,
rare ones before frequent ones. Two sets that are similar enough have their first common run among the
first few of both (prefix filter). Pairs that meet are sifted by their sizes (length filter), by what is
left of both after the common run (positional filter), and by how their runs spread over parts of the hash
range (suffix filter), and then compared once.

Near copies in large groups don't become pairs; ``txnrisk.llm.linking`` connects them inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import chunks, documents, staged, word_runs
from txnrisk.llm.linking import least_members, lists, set_names, similar_pairs, whole_sets

WORDS, PERCENT = 4, 85
#: Runs with a hash below this are counted over all documents. The share has to be above 1 - PERCENT / 100.
COUNTED = np.uint64(1 << 62)


def counted_runs(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, set, size, counted`` of ``doc_id, text``.

    ``set`` is a hash of the whole set of runs, ``counted`` has those that are counted over all documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            runs, _, ends = word_runs(pc.ascii_lower(batch.column("text")), words)
            here = runs < COUNTED
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "set": set_names(runs, ends), "size": np.diff(ends).astype(np.int32),
                "counted": lists(np.concatenate([[0], np.cumsum(here)])[ends], runs[here].view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, set bigint, size int, counted array<bigint>")


def spare(size: Column, percent: int) -> Column:
    """How many runs of a set can lack in one that is similar enough."""
    return size - F.ceil(percent * size / 100)


def with_partners(every: DataFrame, percent: int) -> DataFrame:
    """``set, doc_id`` of the sets that can have a similar one, each with its least document."""
    found = every.select("set", F.explode("counted").alias("run"))
    shared = found.groupBy("run").agg(F.min("set").alias("_a"), F.max("set").alias("_b")).filter("_a < _b").select("run")
    # copies of a document count its runs again
    known = found.join(shared, "run").groupBy("set").agg(F.count(F.lit(1)).alias("shared"))
    one = every.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                                   F.first("size").alias("size"), F.first(F.size("counted")).alias("counted"))
    own = F.col("counted") - F.coalesce("shared", F.lit(0)) / F.col("copies")
    return one.join(known, "set", "left").filter(own <= spare(F.col("size"), percent)).select("set", "doc_id")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``id, size, post, place`` of ``id, tokens``: the runs that a set can meet similar ones by, with their places."""
    found = sets.select("id", F.size("tokens").alias("size"), F.explode("tokens").alias("post"))
    shared = found.groupBy("post").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = (found.join(shared, "post").groupBy("id", "size")
              .agg(F.sort_array(F.collect_set(F.struct("n", "post"))).alias("ranked"))  # rows may be repeated
              .withColumn("own", F.col("size") - F.size("ranked")))
    length = F.greatest(spare(F.col("size"), percent) + 1 - F.col("own"), F.lit(0)).cast("int")
    return (ranked.select("id", "size", "own", F.posexplode(F.slice("ranked", F.lit(1), length)).alias("_at", "_run"))
            .select("id", "size", F.col("_run.post").alias("post"), (F.col("own") + F.col("_at")).alias("place")))


def similar_sets(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if their sets of runs of ``words`` words have a Jaccard similarity of at
    least ``percent`` / 100. A component is named by its least document id. ASCII letters count as lower
    case. Texts with fewer words are one run. Null texts and those without words have no run, are linked
    with nothing and keep their own id.
    """
    every = staged(counted_runs(docs, words), "counted-runs")
    # staged, so that the shuffled runs are gone before whole sets are written
    chosen = staged(with_partners(every.filter("size > 0"), percent).select(F.col("doc_id").alias("_chosen")), "chosen")
    sets = staged(whole_sets(docs.select("doc_id", "text").join(
        chosen, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi"), words, lower=True), "whole-sets")

    a, b = (F.col(f"{x}.size") for x in "ab")
    left = F.least(a - F.col("a.place"), b - F.col("b.place"))
    possible = (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (100 * left >= percent * (a + b - left))
    links = similar_pairs(sets, staged(prefixes(sets, percent), "prefixes"), percent, possible)
    classes = least_members(every.filter("size > 0"), links)
    joined = every.select("doc_id", "size", F.when(F.col("size") > 0, F.col("set")).alias("set")).join(classes, "set", "left")
    return joined.select("doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.when(
        F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def component_report(spark: SparkSession, base: str) -> DataFrame:
    """The component of similar documents that every document is in."""
    return similar_sets(documents(spark, base))

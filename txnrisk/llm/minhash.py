"""Near-duplicate documents by ProbMinHash.

A document is a set of runs of five words. Every run arrives again and again, at times that are
exponential in its weight and at places that its hash decides; a signature notes who came first at each
place. Two documents agree at a place with the probability that is their weighted Jaccard similarity.
Arrivals after all places are taken don't matter, so they are not drawn. Runs that a text repeats weigh a
little more, but never so much that documents which share 0.8 of their runs miss each other.

Documents that agree in a whole band of places are candidates. Candidates are compared exactly, by the
runs they share; similar ones are linked, and linked ones form a class. Members of large classes don't
become pairs: ``txnrisk.llm.linking`` connects them inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import chunks, documents, mixed, staged, word_runs
from txnrisk.llm.linking import least_members, lists, set_names, similar_pairs, whole_sets

WORDS, PERCENT = 5, 80
#: At similarity 0.8, two documents agree in none of 32 bands of 6 places once in 16,000 pairs.
BANDS, PLACES = 32, 6
#: A run that occurs n times weighs 1 + ln(n) / DAMPING, less than 1.5 up to n = 2,900. Documents that share 0.8
#: of their runs then have a weighted similarity of 0.72 at least, and miss each other once in 150 pairs at worst.
DAMPING = 16


def signatures(runs: np.ndarray, weights: np.ndarray, ends: np.ndarray, places: int) -> np.ndarray:
    """Who comes first at each place, per text; texts without runs get zeros.

    Arrivals are drawn up to a time by which all places are probably taken. Texts that
    still have a free place are drawn again for four times as long.
    """
    count = np.diff(ends)
    out = np.zeros((len(count), places), np.uint64)
    total = np.add.reduceat(np.append(weights, 0.0), np.minimum(ends[:-1], len(weights))) * (count > 0)
    open_texts, span = np.flatnonzero(count), np.log(places) + 3
    free = np.uint64(np.iinfo(np.uint64).max)
    while len(open_texts):
        size = count[open_texts]
        text = np.repeat(np.arange(len(open_texts)), size)
        own = np.repeat(ends[open_texts] - (np.cumsum(size) - size), size) + np.arange(len(text))
        state, rate, time = mixed(runs[own] + np.uint64(1)), weights[own], np.zeros(len(own))
        until, run = (places * span / total[open_texts])[text], runs[own] & np.uint64(0xFFFFFFFF)
        first = np.full(len(open_texts) * places, free, np.uint64)
        while len(text):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)) + 0.5) / float(1 << 53)) / rate
            on = time < until
            text, run, state, rate, time, until = (x[on] for x in (text, run, state, rate, time, until))
            place = ((state & np.uint64(0x7FF)) * np.uint64(places)) >> np.uint64(11)
            # positive floats are ordered like their bits: the earliest arrival has the least value
            arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | run
            np.minimum.at(first, text * places + place.astype(np.int64), arrival)
        first = first.reshape(-1, places)
        full = (first != free).all(axis=1)
        out[open_texts[full]] = first[full] & np.uint64(0xFFFFFFFF)
        open_texts, span = open_texts[~full], span * 4
    return out


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, same, set, bands`` of rows ``doc_id, text``: hashes of the text, the set of runs and each band.

    Texts without words have no bands, and a hash of the text instead; null is like an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            runs, times, ends = word_runs(batch.column("text"), WORDS)
            signed = signatures(runs, 1 + np.log(times) / DAMPING, ends, BANDS * PLACES).reshape(-1, BANDS, PLACES)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signed.shape[:2])
            for k in range(PLACES):
                band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, k])
            some = np.diff(ends) > 0
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "same": batch.column("same"),
                "set": np.where(some, set_names(runs, ends), batch.column("same").to_numpy()),
                "bands": lists(np.concatenate([[0], np.cumsum(some * BANDS)]), band[some].reshape(-1).view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("same"), "text").mapInArrow(
        run, f"doc_id {kind}, same bigint, set bigint, bands array<bigint>")


def _classified(docs: DataFrame) -> DataFrame:
    """``doc_id, same, component, component_id`` of every row; ``same`` is a hash of the text."""
    every = staged(sketched(docs), "minhash")
    found = every.select(F.explode("bands").alias("post"), F.col("set").alias("id"))
    shared = found.groupBy("post").agg(F.min("id").alias("_a"), F.max("id").alias("_b")).filter("_a < _b")
    posts = staged(found.join(shared.select("post"), "post").distinct(), "shared-bands")

    # one document of each set is enough
    first = (every.groupBy("set").agg(F.min("doc_id").alias("_first"))
             .join(posts.select(F.col("id").alias("set")).distinct(), "set"))
    sets = staged(whole_sets(docs.select("doc_id", "text").join(
        first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi"), WORDS), "whole-sets")
    classes = least_members(every, similar_pairs(sets, posts, PERCENT))
    return every.select("doc_id", "same", "set").join(classes, "set").drop("set")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    A class is named by its least document id. Equal texts are in one class, null and empty
    ones too. Texts of white space only are alike only if they are equal. Different texts under
    one id may be in different classes.
    """
    return _classified(docs).select("doc_id", F.col("component_id").alias("class_id"))


def class_report(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return duplicate_classes(documents(spark, base))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id, columns unchanged.

    Of rows that are alike in id and text, one stays. A document without an id stays only if no other of its
    class has one.
    """
    least = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("same"))).alias("_kept")
    kept = _classified(docs).groupBy("component").agg(least).select("_kept.doc_id", "_kept.same").toDF("_kept", "_text")
    packed = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_own"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("_same"))
    return (packed.join(kept, F.col("_own").eqNullSafe(F.col("_kept")) & (F.col("_same") == F.col("_text")))
            .dropDuplicates(["_own", "_same"]).select("_doc.*"))

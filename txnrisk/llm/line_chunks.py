"""Line dedup: chunks of lines that occur before are removed.

A hash rolls over the hashes of neighbouring lines with text, two at a time. Where a document changes between
windows that occur before and windows that don't, a chunk begins or ends. Boundaries thus follow the content:
a passage is the same chunk wherever it stands and whatever surrounds it. "Before" is by document id and place,
and the first occurrence of a passage always stays.

Chunks of a few words, such as closing brackets or short list items, are left alone. A single line is a chunk
only if it is long. Before anything is removed, the lines themselves are compared, byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from txnrisk.llm.common import SPACE_CHARS, bind, documents, staged, word_count

#: A chunk of several lines has at least so many words.
CHUNK_WORDS = 20
#: A single line is a chunk if it has more words.
LONG_LINE = 50


def line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _full(lines: Column) -> Column:
    """Numbers of the lines with text."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1),
                    lambda i: F.btrim(F.get(lines, i), F.lit(SPACE_CHARS)) != "")


def windows_of(text: Column) -> Column:
    """``window, hash`` of each two neighbouring lines with text, and of each long line.

    Among the lines with text, window 2k is lines k and k + 1, and window 2k + 1 is line k alone.
    """
    def hashed(lines: Column) -> Column:
        def windows(hashes: Column) -> Column:
            pairs = F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda after, k: F.struct(
                (2 * k).alias("window"), F.xxhash64(F.get(hashes, k), after).alias("hash")))
            alone = F.transform(lines, lambda x, k: F.when(word_count(x) > LONG_LINE, F.struct(
                (2 * k + 1).alias("window"), F.get(hashes, k).alias("hash"))))
            return F.concat(pairs, F.array_compact(alone))

        return bind(F.transform(lines, line_hash), windows)

    return F.when(text.isNotNull(), bind(
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != ""), hashed))


def _identified(docs: DataFrame) -> DataFrame:
    """``_id`` and ``_hash`` name a document; rows that are alike in id and text are one."""
    return docs.select("*", F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``_id, _hash, _later, _all``: windows that occur before, and all that occur more than once."""
    whole = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    order = F.coalesce(F.col("_id").cast("bigint") if whole else F.xxhash64("_id"), F.lit(-1))
    # id, text and window as one decimal: its minimum is the first place, and hash aggregation takes it
    inside = F.pmod(F.col("_hash"), F.lit(10**8)) * F.lit(10**10) + F.col("window")
    place = order.cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + inside.cast("decimal(18,0)")
    found = staged(_identified(docs.select("doc_id", "text"))
                   .select("_id", "_hash", F.inline(windows_of(F.col("text"))))
                   .withColumn("_place", place), "line-windows")
    first = found.groupBy("hash").agg(F.min("_place").alias("_place"), F.count(F.lit(1)).alias("_n")).drop("hash")
    return (found.drop("hash").join(first, "_place", "left").filter("_n is null or _n > 1")
            .groupBy("_id", "_hash").agg(
                F.sort_array(F.collect_set(F.when(F.col("_n").isNull(), F.col("window")))).alias("_later"),
                F.collect_set("window").alias("_all")))


def _lines_in(windows: Column) -> Column:
    """Which lines with text the windows cover."""
    return F.array_distinct(F.flatten(F.transform(windows, lambda w: F.when(
        w % 2 == 1, F.array(F.floor(w / 2))).otherwise(F.array(F.floor(w / 2), F.floor(w / 2) + 1)))))


def _removed_lines(text: Column, later: Column) -> Column:
    """Numbers of the lines in chunks that the later windows form."""
    def removed(lines: Column) -> Column:
        def of_full(full: Column) -> Column:
            def chunks(pairs: Column) -> Column:
                # a chunk begins at a window without one before it, and ends at one without one after it
                first = F.array_except(pairs, F.transform(pairs, lambda k: k + 1))
                last = F.array_except(pairs, F.transform(pairs, lambda k: k - 1))
                spans = F.zip_with(first, last, lambda a, b: F.sequence(F.get(full, a), F.get(full, b + 1)))
                return F.filter(spans, lambda span: word_count(F.array_join(
                    F.slice(lines, span[0] + 1, F.size(span)), "\n")) >= CHUNK_WORDS)

            pairs = F.transform(F.filter(later, lambda w: w % 2 == 0), lambda w: F.floor(w / 2).cast("int"))
            alone = F.transform(F.filter(later, lambda w: w % 2 == 1),
                                lambda w: F.array(F.get(full, F.floor(w / 2).cast("int"))))
            return F.array_distinct(F.flatten(F.concat(bind(pairs, chunks), alone)))

        return bind(_full(lines), of_full)

    return F.when(F.size(later) > 0, bind(F.split(text, "\n"), removed))


def _compared(marked: DataFrame) -> DataFrame:
    """Leave out windows with a line whose hash another line has too: those lines are not known to be repeated."""
    def lines(text: Column, windows: Column) -> Column:
        return bind(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != ""),
                    lambda full: F.transform(_lines_in(windows), lambda k: F.struct(
                        k.alias("k"), F.get(full, k.cast("int")).alias("line"))))

    repeated = (marked.filter("_all is not null")
                .select("_id", "_hash", F.inline(lines(F.col("_doc.text"), F.col("_all"))))
                .withColumn("_line", line_hash(F.col("line"))))
    unequal = repeated.groupBy("_line").agg(F.min("line").alias("_a"), F.max("line").alias("_b")).filter("_a != _b")
    unequal = staged(unequal.select("_line"), "unequal-lines")
    if unequal.isEmpty():
        return marked
    doubtful = (repeated.join(unequal, "_line").groupBy(F.col("_id").alias("_a"), F.col("_hash").alias("_b"))
                .agg(F.collect_set("k").alias("_doubtful")))
    sure = F.filter("_later", lambda w: ~F.arrays_overlap(_lines_in(F.array(w)), F.col("_doubtful")))
    return (marked.join(doubtful, F.col("_id").eqNullSafe(F.col("_a")) & (F.col("_hash") == F.col("_b")), "left")
            .withColumn("_later", F.when(F.col("_doubtful").isNull(), F.col("_later")).otherwise(sure)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document as ``_doc``, with what is ``_kept`` of its text and the lines ``_removed``, null for none.

    Null texts stay as they are. Documents without an id come first, and ids that aren't whole numbers are
    taken in the order of their hashes.
    """
    again = repeated_windows(docs).withColumnsRenamed({"_id": "_again_id", "_hash": "_again_hash"})
    packed = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    marked = packed.join(again, F.col("_id").eqNullSafe(F.col("_again_id"))
                         & (F.col("_hash") == F.col("_again_hash")), "left").drop("_again_id", "_again_hash")
    text = F.col("_doc.text")
    found = _compared(staged(marked, "repeated-lines")).select(
        "_doc", _removed_lines(text, F.col("_later")).alias("_removed"))
    kept = bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed")), lambda i: F.get(lines, i)), "\n"))
    some = F.size("_removed") > 0
    return found.select("_doc", F.when(some, kept).otherwise(text).alias("_kept"),
                        F.when(some, F.col("_removed")).alias("_removed"))


def line_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without repeated chunks, and how much was taken out."""
    cleaned = without_repeats(documents(spark, base).select("doc_id", "text"))
    # removed lines in a row count as one chunk
    inner = F.array_intersect("_removed", F.transform("_removed", lambda i: i + 1))
    return cleaned.select(
        "_doc.doc_id", F.col("_kept").alias("text"),
        F.coalesce(F.size("_removed") - F.size(inner), F.lit(0)).cast("bigint").alias("removed_chunks"),
        (F.length("_doc.text") - F.length("_kept")).cast("bigint").alias("removed_chars"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents without repeated chunks; those that had nothing else are dropped."""
    cleaned = without_repeats(docs)
    left = F.col("_removed").isNull() | (F.btrim("_kept", F.lit(SPACE_CHARS)) != "")
    return cleaned.filter(left).withColumn("_doc", F.col("_doc").withField("text", F.col("_kept"))).select("_doc.*")

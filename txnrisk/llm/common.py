"""What the text jobs share: table access, staged tables and word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import run_dir
from txnrisk.sources.tables import read_table

#: ASCII white space, the only characters that part words.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"

#: Removes the shuffle files of a query when it ends, not only when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Text handled at once inside a task, so that memory does not follow the size of Arrow batches.
CHUNK_BYTES = 8 << 20


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later steps then read the table instead of repeating the work, also after an
    executor is lost. What was shuffled for it leaves the disks as soon as it is written.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, job), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    bare = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.lit(0)).otherwise(
        F.size(F.split(bare, SPACE))).cast("bigint")


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def encoded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of each text as distinct words, the code of each word, and each text's first word.

    The last array has one more entry than there are texts.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    if empty >= 0:  # white space at either end of a text
        keep = codes != empty
        ends = np.concatenate([[0], np.cumsum(keep)])[ends - ends[0]]
        codes = codes[keep]
    return words, codes, ends - ends[0]


def stable_hash(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` words of each text as sorted 64-bit hashes, how often each occurs,
    and where each text's runs begin. Shorter texts are one run; texts without words have none."""
    words, codes, ends = encoded_words(texts)
    hashed = mixed(stable_hash(words))[codes] if len(words) else np.zeros(1, np.uint64)
    count = np.diff(ends)
    runs = np.where(count == 0, 0, np.maximum(count - length + 1, 1))
    text = np.repeat(np.arange(len(count)), runs)
    first = ends[:-1][text] + np.arange(len(text)) - (np.cumsum(runs) - runs)[text]
    value = np.zeros(len(text), np.uint64)
    for k in range(length):
        inside = first + k < ends[1:][text]
        next_word = np.where(inside, hashed[np.minimum(first + k, len(hashed) - 1)], np.uint64(k))
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + next_word)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return value[at], np.diff(np.append(at, len(value))), np.searchsorted(text[at], np.arange(len(count) + 1))


def byte_letters() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}

"""Current-state tables kept by merging new rows into versioned snapshots.

A current-state table lives under one root folder as numbered snapshot
folders ``v=<n>``; a snapshot counts once its ``_SUCCESS`` marker exists, so
readers never see a half-written merge. A merge reads the newest committed
snapshot, combines it with the new rows in one hash aggregate keyed by the
table key, and writes the next snapshot.

Picking the preferred row per key uses ``max`` over a struct whose leading
fields are the preference order. ``max`` is combined map-side, so a key
that holds a large share of the rows is reduced within each task before
the shuffle, unlike a window that would gather all its rows in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.versioned import commit, commit_note, committed_versions, next_version_path


def pick_per_key(rows: DataFrame, key: str, preference: list[Column],
                 count_col: str | None = None, count_from: str | None = None,
                 largest: bool = True) -> DataFrame:
    """One row per ``key``: the row greatest (or with ``largest=False`` least) by
    ``preference`` then by all its columns. ``count_col`` counts the key's
    rows, or sums ``count_from``."""
    value_cols = [c for c in rows.columns if c != key]
    packed = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)],
                      *[F.col(c) for c in value_cols])
    aggs = [(F.max if largest else F.min)(packed).alias("_best")]
    if count_col:
        aggs.append((F.sum(count_from) if count_from else F.count(F.lit(1))).alias(count_col))
    picked = rows.groupBy(key).agg(*aggs)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in value_cols],
                         *([count_col] if count_col else []))


def _fingerprint(rows: DataFrame) -> str:
    """Tells one batch of rows from another, whatever their order."""
    hashed = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    return "-".join(str(x) for x in rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0))).first())


def merge_snapshot(spark: SparkSession, root: str, updates: DataFrame, key: str,
                   preference: list[Column], add: list[str] = (), largest: bool = True) -> str:
    """Merge ``updates`` (one row per key) into the table at ``root``.

    Keys present on both sides keep the row preferred by ``preference``; columns in ``add`` are
    added up. New keys are inserted, other keys are carried over unchanged. Returns the path of the
    newest committed snapshot. Its marker lists the batches it holds, so that merging a batch again
    changes nothing.
    """
    incoming = f"{root}/incoming/{uuid.uuid4().hex}"
    updates.write.parquet(incoming)
    updates = spark.read.parquet(incoming)
    batch, applied, combined = _fingerprint(updates), [], updates
    if versions := committed_versions(spark, root):
        newest = versions[-1][1]
        applied = commit_note(spark, newest).split()
        if batch in applied:
            return newest
        combined = spark.read.parquet(newest).select(*updates.columns).unionByName(updates)
    others = [c for c in updates.columns if c != key and c not in add]
    packed = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)],
                      *[F.col(c) for c in others])
    pick = F.max if largest else F.min
    merged = combined.groupBy(key).agg(pick(packed).alias("_best"), *[F.sum(c).alias(c) for c in add])
    out = merged.select(key, *[F.col(f"_best.{c}").alias(c) for c in others], *add).select(*updates.columns)
    path = next_version_path(spark, root)
    # the marker is written below, with its list
    out.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    commit(spark, path, note=" ".join([*applied, batch]))
    return path

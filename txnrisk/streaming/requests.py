"""Streams over scoring requests: scoring, retry deduplication and monitoring.

The request log is read with the Parquet file source. Scoring loads the
model once when the query starts and reports its version on every row;
results go to a checkpointed Parquet sink, whose commit log makes every
input row produce exactly one output row across restarts.

The two stateful streams keep their aggregates in the state store and emit
updated groups each micro-batch through ``foreachBatch``. Each batch's
updates are written under a folder named after the batch id (overwritten on
replay), and the final table takes, per key, the row of the newest batch.
The monitor's windows use a three-hour watermark, so late rows within that
bound update their window and older state is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import forest as fo
from txnrisk.operators import requests as rq
from txnrisk.sources import versioned
from txnrisk.streaming.landed_files import ANY_AGE

LATENESS = "3 hours"
WINDOW = "10 minutes"


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source``, a folder or a single file (then its
    folder is watched for that name only)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if versioned.is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def scored_requests(stream: DataFrame, model: fo.RegistryModel) -> DataFrame:
    """Validated and scored requests, one output row per input row."""
    from txnrisk.plans.requests import SCORE_COLUMNS, score_requests
    return score_requests(rq.validate(stream), model).select(*SCORE_COLUMNS)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_scoring(spark: SparkSession, source: str, model: fo.RegistryModel, sink: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    out = scored_requests(request_stream(spark, source), model)
    writer = (out.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def _write_updates(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return write


def newest_per_key(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Per ``key``, the row written by the newest batch."""
    rows = spark.read.parquet(root)
    newest = F.max(F.struct("batch", *[c for c in rows.columns if c not in ("batch",)]))
    picked = rows.groupBy(key).agg(newest.alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in rows.columns if c != "batch"])


def start_dedupe(spark: SparkSession, source: str, updates_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """One row per request id: first and last arrival, the body at first arrival
    (smallest body on ties) and the number of copies."""
    stream = request_stream(spark, source)
    agg = stream.groupBy("request_id").agg(
        F.min(F.struct("received_at", "body")).alias("_first"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("copies"))
    out = agg.select("request_id", F.col("_first.received_at").alias("first_received_at"),
                     "last_received_at", F.col("_first.body").alias("body"), "copies")
    writer = (out.writeStream.outputMode("update").foreachBatch(_write_updates(updates_root))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def start_fraud_rate_monitor(spark: SparkSession, source: str, model: fo.RegistryModel,
                             updates_root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    scored = scored_requests(request_stream(spark, source), model)
    windows = (scored.withWatermark("received_at", LATENESS)
               .groupBy(F.window("received_at", WINDOW))
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count(F.when(F.col("status") == 200, 1)).alias("accepted"),
                    F.count(F.when(F.col("predicted_class") == 1, 1)).alias("predicted_fraud")))
    out = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "requests", "accepted", "predicted_fraud",
        F.when(F.col("accepted") > 0, F.col("predicted_fraud") / F.col("accepted"))
        .alias("fraud_share"))
    writer = (out.writeStream.outputMode("update").foreachBatch(_write_updates(updates_root))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)

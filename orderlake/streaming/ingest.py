"""Mailbox ingestion as a file stream: micro-batches of new ``.eml`` files.

Each micro-batch is an ordinary DataFrame (``foreachBatch``), so it runs the same
plan as a batch run: decode, route against a fixed snapshot of the masters taken
when the stream starts (so statuses do not depend on how files fall into batches),
then either a per-batch status count or an idempotent warehouse load. Every write
is keyed so that replaying a batch after a restart changes nothing: the status
counts overwrite their own ``batch_id`` partition, and the load anti-joins each
table on its natural key. The stream's checkpoint records which files were taken.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.operators.envelope import decoded_sidecars
from orderlake.operators.summaries import STATUSES
from orderlake.plans import load as L
from orderlake.plans import run as R
from orderlake.plans.materialize import materialize
from orderlake.sources.mailbox import LISTING_DDL, scan_sidecars

COUNTS_DDL = "processing_status string, emails bigint"


# Files count as new whatever their date; the default would pass over those older than a week.
ANY_AGE = "36500d"


class StopRequested(RuntimeError):
    """A stream ended after the wanted number of batches."""


def archived_stream(spark: SparkSession, listing_dir: str, files_per_batch: int) -> DataFrame:
    """A stream over a folder of Parquet files that archive mailbox listings."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": ANY_AGE}
    return spark.readStream.schema(LISTING_DDL).options(**options).parquet(listing_dir)


def mailbox_stream(spark: SparkSession, mailbox_dir: str, files_per_batch: int) -> DataFrame:
    """New ``*.eml`` files of a folder as a stream, at most ``files_per_batch`` per batch."""
    return (
        spark.readStream.format("binaryFile")
        .schema(LISTING_DDL)
        .option("pathGlobFilter", "*.eml")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(mailbox_dir)
    )


def _run(stream: DataFrame, handle, checkpoint_location: str, fail_after_batches: int | None) -> None:
    seen, stopped = {"n": 0}, []

    def each(batch: DataFrame, batch_id: int) -> None:
        if fail_after_batches is not None and seen["n"] >= fail_after_batches:
            stopped.append(batch_id)
            raise StopRequested(f"before batch {batch_id}")
        handle(batch, batch_id)
        seen["n"] += 1

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        if not stopped:
            raise


def stream_status_counts(
    spark: SparkSession,
    stream: DataFrame,
    sidecar_listing: DataFrame,
    masters: DataFrame | None,
    cfg: PipelineConfig,
    counts_dir: str,
    checkpoint_location: str,
    fail_after_batches: int | None = None,
) -> DataFrame:
    """Run the stream until no file is left; return processing_status, emails.

    Each batch overwrites ``counts_dir/batch_id=<id>`` with its counts, so a replayed
    batch is counted once. ``fail_after_batches`` stops the stream early, to exercise
    a restart from the checkpoint.
    """
    cfg = cfg if cfg.run_ts else dataclasses.replace(cfg, run_ts=dt.datetime.now(dt.timezone.utc))

    sidecars = materialize(decoded_sidecars(scan_sidecars(sidecar_listing)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        processed = R.route(R.parse_mailbox(batch, sidecars, cfg, checkpoint=True), masters, cfg)
        counts = processed.groupBy("processing_status").agg(F.count("*").alias("emails"))
        counts.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    # A part without rows makes the counts readable before the first batch.
    spark.createDataFrame([], COUNTS_DDL).write.mode("overwrite").parquet(f"{counts_dir}/batch_id=-1")
    _run(stream, handle, checkpoint_location, fail_after_batches)
    return running_counts(spark, counts_dir)


def running_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Total emails per status over every batch written so far."""
    parts = spark.read.schema(COUNTS_DDL).parquet(counts_dir)
    return parts.groupBy("processing_status").agg(F.sum("emails").cast("bigint").alias("emails")).where(
        F.col("processing_status").isin(*STATUSES)
    )


def stream_mailbox_ingest(
    spark: SparkSession,
    stream: DataFrame,
    sidecar_listing: DataFrame,
    masters: DataFrame | None,
    wh: L.Warehouse,
    cfg: PipelineConfig,
    checkpoint_location: str,
    fail_after_batches: int | None = None,
) -> None:
    """Route and load each micro-batch into the warehouse; refresh the fact month at the end.

    Where files share a message id or an order number, the one that arrived first is kept: stored
    rows are never changed, and a batch takes its files in the order of their modification time.

    ``masters`` should be a materialised snapshot, so later batches are flagged against
    the masters as they were when the stream started.
    """
    cfg = cfg if cfg.run_ts else dataclasses.replace(cfg, run_ts=dt.datetime.now(dt.timezone.utc))

    sidecars = materialize(decoded_sidecars(scan_sidecars(sidecar_listing)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = R.route(R.parse_mailbox(batch, sidecars, cfg, checkpoint=True), masters, cfg)
        arrived = batch.select(F.col("path").alias("source_path"), F.date_format("modificationTime", "yyyyMMddHHmmssSSSSSS").alias("_at"))
        in_order = routed.join(arrived, "source_path").withColumn("source_path", F.concat_ws(" ", "_at", "source_path"))
        processed = materialize(in_order.select(*routed.columns))
        deltas = L.compute_deltas(spark, processed, wh, cfg, cfg.run_ts)
        L.apply_deltas(wh, deltas)

    _run(stream, handle, checkpoint_location, fail_after_batches)
    if fail_after_batches is None:
        L.refresh_fact_month(spark, wh, cfg.fact_year, cfg.fact_month)

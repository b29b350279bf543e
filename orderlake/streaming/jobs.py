"""Streaming jobs over a folder of input tables.

The archived mailbox listing is laid out as a folder of Parquet files, in the order in which the
emails arrived, and then read as a stream. Both jobs stop the stream after two batches and restart it from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import mailbox_jobs as M
from orderlake.plans import warehouse_jobs as WJ
from orderlake.plans.materialize import materialize, scratch_folder, stored_for_now
from orderlake.plans.tables import TableFolder
from orderlake.streaming import ingest

# Files of the archive: this many, or more where one would hold over so many emails.
FILES, EMAILS_PER_FILE = 16, 50_000


def archive_in_order(listing: DataFrame, folder: str, together: int = 1) -> None:
    """Write a file listing as Parquet files in order of modification time, ``together`` at once.

    A stream takes its oldest files first, so it sees the emails in the order of their arrival if
    a batch takes as many files as are written at once, or a multiple of that.
    The listing is read once and set out by range of time; each file is then written from its own range.
    """
    arrived = listing.withColumn("_at", F.unix_micros("modificationTime"))
    files = max(FILES, -(-listing.count() // EMAILS_PER_FILE))
    bounds = sorted(set(arrived.approxQuantile("_at", [i / files for i in range(1, files)], 0.2 / files)))
    passed = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b <= F.col("_at")))
    with stored_for_now(arrived.withColumn("_range", passed).drop("_at"), "mailbox-ranges", "_range") as ranges:
        for i in range(0, len(bounds) + 1, together):
            some = ranges.where(F.col("_range").between(i, i + together - 1))
            some.repartitionById(together, F.col("_range") - i).drop("_range").write.mode("append").parquet(folder)


def _archive(spark: SparkSession, tables_dir: str, files_per_batch: int) -> str:
    folder = scratch_folder(spark, "mailbox-archive")
    archive_in_order(TableFolder(spark, tables_dir).read_listing("mail_files"), folder, files_per_batch)
    return folder


def stream_status_counts(spark: SparkSession, tables_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Emails per status after the whole mailbox has been streamed."""
    folder, cfg = _archive(spark, tables_dir, files_per_batch), M.run_config(spark, tables_dir)
    sidecars = TableFolder(spark, tables_dir).read_listing("sidecar_files")
    masters = materialize(M.masters_frame(spark, tables_dir))
    places = scratch_folder(spark, "counts"), scratch_folder(spark, "stream-checkpoint")
    for stop in (2, None):
        stream = ingest.archived_stream(spark, folder, files_per_batch)
        counts = ingest.stream_status_counts(spark, stream, sidecars, masters, cfg, *places, fail_after_batches=stop)
    return counts


def stream_mailbox_ingest(spark: SparkSession, tables_dir: str, files_per_batch: int = 4) -> DataFrame:
    """The log rows that the warehouse gains when the mailbox is loaded batch by batch."""
    folder, cfg = _archive(spark, tables_dir, files_per_batch), M.run_config(spark, tables_dir)
    sidecars = TableFolder(spark, tables_dir).read_listing("sidecar_files")
    masters = materialize(M.masters_frame(spark, tables_dir))
    wh, place = WJ.new_warehouse(spark, tables_dir), scratch_folder(spark, "stream-checkpoint")
    for stop in (2, None):
        stream = ingest.archived_stream(spark, folder, files_per_batch)
        ingest.stream_mailbox_ingest(spark, stream, sidecars, masters, wh, cfg, place, fail_after_batches=stop)
    return wh.additions(spark, "email_log").drop("log_id", "processed_at")

"""Mailbox and sidecar listings, and the email decode job.

A listing has the columns of Spark's ``binaryFile`` source (path, modificationTime,
length, content). It comes either from a folder (``read_listing``) or from a table
that archives such a listing; the operators below accept both.
"""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlake.sources import mime

LISTING_DDL = "path string, modificationTime timestamp, length bigint, content binary"


def read_listing(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List ``*.<extension>`` files of a folder, non-recursively, with their bytes.

    A missing folder raises, as the mailbox is required.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )


def read_optional_listing(spark: SparkSession, folder: str | None, extension: str) -> DataFrame:
    """Like ``read_listing``, but a missing folder gives an empty listing."""
    if folder is None:
        return spark.createDataFrame([], LISTING_DDL)
    try:
        return read_listing(spark, folder, extension)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LISTING_DDL)
        raise


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _decoded_uri(name: Column) -> Column:
    """URI-decode a file name ('%20' to space) while keeping a literal '+'."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def file_name(path: Column) -> Column:
    """The readable name of a file, from its URI."""
    return _decoded_uri(_file_name(path))


def scan_listing(listing: DataFrame, extension: str) -> DataFrame:
    """The non-empty files of one extension: source_path, stem, length, content."""
    name = _file_name(F.col("path"))
    suffix = "." + extension
    listed = (
        F.col("length").isNotNull()
        & (F.col("length") > 0)
        & name.endswith(F.lit(suffix))
        & ~name.startswith("_")
        & ~name.startswith(".")
    )
    stem = _decoded_uri(F.regexp_replace(name, r"\." + extension + "$", ""))
    return listing.where(listed).select(
        F.col("path").alias("source_path"),
        stem.alias("stem"),
        F.col("length"),
        F.col("content"),
    )


def scan_mailbox(listing: DataFrame) -> DataFrame:
    """The mailbox's ``.eml`` files: source_path, stem, length, content.

    Mirrors what a file listing yields: empty files and names starting with '_' or
    '.' are skipped; the extension is case-sensitive; the stem is URI-decoded.
    """
    return scan_listing(listing, "eml")


def scan_sidecars(listing: DataFrame) -> DataFrame:
    """Stand-alone order documents ``<stem>.pdf`` used when an email has none attached."""
    return scan_listing(listing, "pdf")


def first_n_files(mailbox: DataFrame, n: int | None) -> DataFrame:
    """Keep the first ``n`` files in path order before any decoding (``None`` keeps all).

    Only paths are sorted; the bytes are brought back by a semi join so that the
    content column never goes through the sort.
    """
    if n is None:
        return mailbox
    if n < 0:
        raise ValueError(f"the file limit must be zero or more, got {n}")
    first = mailbox.select("source_path").orderBy("source_path").limit(n)
    return mailbox.join(first, "source_path", "left_semi")


def spread_for_decoding(mailbox: DataFrame) -> DataFrame:
    """Deal the emails out evenly, so that every core decodes its share.

    How many tasks read a listing tells nothing about where its rows lie: an archive in Parquet
    is read by whole row groups, and a few of these may hold all emails while other tasks stay
    empty. The shuffle moves the raw bytes once, which costs far less than decoding them.
    """
    cores = mailbox.sparkSession.sparkContext.defaultParallelism
    return mailbox.repartition(cores * 4, "source_path")


def newest_modification(listing: DataFrame) -> dt.datetime | None:
    """The newest file modification time of a listing (metadata only)."""
    return listing.agg(F.max("modificationTime")).first()[0]


def decode_emails(mailbox: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Decode every scanned message into envelope, body and attachments.

    Output columns: source_path, stem, message_id, from_address, from_name, subject,
    received_at (UTC), received_offset_min, used_run_time, body_text, attachments,
    email_error. A message id falls back to the stem; a missing or unparseable Date
    becomes ``run_ts`` (then used_run_time is true and the offset is null); a message
    that cannot be decoded keeps only source_path, stem and email_error, with
    message_id = stem, from_address '' and received_at = run_ts.
    """
    # Ship the decoder by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(mime)
    raw = spread_for_decoding(mailbox.select("source_path", "stem", "content")).mapInArrow(
        mime.decode_batches, mime.RAW_EMAIL_DDL
    )
    run_time = F.lit(run_ts).cast("timestamp")
    failed = F.col("email_error").isNotNull()
    message_id = F.nullif(
        F.regexp_replace(F.coalesce(F.col("raw_message_id"), F.lit("")), r"^[\s<>]+|[\s<>]+$", ""),
        F.lit(""),
    )
    return raw.select(
        "source_path",
        "stem",
        F.when(failed, F.col("stem")).otherwise(F.coalesce(message_id, F.col("stem"))).alias("message_id"),
        F.when(failed, F.lit("")).otherwise(F.coalesce("from_address", F.lit(""))).alias("from_address"),
        F.when(failed, F.lit("")).otherwise(F.coalesce("from_name", F.lit(""))).alias("from_name"),
        F.when(failed, F.lit("")).otherwise(F.coalesce("subject", F.lit(""))).alias("subject"),
        F.coalesce(F.col("header_date"), run_time).alias("received_at"),
        F.col("received_offset_min"),
        F.col("header_date").isNull().alias("used_run_time"),
        F.when(failed, F.lit(None).cast("string")).otherwise(F.coalesce("body_text", F.lit(""))).alias("body_text"),
        "attachments",
        "email_error",
    )

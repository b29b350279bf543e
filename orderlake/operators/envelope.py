"""Choosing each email's order document: attached PDF first, else a sidecar file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.documents import DocumentDecoder, decode_documents
from orderlake.sources.mailbox import file_name


def first_pdf_attachment(attachments: Column) -> Column:
    """The first attachment typed application/pdf or named *.pdf (any case), else null."""
    pdfs = F.filter(
        attachments,
        lambda a: (a.getField("content_type") == "application/pdf")
        | F.lower(a.getField("file_name")).endswith(".pdf"),
    )
    return F.get(pdfs, 0)


def pick_pdf_attachment(emails: DataFrame) -> DataFrame:
    """Replace the attachment list by the chosen document.

    Adds has_pdf, attachment_name ('' when the part has no name), attachment_size and
    doc_content (the bytes), and drops the attachment list so that later PDFs are
    never carried further.
    """
    pdf = first_pdf_attachment(F.col("attachments"))
    return (
        emails.withColumn("_pdf", pdf)
        .withColumn("has_pdf", F.col("_pdf").isNotNull())
        .withColumn("attachment_name", F.coalesce(F.col("_pdf.file_name"), F.when(F.col("_pdf").isNotNull(), F.lit(""))))
        .withColumn("attachment_size", F.length(F.col("_pdf.content")).cast("bigint"))
        .withColumn("doc_content", F.col("_pdf.content"))
        .drop("_pdf", "attachments")
    )


def decoded_sidecars(sidecars: DataFrame, decoder: DocumentDecoder | None = None) -> DataFrame:
    """Scanned sidecar files decoded once: stem, sidecar_name, pages, tables, text, doc_error."""
    named = sidecars.select(
        "stem",
        file_name(F.col("source_path")).alias("sidecar_name"),
        F.col("content").alias("doc_content"),
    )
    return decode_documents(named, decoder).drop("doc_content")


def attach_documents(
    emails: DataFrame,
    sidecars: DataFrame,
    decoder: DocumentDecoder | None = None,
) -> DataFrame:
    """One decoded order document per email: its PDF attachment, else its sidecar.

    ``emails`` comes from ``pick_pdf_attachment``. The attached document is decoded in
    place (no shuffle); an email without one looks up a sidecar with the same stem.
    A corrupt or zero-byte attachment does not fall back. Adds doc_source
    ('attachment', 'sidecar' or 'none'), pages, tables, text and doc_error, and
    drops the document bytes. Rows with an email error get doc_source 'none'.
    Sidecars are unique per stem after keeping the smallest path. They may be given as
    ``decoded_sidecars`` returns them, to decode them once for many calls.
    """
    attached = decode_documents(emails, decoder).drop("doc_content")
    side = sidecars if "doc_error" in sidecars.columns else decoded_sidecars(sidecars, decoder)
    side = (
        side.groupBy("stem")
        .agg(F.min_by(F.struct("sidecar_name", "pages", "tables", "text", "doc_error"), "sidecar_name").alias("sc"))
        .select("stem", "sc.*")
        .select(
            "stem",
            F.col("sidecar_name"),
            F.col("pages").alias("sc_pages"),
            F.col("tables").alias("sc_tables"),
            F.col("text").alias("sc_text"),
            F.col("doc_error").alias("sc_doc_error"),
            F.lit(True).alias("sc_found"),
        )
    )
    wants_sidecar = F.col("email_error").isNull() & ~F.col("has_pdf")
    joined = attached.join(side, (attached["stem"] == side["stem"]) & wants_sidecar, "left").drop(side["stem"])
    use_sidecar = wants_sidecar & F.coalesce(F.col("sc_found"), F.lit(False))
    source = (
        F.when(F.col("email_error").isNotNull(), F.lit("none"))
        .when(F.col("has_pdf"), F.lit("attachment"))
        .when(use_sidecar, F.lit("sidecar"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        *[c for c in attached.columns if c not in ("attachment_name", "pages", "tables", "text", "doc_error")],
        source.alias("doc_source"),
        F.when(use_sidecar, F.col("sidecar_name")).otherwise(F.col("attachment_name")).alias("attachment_name"),
        F.when(use_sidecar, F.col("sc_pages")).otherwise(F.col("pages")).alias("pages"),
        F.when(use_sidecar, F.col("sc_tables")).otherwise(F.col("tables")).alias("tables"),
        F.when(use_sidecar, F.col("sc_text")).otherwise(F.col("text")).alias("text"),
        F.when(use_sidecar, F.col("sc_doc_error")).otherwise(F.col("doc_error")).alias("doc_error"),
    )

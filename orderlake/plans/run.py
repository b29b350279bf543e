"""The mailbox run: listing -> decoded emails -> documents -> orders -> routed rows.

    scan -> [first N] -> decode emails (Python, Arrow) -> pick PDF -> decode document
    (JVM) -> sidecar fallback -> extract fields -> validate   => parsed (checkpointed)
    parsed + masters -> flags -> status                        => processed

Only the email decode crosses into Python. Attachment bytes are dropped right after
the document is decoded, so no shuffle ever carries them. ``parsed`` is computed once
and checkpointed, so each file is decoded at most once per run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.operators import extract as X
from orderlake.operators import quality as Q
from orderlake.operators.envelope import attach_documents, pick_pdf_attachment
from orderlake.plans.materialize import materialize
from orderlake.sources.documents import DocumentDecoder
from orderlake.sources.mailbox import decode_emails, first_n_files, newest_modification, scan_mailbox, scan_sidecars

# Columns kept after parsing; page texts, tables and bodies are dropped.
PARSED_COLUMNS = (
    "source_path", "stem", "message_id", "from_address", "from_name", "subject",
    "received_at", "received_offset_min", "used_run_time", "email_error",
    "has_pdf", "attachment_size", "attachment_name", "doc_source", "doc_error",
    "so_number", "date_text", "order_date", "doc_name", "doc_tax_code", "doc_address",
    "body_name", "body_tax_code", "body_address", "body_phone",
    "customer_name", "customer_tax_code", "customer_address", "document_error", "parsed",
    "lines", "total_amount", "total_quantity", "line_count",
    "issues", "issue_lines", "issue_count", "is_valid",
)


def resolve_run_ts(listing: DataFrame, cfg: PipelineConfig) -> PipelineConfig:
    """Fill ``run_ts`` from the listing's newest modification time when it is unset."""
    if cfg.run_ts is not None:
        return cfg
    newest = newest_modification(listing)
    if newest is None:
        newest = dt.datetime.now(dt.timezone.utc)
    return dataclasses.replace(cfg, run_ts=newest)


def decoded_emails(mail_listing: DataFrame, cfg: PipelineConfig, limit: int | None = None) -> DataFrame:
    """Scanned (and optionally limited) mailbox files, decoded into envelope, body and attachments."""
    mailbox = first_n_files(scan_mailbox(mail_listing), limit)
    return decode_emails(mailbox, cfg.run_ts)


def documents(
    mail_listing: DataFrame,
    sidecar_listing: DataFrame,
    cfg: PipelineConfig,
    limit: int | None = None,
    decoder: DocumentDecoder | None = None,
) -> DataFrame:
    """One row per email with its chosen document decoded (pages, tables, text).

    The sidecars are a file listing, or already decoded by ``decoded_sidecars``.
    """
    emails = pick_pdf_attachment(decoded_emails(mail_listing, cfg, limit))
    decoded = "doc_error" in sidecar_listing.columns
    return attach_documents(emails, sidecar_listing if decoded else scan_sidecars(sidecar_listing), decoder)


def extracted(docs: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Documents and bodies with every extracted field, merged customer, totals and issues."""
    out = X.with_document_fields(docs, cfg)
    out = X.with_body_fields(out)
    out = X.with_merged_order(out)
    return Q.with_validation(out, cfg)


def parse_mailbox(
    mail_listing: DataFrame,
    sidecar_listing: DataFrame,
    cfg: PipelineConfig,
    limit: int | None = None,
    decoder: DocumentDecoder | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Every mailbox file parsed and validated, without text or binary columns.

    ``cfg.run_ts`` must be set (see ``resolve_run_ts``). With ``checkpoint`` the result
    is materialised once in the shared checkpoint folder.
    """
    parsed = extracted(documents(mail_listing, sidecar_listing, cfg, limit, decoder), cfg)
    parsed = parsed.select(*PARSED_COLUMNS)
    return materialize(parsed) if checkpoint else parsed


def route(parsed: DataFrame, masters: DataFrame | None, cfg: PipelineConfig) -> DataFrame:
    """Flags and status for every parsed file (``masters`` as from ``load_masters``)."""
    return Q.with_status(Q.with_flags(parsed, masters, cfg))


def process_mailbox(
    mail_listing: DataFrame,
    sidecar_listing: DataFrame,
    masters: DataFrame | None,
    cfg: PipelineConfig,
    limit: int | None = None,
    decoder: DocumentDecoder | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """The routed mailbox: one row per listed file, parsed, flagged and given a status."""
    cfg = resolve_run_ts(mail_listing, cfg)
    parsed = parse_mailbox(mail_listing, sidecar_listing, cfg, limit, decoder, checkpoint)
    processed = route(parsed, masters, cfg)
    return materialize(processed) if checkpoint else processed


def status_columns(processed: DataFrame) -> DataFrame:
    """The routed view: path, message id, order number, status and message."""
    has_order = F.col("processing_status").isin(Q.VALIDATION_ERROR, Q.REVIEW_REQUIRED, Q.OK)
    return processed.select(
        F.col("source_path").alias("path"),
        "message_id",
        F.when(has_order, F.col("so_number")).alias("so_number"),
        "processing_status",
        "error_message",
    )


def export_outputs(processed: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the four outputs as CSV folders under ``out_dir`` in file (then line) order."""
    from orderlake.operators import outputs as O
    from orderlake.sources.staged import EXPORT_DDL, write_csv

    tables = {
        "sales_order": O.sales_order_rows(processed).orderBy("source_path"),
        "order_line": O.order_line_rows(processed).orderBy("source_path", "position"),
        "email_log": O.email_log_rows(processed).orderBy("source_path"),
        "review_required": O.review_rows(processed).orderBy("source_path"),
    }
    for name, df in tables.items():
        cols = [c.split(" ")[0] for c in EXPORT_DDL[name].split(", ")]
        write_csv(df.select(*cols), f"{out_dir.rstrip('/')}/{name}")
    return tables


def write_outputs(processed: DataFrame, out_dir: str) -> None:
    """Write the four outputs as Parquet tables under ``out_dir``, overwriting."""
    from orderlake.operators import outputs as O

    O.sales_order_rows(processed).write.mode("overwrite").parquet(f"{out_dir}/sales_order")
    O.order_line_rows(processed).write.mode("overwrite").parquet(f"{out_dir}/order_line")
    O.email_log_rows(processed).write.mode("overwrite").parquet(f"{out_dir}/email_log")
    O.review_rows(processed).write.mode("overwrite").parquet(f"{out_dir}/review_required")


def print_summaries(processed: DataFrame, cfg: PipelineConfig) -> str:
    """Print two small Markdown tables, statuses and flags, and return the text."""
    from orderlake.operators import summaries as S

    alerts = [r["flag"] for r in S.flag_alerts(processed, cfg).collect()]
    table = lambda rows: [f"| {name} | {count} | {share} % |" for name, count, share in rows]
    report = ["| status | emails | share |", "|---|---:|---:|"]
    report += table(S.status_summary(processed).orderBy(F.desc("emails")).select("processing_status", "emails", "pct").collect())
    report += ["", "| flag | orders | share |", "|---|---:|---:|"]
    report += table(S.flag_summary(processed).orderBy("flag").select("flag", "orders", "pct").collect())
    report += ["", "Unusually frequent: " + (", ".join(sorted(alerts)) or "none")]
    text = "\n".join(report)
    print(text)
    return text


def process_mailbox_folder(
    spark,
    mailbox_dir: str,
    sidecar_dir: str | None,
    out_dir: str,
    masters: DataFrame | None,
    cfg: PipelineConfig,
    limit: int | None = None,
    decoder: DocumentDecoder | None = None,
) -> DataFrame:
    """The whole run from folders: read ``*.eml`` (a missing mailbox folder raises) and
    optional ``*.pdf`` sidecars, route every file, write the four outputs as Parquet
    under ``out_dir``, print the summaries and return the routed rows."""
    from orderlake.sources.mailbox import read_listing, read_optional_listing

    mail = read_listing(spark, mailbox_dir, "eml")
    side = read_optional_listing(spark, sidecar_dir, "pdf")
    processed = process_mailbox(mail, side, masters, cfg, limit, decoder)
    write_outputs(processed, out_dir)
    print_summaries(processed, resolve_run_ts(mail, cfg))
    return processed

"""Named jobs over a folder of input tables: the mailbox side.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame. The
folder holds ``mail_files``, ``sidecar_files``, ``dealer_master`` and
``product_master`` (and the warehouse tables used elsewhere). Within one Spark
application the decoded mailbox is stored once and shared by every job that reads
the same files; when files or masters change, it is computed anew.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.functions.amounts import parse_amount
from orderlake.functions.text import strip
from orderlake.operators import extract as X
from orderlake.operators import outputs as O
from orderlake.operators import quality as Q
from orderlake.operators import summaries as S
from orderlake.plans import run as R
from orderlake.plans.materialize import materialize
from orderlake.plans.tables import TableFolder
from orderlake.sources.masters import load_masters as _load_masters

DEFAULT_CONFIG = PipelineConfig()

_lock = threading.RLock()
_decoded: dict[tuple, tuple[PipelineConfig, DataFrame]] = {}
_processed: dict[tuple, DataFrame] = {}


def forget_runs() -> None:
    """Drop the per-application memo of decoded mailboxes (e.g. between timings)."""
    with _lock:
        _decoded.clear()
        _processed.clear()


def run_config(spark: SparkSession, tables_dir: str) -> PipelineConfig:
    """The default parameters, with the newest file time as run time."""
    return R.resolve_run_ts(TableFolder(spark, tables_dir).read("mail_files"), DEFAULT_CONFIG)


def _state(table: DataFrame, *columns: str) -> tuple:
    """Row count and checksum of some columns; it changes when the table does."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def _files_state(spark: SparkSession, tables_dir: str) -> tuple:
    t = TableFolder(spark, tables_dir)
    listings = (t.read("mail_files"), t.read_listing("sidecar_files"))
    states = (_state(x, "path", "modificationTime", "length") for x in listings)
    return spark.sparkContext.applicationId, tables_dir, *states


def decoded_documents(spark: SparkSession, tables_dir: str) -> tuple[PipelineConfig, DataFrame]:
    """(config with run time, one stored row per email with its decoded document)."""
    key = _files_state(spark, tables_dir)
    with _lock:
        if key not in _decoded:
            t = TableFolder(spark, tables_dir)
            listing = t.read("mail_files")
            cfg = R.resolve_run_ts(listing, DEFAULT_CONFIG)
            docs = R.documents(listing, t.read_listing("sidecar_files"), cfg)
            _decoded[key] = (cfg, materialize(docs))
        return _decoded[key]


def documents_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_documents(spark, tables_dir)[1]


def extracted_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg, docs = decoded_documents(spark, tables_dir)
    return R.extracted(docs, cfg)


def processed_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mailbox file parsed, flagged against both masters and routed."""
    masters = masters_frame(spark, tables_dir)
    key = (*_files_state(spark, tables_dir), _state(masters, *masters.columns))
    cfg, _ = decoded_documents(spark, tables_dir)
    with _lock:
        if key not in _processed:
            parsed = materialize(extracted_frame(spark, tables_dir).select(*R.PARSED_COLUMNS))
            _processed[key] = materialize(R.route(parsed, masters, cfg))
        return _processed[key]


def masters_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return _load_masters(t.read("dealer_master"), t.read("product_master"))


# ---------------------------------------------------------------- sources


def scan_mailbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlake.sources.mailbox import scan_mailbox as scan

    return scan(TableFolder(spark, tables_dir).read("mail_files")).select("source_path", "stem", "length")


def scan_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlake.sources.mailbox import scan_sidecars as scan

    return scan(TableFolder(spark, tables_dir).read_listing("sidecar_files")).select("source_path", "stem", "length")


def first_n_files(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    from orderlake.sources.mailbox import first_n_files as first, scan_mailbox as scan

    return first(scan(TableFolder(spark, tables_dir).read("mail_files")), n).select("source_path")


def decode_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    cfg = run_config(spark, tables_dir)
    return R.decoded_emails(t.read("mail_files"), cfg).select(
        "source_path", "message_id", "from_address", "from_name", "subject", "received_at",
        "received_offset_min", "body_text", "attachments", "email_error",
    )


def _ok_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_frame(spark, tables_dir).where(F.col("email_error").isNull())


def default_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ok_emails(spark, tables_dir).select(
        "source_path", "message_id", "received_at", "used_run_time", "from_address"
    )


def pick_pdf_attachment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ok_emails(spark, tables_dir).where(F.col("has_pdf")).select(
        "source_path", "attachment_name", "attachment_size"
    )


def attach_sidecar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ok_emails(spark, tables_dir).select(
        "source_path", "doc_source", F.when(F.col("doc_source") != "none", F.col("attachment_name")).alias("attachment_name")
    )


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_frame(spark, tables_dir).where(F.col("doc_source") != "none").select(
        "source_path", "pages", "tables", "text", "doc_error"
    )


def load_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return masters_frame(spark, tables_dir)


# ---------------------------------------------------------------- document fields


def _good_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracted_frame(spark, tables_dir).where(
        (F.col("doc_source") != "none") & F.col("doc_error").isNull()
    )


def extract_order_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _good_docs(spark, tables_dir).select(
        "source_path", "so_number",
        F.when(F.col("so_number").isNull(), F.lit("no order number in the document or file name")).alias("so_error"),
    )


def extract_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _good_docs(spark, tables_dir).select(
        "source_path", "order_date",
        F.when(F.col("date_text").isNull(), F.lit("no date in the document"))
        .when(F.col("order_date").isNull(), F.concat(F.lit("impossible date "), F.col("date_text")))
        .alias("date_error"),
    )


def extract_doc_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _good_docs(spark, tables_dir).select("source_path", "doc_name")


def extract_doc_tax_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _good_docs(spark, tables_dir).select("source_path", "doc_tax_code")


def extract_doc_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _good_docs(spark, tables_dir).select("source_path", "doc_address")


def select_line_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _good_docs(spark, tables_dir).select("source_path", F.posexplode("tables").alias("table_index", "t"))
    return docs.where(X.is_line_table(F.col("t"))).select(
        "source_path", F.col("table_index").cast("int"), (F.size("t") - 1).cast("int").alias("body_rows")
    )


def _fully_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _good_docs(spark, tables_dir)
    ok = (F.size("lines") > 0) & X.bad_line(F.col("lines")).isNull()
    return docs.where(ok).select("source_path", F.explode("lines").alias("l"))


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fully_parsed_lines(spark, tables_dir).select("source_path", "l.*").select(
        "source_path", "position", "line_no", "product_code", "product_name", "unit",
        "quantity", "unit_price", "line_total",
    )


def parse_locale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _good_docs(spark, tables_dir).select("source_path", F.posexplode("tables").alias("table_index", "t"))
    kept = docs.where(X.is_line_table(F.col("t")))
    rows = kept.select("source_path", "table_index", F.posexplode("t").alias("row_index", "r")).where(
        (F.col("row_index") > 0) & X.is_line_row(F.col("r"))
    )
    cells = rows.select(
        "source_path", "table_index", "row_index",
        F.explode(F.array(*[F.struct(F.lit(i).alias("cell_index"), F.get(F.col("r"), i).alias("raw")) for i in (4, 5, 6)])).alias("c"),
    )
    value = parse_amount(F.col("c.raw"))
    return cells.select(
        "source_path",
        F.col("table_index").cast("int"),
        F.col("row_index").cast("int"),
        F.col("c.cell_index").cast("int").alias("cell_index"),
        F.col("c.raw").alias("raw"),
        value.alias("value"),
        value.isNull().alias("is_error"),
    )


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _good_docs(spark, tables_dir)
    ok = (F.size("lines") > 0) & X.bad_line(F.col("lines")).isNull()
    return docs.where(ok).select(
        "source_path",
        X.total_amount(F.col("lines")).alias("total_amount"),
        X.total_quantity(F.col("lines")).alias("total_quantity"),
        F.size("lines").alias("line_count"),
    )


# ---------------------------------------------------------------- body fields


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracted_frame(spark, tables_dir).where(F.col("email_error").isNull())


def extract_body_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("source_path", "body_name")


def extract_body_tax_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("source_path", "body_tax_code")


def extract_body_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("source_path", "body_address")


def extract_body_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("source_path", "body_phone")


def clean_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("source_path", "body_name", "body_tax_code", "body_address", "body_phone")


def merge_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _good_docs(spark, tables_dir).select(
        "source_path", "customer_name", "customer_tax_code", "customer_address"
    )


# ---------------------------------------------------------------- orders and checks


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processed_frame(spark, tables_dir).where(F.col("parsed"))


def parsed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = F.transform(
        "lines",
        lambda l: F.struct(*[l.getField(c).alias(c) for c in
                             ("line_no", "product_code", "product_name", "unit", "quantity", "unit_price", "line_total")]),
    )
    return _parsed(spark, tables_dir).select(
        "source_path", "so_number", "order_date", "customer_name", "customer_tax_code", "customer_address",
        F.lit(None).cast("string").alias("customer_code"), "total_amount", "total_quantity", "line_count",
        lines.alias("lines"),
    )


def check_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = run_config(spark, tables_dir)
    return _fully_parsed_lines(spark, tables_dir).select(
        "source_path", F.col("l.position").alias("position"), Q.amount_issue(F.col("l"), cfg).alias("amount_issue")
    )


def check_line_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fully_parsed_lines(spark, tables_dir).select(
        "source_path", F.col("l.position").alias("position"),
        Q.quantity_issue(F.col("l")).alias("quantity_issue"), Q.price_issue(F.col("l")).alias("price_issue"),
    )


def check_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = run_config(spark, tables_dir)
    return _parsed(spark, tables_dir).select(
        "source_path", Q.total_issue(F.col("lines"), F.col("total_amount"), cfg).alias("total_issue")
    )


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("source_path", "issue_count", "is_valid", "issue_lines")


def flag_garbled_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("source_path", Q.is_garbled(F.col("customer_name")).alias("is_garbled"))


def flag_seller_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = run_config(spark, tables_dir)
    return _parsed(spark, tables_dir).select("source_path", Q.is_seller(F.col("customer_name"), cfg).alias("is_seller"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processed_frame(spark, tables_dir).where(F.col("is_valid"))


def flag_new_tax_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).select("source_path", "new_mst")


def flag_unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).select("source_path", "unknown_count")


def collect_review_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).select("source_path", "flags")


def suggest_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).where(F.size("flags") > 0).select(
        "source_path",
        F.size("flags").alias("action_count"),
        F.transform("flags", Q.action_kind).alias("action_kinds"),
    )


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processed_frame(spark, tables_dir).select(
        "source_path", "processing_status",
        F.when(F.col("processing_status").isin(Q.PARSE_ERROR, Q.NO_ATTACHMENT), F.col("stage")).alias("stage"),
        "accepted",
    )


def accepted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processed_frame(spark, tables_dir).where(F.col("accepted")).select(
        "source_path", "so_number", F.size("flags").alias("flag_count")
    )


def sales_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.sales_order_rows(processed_frame(spark, tables_dir))


def order_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_line_rows(processed_frame(spark, tables_dir))


def email_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.email_log_rows(processed_frame(spark, tables_dir))


def review_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.review_rows(processed_frame(spark, tables_dir))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.status_summary(processed_frame(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.run_summary(processed_frame(spark, tables_dir))


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flag_summary(processed_frame(spark, tables_dir))


def flag_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flag_alerts(processed_frame(spark, tables_dir), run_config(spark, tables_dir))


# ---------------------------------------------------------------- mailbox reports


def duplicate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids and order numbers that arrive in more than one mailbox file."""
    log = O.email_log_rows(processed_frame(spark, tables_dir))
    keyed = log.select(
        F.explode(
            F.array(
                F.struct(F.lit("message_id").alias("kind"), F.col("message_id").alias("value")),
                F.struct(F.lit("so_number").alias("kind"), F.col("so_number").alias("value")),
            )
        ).alias("k"),
        "source_path",
    ).select("k.kind", "k.value", "source_path").where(F.col("value").isNotNull())
    return (
        keyed.groupBy("kind", "value")
        .agg(F.count("*").alias("files"), F.min("source_path").alias("first_path"))
        .where(F.col("files") > 1)
    )


def unknown_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes (as parsed) the master lacks, ranked by quantity over accepted orders."""
    lines = O.order_line_rows(processed_frame(spark, tables_dir))
    products = TableFolder(spark, tables_dir).read("product_master").select("product_code")
    unknown = lines.join(products, "product_code", "left_anti")
    return unknown.groupBy("product_code").agg(
        F.count_distinct("source_path").alias("orders"),
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
        F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
        F.min_by("product_name", F.struct("source_path", "position")).alias("first_name"),
    )


def late_orders_outside_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders dated outside the fact month, with days before (-) or after (+) it."""
    cfg = run_config(spark, tables_dir)
    start = F.make_date(F.lit(cfg.fact_year), F.lit(cfg.fact_month), F.lit(1))
    end = F.last_day(start)
    orders = O.sales_order_rows(processed_frame(spark, tables_dir))
    days = F.when(F.col("order_date") < start, F.datediff("order_date", start)).otherwise(F.datediff("order_date", end))
    return orders.where((F.col("order_date") < start) | (F.col("order_date") > end)).select(
        "source_path", "so_number", "order_date", days.cast("int").alias("days_outside")
    )

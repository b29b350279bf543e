"""Named jobs that hold the mailbox's new orders against what is known already.

Each takes ``(spark, tables_dir)`` and returns a DataFrame for the staff who clear the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import strip
from orderlake.operators import extract as X
from orderlake.operators import order_history as H
from orderlake.operators import outputs as O
from orderlake.operators import quality as Q
from orderlake.operators import warehouse as W
from orderlake.operators.demand import forecast_demand
from orderlake.operators.printed_pages import read_pages
from orderlake.operators.typing_errors import one_error_apart
from orderlake.plans import mailbox_jobs as M
from orderlake.plans import warehouse_jobs as WJ
from orderlake.plans.materialize import stored
from orderlake.plans.tables import TableFolder
from orderlake.sources.mailbox import scan_listing

DAYS = 30


def _same_text(name: Column) -> Column:
    return F.upper(strip(F.regexp_replace(name, r"(?U)\s+", " ")))


def printed_names(orders: DataFrame, images: DataFrame, glyphs: DataFrame, cfg) -> DataFrame:
    """``orders`` (stem, ...) with printed_name, the dealer on the page as printed, and stray_dots.

    Both are null without a readable image; a page that names no dealer has no name either.
    """
    pages = scan_listing(images, "pbm").join(orders.select("stem").distinct(), "stem", "left_semi")
    pages = pages.groupBy("stem").agg(F.min_by("content", "source_path").alias("content"))
    name = F.nullif(X.doc_name(F.col("page_text"), cfg), F.lit("UNKNOWN"))
    named = read_pages(pages, glyphs).select("stem", name.alias("printed_name"), "stray_dots")
    return orders.join(named, "stem", "left")


def ocr_garbled_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose dealer's name the document garbles, with the name read from the printed page.

    ``known_name`` is that of the dealer who owns the order's tax code, for comparison.
    """
    t, cfg = TableFolder(spark, tables_dir), M.run_config(spark, tables_dir)
    orders = M.processed_frame(spark, tables_dir).where("parsed").where(Q.is_garbled(F.col("customer_name")))
    orders = orders.select("stem", "source_path", "so_number", F.col("customer_name").alias("garbled_name"), strip(F.col("customer_tax_code")).alias("tax_code"))
    found = printed_names(orders, t.read_listing("page_images"), t.read("print_glyphs"), cfg)
    dealers = t.read("dealer_master").select(strip(F.col("tax_code")).alias("tax_code"), "customer_code", "customer_name")
    known = dealers.where("tax_code <> ''").groupBy("tax_code").agg(F.min_by("customer_name", "customer_code").alias("known_name"))
    return found.join(known, "tax_code", "left").select(
        "source_path", "so_number", "tax_code", "garbled_name", "printed_name", "known_name", "stray_dots"
    )


def find_mistyped_tax_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known dealers whose tax code is that of a new customer, or one typing error away from it."""
    new = WJ.resolve_customer_code(spark, tables_dir).where("is_new").select("source_path", "tax_code")
    names = O.sales_order_rows(M.processed_frame(spark, tables_dir)).select("source_path", "customer_name")
    new = stored(new.join(names, "source_path"), "orders-of-new-codes")
    dealers = TableFolder(spark, tables_dir).read("dealer_master")
    dealers = dealers.select(strip(F.col("tax_code")).alias("known"), "customer_code", _same_text(F.col("customer_name")).alias("dealer_name"))
    pairs = one_error_apart(new.select(F.col("tax_code").alias("code")), dealers.where("known <> ''").select(F.col("known").alias("code")))
    orders = new.groupBy("tax_code").agg(F.count("*").alias("orders"), F.collect_set(_same_text(F.col("customer_name"))).alias("names"))
    found = pairs.withColumnRenamed("asked", "tax_code").join(dealers, "known").join(orders, "tax_code")
    same_name = F.coalesce(F.array_contains("names", F.col("dealer_name")), F.lit(False))
    return found.select("tax_code", "customer_code", "edits", "orders", same_name.alias("same_name"))


def recover_continuation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines in tables that go on over the page without their header, which parsing leaves out."""
    parsed = M.extracted_frame(spark, tables_dir).where("parsed").select("source_path", "so_number", "tables")
    return X.continuation_lines(parsed, M.run_config(spark, tables_dir))


def _new_order_lines(spark: SparkSession, tables_dir: str, orders: DataFrame) -> DataFrame:
    """The lines of ``orders`` as the warehouse stores them."""
    lines = O.order_line_rows(M.processed_frame(spark, tables_dir))
    return W.warehouse_lines(lines.join(orders.select("source_path"), "source_path", "left_semi"))


def find_resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New orders that share most of their lines with another order of the same dealer within 30 days."""
    t = TableFolder(spark, tables_dir)
    new = WJ.new_order_rows(spark, tables_dir).select("source_path", "so_number", "order_date")
    codes = WJ.resolve_customer_code(spark, tables_dir).select("source_path", "customer_code")
    line = F.collect_set(F.struct("product_code", "quantity")).alias("lines")
    new_lines = _new_order_lines(spark, tables_dir, new).groupBy("source_path").agg(line)
    new = stored(new.join(codes, "source_path").join(new_lines, "source_path"), "new-orders")
    known = H.near_in_time(t.read("stored_orders"), new, DAYS).join(new.select("customer_code").distinct(), "customer_code", "left_semi")
    known = known.select("order_id", "so_number", "customer_code", "order_date")
    known_lines = t.read("stored_order_lines").join(known.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(line)
    return H.repeated_orders(new, stored(known.join(known_lines, "order_id"), "orders-near-new-ones"), DAYS)


def flag_unusual_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of a new order with the usual price of its product in the 30 days around it."""
    t = TableFolder(spark, tables_dir)
    new = WJ.new_order_rows(spark, tables_dir).select("source_path", "order_date")
    lines = stored(_new_order_lines(spark, tables_dir, new).join(new, "source_path"), "new-order-lines")
    dates = H.near_in_time(t.read("stored_orders"), lines, DAYS).select("order_id", "order_date")
    checked = H.price_check(lines, t.read("stored_order_lines").join(dates, "order_id"), DAYS)
    return checked.select("source_path", "position", "product_code", "unit_price", "usual_price", "lines_compared", "unusual")


def previous_sender_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new email with the status of the last logged email of its sender."""
    log = TableFolder(spark, tables_dir).read("stored_email_log")
    new = W.new_email_logs(O.email_log_rows(M.processed_frame(spark, tables_dir)), log)
    found = H.previous_outcomes(new.select("message_id", "processing_status", "from_address", "received_at"), log)
    return found.select("message_id", "processing_status", "previous_message_id", "previous_status", "previous_received_at")


def lapsed_dealers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealers and how long they have been silent against their usual rhythm, with their revenue."""
    t = TableFolder(spark, tables_dir)
    return H.lapsed_dealers(t.read("stored_orders"), t.read("stored_order_lines"))


def audit_loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders whose document is in the mailbox, with the lines that differ between the two."""
    t = TableFolder(spark, tables_dir)
    parsed = M.processed_frame(spark, tables_dir).where("parsed").select("source_path", "so_number", "lines")
    known = t.read("stored_orders").join(parsed.select("so_number").distinct(), "so_number", "left_semi").select("so_number", "order_id")
    lines = W.warehouse_lines(parsed.select("source_path", "so_number", F.inline("lines")))
    lines = lines.groupBy("source_path", "so_number").agg(
        F.collect_list(F.struct("product_code", "quantity", "unit_price", "line_total")).alias("lines")
    )
    documents = stored(lines.join(known, "so_number"), "documents-of-stored-orders")
    return H.compare_lines(documents, W.lines_near_orders(t.read("stored_order_lines"), documents))


def forecast_product_demand(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """The pieces of each product that dealers are expected to order in a month, beside what they ordered."""
    t = TableFolder(spark, tables_dir)
    return forecast_demand(t.read("stored_orders"), t.read("stored_order_lines"), month)


# The same in DuckDB's dialect, over the input tables.
LAPSED_DEALERS_SQL = """
WITH days AS (SELECT DISTINCT customer_code, order_date FROM stored_orders),
gaps AS (SELECT customer_code, order_date,
                order_date - lag(order_date) OVER (PARTITION BY customer_code ORDER BY order_date) AS gap FROM days),
rhythm AS (SELECT customer_code, max(order_date) AS last_order_date, CAST(median(gap) AS DOUBLE) AS usual_gap FROM gaps GROUP BY 1),
silent AS (SELECT *, CAST((SELECT max(order_date) FROM stored_orders) - last_order_date AS INTEGER) AS silent_days FROM rhythm),
revenue AS (SELECT o.customer_code, sum(l.line_total) AS revenue
            FROM stored_orders o JOIN stored_order_lines l ON l.order_id = o.order_id GROUP BY 1)
SELECT s.customer_code, last_order_date, usual_gap, silent_days,
       coalesce(silent_days > 3 * usual_gap, false) AS lapsed, CAST(coalesce(r.revenue, 0) AS DECIMAL(25,2)) AS revenue
FROM silent s LEFT JOIN revenue r ON r.customer_code = s.customer_code
"""

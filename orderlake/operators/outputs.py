"""The four run outputs: sales orders, order lines, email log and review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.quality import suggested_action


def sales_order_rows(processed: DataFrame) -> DataFrame:
    """One header row per accepted order."""
    return processed.where(F.col("accepted")).select(
        "source_path",
        "so_number",
        F.lit(None).cast("string").alias("invoice_symbol"),
        F.lit(None).cast("string").alias("invoice_number"),
        "order_date",
        F.lit(None).cast("string").alias("customer_code"),
        "customer_tax_code",
        "customer_name",
        "customer_address",
        "total_amount",
        "total_quantity",
        "line_count",
    )


def order_line_rows(processed: DataFrame) -> DataFrame:
    """One row per line of each accepted order, with the order number."""
    return (
        processed.where(F.col("accepted"))
        .select("source_path", "so_number", F.explode("lines").alias("l"))
        .select(
            "source_path",
            F.col("l.position").alias("position"),
            "so_number",
            F.col("l.line_no").alias("line_no"),
            F.col("l.product_code").alias("product_code"),
            F.col("l.product_name").alias("product_name"),
            F.col("l.unit").alias("unit"),
            F.col("l.quantity").alias("quantity"),
            F.col("l.unit_price").alias("unit_price"),
            F.col("l.line_total").alias("line_total"),
        )
    )


def email_log_rows(processed: DataFrame) -> DataFrame:
    """One row per mailbox file with its status and message."""
    no_doc = F.col("processing_status").isin("NO_ATTACHMENT") | F.col("email_error").isNotNull()
    has_order = F.col("processing_status").isin("VALIDATION_ERROR", "REVIEW_REQUIRED", "OK")
    return processed.select(
        "source_path",
        "message_id",
        "from_address",
        "received_at",
        F.when(~no_doc, F.col("attachment_name")).alias("attachment_name"),
        F.when(has_order, F.col("so_number")).alias("so_number"),
        "processing_status",
        "error_message",
    )


def review_rows(processed: DataFrame) -> DataFrame:
    """One row per valid order with at least one flag, hard or soft."""
    return processed.where(F.col("is_valid") & (F.size("flags") > 0)).select(
        "source_path",
        "so_number",
        "message_id",
        "received_at",
        F.coalesce(F.col("customer_tax_code"), F.lit("")).alias("customer_tax_code"),
        "customer_name",
        F.array_join("flags", ";").alias("review_flags"),
        suggested_action(F.col("flags")).alias("suggested_action"),
    )

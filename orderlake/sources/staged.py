"""CSV exports of a run: writing the four outputs and reading them back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each exported table, in file order.
EXPORT_DDL = {
    "sales_order": (
        "so_number string, invoice_symbol string, invoice_number string, order_date date, "
        "customer_code string, customer_tax_code string, customer_name string, customer_address string, "
        "total_amount decimal(28,4), total_quantity bigint, line_count int"
    ),
    "order_line": (
        "so_number string, line_no int, product_code string, product_name string, unit string, "
        "quantity decimal(18,4), unit_price decimal(18,4), line_total decimal(18,4)"
    ),
    "email_log": (
        "message_id string, from_address string, received_at timestamp, attachment_name string, "
        "so_number string, processing_status string, error_message string"
    ),
    "review_required": (
        "so_number string, message_id string, received_at timestamp, customer_tax_code string, "
        "customer_name string, review_flags string, suggested_action string"
    ),
}

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV: header, minimal quoting (doubled
    quotes), nulls as empty fields, ISO dates, timestamps with their offset."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read an exported table back with its declared schema (never inferred); quoted
    fields keep commas, quotes and newlines; empty fields are null."""
    return spark.read.schema(EXPORT_DDL[table]).options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)


def read_csv_in_order(spark: SparkSession, table: str, path: str) -> DataFrame:
    """``read_csv`` with a column ``_row`` that sorts as the rows stand: by part file, then by place in it.

    Files with quoted newlines are never split, so row numbers rise within each file.
    """
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("number"))
    return read_csv(spark, table, path).withColumn("_row", place)

"""Warehouse deltas and facts: new customers, placeholder products, orders, lines,
email log rows, dense ids and the monthly sales fact table.

Every function takes the batch and the current warehouse tables as DataFrames and
returns a delta; nothing here writes. Anti joins against large warehouse tables
first reduce the warehouse side to the batch's own keys with a semi join; the planner
broadcasts those of a small batch, which then never shuffles the warehouse.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.functions.text import strip
from orderlake.plans.materialize import materialize

MONEY = "decimal(15,2)"
QUANTITY = "decimal(10,2)"


def present_keys(batch_keys: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The batch keys (column ``key``) that already exist in ``stored``'s column ``key``.

    A semi join over the stored table: where the planner finds the keys few enough to
    broadcast, the large table is only scanned, never shuffled.
    """
    keys = batch_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return stored.select(key).join(keys, key, "left_semi").distinct()


def first_per_key(df: DataFrame, key: str, order_col: str = "source_path") -> DataFrame:
    """Keep, for each value of ``key``, the row with the smallest ``order_col``.

    The minimum is found by a partially aggregated group-by (a hot key costs one
    row per map task), then the winners are semi-joined back on (key, order_col),
    which is unique, so no task receives a whole hot group.
    """
    firsts = df.groupBy(key).agg(F.min(order_col).alias(order_col))
    return df.join(firsts, [key, order_col], "left_semi")


def skip_loaded_orders(accepted: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Accepted orders that are new: so_number not stored and first in path order."""
    first = first_per_key(accepted, "so_number")
    stored = present_keys(first, stored_orders, "so_number")
    return first.join(stored, "so_number", "left_anti")


def next_code_sequence(codes: DataFrame, code_col: str, prefix: str) -> DataFrame:
    """prefix, next_seq: 1 + the largest trailing number among codes starting with prefix."""
    tail = F.regexp_extract(F.col(code_col), r"(\d+)$", 1).try_cast("bigint")
    return (
        codes.where(F.col(code_col).startswith(prefix))
        .agg(F.max(tail).alias("_max"))
        .select(F.lit(prefix).alias("prefix"), (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("bigint").alias("next_seq"))
    )


def dense_ids(df: DataFrame, order_cols: list[str], start: int, id_col: str) -> DataFrame:
    """Number rows ``start``, ``start`` + 1, ... in ``order_cols`` order, with no gaps.

    Scales past one task: rows are range-partitioned and sorted within partitions,
    materialised (so the numbering is repeatable), counted per partition, and each
    row's id is its partition's running offset plus its rank inside the partition.
    Only one row per partition reaches the offset window.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    ordered = materialize(ordered)
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_pid", "_local", "_offset")


def max_id(table: DataFrame, col: str) -> int:
    value = table.agg(F.max(col)).first()[0]
    return int(value or 0)


def new_customers(new_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """tax_code, customer_name, address: stripped non-blank tax codes of new orders that
    no customer has (as stored), with the name and address of the first order by path."""
    taxed = new_orders.select(
        strip(F.col("customer_tax_code")).alias("tax_code"), "customer_name", "customer_address", "source_path"
    ).where(F.col("tax_code").isNotNull() & (F.col("tax_code") != ""))
    firsts = taxed.groupBy("tax_code").agg(
        F.min_by(F.struct("customer_name", "customer_address"), "source_path").alias("_first")
    )
    existing = present_keys(firsts, customers.select(F.col("tax_code")), "tax_code")
    return firsts.join(existing, "tax_code", "left_anti").select(
        "tax_code", F.col("_first.customer_name").alias("customer_name"), F.col("_first.customer_address").alias("address")
    )


def assign_customer_codes(new_customer_rows: DataFrame, start: int, prefix: str) -> DataFrame:
    """Codes prefix + start, start + 1, ... (at least five digits) in tax-code string order."""
    numbered = dense_ids(new_customer_rows, ["tax_code"], start, "_seq")
    return numbered.withColumn("customer_code", F.format_string(prefix + "%05d", F.col("_seq"))).drop("_seq")


def new_products(new_order_lines: DataFrame, products: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Inactive placeholders for stripped, non-blank line codes the product master lacks,
    named after the code's first occurrence (smallest path, then position)."""
    codes = new_order_lines.select(
        strip(F.col("product_code")).alias("product_code"), "product_name", "source_path", "position"
    ).where(F.col("product_code") != "")
    firsts = codes.groupBy("product_code").agg(
        F.min_by("product_name", F.struct("source_path", "position")).alias("product_name")
    )
    existing = present_keys(firsts, products, "product_code")
    return firsts.join(existing, "product_code", "left_anti").select(
        "product_code",
        "product_name",
        F.lit(None).cast("int").alias("line_id"),
        F.lit(None).cast("string").alias("color"),
        F.lit(cfg.default_unit).alias("unit"),
        F.lit(False).alias("is_active"),
    )


def customer_code_by_tax(customers: DataFrame) -> DataFrame:
    """tax_code -> the smallest customer_code holding it (repeated tax codes resolve stably)."""
    return (
        customers.where(F.col("tax_code").isNotNull())
        .groupBy("tax_code")
        .agg(F.min("customer_code").alias("customer_code"))
    )


def fiscal_columns(date: Column) -> list[Column]:
    return [
        F.year(date).alias("fiscal_year"),
        F.quarter(date).alias("fiscal_quarter"),
        F.month(date).alias("fiscal_month"),
    ]


def warehouse_lines(order_lines: DataFrame) -> DataFrame:
    """Batch lines at warehouse scale: code stripped, amounts rounded half-even to 2 places."""
    return order_lines.select(
        "source_path",
        "position",
        "so_number",
        strip(F.col("product_code")).alias("product_code"),
        F.bround("quantity", 2).cast(QUANTITY).alias("quantity"),
        F.bround("unit_price", 2).cast(MONEY).alias("unit_price"),
        F.bround("line_total", 2).cast(MONEY).alias("line_total"),
    )


def order_totals_from_lines(lines: DataFrame, key: str) -> DataFrame:
    """key, total_amount, total_quantity, line_count recomputed from lines (quantities
    truncated to whole numbers before summing)."""
    return lines.groupBy(key).agg(
        F.sum("line_total").cast("decimal(25,2)").alias("total_amount"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.count("*").cast("int").alias("line_count"),
    )


def new_email_logs(log_rows: DataFrame, stored_logs: DataFrame) -> DataFrame:
    """Log rows whose message id is new: first file per id, ids already stored dropped,
    an empty sender as null."""
    first = first_per_key(log_rows, "message_id")
    stored = present_keys(first, stored_logs, "message_id")
    return first.join(stored, "message_id", "left_anti").withColumn(
        "from_address", F.nullif(F.col("from_address"), F.lit(""))
    )


def lines_near_orders(lines: DataFrame, orders: DataFrame, ranges: int = 64) -> DataFrame:
    """The ``lines`` whose order_id lies in one of at most ``ranges`` ranges around those of ``orders``.

    All lines of ``orders`` are among them, and a few others. Ids grow from load to load, so
    the ranges let the Parquet scan skip the row groups of other loads; a join on order_id then
    picks the lines. A late order has an id far from its month's others and gets its own range.
    """
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    if low is None:
        return lines.where(F.lit(False))
    piece = F.floor((F.col("order_id") - F.lit(low)) / F.lit((high - low) // ranges + 1))
    held = orders.where("order_id IS NOT NULL").groupBy(piece).agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"))
    # One row per range.
    return lines.where(reduce(or_, [F.col("order_id").between(r["low"], r["high"]) for r in held.collect()]))


FACT_COLUMNS = (
    "line_id", "order_id", "so_number", "order_date", "fiscal_year", "fiscal_quarter", "fiscal_month",
    "week_of_year", "customer_code", "customer_name", "province_id", "province_name", "region",
    "product_code", "product_name", "color", "line_id_fk", "line_name", "group_code", "group_name",
    "quantity", "unit_price", "line_total",
)


def build_fact_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    product_lines: DataFrame,
    product_groups: DataFrame,
    customers: DataFrame,
    provinces: DataFrame,
    month_filter: Column | None,
) -> DataFrame:
    """Sales facts: lines inner their order (within ``month_filter``) inner product,
    left product line, group, customer and province; ISO week of the order date.

    The month predicate reaches the orders scan; the planner broadcasts what is
    small; lines meet orders on order_id (the planner may add a runtime
    filter so that only the month's lines are shuffled).
    """
    o = orders
    if month_filter is not None:
        o = o.where(month_filter)
    o = o.select(
        "order_id", "order_date", "fiscal_year", "fiscal_quarter", "fiscal_month",
        F.col("customer_code").alias("_order_customer"),
    )
    p = products.select("product_code", "product_name", "color", F.col("line_id").alias("line_id_fk"))
    pl = product_lines.select(F.col("line_id").alias("line_id_fk"), "line_name", "group_code")
    pg = product_groups.select("group_code", "group_name")
    c = customers.select(F.col("customer_code").alias("_order_customer"), F.col("customer_code"), "customer_name", "province_id")
    pr = provinces.select("province_id", "province_name", "region")
    facts = (
        lines.select("line_id", "order_id", "so_number", "product_code", "quantity", "unit_price", "line_total")
        .join(o, "order_id")
        .join(p, "product_code")
        .join(pl, "line_id_fk", "left")
        .join(pg, "group_code", "left")
        .join(c, "_order_customer", "left")
        .join(pr, "province_id", "left")
        .withColumn("week_of_year", F.weekofyear("order_date").cast("smallint"))
    )
    return facts.select(*FACT_COLUMNS)

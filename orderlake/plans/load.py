"""Idempotent warehouse load of one processed mailbox batch.

The warehouse is a folder of Parquet tables (customer, product, product_line,
product_group, province, sales_order, order_line, email_log and fact_sales, the last
partitioned by fiscal_year and fiscal_month). Parquet has no multi-table
transaction, so the load:

1. rejects the batch before any write when an accepted new order has no tax code;
2. computes every delta from the tables as they stand and checkpoints it, so that
   appends cannot change what later deltas see;
3. appends customers, products, orders, lines and log rows, each anti-joined on its
   own natural key (tax code, product code, order number, order number of the
   lines, message id), so that rerunning after a crash completes a half-done load;
4. rewrites the one fact month as its own partition, last.

One writer at a time is assumed; readers may see a partial load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.config import PipelineConfig
from orderlake.functions.text import is_blank
from orderlake.operators import warehouse as W
from orderlake.operators.outputs import email_log_rows, order_line_rows, sales_order_rows
from orderlake.plans.materialize import materialize
from orderlake.sources.staged import read_csv_in_order

TABLES = (
    "customer", "product", "product_line", "product_group", "province",
    "sales_order", "order_line", "email_log", "fact_sales",
)
APPEND_ORDER = ("customer", "product", "sales_order", "order_line", "email_log")

STATS_DDL = (
    "customers bigint, products bigint, orders bigint, lines bigint, logs bigint, "
    "fact_rows bigint, orders_skipped bigint"
)
MONTH_REFRESH_DDL = "load_id string, fiscal_year int, fiscal_month int, done boolean"


class LoadRejected(ValueError):
    """The batch cannot be loaded; nothing was written."""


@dataclass(frozen=True)
class Warehouse:
    """A folder of warehouse tables in Parquet.

    With ``base``, these tables are read in place and the folder holds only what loads add.
    """

    root: str
    base: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.base:
            return spark.read.parquet(self.path(table))
        given = self.base[table]
        if table not in APPEND_ORDER:
            return given
        return given.unionByName(spark.read.schema(given.schema).parquet(self.path(table)))

    def additions(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows that loads have added to a table of ``base``."""
        return spark.read.schema(self.base[table].schema).parquet(self.path(table))

    def read_kept(self, spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
        """A table that loads keep for themselves; without rows until one is appended."""
        try:
            return spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def append(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(table))

    def month_path(self, year: int, month: int) -> str:
        return f"{self.path('fact_sales')}/fiscal_year={year}/fiscal_month={month}"

    def replace_fact_month(self, facts: DataFrame, year: int, month: int) -> None:
        """Overwrite exactly one fact partition; an empty month leaves it empty."""
        facts.drop("fiscal_year", "fiscal_month").write.mode("overwrite").parquet(self.month_path(year, month))

    def replace_fact_months(self, facts: DataFrame) -> None:
        """Overwrite the fact partitions of every month in ``facts`` and no others."""
        facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "fiscal_year", "fiscal_month").parquet(self.path("fact_sales"))

    def facts(self, spark: SparkSession) -> DataFrame:
        return self.read_kept(spark, "fact_sales", build_facts(spark, self).schema)

    @classmethod
    def create(cls, root: str, tables: dict[str, DataFrame]) -> Warehouse:
        """Write a new warehouse from existing tables (e.g. an export of the current one).

        ``fact_sales`` may be omitted; it then starts empty.
        """
        wh = cls(root)
        for name in TABLES:
            if name == "fact_sales":
                continue
            tables[name].write.mode("errorifexists").parquet(wh.path(name))
        if "fact_sales" in tables:
            tables["fact_sales"].write.partitionBy("fiscal_year", "fiscal_month").parquet(wh.path("fact_sales"))
        return wh


def warehouse_over(root: str, tables: Mapping[str, DataFrame]) -> Warehouse:
    """A warehouse whose additions go to the new folder ``root``; ``tables`` are never written."""
    wh = Warehouse(root, tables)
    for name in APPEND_ORDER:
        tables[name].limit(0).write.parquet(wh.path(name))
    return wh


def build_month_facts(spark: SparkSession, wh: Warehouse, year: int, month: int) -> DataFrame:
    """build_fact_sales for one month over the warehouse tables as they stand."""
    return build_facts(spark, wh, (F.col("fiscal_year") == year) & (F.col("fiscal_month") == month))


def build_facts(spark: SparkSession, wh: Warehouse, month_filter: Column | None = None) -> DataFrame:
    """build_fact_sales for some months, or all, over the warehouse tables as they stand."""
    orders, lines = wh.read(spark, "sales_order"), wh.read(spark, "order_line")
    if month_filter is not None:
        lines = W.lines_near_orders(lines, orders.where(month_filter))
    return W.build_fact_sales(
        orders, lines, wh.read(spark, "product"), wh.read(spark, "product_line"),
        wh.read(spark, "product_group"), wh.read(spark, "customer"), wh.read(spark, "province"),
        month_filter,
    )


def refresh_fact_month(spark: SparkSession, wh: Warehouse, year: int, month: int) -> int:
    """Rebuild one fact month from all stored orders and lines; returns its row count."""
    facts = materialize(build_month_facts(spark, wh, year, month))
    wh.replace_fact_month(facts, year, month)
    return facts.count()


def rebuild_facts(spark: SparkSession, wh: Warehouse) -> None:
    """Write the facts of all months that have any."""
    wh.replace_fact_months(build_facts(spark, wh).hint("rebalance", "fiscal_year", "fiscal_month"))


def activate_products(spark: SparkSession, wh: Warehouse, mapping: DataFrame, new_master: str) -> DataFrame:
    """Give placeholder products their product line and correct the facts of the months they were sold in.

    ``mapping`` has one row per product_code with its line_id. It applies to inactive products
    without a line only; they become active. The corrected product master goes to the new folder
    ``new_master``, to be used in place of the old one, which stays as it is. A run that stops on
    the way can thus be repeated with another folder.

    Facts are corrected from the stored facts: only months with a mapped product are read and
    rewritten, and no order line. Returns fiscal_year, fiscal_month, product_code, line_name,
    group_name, fact_rows and revenue for each such month and product.
    """
    products = wh.read(spark, "product")
    placeholder = ~F.col("is_active") & F.col("line_id").isNull()
    chosen = mapping.where("line_id IS NOT NULL").select("product_code", F.col("line_id").alias("_line"))
    mapped = placeholder & F.col("_line").isNotNull()
    products.join(chosen, "product_code", "left").withColumns({
        "line_id": F.when(mapped, F.col("_line")).otherwise(F.col("line_id")), "is_active": F.col("is_active") | mapped,
    }).select(*products.columns).write.parquet(new_master)

    lines = wh.read(spark, "product_line").select(F.col("line_id").alias("_line"), "line_name", "group_code")
    groups = wh.read(spark, "product_group").select("group_code", "group_name")
    labels = products.where(placeholder).select("product_code").distinct().join(chosen, "product_code")
    labels = materialize(labels.join(lines, "_line", "left").join(groups, "group_code", "left").select(
        "product_code", F.struct(F.col("_line").alias("line_id_fk"), "line_name", "group_code", "group_name").alias("_new")
    ))
    facts, month = wh.facts(spark), ["fiscal_year", "fiscal_month"]
    # A row per calendar month.
    months = facts.join(labels, "product_code", "left_semi").select(*month).distinct().collect()
    if months:
        due = facts.where(_months(months)).join(labels, "product_code", "left")
        unlabelled = F.col("_new").isNotNull() & F.col("line_id_fk").isNull()
        names = ("line_id_fk", "line_name", "group_code", "group_name")
        due = due.withColumns({c: F.when(unlabelled, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in names})
        # Stored first, as the partitions read are those overwritten.
        wh.replace_fact_months(materialize(due.select(*facts.columns)).hint("rebalance", *month))
    corrected = wh.facts(spark).where(_months(months) if months else F.lit(False)).join(labels.select("product_code"), "product_code", "left_semi")
    return corrected.groupBy(*month, "product_code", "line_name", "group_name").agg(
        F.count("*").alias("fact_rows"), F.sum("line_total").cast("decimal(25,2)").alias("revenue")
    )


@dataclass(frozen=True)
class LoadDeltas:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    logs: DataFrame
    orders_skipped: int


def compute_deltas(spark: SparkSession, processed: DataFrame, wh: Warehouse, cfg: PipelineConfig,
                   processed_at: dt.datetime) -> LoadDeltas:
    """Every row the load will add, computed against the warehouse as it stands and
    checkpointed. Raises LoadRejected when an accepted new order has no tax code."""
    customers = wh.read(spark, "customer")
    products = wh.read(spark, "product")
    stored_orders = wh.read(spark, "sales_order")
    stored_lines = wh.read(spark, "order_line")
    stored_logs = wh.read(spark, "email_log")

    accepted = sales_order_rows(processed)
    new_orders = materialize(W.skip_loaded_orders(accepted, stored_orders))
    missing_tax = new_orders.where(F.coalesce(F.trim(F.col("customer_tax_code")), F.lit("")) == "")
    if missing_tax.limit(1).count() > 0:
        example = missing_tax.select("so_number").first()[0]
        raise LoadRejected(f"order {example} has no tax code, so no customer can be resolved; nothing was loaded")
    accepted_count = accepted.count()
    orders_skipped = accepted_count - new_orders.count()

    # Customers: new tax codes numbered after the largest existing KH-NEW- code.
    fresh = W.new_customers(new_orders, customers)
    start = W.next_code_sequence(customers, "customer_code", cfg.new_customer_prefix).first()["next_seq"]
    fresh = W.assign_customer_codes(fresh, int(start), cfg.new_customer_prefix)
    customer_delta = materialize(fresh.select(
        "customer_code", "customer_name", "tax_code", "address", F.lit(None).cast("int").alias("province_id")
    ))

    # Lines of the batch orders, at warehouse scale.
    first_orders = W.first_per_key(accepted, "so_number")
    batch_lines = W.warehouse_lines(
        order_line_rows(processed).join(first_orders.select("source_path"), "source_path", "left_semi")
    )
    new_lines_src = batch_lines.join(new_orders.select("source_path"), "source_path", "left_semi")
    product_delta = materialize(W.new_products(
        order_line_rows(processed).join(new_orders.select("source_path"), "source_path", "left_semi"), products, cfg
    ))

    # Orders: ids above the stored maximum in path order; customer by stripped tax code.
    order_start = W.max_id(stored_orders, "order_id") + 1
    codes = W.customer_code_by_tax(customers.unionByName(customer_delta))
    totals = W.order_totals_from_lines(new_lines_src, "source_path")
    orders = (
        W.dense_ids(new_orders.drop("customer_code"), ["source_path"], order_start, "order_id")
        .withColumn("tax_code", F.regexp_replace(F.col("customer_tax_code"), r"(?U)^\s+|\s+$", ""))
        .join(codes, "tax_code", "left")
        .join(totals.withColumnRenamed("total_amount", "_amount").withColumnRenamed("total_quantity", "_qty")
              .withColumnRenamed("line_count", "_count"), "source_path", "left")
    )
    order_delta = materialize(orders.select(
        "order_id", "so_number", "invoice_symbol", "invoice_number", "order_date", "customer_code",
        F.coalesce("_amount", F.lit(0)).cast(W.MONEY).alias("total_amount"),
        F.coalesce("_qty", F.lit(0)).cast("int").alias("total_quantity"),
        F.coalesce("_count", F.lit(0)).cast("int").alias("line_count"),
        *W.fiscal_columns(F.col("order_date")),
        "source_path",
    ))

    # Lines: batch orders whose order number has no stored lines yet, linked by so_number.
    has_lines = W.present_keys(batch_lines, stored_lines, "so_number")
    stored_ids = W.present_keys(batch_lines, stored_orders, "so_number").join(
        stored_orders.select("so_number", "order_id"), "so_number"
    )
    order_ids = order_delta.select("so_number", "order_id").unionByName(stored_ids)
    pending = batch_lines.join(has_lines, "so_number", "left_anti").join(order_ids, "so_number")
    # Lines that an interrupted load left out are numbered last, so that new orders have no gaps.
    pending = pending.withColumn("_left_out", F.col("order_id") < order_start)
    line_start = W.max_id(stored_lines, "line_id") + 1
    line_delta = materialize(W.dense_ids(pending, ["_left_out", "source_path", "position"], line_start, "line_id").select(
        "line_id", "order_id", "so_number", "product_code", "quantity", "unit_price", "line_total",
        "source_path", "position",
    ))

    # Email log: first file per message id, ids new to the warehouse.
    logs = W.new_email_logs(email_log_rows(processed), stored_logs)
    log_start = W.max_id(stored_logs, "log_id") + 1
    log_delta = materialize(W.dense_ids(logs, ["source_path"], log_start, "log_id").select(
        "log_id", "message_id", "from_address", "received_at", "attachment_name", "so_number",
        "processing_status", "error_message", F.lit(processed_at).cast("timestamp").alias("processed_at"),
        "source_path",
    ))
    return LoadDeltas(customer_delta, product_delta, order_delta, line_delta, log_delta, orders_skipped)


def _stats(spark: SparkSession, deltas: LoadDeltas, fact_rows: int) -> DataFrame:
    row = (
        deltas.customers.count(), deltas.products.count(), deltas.orders.count(), deltas.lines.count(),
        deltas.logs.count(), fact_rows, deltas.orders_skipped,
    )
    return spark.createDataFrame([row], STATS_DDL)


def apply_deltas(wh: Warehouse, deltas: LoadDeltas, stop_after: str | None = None) -> None:
    """Append the deltas in dependency order (``stop_after`` ends early, to simulate a crash)."""
    tables = {
        "customer": deltas.customers,
        "product": deltas.products,
        "sales_order": deltas.orders.drop("source_path"),
        "order_line": deltas.lines.drop("source_path", "position"),
        "email_log": deltas.logs.drop("source_path"),
    }
    for name in APPEND_ORDER:
        wh.append(name, tables[name])
        if stop_after == name:
            return


def load_warehouse(spark: SparkSession, processed: DataFrame, wh: Warehouse, cfg: PipelineConfig,
                   processed_at: dt.datetime | None = None, stop_after: str | None = None) -> DataFrame:
    """Load one processed batch and refresh the configured fact month.

    Returns one row: customers, products, orders, lines, logs, fact_rows and
    orders_skipped (rows inserted now, not attempted). A second run over the same
    batch inserts nothing. ``stop_after`` names a table after whose append the load
    stops (no fact refresh, no stats), to exercise crash recovery.
    """
    when = processed_at or cfg.run_ts or dt.datetime.now(dt.timezone.utc)
    deltas = compute_deltas(spark, processed, wh, cfg, when)
    apply_deltas(wh, deltas, stop_after)
    if stop_after is not None:
        return _stats(spark, deltas, 0)
    fact_rows = refresh_fact_month(spark, wh, cfg.fact_year, cfg.fact_month)
    return _stats(spark, deltas, fact_rows)


def _months(rows: list) -> Column:
    """Whether a row's fiscal month is one of ``rows``."""
    pairs = [F.struct(F.lit(int(r["fiscal_year"])).alias("y"), F.lit(int(r["fiscal_month"])).alias("m")) for r in rows]
    return F.struct(F.col("fiscal_year").alias("y"), F.col("fiscal_month").alias("m")).isin(pairs)


def load_and_refresh_touched_months(spark: SparkSession, processed: DataFrame, wh: Warehouse, cfg: PipelineConfig,
                                    processed_at: dt.datetime | None = None, stop_after: str | None = None) -> DataFrame:
    """Load one processed batch and refresh the facts of every month that its new orders fall in.

    Returns fiscal_year, fiscal_month, new_orders, fact_rows and revenue for each such month.
    The months are noted in the table ``month_refresh`` before anything is appended, and again
    when their facts are written. A load that stops in between (``stop_after`` simulates it) thus
    leaves a note, by which the next one refreshes those months too.
    """
    when = processed_at or cfg.run_ts or dt.datetime.now(dt.timezone.utc)
    deltas = compute_deltas(spark, processed, wh, cfg, when)
    month = ["fiscal_year", "fiscal_month"]
    touched = materialize(deltas.orders.groupBy(*month).agg(F.count("*").alias("new_orders")))
    notes = wh.read_kept(spark, "month_refresh", MONTH_REFRESH_DDL).groupBy("load_id", *month).agg(F.max("done").alias("done"))
    left = materialize(notes.where("NOT done").drop("done"))
    load_id = uuid.uuid4().hex
    planned = touched.select(F.lit(load_id).alias("load_id"), *month)
    if touched.count():
        wh.append("month_refresh", planned.withColumn("done", F.lit(False)))
    apply_deltas(wh, deltas, stop_after)
    if stop_after is None:
        due = planned.unionByName(left)
        # A row per calendar month.
        months = due.select(*month).distinct().collect()
        if months:
            facts = materialize(build_facts(spark, wh, _months(months)))
            for r in months:
                wh.replace_fact_month(facts.where(_months([r])), r["fiscal_year"], r["fiscal_month"])
            wh.append("month_refresh", due.withColumn("done", F.lit(True)))
    facts = wh.facts(spark).groupBy(*month).agg(F.count("*").alias("fact_rows"), F.sum("line_total").alias("revenue"))
    return materialize(touched.join(facts, month, "left").select(
        *month, "new_orders", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"),
    ))


def mend_rejects(wh: Warehouse, codes: DataFrame) -> None:
    """Give rejected orders their tax code: ``codes`` has source_path and customer_tax_code."""
    wh.append("mended_order", codes.select("source_path", "customer_tax_code"))


def load_with_rejects(spark: SparkSession, processed: DataFrame, wh: Warehouse, cfg: PipelineConfig,
                      processed_at: dt.datetime | None = None) -> DataFrame:
    """Load the batch's orders that have a tax code; set the others aside until they are mended.

    Orders without one go to the table ``rejected_order`` with their lines, and only their emails
    are logged. ``mend_rejects`` supplies missing codes; the next load then takes those orders in,
    whether or not their emails are still in the mailbox. Returns source_path, so_number,
    loaded, customer_code, line_count and total_amount for every order that was new.
    """
    earlier = wh.read_kept(spark, "rejected_order", processed.schema)
    batch = processed.unionByName(earlier.join(processed.select("source_path"), "source_path", "left_anti"))
    mended = wh.read_kept(spark, "mended_order", "source_path string, customer_tax_code string")
    mended = mended.groupBy("source_path").agg(F.max("customer_tax_code").alias("_mended"))
    no_code = is_blank(F.col("customer_tax_code"))
    code = F.when(no_code, F.col("_mended")).otherwise(F.col("customer_tax_code"))
    batch = materialize(batch.join(mended, "source_path", "left").withColumn("customer_tax_code", code).select(*processed.columns))

    new = materialize(W.skip_loaded_orders(sales_order_rows(batch), wh.read(spark, "sales_order")))
    rejects = materialize(new.where(no_code).select("source_path", "so_number"))
    unknown = rejects.join(earlier.select("source_path"), "source_path", "left_anti")
    wh.append("rejected_order", batch.join(unknown.select("source_path"), "source_path", "left_semi"))
    # The order chosen for a number is rejected for all files that carry the number.
    numbers = rejects.select("so_number", F.lit(True).alias("_rejected"))
    sound = batch.join(numbers, "so_number", "left").withColumn("accepted", F.col("accepted") & F.col("_rejected").isNull())
    load_warehouse(spark, sound.select(*processed.columns), wh, cfg, processed_at)
    codes = wh.read(spark, "sales_order").select("so_number", F.col("customer_code").alias("_code"))
    return new.join(codes, "so_number", "left").select(
        "source_path", "so_number", (~no_code).alias("loaded"), F.col("_code").alias("customer_code"), "line_count", "total_amount"
    )


def staged_new_customers(orders_csv: DataFrame, customers: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """The staging route's new customers: per non-null tax code absent from the
    customers, the smallest name and that row's address ('' as null), numbered after
    the largest existing KH-NEW- code in tax-code string order."""
    taxed = orders_csv.select(
        F.nullif(F.col("customer_tax_code"), F.lit("")).alias("tax_code"), "customer_name", "customer_address"
    ).where(F.col("tax_code").isNotNull())
    firsts = taxed.groupBy("tax_code").agg(F.min(F.struct("customer_name", "customer_address")).alias("_m"))
    existing = W.present_keys(firsts, customers, "tax_code")
    fresh = firsts.join(existing, "tax_code", "left_anti").select(
        "tax_code", F.col("_m.customer_name").alias("customer_name"),
        F.nullif(F.col("_m.customer_address"), F.lit("")).alias("address"),
    )
    start = W.next_code_sequence(customers, "customer_code", cfg.new_customer_prefix).first()["next_seq"]
    return W.assign_customer_codes(fresh, int(start), cfg.new_customer_prefix)


def load_staged(spark: SparkSession, export_dir: str, wh: Warehouse, cfg: PipelineConfig,
                processed_at: dt.datetime | None = None) -> DataFrame:
    """Load exported CSV files (sales_order, order_line, email_log) into the warehouse.

    New customers per ``staged_new_customers``; one inactive placeholder per unknown
    non-blank product code with its smallest name; orders whose tax code has no
    customer are dropped (inner match); stored order numbers and message ids are
    skipped, and within the export the first row in file order wins; lines join their
    orders by order number; then the fact month is rebuilt. Returns the stats row.
    """
    when = processed_at or cfg.run_ts or dt.datetime.now(dt.timezone.utc)
    base = export_dir.rstrip("/")
    orders_csv = read_csv_in_order(spark, "sales_order", f"{base}/sales_order")
    lines_csv = read_csv_in_order(spark, "order_line", f"{base}/order_line")
    logs_csv = read_csv_in_order(spark, "email_log", f"{base}/email_log")
    orders_csv, lines_csv, logs_csv = materialize(orders_csv), materialize(lines_csv), materialize(logs_csv)

    customers = wh.read(spark, "customer")
    products = wh.read(spark, "product")
    stored_orders = wh.read(spark, "sales_order")
    stored_lines = wh.read(spark, "order_line")
    stored_logs = wh.read(spark, "email_log")

    customer_delta = materialize(staged_new_customers(orders_csv, customers, cfg).select(
        "customer_code", "customer_name", "tax_code", "address", F.lit(None).cast("int").alias("province_id")
    ))
    codes = lines_csv.select(W.strip(F.col("product_code")).alias("product_code"), "product_name").where(
        F.coalesce(F.col("product_code"), F.lit("")) != ""
    )
    names = codes.groupBy("product_code").agg(F.min("product_name").alias("product_name"))
    known = W.present_keys(names, products, "product_code")
    product_delta = materialize(names.join(known, "product_code", "left_anti").select(
        "product_code", "product_name", F.lit(None).cast("int").alias("line_id"),
        F.lit(None).cast("string").alias("color"), F.lit(cfg.default_unit).alias("unit"), F.lit(False).alias("is_active"),
    ))

    first = W.first_per_key(orders_csv.where(F.col("so_number").isNotNull()), "so_number", "_row")
    new_orders = first.join(W.present_keys(first, stored_orders, "so_number"), "so_number", "left_anti")
    tax_codes = W.customer_code_by_tax(customers.unionByName(customer_delta))
    matched = new_orders.drop("customer_code").join(
        tax_codes.withColumnRenamed("tax_code", "customer_tax_code"), "customer_tax_code"
    )
    accepted_count = orders_csv.count()
    new_lines = lines_csv.join(matched.select("so_number"), "so_number", "left_semi").select(
        "_row", "so_number", W.strip(F.col("product_code")).alias("product_code"),
        F.bround("quantity", 2).cast(W.QUANTITY).alias("quantity"),
        F.bround("unit_price", 2).cast(W.MONEY).alias("unit_price"),
        F.bround("line_total", 2).cast(W.MONEY).alias("line_total"),
    )
    totals = W.order_totals_from_lines(new_lines, "so_number")
    order_start = W.max_id(stored_orders, "order_id") + 1
    order_delta = materialize(
        W.dense_ids(matched, ["_row"], order_start, "order_id").join(totals, "so_number", "left").select(
            "order_id", "so_number", "invoice_symbol", "invoice_number", "order_date", "customer_code",
            F.coalesce(totals["total_amount"], F.lit(0)).cast(W.MONEY).alias("total_amount"),
            F.coalesce(totals["total_quantity"], F.lit(0)).cast("int").alias("total_quantity"),
            F.coalesce(totals["line_count"], F.lit(0)).cast("int").alias("line_count"),
            *W.fiscal_columns(F.col("order_date")),
        )
    )
    has_lines = W.present_keys(new_lines, stored_lines, "so_number")
    pending = new_lines.join(has_lines, "so_number", "left_anti").join(order_delta.select("so_number", "order_id"), "so_number")
    line_start = W.max_id(stored_lines, "line_id") + 1
    line_delta = materialize(W.dense_ids(pending, ["_row"], line_start, "line_id").select(
        "line_id", "order_id", "so_number", "product_code", "quantity", "unit_price", "line_total"
    ))
    log_first = W.first_per_key(logs_csv, "message_id", "_row")
    logs = log_first.join(W.present_keys(log_first, stored_logs, "message_id"), "message_id", "left_anti")
    log_start = W.max_id(stored_logs, "log_id") + 1
    log_delta = materialize(W.dense_ids(logs, ["_row"], log_start, "log_id").select(
        "log_id", "message_id", F.nullif(F.col("from_address"), F.lit("")).alias("from_address"), "received_at",
        "attachment_name", "so_number", "processing_status", "error_message",
        F.lit(when).cast("timestamp").alias("processed_at"),
    ))
    wh.append("customer", customer_delta)
    wh.append("product", product_delta)
    wh.append("sales_order", order_delta)
    wh.append("order_line", line_delta)
    wh.append("email_log", log_delta)
    fact_rows = refresh_fact_month(spark, wh, cfg.fact_year, cfg.fact_month)
    row = (customer_delta.count(), product_delta.count(), order_delta.count(), line_delta.count(),
           log_delta.count(), fact_rows, accepted_count - order_delta.count())
    return spark.createDataFrame([row], STATS_DDL)

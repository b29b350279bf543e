"""Named jobs over a folder of input tables: the warehouse side.

Stored-table reports read the warehouse tables as given. Jobs that write (loads,
fact refreshes, exports) read the given tables in place and put what they add into a
new folder under the shared checkpoint folder, so the inputs are never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.operators import outputs as O
from orderlake.operators import warehouse as W
from orderlake.plans import load as L
from orderlake.plans import mailbox_jobs as M
from orderlake.plans.materialize import materialize, scratch_folder
from orderlake.plans.tables import TableFolder


def _cfg(spark: SparkSession, tables_dir: str) -> PipelineConfig:
    return M.run_config(spark, tables_dir)


def _month_filter(year: int, month: int):
    return (F.col("fiscal_year") == year) & (F.col("fiscal_month") == month)


def _facts(t: TableFolder, month_filter, lines: DataFrame | None = None) -> DataFrame:
    return W.build_fact_sales(
        t.read("stored_orders"), t.read("stored_order_lines") if lines is None else lines, t.read("product_master"),
        t.read("product_lines"), t.read("product_groups"), t.read("dealer_master"), t.read("provinces"),
        month_filter,
    )


def new_warehouse(spark: SparkSession, tables_dir: str) -> L.Warehouse:
    """A warehouse over the folder's master and stored tables; what jobs add goes to a new folder."""
    return L.warehouse_over(scratch_folder(spark, "warehouse"), TableFolder(spark, tables_dir).warehouse_tables())


# ---------------------------------------------------------------- stored-table reports


def build_fact_sales(spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 3) -> DataFrame:
    return _facts(TableFolder(spark, tables_dir), _month_filter(year, month))


def refresh_fact_month(spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 3) -> DataFrame:
    """Rebuild one fact month inside a fresh warehouse and return what the month holds."""
    wh = new_warehouse(spark, tables_dir)
    L.refresh_fact_month(spark, wh, year, month)
    return wh.facts(spark).where(_month_filter(year, month)).select(
        "line_id", "order_id", "so_number", "order_date", F.col("fiscal_year").cast("int"),
        F.col("fiscal_month").cast("int"), "product_code", "customer_code", "line_total",
    )


def rebuild_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every month's facts as partitions of a fresh fact table; rows and revenue per month."""
    facts = _facts(TableFolder(spark, tables_dir), None)
    path = scratch_folder(spark, "fact_sales")
    facts.hint("rebalance", "fiscal_year", "fiscal_month").write.partitionBy("fiscal_year", "fiscal_month").parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("fiscal_year").cast("int").alias("fiscal_year"),
                          F.col("fiscal_month").cast("int").alias("fiscal_month")).agg(
        F.count("*").alias("fact_rows"), F.sum("line_total").cast("decimal(25,2)").alias("revenue")
    )


def _recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed header totals beside the stored ones (_a amount, _c line count)."""
    t = TableFolder(spark, tables_dir)
    orders = t.read("stored_orders")
    totals = W.order_totals_from_lines(t.read("stored_order_lines"), "order_id")
    joined = orders.select("order_id", F.col("total_amount").alias("_a"), F.col("total_quantity").alias("_q"),
                           F.col("line_count").alias("_c")).join(totals, "order_id", "left")
    amount = F.coalesce("total_amount", F.lit(0)).cast("decimal(25,2)")
    qty = F.coalesce("total_quantity", F.lit(0)).cast("bigint")
    count = F.coalesce("line_count", F.lit(0)).cast("int")
    changed = (amount != F.col("_a")) | (qty != F.col("_q")) | (count != F.col("_c"))
    return joined.select("order_id", amount.alias("total_amount"), qty.alias("total_quantity"),
                         count.alias("line_count"), changed.alias("changed"), F.col("_a"), F.col("_c"))


def recompute_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header totals recomputed from stored lines; ``changed`` when any differs."""
    return _recomputed(spark, tables_dir).select("order_id", "total_amount", "total_quantity", "line_count", "changed")


def stale_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _recomputed(spark, tables_dir)
    return r.where("changed").select(
        "order_id", F.col("_a").cast("decimal(15,2)").alias("stored_amount"),
        F.col("total_amount").alias("line_amount"), F.col("_c").alias("stored_lines"),
        F.col("line_count").alias("line_lines"),
    )


def fact_reconciliation(spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 3) -> DataFrame:
    """Month line revenue split into what reaches the facts and what the product join drops."""
    t = TableFolder(spark, tables_dir)
    orders = t.read("stored_orders").where(_month_filter(year, month)).select("order_id")
    lines = t.read("stored_order_lines").join(orders, "order_id", "left_semi")
    products = t.read("product_master").select("product_code", F.lit(True).alias("_known"))
    tagged = lines.join(products, "product_code", "left")
    cause = F.when(F.col("_known"), F.lit("in_fact")).otherwise(F.lit("unknown_product"))
    return tagged.groupBy(cause.alias("cause")).agg(
        F.count("*").alias("lines"), F.sum("line_total").cast("decimal(25,2)").alias("revenue")
    )


def by_order(lines: DataFrame, lines_per_task: int = 250_000) -> DataFrame:
    """``lines`` dealt out by order, so many to a task however large the table is.

    Counting the distinct orders of a group holds a row per order in memory. Joins and groupings by
    order_id keep this division.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // lines_per_task))
    return lines.repartition(tasks, "order_id")


def monthly_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    facts = _facts(t, None, by_order(t.read("stored_order_lines")))
    return facts.groupBy("fiscal_year", "fiscal_month", "region", "group_code").agg(
        F.sum("line_total").cast("decimal(25,2)").alias("revenue"),
        F.sum("quantity").cast("decimal(20,2)").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
    )


def dealer_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and revenue per dealer and month; lines are pre-aggregated per order
    before the join so the hot dealer's lines never meet in one task."""
    t = TableFolder(spark, tables_dir)
    per_order = t.read("stored_order_lines").groupBy("order_id").agg(
        F.count("*").alias("_lines"), F.sum("line_total").alias("_revenue")
    )
    orders = t.read("stored_orders").select("order_id", "customer_code", "fiscal_year", "fiscal_month")
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("customer_code", "fiscal_year", "fiscal_month").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(25,2)").alias("revenue"),
    )


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k products by revenue per quarter; ranks break ties by product code."""
    t = TableFolder(spark, tables_dir)
    orders = t.read("stored_orders").select("order_id", "fiscal_year", "fiscal_quarter")
    lines = t.read("stored_order_lines").select("order_id", "product_code", "line_total")
    revenue = lines.join(orders, "order_id").groupBy("fiscal_year", "fiscal_quarter", "product_code").agg(
        F.sum("line_total").cast("decimal(25,2)").alias("revenue")
    )
    w = Window.partitionBy("fiscal_year", "fiscal_quarter").orderBy(F.desc("revenue"), F.asc("product_code"))
    return revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "fiscal_year", "fiscal_quarter", F.col("rank").cast("int"), "product_code", "revenue"
    )


def audit_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("dealer_master").where(
        F.col("customer_code").startswith("KH-NEW-")
    ).select("customer_code", "customer_name", "tax_code").orderBy("customer_code")


def audit_placeholder_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("product_master").where(~F.col("is_active")).select(
        "product_code", "product_name"
    ).orderBy("product_code")


def next_code_sequence(spark: SparkSession, tables_dir: str, prefix: str = "KH-NEW-") -> DataFrame:
    t = TableFolder(spark, tables_dir)
    if prefix.startswith("KH"):
        return W.next_code_sequence(t.read("dealer_master"), "customer_code", prefix)
    return W.next_code_sequence(t.read("product_master"), "product_code", prefix)


def approx_distinct_dealers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (relative standard error 1%) of distinct dealers per month."""
    orders = TableFolder(spark, tables_dir).read("stored_orders")
    return orders.groupBy("fiscal_year", "fiscal_month").agg(
        F.approx_count_distinct("customer_code", 0.01).alias("dealers")
    )


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile-sketch estimates of line totals per product group (rank error under 0.1%)."""
    t = TableFolder(spark, tables_dir)
    products = t.read("product_master").select("product_code", "line_id")
    groups = t.read("product_lines").select("line_id", "group_code")
    lines = t.read("stored_order_lines").select("product_code", "line_total").join(products, "product_code")
    lines = lines.join(groups, "line_id", "left")
    q = F.percentile_approx("line_total", [0.25, 0.5, 0.75, 0.99], 10000)
    return lines.groupBy("group_code").agg(q.alias("q")).select(
        "group_code", *[F.col("q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))]
    )


# ---------------------------------------------------------------- load deltas


def skip_loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = O.sales_order_rows(M.processed_frame(spark, tables_dir))
    stored = TableFolder(spark, tables_dir).read("stored_orders")
    return W.skip_loaded_orders(accepted, stored).select("source_path", "so_number")


def new_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted orders that the warehouse lacks, as ``sales_order_rows`` gives them."""
    accepted = O.sales_order_rows(M.processed_frame(spark, tables_dir))
    return W.skip_loaded_orders(accepted, TableFolder(spark, tables_dir).read("stored_orders"))


def new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.new_customers(new_order_rows(spark, tables_dir), TableFolder(spark, tables_dir).read("dealer_master"))


def assign_customer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = _cfg(spark, tables_dir)
    start = next_code_sequence(spark, tables_dir, cfg.new_customer_prefix).first()["next_seq"]
    return W.assign_customer_codes(new_customers(spark, tables_dir), int(start), cfg.new_customer_prefix).select(
        "tax_code", "customer_code"
    )


def new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = O.order_line_rows(M.processed_frame(spark, tables_dir)).join(
        new_order_rows(spark, tables_dir).select("source_path"), "source_path", "left_semi"
    )
    return W.new_products(lines, TableFolder(spark, tables_dir).read("product_master"), _cfg(spark, tables_dir))


def _deltas(spark: SparkSession, tables_dir: str) -> L.LoadDeltas:
    wh = new_warehouse(spark, tables_dir)
    cfg = _cfg(spark, tables_dir)
    return L.compute_deltas(spark, M.processed_frame(spark, tables_dir), wh, cfg, cfg.run_ts)


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _deltas(spark, tables_dir)
    new_lines = d.lines.join(d.orders.select("order_id"), "order_id", "left_semi")
    orders = d.orders.select(F.lit("order").alias("kind"), "source_path", F.lit(0).alias("position"), F.col("order_id").alias("id"))
    lines = new_lines.select(F.lit("line").alias("kind"), "source_path", F.col("position").cast("int"), F.col("line_id").alias("id"))
    logs = d.logs.select(F.lit("log").alias("kind"), "source_path", F.lit(0).alias("position"), F.col("log_id").alias("id"))
    return orders.unionByName(lines).unionByName(logs)


def link_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _deltas(spark, tables_dir)
    return d.lines.join(d.orders.select("order_id"), "order_id", "left_semi").select(
        "line_id", "order_id", "so_number", "product_code", "quantity", "unit_price", "line_total"
    )


def new_email_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = O.email_log_rows(M.processed_frame(spark, tables_dir))
    stored = TableFolder(spark, tables_dir).read("stored_email_log")
    return W.new_email_logs(logs, stored).select(
        "message_id", "source_path", "from_address", "so_number", "processing_status"
    )


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_warehouse(spark, tables_dir)


# ---------------------------------------------------------------- loads


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the processed mailbox over the stored tables; the stats row, or none if it was rejected."""
    wh = new_warehouse(spark, tables_dir)
    cfg = _cfg(spark, tables_dir)
    try:
        return L.load_warehouse(spark, M.processed_frame(spark, tables_dir), wh, cfg)
    except L.LoadRejected:
        return spark.createDataFrame([], L.STATS_DDL)


def refresh_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the mailbox and refresh every month that its new orders fall in; a row per month, or none if rejected."""
    wh, cfg = new_warehouse(spark, tables_dir), _cfg(spark, tables_dir)
    try:
        return L.load_and_refresh_touched_months(spark, M.processed_frame(spark, tables_dir), wh, cfg)
    except L.LoadRejected:
        return spark.createDataFrame([], "fiscal_year int, fiscal_month int, new_orders bigint, fact_rows bigint, revenue decimal(25,2)")


def load_with_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the mailbox's orders that have a tax code and set the others aside; a row per new order."""
    wh, cfg = new_warehouse(spark, tables_dir), _cfg(spark, tables_dir)
    return L.load_with_rejects(spark, M.processed_frame(spark, tables_dir), wh, cfg)


def resolve_customer_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer code of each new order: that of the stored customer with its tax code, else a new one."""
    orders = new_order_rows(spark, tables_dir).select(
        "source_path", "so_number", F.nullif(W.strip(F.col("customer_tax_code")), F.lit("")).alias("tax_code")
    )
    stored = W.customer_code_by_tax(TableFolder(spark, tables_dir).read("dealer_master"))
    fresh = assign_customer_codes(spark, tables_dir).select("tax_code", F.col("customer_code").alias("new_code"))
    found = orders.join(stored, "tax_code", "left").join(fresh, "tax_code", "left")
    is_new = F.col("customer_code").isNull() & F.col("new_code").isNotNull()
    return found.select(
        "source_path", "so_number", "tax_code", F.coalesce("customer_code", "new_code").alias("customer_code"), is_new.alias("is_new")
    )


def append_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the processed mailbox to the warehouse tables; every added row as read back, or none if rejected."""
    wh = new_warehouse(spark, tables_dir)
    cfg = _cfg(spark, tables_dir)
    try:
        L.apply_deltas(wh, L.compute_deltas(spark, M.processed_frame(spark, tables_dir), wh, cfg, cfg.run_ts))
    except L.LoadRejected:
        pass
    columns = {
        "customer": ("customer_code", "tax_code", "NULL"),
        "product": ("product_code", "product_name", "NULL"),
        "sales_order": ("so_number", "customer_code", "total_amount"),
        "order_line": ("line_id", "product_code", "line_total"),
        "email_log": ("message_id", "processing_status", "NULL"),
    }
    added = [
        wh.additions(spark, table).selectExpr(
            f"'{table}' AS table_name", f"CAST({key} AS string) AS row_key", f"{detail} AS detail", f"CAST({amount} AS {W.MONEY}) AS amount"
        )
        for table, (key, detail, amount) in columns.items()
    ]
    return reduce(DataFrame.unionByName, added)


def resume_interrupted_load(spark: SparkSession, tables_dir: str, stop_after: str = "sales_order") -> DataFrame:
    """Stop a load after some appends, then run it again; the second run's stats row."""
    wh = new_warehouse(spark, tables_dir)
    cfg = _cfg(spark, tables_dir)
    processed = M.processed_frame(spark, tables_dir)
    L.load_warehouse(spark, processed, wh, cfg, stop_after=stop_after)
    return L.load_warehouse(spark, processed, wh, cfg)


# ---------------------------------------------------------------- exports and the staging route


def _export(spark: SparkSession, tables_dir: str) -> str:
    from orderlake.plans.run import export_outputs

    out = scratch_folder(spark, "export")
    export_outputs(M.processed_frame(spark, tables_dir), out)
    return out


def export_csv_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four CSV outputs to a new folder; data rows per table, read back."""
    from orderlake.sources.staged import EXPORT_DDL, read_csv

    out = _export(spark, tables_dir)
    counts = [(name, read_csv(spark, name, f"{out}/{name}").count()) for name in EXPORT_DDL]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_staged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line export read back with its declared types."""
    from orderlake.sources.staged import read_csv

    return read_csv(spark, "order_line", f"{_export(spark, tables_dir)}/order_line")


def staged_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlake.sources.staged import read_csv

    orders = read_csv(spark, "sales_order", f"{_export(spark, tables_dir)}/sales_order")
    customers = TableFolder(spark, tables_dir).read("dealer_master")
    return L.staged_new_customers(orders, customers, _cfg(spark, tables_dir)).select(
        "tax_code", "customer_name", "address", "customer_code"
    )


def load_staged_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the processed mailbox as CSV, then load the files into a fresh warehouse."""
    out = _export(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    return L.load_staged(spark, out, wh, _cfg(spark, tables_dir))


def process_mailbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run over the mailbox listing: writes the four outputs, prints the
    summaries and returns path, message id, order number, status and message."""
    from orderlake.plans import run as R

    processed = M.processed_frame(spark, tables_dir)
    R.write_outputs(processed, scratch_folder(spark, "outputs"))
    R.print_summaries(processed, _cfg(spark, tables_dir))
    return R.status_columns(processed)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states a job's result directly over the input tables; tests compare them.

DEALER_MONTHLY_SALES_SQL = """
SELECT o.customer_code, o.fiscal_year, o.fiscal_month, COUNT(*) AS orders,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(l.revenue), 0) AS DECIMAL(25,2)) AS revenue
FROM stored_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS n, SUM(line_total) AS revenue
           FROM stored_order_lines GROUP BY order_id) l ON l.order_id = o.order_id
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT fiscal_year, fiscal_quarter, CAST(rnk AS INTEGER) AS rank, product_code, revenue FROM (
  SELECT o.fiscal_year, o.fiscal_quarter, l.product_code,
         CAST(SUM(l.line_total) AS DECIMAL(25,2)) AS revenue,
         ROW_NUMBER() OVER (PARTITION BY o.fiscal_year, o.fiscal_quarter
                            ORDER BY SUM(l.line_total) DESC, l.product_code) AS rnk
  FROM stored_order_lines l JOIN stored_orders o ON o.order_id = l.order_id
  GROUP BY 1, 2, 3) WHERE rnk <= 10
"""

RECOMPUTE_ORDER_TOTALS_SQL = """
SELECT o.order_id,
       CAST(COALESCE(l.amount, 0) AS DECIMAL(25,2)) AS total_amount,
       CAST(COALESCE(l.qty, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(l.n, 0) AS INTEGER) AS line_count,
       (COALESCE(l.amount, 0) <> o.total_amount OR COALESCE(l.qty, 0) <> o.total_quantity
        OR COALESCE(l.n, 0) <> o.line_count) AS changed
FROM stored_orders o LEFT JOIN (
  SELECT order_id, SUM(line_total) AS amount, SUM(CAST(trunc(quantity) AS BIGINT)) AS qty, COUNT(*) AS n
  FROM stored_order_lines GROUP BY order_id) l ON l.order_id = o.order_id
"""

STALE_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.total_amount AS stored_amount,
       CAST(COALESCE(l.amount, 0) AS DECIMAL(25,2)) AS line_amount,
       o.line_count AS stored_lines, CAST(COALESCE(l.n, 0) AS INTEGER) AS line_lines
FROM stored_orders o LEFT JOIN (
  SELECT order_id, SUM(line_total) AS amount, SUM(CAST(trunc(quantity) AS BIGINT)) AS qty, COUNT(*) AS n
  FROM stored_order_lines GROUP BY order_id) l ON l.order_id = o.order_id
WHERE COALESCE(l.amount, 0) <> o.total_amount OR COALESCE(l.qty, 0) <> o.total_quantity
   OR COALESCE(l.n, 0) <> o.line_count
"""

FACT_RECONCILIATION_SQL = """
SELECT CASE WHEN l.product_code IN (SELECT product_code FROM product_master) THEN 'in_fact'
            ELSE 'unknown_product' END AS cause,
       COUNT(*) AS lines, CAST(SUM(l.line_total) AS DECIMAL(25,2)) AS revenue
FROM stored_order_lines l JOIN stored_orders o ON o.order_id = l.order_id
WHERE o.fiscal_year = 2026 AND o.fiscal_month = 3
GROUP BY 1
"""

REBUILD_FACT_HISTORY_SQL = """
SELECT so.fiscal_year, so.fiscal_month, COUNT(*) AS fact_rows,
       CAST(SUM(ol.line_total) AS DECIMAL(25,2)) AS revenue
FROM stored_order_lines ol
JOIN stored_orders so ON so.order_id = ol.order_id
JOIN product_master p ON p.product_code = ol.product_code
GROUP BY 1, 2
"""

AUDIT_NEW_CUSTOMERS_SQL = """
SELECT customer_code, customer_name, tax_code FROM dealer_master
WHERE starts_with(customer_code, 'KH-NEW-')
"""

AUDIT_PLACEHOLDER_PRODUCTS_SQL = """
SELECT product_code, product_name FROM product_master WHERE NOT is_active
"""

NEXT_CODE_SEQUENCE_SQL = """
SELECT 'KH-NEW-' AS prefix,
       CAST(COALESCE(MAX(TRY_CAST(regexp_extract(customer_code, '(\\d+)$', 1) AS BIGINT)), 0) + 1 AS BIGINT) AS next_seq
FROM dealer_master WHERE starts_with(customer_code, 'KH-NEW-')
"""

LOAD_MASTERS_SQL = """
SELECT DISTINCT 'tax' AS kind, tax_code AS code FROM dealer_master WHERE tax_code IS NOT NULL AND tax_code <> ''
UNION
SELECT DISTINCT 'product' AS kind, product_code AS code FROM product_master
WHERE product_code IS NOT NULL AND product_code <> ''
"""


def dealer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer records grouped into businesses (shared tax code or name and address)."""
    from orderlake.operators.dealers import identity_clusters

    return identity_clusters(TableFolder(spark, tables_dir).read("dealer_master"))

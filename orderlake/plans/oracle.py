"""Reference SQL (DuckDB dialect, input tables registered as views under their names)
for the jobs whose result SQL can state directly over the tables, keyed by job name."""

from orderlake.plans import order_checks as C
from orderlake.plans import warehouse_jobs as W

ORACLE_SQL: dict[str, str] = {
    "dealer_monthly_sales": W.DEALER_MONTHLY_SALES_SQL,
    "top_products_by_revenue": W.TOP_PRODUCTS_BY_REVENUE_SQL,
    "recompute_order_totals": W.RECOMPUTE_ORDER_TOTALS_SQL,
    "stale_order_totals": W.STALE_ORDER_TOTALS_SQL,
    "fact_reconciliation": W.FACT_RECONCILIATION_SQL,
    "rebuild_fact_history": W.REBUILD_FACT_HISTORY_SQL,
    "audit_new_customers": W.AUDIT_NEW_CUSTOMERS_SQL,
    "audit_placeholder_products": W.AUDIT_PLACEHOLDER_PRODUCTS_SQL,
    "next_code_sequence": W.NEXT_CODE_SEQUENCE_SQL,
    "load_masters": W.LOAD_MASTERS_SQL,
    "lapsed_dealers": C.LAPSED_DEALERS_SQL,
}

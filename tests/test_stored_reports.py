"""Stored-table jobs against their reference SQL, run in DuckDB over the same tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from orderlake.operators.warehouse import lines_near_orders
from orderlake.plans import mailbox_jobs, order_checks, warehouse_jobs
from orderlake.plans.oracle import ORACLE_SQL

TABLES = ("dealer_master", "product_master", "product_lines", "product_groups", "provinces",
          "stored_orders", "stored_order_lines", "stored_email_log")


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


MODULES = (warehouse_jobs, mailbox_jobs, order_checks)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in ORACLE_SQL}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder_kind", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, folder_kind):
    folder = small_dir if folder_kind == "small" else odd_dir
    got = JOBS[name](spark, folder).collect()
    want = duck_rows(folder, ORACLE_SQL[name])
    assert _rows(got) == _rows(want)


def test_approx_distinct_within_bound(spark, small_dir):
    got = {(r[0], r[1]): r[2] for r in warehouse_jobs.approx_distinct_dealers_by_month(spark, small_dir).collect()}
    exact = duck_rows(small_dir, "SELECT fiscal_year, fiscal_month, COUNT(DISTINCT customer_code) FROM stored_orders GROUP BY 1, 2")
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= max(1, 0.06 * n)


def test_quantiles_within_rank_error(spark, small_dir):
    got = warehouse_jobs.approx_line_value_quantiles(spark, small_dir).collect()
    sql = """SELECT pl.group_code, l.line_total FROM stored_order_lines l
             JOIN product_master p ON p.product_code = l.product_code
             LEFT JOIN product_lines pl ON pl.line_id = p.line_id"""
    values = {}
    for g, v in duck_rows(small_dir, sql):
        values.setdefault(g, []).append(v)
    for r in got:
        vals = sorted(values[r["group_code"]])
        n = len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            lo = sum(1 for v in vals if v < r[col])
            hi = sum(1 for v in vals if v <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products_has_at_most_k_per_quarter(spark, small_dir):
    rows = warehouse_jobs.top_products_by_revenue(spark, small_dir, k=3).collect()
    per = {}
    for r in rows:
        per.setdefault((r["fiscal_year"], r["fiscal_quarter"]), []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per.values())


def test_a_months_lines_are_found_without_reading_all(spark, tmp_path):
    orders = spark.range(0, 10_000).selectExpr("id AS order_id", "id DIV 1000 AS month")
    orders = orders.union(spark.createDataFrame([(9_999_999, 3), (None, 3)], "order_id long, month long"))
    lines = orders.selectExpr("order_id", "explode(array(1, 2)) AS line")
    lines.coalesce(1).write.parquet(str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    wanted = orders.where("month = 3 AND order_id IS NOT NULL")
    near = lines_near_orders(stored, wanted)
    assert near.join(wanted, "order_id").count() == 2 * 1001
    assert near.count() == 2 * 1001  # the late order doesn't widen the range of the others
    assert "GreaterThanOrEqual(order_id,3000)" in near._jdf.queryExecution().executedPlan().toString()
    assert lines_near_orders(stored, orders.where("month = 77")).count() == 0

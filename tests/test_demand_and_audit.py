"""Demand forecasts, stored orders against their documents, and activated products. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.operators.demand import forecast_demand
from orderlake.operators.order_history import compare_lines
from orderlake.operators.warehouse import FACT_COLUMNS
from orderlake.plans import load as L
from orderlake.plans import order_checks

ORDERS = "order_id long, order_date date"
LINES = "order_id long, product_code string, quantity decimal(10,2)"


def _forecast(spark, orders, lines):
    got = forecast_demand(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES), dt.date(2026, 2, 1)).collect()
    return {r.product_code: (r.actual, round(r.forecast, 6)) for r in got}


def test_steady_demand_is_forecast_per_day(spark):
    orders = [(m, dt.date(2025, m, 28)) for m in range(6, 13)] + [(13, dt.date(2026, 1, 1)), (14, dt.date(2026, 2, 28)), (15, dt.date(2026, 3, 1))]
    days = {6: 30, 7: 31, 8: 31, 9: 30, 10: 31, 11: 30, 12: 31, 13: 31}
    lines = [(m, "steady", Decimal(2 * d)) for m, d in days.items()] + [(14, "steady", Decimal(50)), (14, "steady", Decimal(5)), (15, "steady", Decimal(900))]
    lines += [(13, "just begun", Decimal(31)), (14, "new", Decimal(3)), (13, "returned", Decimal(-4)), (99, "no order", Decimal(1)), (13, None, Decimal(0))]
    got = _forecast(spark, orders, lines)
    assert got == {"steady": (55, 56.0), "just begun": (0, 28.0), "returned": (0, 0.0), None: (0, 0.0)}
    # Later orders change no forecast.
    earlier = _forecast(spark, orders[:-2], lines)
    assert {p: f for p, (_, f) in earlier.items()} == {p: f for p, (_, f) in got.items()}
    assert _forecast(spark, [], []) == {}


def test_a_lasting_rise_counts_more_than_old_months(spark):
    months = [dt.date(2025, m, 1) for m in range(1, 13)] + [dt.date(2026, 1, 1)]
    per_day = [1] * 6 + [9] * 7
    lines = [(i, "p", Decimal(n * ((months + [dt.date(2026, 2, 1)])[i + 1] - m).days)) for i, (m, n) in enumerate(zip(months, per_day))]
    assert _forecast(spark, list(enumerate(months)), lines) == {"p": (0, 9.0 * 28)}


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.product_code: r for r in order_checks.forecast_product_demand(spark, folder).collect()}
    orders, lines = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("stored_orders", "stored_order_lines"))
    january = lines.join(orders.where("order_date BETWEEN '2026-01-01' AND '2026-01-31'").select("order_id"), "order_id")
    last = dict(january.groupBy("product_code").agg(F.sum("quantity")).collect())
    missed = sum(abs(float(r.actual) - r.forecast) for r in got.values())
    assert missed < 0.9 * sum(abs(float(r.actual - last.get(p, 0))) for p, r in got.items())


def test_lines_are_matched_one_to_one(spark):
    a, b, c = (("a", Decimal(1), Decimal(10), Decimal(10)), ("b", Decimal(2), Decimal(5), Decimal(10)), (None, Decimal(1), Decimal(3), Decimal(3)))
    documents = [("same", "1", 1, [b, a, a, c]), ("again", "1", 1, [a, b]), ("changed", "2", 2, [a, ("b", Decimal(3), Decimal(5), Decimal(15))]), ("lost", "3", 3, [a]), ("blank", "4", 4, [])]
    stored = [(1, *a), (1, *a), (1, *b), (1, *c), (2, *b), (2, *a), (9, *a)]
    line = "product_code string, quantity decimal(10,2), unit_price decimal(15,2), line_total decimal(15,2)"
    struct = line.replace(" string", ":string").replace(" decimal", ":decimal")
    got = compare_lines(
        spark.createDataFrame(documents, f"source_path string, so_number string, order_id long, lines array<struct<{struct}>>"),
        spark.createDataFrame(stored, f"order_id long, {line}"),
    )
    assert {r.source_path: (r.missing_lines, r.extra_lines, r.amount_difference, r.same_lines) for r in got.collect()} == {
        "same": (0, 0, 0, True), "again": (0, 2, -13, False), "changed": (1, 1, 5, False), "lost": (1, 0, 10, False), "blank": (0, 0, 0, True),
    }


def test_loaded_orders_meet_their_documents(spark, small_dir):
    got = order_checks.audit_loaded_orders(spark, small_dir).collect()
    assert got and len({(r.source_path, r.order_id) for r in got}) == len(got)
    assert all(r.amount_difference == 0 for r in got if r.same_lines)


def _fact_files(wh):
    found = {}
    for folder, _, names in os.walk(wh.path("fact_sales")):
        month = os.path.relpath(folder, wh.path("fact_sales"))
        found |= {month: sorted(n for n in names if n.endswith(".parquet"))} if "fiscal_month" in month else {}
    return found


def test_activated_products_correct_their_months_only(spark, tmp_path):
    day = {1: dt.date(2026, 1, 5), 2: dt.date(2026, 2, 5), 3: dt.date(2026, 3, 5)}
    money = Decimal(10)
    frame = spark.createDataFrame
    tables = {
        "customer": frame([("K", "Dealer", "1", None, None)], "customer_code string, customer_name string, tax_code string, address string, province_id int"),
        "product": frame(
            [("new", "New", None, None, "pc", False), ("other", "Other", None, None, "pc", False), ("old", "Old", 2, None, "pc", False), ("sold", "Sold", 2, "red", "pc", True)],
            "product_code string, product_name string, line_id int, color string, unit string, is_active boolean"),
        "product_line": frame([(1, "Road", "R"), (2, "Hill", None)], "line_id int, line_name string, group_code string"),
        "product_group": frame([("R", "Racing")], "group_code string, group_name string"),
        "province": frame([], "province_id int, province_name string, region string"),
        "sales_order": frame(
            [(i, f"S{i}", None, None, d, "K", money, 1, 1, 2026, 1, i) for i, d in day.items()],
            "order_id long, so_number string, invoice_symbol string, invoice_number string, order_date date, customer_code string, "
            "total_amount decimal(15,2), total_quantity int, line_count int, fiscal_year int, fiscal_quarter int, fiscal_month int"),
        "order_line": frame(
            [(n, i, f"S{i}", p, money, money, money) for n, (i, p) in enumerate([(1, "new"), (1, "sold"), (2, "sold"), (2, "other"), (3, "new"), (3, "new"), (3, "old")])],
            "line_id long, order_id long, so_number string, product_code string, quantity decimal(10,2), unit_price decimal(15,2), line_total decimal(15,2)"),
        "email_log": frame([], "log_id long, message_id string"),
    }
    wh = L.warehouse_over(str(tmp_path / "warehouse"), tables)
    L.rebuild_facts(spark, wh)
    before = _fact_files(wh)
    assert len(before) == 3
    # A mapping says nothing about products that have a line already.
    mapping = frame([("new", 1), ("old", 1), ("unknown", 1), ("other", None)], "product_code string, line_id int")
    got = L.activate_products(spark, wh, mapping, str(tmp_path / "master")).collect()
    assert sorted(map(tuple, got)) == [(2026, 1, "new", "Road", "Racing", 1, 10), (2026, 3, "new", "Road", "Racing", 2, 20)]
    after = _fact_files(wh)
    assert {m for m in before if before[m] != after[m]} == {"fiscal_year=2026/fiscal_month=1", "fiscal_year=2026/fiscal_month=3"}

    master = spark.read.parquet(str(tmp_path / "master"))
    assert {r.product_code: (r.line_id, r.is_active) for r in master.collect()} == {"new": (1, True), "other": (None, False), "old": (2, False), "sold": (2, True)}
    mapped = L.warehouse_over(str(tmp_path / "mapped"), tables | {"product": master})
    assert sorted(wh.facts(spark).select(*FACT_COLUMNS).collect(), key=str) == sorted(L.build_facts(spark, mapped).collect(), key=str)
    L.rebuild_facts(spark, mapped)
    assert L.activate_products(spark, mapped, mapping, str(tmp_path / "again")).count() == 0

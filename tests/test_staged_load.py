"""The staging route: rows of several export files load in file order, and the summaries of a run."""

import datetime as dt

from orderlake.config import PipelineConfig
from orderlake.operators import summaries
from orderlake.plans import load, warehouse_jobs
from orderlake.sources.staged import EXPORT_DDL, read_csv_in_order

ORDER_HEAD = "so_number,invoice_symbol,invoice_number,order_date,customer_code,customer_tax_code,customer_name,customer_address,total_amount,total_quantity,line_count\n"


def write_parts(folder, head, *parts):
    folder.mkdir(parents=True)
    for number, rows in enumerate(parts):
        (folder / f"part-{number:05d}-x.csv").write_text(head + "".join(f"{row}\n" for row in rows))


def made_up_export(folder):
    """Order T-1 stands in both files; the second file is larger, so Spark reads it first."""
    order = "{},S,{},2026-03-05,,{},{},{},0,0,0".format
    write_parts(
        folder / "sales_order", ORDER_HEAD,
        [order("T-1", "first", "TAX-1", "Shop B", '"1, High\nStreet"')],
        [order("T-1", "second", "TAX-1", "Shop A", "")] + [order(f"T-{n}", "only", "TAX-2", "Shop C", "x" * 300) for n in range(2, 60)]
        + [order("T-60", "untaxed", "", "Shop D", "")],
    )
    write_parts(
        folder / "order_line", "so_number,line_no,product_code,product_name,unit,quantity,unit_price,line_total\n",
        ["T-1,1,NEW-P,Pump,pc,2,10.5,21", "T-60,1,,Lost,pc,1,1,1"], ["T-2,1,NEW-P,Drum,pc,1,4,4"],
    )
    write_parts(
        folder / "email_log", "message_id,from_address,received_at,attachment_name,so_number,processing_status,error_message\n",
        ["<m1>,a@b.example,2026-03-05T08:00:00.000000Z,,T-1,OK,"], ["<m1>,late@b.example,2026-03-06T08:00:00.000000Z,,T-1,OK,"],
    )


def test_rows_keep_the_order_of_the_files(spark, tmp_path):
    made_up_export(tmp_path / "out")
    rows = read_csv_in_order(spark, "sales_order", str(tmp_path / "out/sales_order")).orderBy("_row").collect()
    assert [r.so_number for r in rows] == ["T-1", "T-1", *[f"T-{n}" for n in range(2, 61)]]
    assert rows[0].invoice_number == "first" and rows[0].customer_address == "1, High\nStreet"
    assert set(rows[0].asDict()) - {"_row"} == {c.split()[0] for c in EXPORT_DDL["sales_order"].split(", ")}


def test_staged_files_load_once_and_the_first_row_wins(spark, small_dir, tmp_path):
    made_up_export(tmp_path / "out")
    wh, cfg = warehouse_jobs.new_warehouse(spark, small_dir), PipelineConfig(fact_year=2026, fact_month=3)
    when = dt.datetime(2026, 4, 1)
    stats = load.load_staged(spark, str(tmp_path / "out"), wh, cfg, when).first()
    assert stats[:5] == (2, 1, 59, 2, 1) and stats.orders_skipped == 2
    customers = {r.tax_code: (r.customer_name, r.address) for r in wh.additions(spark, "customer").collect()}
    assert customers == {"TAX-1": ("Shop A", None), "TAX-2": ("Shop C", "x" * 300)}
    product = wh.additions(spark, "product").first()
    assert (product.product_code, product.product_name, product.is_active) == ("NEW-P", "Drum", False)
    orders = {r.so_number: r for r in wh.additions(spark, "sales_order").collect()}
    assert orders["T-1"].invoice_number == "first" and "T-60" not in orders
    assert (orders["T-1"].total_amount, orders["T-1"].line_count, orders["T-3"].line_count) == (21, 1, 0)
    ids = [orders[f"T-{n}"].order_id for n in range(1, 60)]
    assert ids == list(range(ids[0], ids[0] + 59))
    assert wh.additions(spark, "email_log").first().from_address == "a@b.example"
    again = load.load_staged(spark, str(tmp_path / "out"), wh, cfg, when).first()
    assert again[:5] == (0, 0, 0, 0, 0) and again.fact_rows == stats.fact_rows


def test_summaries_of_a_made_up_run(spark):
    rows = (
        [("OK", True, [])] * 7 + [("REVIEW_REQUIRED", True, ["UNKNOWN_PRODUCT(2)", "NEW_MST"]), ("REVIEW_REQUIRED", True, ["NEW_MST"])]
        + [("PARSE_ERROR", None, None)]
    )
    run = spark.createDataFrame(rows, "processing_status string, is_valid boolean, flags array<string>")
    assert {tuple(map(str, r)) for r in summaries.status_summary(run).collect()} == {
        ("OK", "7", "70.0"), ("PARSE_ERROR", "1", "10.0"), ("REVIEW_REQUIRED", "2", "20.0"),
    }
    assert summaries.run_summary(run).first() == (10, 7, 2, 1)
    assert {tuple(map(str, r)) for r in summaries.flag_summary(run).collect()} == {("NEW_MST", "2", "20.0"), ("UNKNOWN_PRODUCT", "1", "10.0")}
    # A flag on exactly a tenth of all emails is no alert.
    assert summaries.flag_alerts(run, PipelineConfig()).collect() == [("NEW_MST", 2)]

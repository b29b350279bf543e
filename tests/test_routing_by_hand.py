"""The whole route of single emails, and the load of a small batch, against rows written by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.operators import outputs
from orderlake.plans import load, run
from orderlake.plans.load import Warehouse
from orderlake.sources.masters import load_masters
from orderlake.sources.staged import read_csv
from tests.made_up_mail import document, line, listing, masters_tables, message, warehouse_tables

CFG = PipelineConfig(run_ts=dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc))
GARBLED = "CÔNG TY Cn PHAN ■"  # made up: a name as a damaged font leaves it

MAIL = {
    "a_sound": message("a", document("BH26.0001", [line(1, "P1", total="2.010")])),
    "b_new": message("b", document("BH26.0002", [line(1, "N1"), line(2, "N1"), line(3, " N2 "), line(4, "P1")], tax="2000000002")),
    "c_garbled": message("c", document("BH26.0003", [line(1, "N1")], name=GARBLED)),
    "d_seller": message("d", document("BH26.0004", [line(1, "P1")]), body="Khách hàng: Xe Kim  Lưu\nMST: 3000000003\n"),
    "e_nothing": message("e"),
    "f_sidecar": message("f"),
    "g_charset": b"Message-ID: <g@x.example>\r\nContent-Type: text/plain; charset=none-such\r\n\r\nx",
    "h_junk": message("h", b"\x00junk"),
    "i_undated": message("i", document("BH26.0009", [line(1, "P1")], date=None)),
    "j_no_such_day": message("j", document("BH26.0010", [line(1, "P1")], date="31/02/2026")),
    "k_no_number": message("k", document(None, [line(1, "P1")])),
    "l_bad_cell": message("l", document("BH26.0012", [line(1, "P1"), line(2, "P1", quantity="x")])),
    "m_no_lines": message("m", document("BH26.0013", [["", "", "Tổng", "", "", "", "0"]])),
    "n_off": message("n", document("BH26.0014", [line(1, "P1", total="2.011")])),
    "o_none_ordered": message("o", document("BH26.0015", [line(1, "P1", quantity="0", total="0")], name=GARBLED)),
    "p_untyped": message("p", document("BH26.0016", [line(1, "P2", price="0", total="0")]), file_name="O.PDF", kind="octet-stream"),
    "BH26_0017": message("q", document(None, [line(1, "P1")], tax=None)),
}
SIDECARS = {"f_sidecar": document("BH26.0006", [line(1, "P1")]), "h_junk": document("BH26.0008", [line(1, "P1")]),
            "a_sound": document("BH26.9999", [line(1, "P1")])}

# file: status, attachment name, order number, accepted, flags
EXPECTED = {
    "a_sound": ("OK", "order.pdf", "BH26.0001", True, []),
    "b_new": ("REVIEW_REQUIRED", "order.pdf", "BH26.0002", True, ["NEW_MST", "UNKNOWN_PRODUCT(2)"]),
    "c_garbled": ("REVIEW_REQUIRED", "order.pdf", "BH26.0003", False, ["GARBLED_CUSTOMER_NAME", "UNKNOWN_PRODUCT(1)"]),
    "d_seller": ("REVIEW_REQUIRED", "order.pdf", "BH26.0004", False, ["SELLER_AS_CUSTOMER", "NEW_MST"]),
    "e_nothing": ("NO_ATTACHMENT", None, None, False, None),
    "f_sidecar": ("OK", "f_sidecar.pdf", "BH26.0006", True, []),
    "g_charset": ("PARSE_ERROR", None, None, False, None),
    "h_junk": ("PARSE_ERROR", "order.pdf", None, False, None),
    "i_undated": ("PARSE_ERROR", "order.pdf", None, False, None),
    "j_no_such_day": ("PARSE_ERROR", "order.pdf", None, False, None),
    "k_no_number": ("PARSE_ERROR", "order.pdf", None, False, None),
    "l_bad_cell": ("PARSE_ERROR", "order.pdf", None, False, None),
    "m_no_lines": ("PARSE_ERROR", "order.pdf", None, False, None),
    "n_off": ("VALIDATION_ERROR", "order.pdf", "BH26.0014", False, None),
    "o_none_ordered": ("VALIDATION_ERROR", "order.pdf", "BH26.0015", False, None),
    "p_untyped": ("OK", "O.PDF", "BH26.0016", True, []),
    "BH26_0017": ("OK", "order.pdf", "BH26.0017", True, []),
}


@pytest.fixture(scope="module")
def processed(spark):
    masters = load_masters(*masters_tables(spark))
    return run.process_mailbox(listing(spark, MAIL), listing(spark, SIDECARS, "pdf"), masters, CFG)


def by_file(rows):
    return {r["source_path"].removeprefix("file:/m/").removesuffix(".eml"): r for r in rows}


def test_every_email_gets_the_expected_status(processed):
    log, routed = by_file(outputs.email_log_rows(processed).collect()), by_file(processed.collect())
    assert set(log) == set(EXPECTED)
    for name, (status, attachment, number, accepted, flags) in EXPECTED.items():
        row = log[name]
        assert (row["processing_status"], row["attachment_name"], row["so_number"]) == (status, attachment, number), name
        assert (routed[name]["accepted"], routed[name]["flags"] or None) == (accepted, flags or None), name
        assert (row["error_message"] is None) == (status == "OK"), name
        if flags:
            assert row["error_message"] == "; ".join(flags)
    assert log["a_sound"]["received_at"] == dt.datetime(2026, 3, 5, 2) and log["a_sound"]["message_id"] == "a@x.example"
    undecoded = log["g_charset"]
    assert (undecoded["message_id"], undecoded["from_address"], undecoded["received_at"]) == ("g_charset", "", dt.datetime(2026, 3, 6))


def test_review_rows_name_flags_and_actions(processed):
    rows = by_file(outputs.review_rows(processed).collect())
    assert {name: r["review_flags"] for name, r in rows.items()} == {
        name: ";".join(e[4]) for name, e in EXPECTED.items() if e[4]
    }
    assert rows["d_seller"]["customer_tax_code"] == "3000000003" and rows["d_seller"]["customer_name"] == "Xe Kim Lưu"
    assert all(r["suggested_action"].count(" | ") == r["review_flags"].count(";") for r in rows.values())


def test_order_and_line_rows(processed):
    orders = by_file(outputs.sales_order_rows(processed).collect())
    assert set(orders) == {name for name, e in EXPECTED.items() if e[3]}
    assert tuple(orders["b_new"])[1:] == (
        "BH26.0002", None, None, dt.date(2026, 3, 5), None, "2000000002", "CỬA HÀNG AN", "Số 1, Đường Hai", D("8000.0000"), 8, 4
    )
    lines = outputs.order_line_rows(processed).where("so_number = 'BH26.0002'").orderBy("position").collect()
    assert [tuple(r)[1:5] for r in lines] == [(1, "BH26.0002", 1, "N1"), (2, "BH26.0002", 2, "N1"), (3, "BH26.0002", 3, "N2"), (4, "BH26.0002", 4, "P1")]
    assert tuple(lines[0])[5:] == ("Xe", "Chiếc", D(2), D(1000), D(2000))


def test_exports_with_quotes_and_line_breaks_read_back(spark, tmp_path):
    odd = 'Xe "24"\nđỏ, mới\\'  # made up: a product name that CSV must quote
    mail = {"x": message("x", document("BH26.0001", [line(1, "P1", name=odd), line(2, "P2", name="")]))}
    routed = run.process_mailbox(listing(spark, mail), listing(spark, {}, "pdf"), None, CFG)
    run.export_outputs(routed, str(tmp_path))
    for name, rows in (("order_line", outputs.order_line_rows), ("sales_order", outputs.sales_order_rows), ("email_log", outputs.email_log_rows)):
        back = read_csv(spark, name, f"{tmp_path}/{name}")
        kept = rows(routed).select(*back.columns)
        assert [tuple(v or None for v in r) for r in back.collect()] == [tuple(v or None for v in r) for r in kept.collect()], name


# ------------------------------------------------------------------ the load


def batch(spark, mail, minutes=None):
    masters = load_masters(*masters_tables(spark))
    return run.process_mailbox(listing(spark, mail, minutes=minutes), listing(spark, {}, "pdf"), masters, CFG)


def stored_order(i, number, day=dt.date(2026, 3, 1)):
    return (i, number, None, None, day, "KH1", D(2000), 2, 1, day.year, (day.month + 2) // 3, day.month)


LOAD = {
    "a": message("a", document("BH26.0101", [line(1, "P1"), line(2, " Z2 ", name="Mới")], tax="5000000005", name="CỬA HÀNG NĂM")),
    "b": message("b", document("BH26.0101", [line(1, "P1")])),                                    # the number again
    "c": message("c", document("BH26.0102", [line(1, "Z1"), line(2, "Z2", name="Khác")], tax="4000000004")),
    "d": message("d", document("BH26.0103", [line(1, "P2", quantity="1,5", total="1.500")], tax="1000000003")),  # of two dealers
    "e": message("e", document("BH26.0104", [line(1, "P1")])),                                    # stored with its line
    "f": message("f", document("BH26.0105", [line(1, "P1")])),                                    # stored without lines
    "g": message("g", document("BH26.0106", [line(1, "P1")], date="28/02/2026", tax="4000000004")),
    "h": message("h", None, message_id="a"),                                                      # the message id again
    "i": message("i", None, message_id="old", sender=""),
}


def loaded(wh, spark, table, *columns):
    return sorted((tuple(r) for r in wh.read(spark, table).select(*columns).collect()), key=repr)


def test_load_by_hand(spark, tmp_path):
    orders = [stored_order(40, "BH26.0104"), stored_order(41, "BH26.0105")]
    lines = [(70, 40, "BH26.0104", "P1", D(2), D(1000), D(2000))]
    logs = [(9, "old@x.example", None, dt.datetime(2026, 3, 1), None, None, "OK", None, dt.datetime(2026, 3, 1))]
    wh = Warehouse.create(str(tmp_path / "wh"), warehouse_tables(spark, orders, lines, logs))
    stats = load.load_warehouse(spark, batch(spark, LOAD), wh, CFG).first()
    assert tuple(stats) == (2, 2, 4, 7, 7, 7, 3)
    assert loaded(wh, spark, "customer", "customer_code", "tax_code", "customer_name")[:3] == [
        ("KH-NEW-00007", "1000000007", "CŨ"), ("KH-NEW-00008", "4000000004", "CỬA HÀNG AN"), ("KH-NEW-00009", "5000000005", "CỬA HÀNG NĂM")
    ]
    assert loaded(wh, spark, "product", "product_code", "product_name", "is_active")[2:] == [("Z1", "Xe", False), ("Z2", "Mới", False)]
    assert loaded(wh, spark, "sales_order", "order_id", "so_number", "customer_code", "total_quantity", "fiscal_month")[2:] == [
        (42, "BH26.0101", "KH-NEW-00009", 4, 3), (43, "BH26.0102", "KH-NEW-00008", 4, 3),
        (44, "BH26.0103", "KH2", 1, 3), (45, "BH26.0106", "KH-NEW-00008", 2, 2),
    ]
    assert loaded(wh, spark, "order_line", "line_id", "order_id", "product_code") == [
        (70, 40, "P1"), (71, 42, "P1"), (72, 42, "Z2"), (73, 43, "Z1"), (74, 43, "Z2"), (75, 44, "P2"), (76, 45, "P1"), (77, 41, "P1")
    ]
    assert dict(loaded(wh, spark, "email_log", "log_id", "message_id")) == {
        9: "old@x.example", **{10 + i: f"{c}@x.example" for i, c in enumerate("abcdefg")}
    }
    facts = wh.facts(spark).where("line_id = 71").first()
    assert (facts["customer_name"], facts["group_name"], facts["region"], facts["week_of_year"]) == ("CỬA HÀNG NĂM", "Nhóm một", None, 10)


def test_touched_months_are_refreshed_even_after_a_stop(spark, tmp_path):
    january = dt.date(2026, 1, 9)
    orders, lines = [stored_order(1, "SO1", january)], [(1, 1, "SO1", "P1", D(2), D(1000), D(2000))]
    wh = Warehouse.create(str(tmp_path / "wh"), warehouse_tables(spark, orders, lines))
    load.refresh_fact_month(spark, wh, 2026, 1)
    before = sorted(p.name for p in (tmp_path / "wh/fact_sales/fiscal_year=2026/fiscal_month=1").iterdir())
    mail = batch(spark, LOAD)
    load.load_and_refresh_touched_months(spark, mail, wh, CFG, stop_after="order_line")
    assert wh.facts(spark).count() == 1
    assert load.load_and_refresh_touched_months(spark, mail, wh, CFG).count() == 0
    months = {r["fiscal_month"]: r["count"] for r in wh.facts(spark).groupBy("fiscal_month").count().collect()}
    assert months == {1: 1, 2: 1, 3: 7}
    assert sorted(p.name for p in (tmp_path / "wh/fact_sales/fiscal_year=2026/fiscal_month=1").iterdir()) == before
    fresh = Warehouse.create(str(tmp_path / "fresh"), warehouse_tables(spark, orders, lines))
    found = {tuple(r) for r in load.load_and_refresh_touched_months(spark, mail, fresh, CFG).collect()}
    assert found == {(2026, 2, 1, 1, D("2000.00")), (2026, 3, 5, 7, D("13500.00"))}
    for year, month in ((2026, 2), (2026, 3)):
        rebuilt = load.build_month_facts(spark, fresh, year, month).drop("fiscal_year", "fiscal_month")
        kept = fresh.facts(spark).where((F.col("fiscal_year") == year) & (F.col("fiscal_month") == month)).select(*rebuilt.columns)
        assert rebuilt.exceptAll(kept).count() == kept.exceptAll(rebuilt).count() == 0


def test_orders_without_a_tax_code_wait_until_they_are_mended(spark, tmp_path):
    mail = {
        "a": message("a", document("BH26.0201", [line(1, "P1")])),
        "b": message("b", document("BH26.0202", [line(1, "Z1")], tax=None)),
        "c": message("c", document("BH26.0202", [line(1, "P1")])),  # the same number with a code comes second
    }
    wh = Warehouse.create(str(tmp_path / "wh"), warehouse_tables(spark))
    first = by_file(load.load_with_rejects(spark, batch(spark, mail), wh, CFG).collect())
    assert {k: (r["loaded"], r["customer_code"]) for k, r in first.items()} == {"a": (True, "KH1"), "b": (False, None)}
    assert loaded(wh, spark, "sales_order", "so_number") == [("BH26.0201",)] and wh.read(spark, "email_log").count() == 3
    assert wh.read(spark, "product").count() == 2
    again = by_file(load.load_with_rejects(spark, batch(spark, mail), wh, CFG).collect())
    assert {k: r["loaded"] for k, r in again.items()} == {"b": False}
    load.mend_rejects(wh, spark.createDataFrame([("file:/m/b.eml", "1000000003")], "source_path string, customer_tax_code string"))
    later = {"z": message("z", document("BH26.0203", [line(1, "P1")]))}  # the rejected email has left the mailbox
    mended = by_file(load.load_with_rejects(spark, batch(spark, later), wh, CFG).collect())
    assert {k: (r["loaded"], r["customer_code"]) for k, r in mended.items()} == {"b": (True, "KH2"), "z": (True, "KH1")}
    assert loaded(wh, spark, "order_line", "so_number", "product_code") == [("BH26.0201", "P1"), ("BH26.0202", "Z1"), ("BH26.0203", "P1")]


def test_a_stream_keeps_the_file_that_arrived_first(spark, tmp_path):
    from orderlake.streaming import ingest
    from orderlake.streaming.jobs import archive_in_order

    mail = {
        "a": message("same", document("BH26.0301", [line(1, "P1")])), "b": message("same", document("BH26.0302", [line(1, "P2")])),
        "c": message("other", document("BH26.0302", [line(1, "P1")])),
    }
    archive_in_order(listing(spark, mail, minutes={"a": 9, "b": 1, "c": 5}), str(tmp_path / "archive"))
    wh = Warehouse.create(str(tmp_path / "wh"), warehouse_tables(spark))
    stream = ingest.archived_stream(spark, str(tmp_path / "archive"), files_per_batch=2)
    ingest.stream_mailbox_ingest(spark, stream, listing(spark, {}, "pdf"), load_masters(*masters_tables(spark)), wh, CFG, str(tmp_path / "state"))
    assert loaded(wh, spark, "email_log", "message_id", "so_number") == [("other@x.example", "BH26.0302"), ("same@x.example", "BH26.0302")]
    assert ("BH26.0302", "P2") in loaded(wh, spark, "order_line", "so_number", "product_code")


def test_the_archive_reads_each_email_once(spark, tmp_path):
    from orderlake.streaming.jobs import archive_in_order

    read = spark.sparkContext.accumulator(0)

    def content(i):
        read.add(1)
        return bytearray(str(i).encode())

    emails = spark.range(200).select(
        F.concat(F.lit("file:/m/"), F.col("id"), F.lit(".eml")).alias("path"), F.timestamp_seconds(F.col("id") * 60).alias("modificationTime"),
        F.lit(3).cast("bigint").alias("length"), F.udf(content, "binary")("id").alias("content"),
    )
    archive_in_order(emails, str(tmp_path / "archive"))
    assert read.value == 200
    assert spark.read.parquet(str(tmp_path / "archive")).select("path").distinct().count() == 200

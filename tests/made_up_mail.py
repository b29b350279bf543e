"""A small mailbox made up for the tests: messages with order documents, masters and a warehouse."""

import datetime as dt
import json
from email.message import EmailMessage

from orderlake.sources.mailbox import LISTING_DDL

HEAD = ["STT", "Mã hàng", "Tên hàng", "ĐVT", "Số lượng", "Đơn giá", "Thành tiền"]
CUSTOMER = "customer_code string, customer_name string, tax_code string, address string, province_id int"
PRODUCT = "product_code string, product_name string, line_id int, color string, unit string, is_active boolean"
ORDER = (
    "order_id bigint, so_number string, invoice_symbol string, invoice_number string, order_date date, customer_code string, "
    "total_amount decimal(15,2), total_quantity int, line_count int, fiscal_year int, fiscal_quarter int, fiscal_month int"
)
LINE = (
    "line_id bigint, order_id bigint, so_number string, product_code string, quantity decimal(10,2), "
    "unit_price decimal(15,2), line_total decimal(15,2)"
)
LOG = (
    "log_id bigint, message_id string, from_address string, received_at timestamp, attachment_name string, so_number string, "
    "processing_status string, error_message string, processed_at timestamp"
)


def line(no, code, quantity="2", price="1.000", total="2.000", name="Xe", unit="Chiếc"):
    return [str(no), code, name, unit, quantity, price, total]


def document(so, lines, date="05/03/2026", tax="1000000001", name="CỬA HÀNG AN"):
    """An order document; None leaves a field out of its text."""
    text = ["CÔNG TY CỔ PHẦN XE ĐẠP KIM LƯU", "MST: 9990000001"]
    text += [f"Số: {so}"] if so else []
    text += [f"Ngày: {date}"] if date else []
    text += [f"Đại lý: {name} MST: {tax}" if tax else f"Đại lý: {name}", "Địa chỉ: Số 1, Đường Hai"]
    return json.dumps({"pages": ["\n".join(text)], "tables": [[HEAD, *lines]]}).encode()


def message(name, attached=None, file_name="order.pdf", kind="pdf", body="", sender="an@dealer.example", message_id=None):
    mail = EmailMessage()
    mail["From"], mail["Subject"], mail["Date"] = sender, "Order", "Thu, 05 Mar 2026 09:00:00 +0700"
    mail["Message-ID"] = f"<{message_id or name}@x.example>"
    mail.set_content(body)
    if attached is not None:
        mail.add_attachment(attached, maintype="application", subtype=kind, filename=file_name)
    return mail.as_bytes()


def listing(spark, files, extension="eml", minutes=None):
    """``files`` by name; ``minutes`` gives the time of some, in minutes after the first."""
    start = dt.datetime(2026, 3, 6)
    rows = [
        (f"file:/m/{name}.{extension}", start + dt.timedelta(minutes=(minutes or {}).get(name, 0)), len(content), bytearray(content))
        for name, content in files.items()
    ]
    return spark.createDataFrame(rows, LISTING_DDL)


def masters_tables(spark):
    customers = [
        ("KH1", "CỬA HÀNG AN", "1000000001", "Số 1", 1), ("KH3", "CỬA HÀNG BA", "1000000003", None, None),
        ("KH2", "CỬA HÀNG BA", "1000000003", None, 1), ("KH-NEW-00007", "CŨ", "1000000007", None, None),
    ]
    products = [("P1", "Xe một", 1, "đỏ", "Chiếc", True), ("P2", "Xe hai", None, None, "Chiếc", True)]
    return spark.createDataFrame(customers, CUSTOMER), spark.createDataFrame(products, PRODUCT)


def warehouse_tables(spark, orders=(), lines=(), logs=()):
    customers, products = masters_tables(spark)
    return {
        "customer": customers,
        "product": products,
        "product_line": spark.createDataFrame([(1, "Dòng một", "G1")], "line_id int, line_name string, group_code string"),
        "product_group": spark.createDataFrame([("G1", "Nhóm một")], "group_code string, group_name string"),
        "province": spark.createDataFrame([(1, "Tỉnh Một", "Nam")], "province_id int, province_name string, region string"),
        "sales_order": spark.createDataFrame(list(orders), ORDER),
        "order_line": spark.createDataFrame(list(lines), LINE),
        "email_log": spark.createDataFrame(list(logs), LOG),
    }

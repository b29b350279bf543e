"""Hand-written cases for the column rules: body fields, names, amounts, line checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.functions.amounts import parse_amount
from orderlake.operators import extract as X

# Made-up dealer names, codes and addresses for the tests.
BODIES = [
    ("layout A", "Kính gửi,\n  Khách hàng : CÔNG TY MẪU A\n  MST : 100000001\n  Địa chỉ : 1  Phố Mẫu\n",
     "CÔNG TY MẪU A", "100000001", "1 Phố Mẫu", None),
    ("layout B", "Thông tin đại lý:\n  Tên : CÔNG TY MẪU B\n  MST : 100000002\n  Tel : 0000000002\n",
     "CÔNG TY MẪU B", "100000002", None, "0000000002"),
    ("layout C", "  Đại lý : CÔNG TY MẪU C\n  MST : 100000003\n  Liên hệ : 0000 000 003\n",
     "CÔNG TY MẪU C", "100000003", None, "0000 000 003"),
    ("upper case, wide colon", "ĐƠN VỊ：CỬA HÀNG D\nmst：0100000004-001\n", "CỬA HÀNG D", "0100000004", None, None),
    ("priority", "Tên : X\nKhách hàng : Y\n", "Y", None, None, None),
    ("leftover prefix", "Đại lý:\n  Tên : E\n", "E", None, None, None),
    ("empty label", "Khách hàng :\nMST : 100000005\n", "MST : 100000005", "100000005", None, None),
    ("short tax code", "MST : 1234567\n", None, None, None, None),
    ("crlf", "Khách hàng : CÔNG TY F\r\nĐịa chỉ : 2 Phố\r\n", "CÔNG TY F", None, "2 Phố", None),
    ("empty", "", None, None, None, None),
]


def test_body_fields(spark):
    df = spark.createDataFrame([(b[0], b[1]) for b in BODIES], "case string, body string")
    got = {
        r["case"]: (r["n"], r["t"], r["a"], r["p"])
        for r in df.select(
            "case",
            X.body_name(F.col("body")).alias("n"),
            X.body_tax_code(F.col("body")).alias("t"),
            X.body_address(F.col("body")).alias("a"),
            X.body_phone(F.col("body")).alias("p"),
        ).collect()
    }
    for case, _, name, tax, address, phone in BODIES:
        assert got[case] == (name, tax, address, phone), case


@pytest.mark.parametrize(
    "cell,value",
    [("1.898.148", Decimal("1898148")), ("1.898.148,50", Decimal("1898148.5")), ("1,5", Decimal("1.5")),
     ("1.5", Decimal("15")), ("-2.000", Decimal("-2000")), (" 12 ", Decimal("12")),
     ("1,2,3", None), ("abc", None), ("1 000", None), ("", None), ("  ", None), (None, None),
     ("١٢", None), ("1e5", None), ("123456789012345", None)],
)
def test_amounts(spark, cell, value):
    got = spark.createDataFrame([(cell,)], "c string").select(parse_amount(F.col("c")).alias("v")).first()["v"]
    assert (got is None and value is None) or got == value


LINES = [
    (2, 1000, 2010, False, False, False),
    (2, 1000, 2011, True, False, False),
    (100, 1000000, 100001000, False, False, False),
    (100, 1000000, 100001001, True, False, False),
    (1, 1000, "1010.5", False, False, False),
    (0, 1000, 0, False, True, False),
    (1, 0, 0, False, False, False),
    (1, -5, -5, False, False, True),
]


def test_document_rules(spark):
    cfg = PipelineConfig()
    # Made-up document text: an unlabelled date before the labelled one, the seller's
    # code first, a two-line address and a seller header line.
    text = ("CÔNG TY CỔ PHẦN XE ĐẠP KIM LƯU\nMST: 9990000001\nSố: BH26.09351\n01/01/2026\n"
            "Ngày: 15/03/2026\nCÔNG TY TNHH MẪU G\nMST: 1234567890-001\nĐịa chỉ: Số 1,\n  Phố  Mẫu\nSTT Mã hàng")
    r = spark.createDataFrame([(text, "x_y")], "t string, stem string").select(
        X.order_number(F.col("t"), F.col("stem")).alias("so"),
        X.order_date(X.order_date_text(F.col("t"))).alias("d"),
        X.doc_name(F.col("t"), cfg).alias("n"),
        X.doc_tax_code(F.col("t"), cfg).alias("tax"),
        X.doc_address(F.col("t")).alias("a"),
        X.order_date(F.lit("31/02/2026")).alias("bad"),
        X.order_date(F.lit("01/01/0000")).alias("zero"),
        X.order_number(F.lit("no number"), F.lit("BH26_0935 (2)")).alias("hint"),
    ).first()
    assert r["so"] == "BH26.0935"
    assert str(r["d"]) == "2026-03-15"
    assert r["n"] == "CÔNG TY TNHH MẪU G"
    assert r["tax"] == "1234567890"
    assert r["a"] == "Số 1, Phố Mẫu"
    assert r["bad"] is None and r["zero"] is None
    assert r["hint"] == "BH26.0935 (2)"


def test_order_lines_and_totals(spark):
    cfg = PipelineConfig()
    header = ["STT", "Mã hàng", "Tên hàng", "ĐVT", "Số lượng", "Đơn giá", "Thành tiền"]
    tables = [
        [["x"] * 6, ["1", "A", "n", "", "1", "2", "2"]],          # six-column table: not a line table
        [header, ["1", " A1 ", "Xe", None, "1,5", "1.000", "1.500"], ["", "Tổng", None, None, "3", None, "9"]],
        [["2", "B", "Xe B", "Bộ", "1,5", "2.000", "3.000"]],       # continuation without header: dropped
        [header, ["3", "C", None, "Chiếc", "2", "1.000,50", "2.001"]],
    ]
    df = spark.createDataFrame([(tables,)], "tables array<array<array<string>>>")
    lines = X.order_lines(F.col("tables"), cfg)
    r = df.select(lines.alias("l"), X.total_quantity(lines).alias("q"), X.total_amount(lines).alias("a")).first()
    got = [(x["position"], x["line_no"], x["product_code"], x["product_name"], x["unit"], x["quantity"]) for x in r["l"]]
    assert got == [(1, 1, "A1", "Xe", "Chiếc", Decimal("1.5")), (2, 3, "C", "", "Chiếc", Decimal("2"))]
    assert r["q"] == 3 and r["a"] == Decimal("3501")

"""Checks of new orders against plain versions that compare everything, on small made-up rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.operators import extract, order_history, printed_pages, typing_errors
from orderlake.plans import order_checks

DAY = dt.date(2026, 3, 10)


def edits(a, b):
    """The fewest characters to put in, leave out or change between two texts."""
    if not a or not b:
        return len(a) + len(b)
    return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))


def test_typing_errors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    codes = lambda n: ["".join(rng.choice(list("012"), rng.integers(0, 6))) for _ in range(n)]
    asked, known = codes(60) + ["99-1", None, "ã1"], codes(60) + ["991", "99-12", None, "1", "ab"]
    table = lambda values: spark.createDataFrame([(v,) for v in values], "code string")
    found = typing_errors.one_error_apart(table(asked), table(known)).collect()
    wanted = {(a, b, edits(a, b)) for a in asked for b in known if a is not None and b is not None and edits(a, b) <= 1}
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_repeated_orders_equal_a_full_comparison(spark):
    rng = np.random.default_rng(8)
    pool = [(f"P{i}", Decimal(int(q))) for i in range(12) for q in (1, 2)]
    basket = lambda: [pool[i] for i in rng.choice(len(pool), rng.integers(1, 7), replace=False)]
    order = lambda name: (name, f"K{rng.integers(0, 3)}", DAY + dt.timedelta(int(rng.integers(-50, 50))), basket())
    new, stored = [order(f"N{i}") for i in range(40)], [order(f"S{i}") + (i,) for i in range(120)]
    # A resend with one changed line of four, and orders that can match nothing.
    lines = pool[:4]
    new += [("R1", "K9", DAY, lines), ("X1", None, DAY, lines), ("X2", "K9", DAY, [])]
    stored += [("R0", "K9", DAY - dt.timedelta(30), lines[:3] + [pool[9]], 900), ("R9", "K9", DAY - dt.timedelta(31), lines, 901)]
    ddl = "so_number string, customer_code string, order_date date, lines array<struct<product_code:string,quantity:decimal(10,2)>>"
    found = order_history.repeated_orders(spark.createDataFrame(new, ddl), spark.createDataFrame(stored, ddl + ", order_id bigint"))
    wanted = set()
    for a in new:
        for b in [n + (None,) for n in new if n[0] != a[0]] + stored:
            both, either = len(set(a[3]) & set(b[3])), len(set(a[3]) | set(b[3]))
            if a[1] and a[1] == b[1] and abs((a[2] - b[2]).days) <= 30 and both and 5 * both >= 3 * either:
                wanted.add((a[0], b[0], b[4], both / either))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    assert ("R1", "R0", 900, 0.6) in wanted and not any(r[1] == "R9" for r in rows)


def test_prices_equal_a_full_comparison(spark):
    rng = np.random.default_rng(6)
    line = lambda: (f"P{rng.integers(0, 3)}", DAY + dt.timedelta(int(rng.integers(-45, 45))), Decimal(int(rng.choice([100, 105, 110, 111, 140]))))
    new, stored = [line() for _ in range(50)], [line() for _ in range(150)]
    # A lasting rise of price, and one mistyped price.
    stored += [("R", DAY - dt.timedelta(40 + i), Decimal(100)) for i in range(9)]
    new += [("R", DAY, Decimal(200))] * 3 + [("R", DAY, Decimal(2000)), ("once", DAY, Decimal(7))]
    ddl = "product_code string, order_date date, unit_price decimal(15,2)"
    found = order_history.price_check(spark.createDataFrame(new, ddl), spark.createDataFrame(stored, ddl))
    wanted = Counter()
    for code, day, price in new:
        near = Counter(p for c, d, p in new + stored if c == code and abs((d - day).days) <= 30)
        usual = min(near, key=lambda p: (-near[p], p))
        wanted[code, day, price, usual, sum(near.values()), 10 * abs(price - usual) > usual] += 1
    assert Counter(tuple(r[c] for c in ("product_code", "order_date", "unit_price", "usual_price", "lines_compared", "unusual")) for r in found.collect()) == wanted
    assert {k[2] for k in wanted if k[0] == "R" and k[5]} == {Decimal(2000)}


def test_previous_outcome_equals_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2026, 3, 1)
    moment = lambda: start + dt.timedelta(hours=int(rng.integers(0, 240)) // 3 * 3)
    who = ["a@x.example", " A@X.example ", "b@x.example", "", None, "c@x.example"]
    emails = [(f"e{i}", who[rng.integers(0, 6)], moment()) for i in range(80)]
    log = [(i, f"m{i}", who[rng.integers(0, 5)], moment(), "OK" if i % 2 else "PARSE_ERROR") for i in range(120)]
    found = order_history.previous_outcomes(
        spark.createDataFrame(emails, "message_id string, from_address string, received_at timestamp"),
        spark.createDataFrame(log, "log_id bigint, message_id string, from_address string, received_at timestamp, processing_status string"),
    ).collect()
    wanted = {}
    for name, sender, when in emails:
        key = (sender or "").strip().lower()
        earlier = [(t, i, m, s) for i, m, f, t, s in log if key and (f or "").strip().lower() == key and t < when]
        last = max(earlier, default=None)
        wanted[name] = (last[2], last[3], last[0]) if last else (None, None, None)
    assert len(found) == len(emails)
    assert {r["message_id"]: (r["previous_message_id"], r["previous_status"], r["previous_received_at"]) for r in found} == wanted


def test_lapsed_dealers_by_hand(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    # A orders every 2 days and has been silent for 7; B every 10; C once; D has gaps of 1 and 4.
    days = {"A": [0, 2, 4, 6, 6], "B": [3, 13], "C": [1], "D": [8, 9, 13]}
    orders = [(100 * i + j, code, day(n)) for i, (code, given) in enumerate(days.items()) for j, n in enumerate(given)]
    lines = [(0, Decimal("1.50")), (4, Decimal("2.00")), (200, Decimal("9.00")), (None, Decimal("5.00"))]
    found = order_history.lapsed_dealers(
        spark.createDataFrame(orders, "order_id bigint, customer_code string, order_date date"),
        spark.createDataFrame(lines, "order_id bigint, line_total decimal(15,2)"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("A", day(6), 2.0, 7, True, Decimal("3.50")), ("B", day(13), 10.0, 0, False, Decimal("0.00")),
        ("C", day(1), None, 12, False, Decimal("9.00")), ("D", day(13), 2.5, 0, False, Decimal("0.00")),
    }


def test_continuation_lines_by_hand(spark):
    head = ["STT", "Mã hàng", "Tên", "ĐVT", "SL", "Giá", "Tiền"]
    line = lambda no, amount="1.000": [no, f" C{no} ", "Xe", None, "2", amount, "x"]
    tables = [
        [line("1")],                                        # before any line table
        [head, line("2")],                                  # a line table
        [line("3"), ["", "", "Tổng", "", "", "", "9"], line("4")],  # goes on, with a totals row inside
        [["Ghi chú"], line("5")],                           # starts with something else
        [head, line("6")],
        [line("7", "?")],
        [],
    ]
    docs = spark.createDataFrame(
        [("a", "BH1", tables), ("b", "BH2", [[line("1")]]), ("c", "BH3", None)], "source_path string, so_number string, tables array<array<array<string>>>"
    )
    found = extract.continuation_lines(docs, PipelineConfig()).orderBy("table_index", "row_index").collect()
    assert [tuple(r)[:6] for r in found] == [("a", 2, 0, "BH1", 3, "C3"), ("a", 2, 2, "BH1", 4, "C4"), ("a", 5, 0, "BH1", 7, "C7")]
    assert [(r["unit"], r["quantity"], r["unit_price"], r["line_total"]) for r in found][1:] == [
        ("Chiếc", Decimal(2), Decimal(1000), None), ("Chiếc", Decimal(2), None, None)
    ]


def made_up_letters(rng, characters):
    """Letters of random dots, each far from the others; the space has none."""
    dots = rng.integers(1, 128, (len(characters), 16))
    dots[0] = 0
    return printed_pages.Letters(list(characters), dots.tolist()), dict(zip(characters, dots))


def printed(text, letters, left, top, rng, stray):
    lines = text.split("\n")
    page = np.zeros((top + 16 * len(lines) + 9, left + 7 * max(map(len, lines)) + 5), dtype=np.uint8)
    for i, line in enumerate(lines):
        for j, c in enumerate(line):
            cell = (letters[c][:, None] >> np.arange(6, -1, -1)) & 1
            page[top + 16 * i : top + 16 * i + 16, left + 7 * j : left + 7 * j + 7] = cell
    for _ in range(stray):
        page[rng.integers(0, page.shape[0]), rng.integers(0, page.shape[1])] ^= 1
    return b"P4\n# made up\n%d %d\n" % (page.shape[1], page.shape[0]) + np.packbits(page, axis=1).tobytes()


@pytest.mark.parametrize("left, top, stray", [(0, 0, 0), (31, 10, 25), (6, 15, 10), (14, 32, 40)])
def test_printed_pages_are_read_whole(left, top, stray):
    rng = np.random.default_rng(left)
    letters, dots = made_up_letters(rng, " ABCDEĐạ:19")
    text = "ABC: 19\n\n  Đạ  CA\nE"
    assert printed_pages.read_page(printed(text, dots, left, top, rng, stray), letters)[0] == text


def test_damaged_bitmaps_have_no_text():
    letters, dots = made_up_letters(np.random.default_rng(0), " AB")
    whole = printed("AB", dots, 3, 3, np.random.default_rng(0), 0)
    for content in (None, b"", b"P5\n3 3\n111", whole[:-40], b"P4\n0 0\n"):
        assert printed_pages.read_page(content, letters) == (None, None)


def test_names_read_from_pages_equal_sound_documents(spark, data_root):
    from orderlake.plans import mailbox_jobs
    from orderlake.plans.tables import TableFolder

    folder = f"{data_root}/sf0.01"
    t = TableFolder(spark, folder)
    orders = mailbox_jobs.processed_frame(spark, folder).where("parsed").select("stem", "doc_name")
    found = order_checks.printed_names(orders, t.read_listing("page_images"), t.read("print_glyphs"), PipelineConfig())
    sound = found.where(F.col("stray_dots").isNotNull() & ~F.col("doc_name").rlike("■|Cn PH")).collect()
    assert sound and all(r["printed_name"] == r["doc_name"] for r in sound)

"""Field extraction from document text, tables and email bodies, as column expressions.

Every function here returns a Column (or adds columns) and runs inside the JVM;
array work uses higher-order functions over the row's own arrays, so parsing an
order never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.functions import patterns as P
from orderlake.functions.amounts import AMOUNT_TYPE, parse_amount
from orderlake.functions.text import clean, matched_group, non_blank, strip

TOTAL_TYPE = "decimal(28,4)"

LINE_STRUCT = (
    "struct<position:int,line_no:int,product_code:string,product_name:string,unit:string,"
    "quantity:decimal(18,4),unit_price:decimal(18,4),line_total:decimal(18,4)>"
)


# ---------------------------------------------------------------- document header


def order_number(text: Column, stem: Column) -> Column:
    """First BHnn.nnnn in the text; else the stem with its first '_' as '.', when the
    stem starts with 'BH' and holds '_'; else null."""
    from_text = F.nullif(F.regexp_extract(text, P.ORDER_NUMBER, 1), F.lit(""))
    from_stem = F.when(
        stem.startswith("BH") & stem.contains("_"), F.regexp_replace(stem, r"^([^_]*)_", "$1.")
    )
    return F.coalesce(from_text, from_stem)


def order_date_text(text: Column) -> Column:
    """The date candidate: the first labelled date, else the first date anywhere."""
    labelled = F.nullif(F.regexp_extract(text, P.DATE_LABELLED, 1), F.lit(""))
    anywhere = F.nullif(F.regexp_extract(text, P.DATE_ANY, 1), F.lit(""))
    return F.coalesce(labelled, anywhere)


def order_date(candidate: Column) -> Column:
    """The candidate as a date; impossible dates (31/02, year 0000) give null."""
    parsed = F.try_to_date(candidate, "dd/MM/yyyy")
    return F.when(F.year(parsed) >= 1, parsed)


def doc_name(text: Column, cfg: PipelineConfig) -> Column:
    """Dealer name: the 'Đại lý' label, else the first business-name line that is not the
    seller's own header line, else 'UNKNOWN'."""
    labelled = strip(matched_group(text, P.DOC_NAME))
    short = cfg.seller.short_name.upper()
    lines = F.transform(F.split(text, P.LINE_BREAK), strip)

    def starts(line: Column) -> Column:
        cond = line.startswith(P.DOC_NAME_PREFIXES[0])
        for prefix in P.DOC_NAME_PREFIXES[1:]:
            cond = cond | line.startswith(prefix)
        return cond

    candidates = F.filter(lines, lambda l: starts(l) & ~F.upper(l).contains(short))
    return F.coalesce(labelled, F.get(candidates, 0), F.lit("UNKNOWN"))


def doc_tax_code(text: Column, cfg: PipelineConfig) -> Column:
    """First 'MST' code in the document that is not the seller's own, else null."""
    codes = F.regexp_extract_all(text, F.lit(P.DOC_TAX), F.lit(1))
    return F.get(F.array_remove(codes, cfg.seller.tax_code), 0)


def doc_address(text: Column) -> Column:
    """The 'Địa chỉ' block, possibly over several lines, white space collapsed."""
    block = matched_group(text, P.DOC_ADDRESS)
    return F.trim(F.regexp_replace(block, P.WHITESPACE_RUN, " "))


# ---------------------------------------------------------------- document tables


def _cell(row: Column, i: int) -> Column:
    return F.get(row, i)


def _header_text(table: Column) -> Column:
    header = F.get(table, 0)
    return F.lower(F.array_join(F.transform(header, lambda c: F.coalesce(c, F.lit(""))), " "))


def is_line_table(table: Column) -> Column:
    """A table whose header row has 7+ cells mentioning 'stt' and 'mã hàng'."""
    header_size = F.coalesce(F.size(F.get(table, 0)), F.lit(0))
    text = _header_text(table)
    return (header_size >= 7) & text.contains("stt") & text.contains("mã hàng")


def line_tables(tables: Column) -> Column:
    return F.filter(F.coalesce(tables, F.array().cast("array<array<array<string>>>")), is_line_table)


def _body_rows(table: Column) -> Column:
    return F.slice(table, 2, F.greatest(F.size(table) - 1, F.lit(0)))


def is_line_row(row: Column) -> Column:
    """A body row with 7+ cells whose stripped first cell is all digits (not a totals row)."""
    size_ok = F.coalesce(F.size(row), F.lit(0)) >= 7
    return size_ok & F.coalesce(strip(F.coalesce(_cell(row, 0), F.lit(""))).rlike(P.ALL_DIGITS), F.lit(False))


def line_rows(tables: Column) -> Column:
    """All line rows of the line tables, in table then row order."""
    return F.filter(F.flatten(F.transform(line_tables(tables), _body_rows)), is_line_row)


def line_fields(row: Column, cfg: PipelineConfig) -> list[Column]:
    """The fields of an order line by the position of their cells."""
    unit = F.coalesce(F.nullif(strip(F.coalesce(_cell(row, 3), F.lit(""))), F.lit("")), F.lit(cfg.default_unit))
    return [
        strip(_cell(row, 0)).try_cast("int").alias("line_no"),
        strip(F.coalesce(_cell(row, 1), F.lit(""))).alias("product_code"),
        strip(F.coalesce(_cell(row, 2), F.lit(""))).alias("product_name"),
        unit.alias("unit"),
        parse_amount(_cell(row, 4)).alias("quantity"),
        parse_amount(_cell(row, 5)).alias("unit_price"),
        parse_amount(_cell(row, 6)).alias("line_total"),
    ]


def order_lines(tables: Column, cfg: PipelineConfig) -> Column:
    """The parsed order lines (array of LINE_STRUCT); amounts that do not parse are null."""
    numbered = lambda row, i: F.struct((i + 1).cast("int").alias("position"), *line_fields(row, cfg))
    return F.transform(line_rows(tables), numbered)


def continuation_lines(parsed: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Order lines in tables that go on over the page without repeating their header.

    Such a table has no header row, comes after a line table of the same document and starts
    with a line. One row per line: source_path, table_index and row_index (from 0), so_number
    and the line's fields; amounts that do not parse are null. ``parsed`` has source_path,
    so_number and the document's tables.
    """
    first_table = F.array_position(F.transform("tables", is_line_table), F.lit(True))
    tables = parsed.withColumn("_first", first_table).where(F.col("_first") > 0)
    tables = tables.select("source_path", "so_number", "_first", F.posexplode("tables").alias("table_index", "_table"))
    goes_on = (F.col("table_index") >= F.col("_first")) & ~F.coalesce(is_line_table(F.col("_table")), F.lit(False))
    goes_on &= F.coalesce(is_line_row(F.get("_table", F.lit(0))), F.lit(False))
    rows = tables.where(goes_on).select("source_path", "table_index", "so_number", F.posexplode("_table").alias("row_index", "_row"))
    return rows.where(is_line_row(F.col("_row"))).select(
        "source_path", "table_index", "row_index", "so_number", *line_fields(F.col("_row"), cfg)
    )


def bad_line(lines: Column) -> Column:
    """The first line with a cell that did not parse, or null."""
    return F.get(
        F.filter(
            lines,
            lambda l: l.getField("line_no").isNull()
            | l.getField("quantity").isNull()
            | l.getField("unit_price").isNull()
            | l.getField("line_total").isNull(),
        ),
        0,
    )


# ---------------------------------------------------------------- totals


def total_amount(lines: Column) -> Column:
    zero = F.lit(0).cast(TOTAL_TYPE)
    return F.aggregate(lines, zero, lambda acc, l: (acc + l.getField("line_total")).cast(TOTAL_TYPE))


def total_quantity(lines: Column) -> Column:
    """Sum of quantities, each truncated toward zero first (1.5 + 1.5 gives 2)."""
    return F.aggregate(lines, F.lit(0).cast("bigint"), lambda acc, l: acc + l.getField("quantity").cast("bigint"))


# ---------------------------------------------------------------- email body


def body_name(body: Column) -> Column:
    """Dealer name from the body: labels tried by priority; the first non-blank capture."""
    captures = [F.regexp_extract(body, p, 1) for p in P.BODY_NAMES]
    chosen = F.coalesce(*[F.when(non_blank(c), c) for c in captures])
    cleaned = clean(chosen)
    return F.nullif(F.trim(F.regexp_replace(cleaned, P.NAME_PREFIX, "")), F.lit(""))


def body_tax_code(body: Column) -> Column:
    return F.nullif(F.regexp_extract(body, P.BODY_TAX, 1), F.lit(""))


def body_address(body: Column) -> Column:
    return clean(matched_group(body, P.BODY_ADDRESS))


def body_phone(body: Column) -> Column:
    return clean(matched_group(body, P.BODY_PHONE))


def first_non_empty(primary: Column, fallback: Column) -> Column:
    return F.when(F.coalesce(primary, F.lit("")) != "", primary).otherwise(fallback)


# ---------------------------------------------------------------- whole table steps


def with_document_fields(docs: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Add so_number, date_text, order_date, doc_name, doc_tax_code, doc_address and lines
    to rows with a decoded document (other rows get nulls)."""
    ok = F.col("doc_error").isNull() & F.col("text").isNotNull()
    text = F.col("text")
    out = docs
    out = out.withColumn("so_number", F.when(ok, order_number(text, F.col("stem"))))
    out = out.withColumn("date_text", F.when(ok, order_date_text(text)))
    out = out.withColumn("order_date", order_date(F.col("date_text")))
    out = out.withColumn("doc_name", F.when(ok, doc_name(text, cfg)))
    out = out.withColumn("doc_tax_code", F.when(ok, doc_tax_code(text, cfg)))
    out = out.withColumn("doc_address", F.when(ok, doc_address(text)))
    out = out.withColumn("lines", F.when(ok, order_lines(F.col("tables"), cfg)))
    return out


def with_body_fields(emails: DataFrame) -> DataFrame:
    body = F.col("body_text")
    ok = F.col("email_error").isNull()
    return (
        emails.withColumn("body_name", F.when(ok, body_name(body)))
        .withColumn("body_tax_code", F.when(ok, body_tax_code(body)))
        .withColumn("body_address", F.when(ok, body_address(body)))
        .withColumn("body_phone", F.when(ok, body_phone(body)))
    )


def with_merged_order(df: DataFrame) -> DataFrame:
    """Merge customer fields and add totals and the document-stage error."""
    src = F.col("doc_source")
    has_doc = src.isin("attachment", "sidecar")
    err = F.when(has_doc, document_error())
    return (
        df.withColumn("customer_name", first_non_empty(F.col("body_name"), F.col("doc_name")))
        .withColumn("customer_tax_code", first_non_empty(F.col("body_tax_code"), F.col("doc_tax_code")))
        .withColumn("customer_address", first_non_empty(F.col("body_address"), F.col("doc_address")))
        .withColumn("document_error", err)
        .withColumn("parsed", has_doc & err.isNull())
        .withColumn("total_amount", F.when(F.col("parsed"), total_amount(F.col("lines"))))
        .withColumn("total_quantity", F.when(F.col("parsed"), total_quantity(F.col("lines"))))
        .withColumn("line_count", F.when(F.col("parsed"), F.size(F.col("lines"))))
    )


def document_error() -> Column:
    """The first document-stage failure, in the order the checks run, or null."""
    bad = bad_line(F.col("lines"))
    return (
        F.when(F.col("doc_error").isNotNull(), F.concat(F.lit("undecodable document: "), F.col("doc_error")))
        .when(F.col("so_number").isNull(), F.lit("no order number (BHnn.nnnn) in the document"))
        .when(F.col("date_text").isNull(), F.lit("no order date (dd/mm/yyyy) in the document"))
        .when(F.col("order_date").isNull(), F.concat(F.lit("impossible order date: "), F.col("date_text")))
        .when(
            bad.isNotNull(),
            F.concat(F.lit("row "), F.coalesce(bad.getField("line_no").cast("string"), F.lit("?")),
                     F.lit(" has a cell that is not a number")),
        )
        .when(F.coalesce(F.size(F.col("lines")), F.lit(0)) == 0, F.lit("the document has no order lines"))
    )

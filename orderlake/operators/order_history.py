"""New orders held against earlier ones: repeats under another number and unusual prices.

Both look at orders of a few weeks around a new one. Dates fall into periods of that length,
so a new order meets only the periods before, around and after its own. Repeated orders must
share one of their rarer lines, and prices are counted per day before they meet, so neither a
large dealer nor a popular product brings all its orders into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _period(date: Column, days: int) -> Column:
    return F.floor(F.unix_date(date) / days).cast("int")


def _periods_near(date: Column, days: int) -> Column:
    """The periods that hold a date at most ``days`` away."""
    return F.sequence(_period(date, days) - 1, _period(date, days) + 1)


def near_in_time(history: DataFrame, recent: DataFrame, days: int) -> DataFrame:
    """The rows of ``history`` dated at most ``days`` before the first or after the last row of ``recent``."""
    first, last = recent.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return history.limit(0)
    return history.where(F.col("order_date").between(F.date_sub(F.lit(first), days), F.date_add(F.lit(last), days)))


def repeated_orders(new: DataFrame, stored: DataFrame, days: int = 30, least: Decimal = Decimal("0.6")) -> DataFrame:
    """so_number, other_so_number, other_order_id, similarity: new orders like another of the same dealer.

    Both tables have so_number, customer_code, order_date and ``lines``, an array of distinct
    (product_code, quantity); ``stored`` has order_id too. The similarity is the number of lines
    in both orders over the number in either. New orders are compared with each other as well,
    which gives a row each way. Orders without a customer or without lines match nothing.

    Two orders that are similar enough share one of the first lines of each, in any fixed order
    of all lines, so only those are looked up. Rare lines come first in that order.
    """
    columns = ["so_number", "customer_code", "order_date", "lines"]
    every = new.select(*columns, F.lit(None).cast("bigint").alias("order_id"), F.lit(True).alias("is_new")).unionByName(
        stored.select(*columns, "order_id", F.lit(False).alias("is_new"))
    ).where(F.col("customer_code").isNotNull() & (F.size("lines") > 0))

    exploded = every.select("*", F.explode("lines").alias("line"))
    counts = exploded.groupBy("line").agg(F.count("*").alias("n"))
    order = exploded.join(counts, "line").groupBy("so_number", "order_id", "is_new").agg(F.sort_array(F.collect_list(F.struct("n", "line"))).alias("by_rarity"))
    told = F.size("lines") - F.ceil(F.size("lines") * F.lit(least)).cast("int") + 1
    same = every["so_number"].eqNullSafe(order["so_number"]) & every["order_id"].eqNullSafe(order["order_id"]) & (every["is_new"] == order["is_new"])
    indexed = every.join(order, same).select(every["*"], F.explode(F.slice("by_rarity", F.lit(1), told)).alias("told")).withColumn("told", F.col("told.line"))

    a = indexed.where("is_new").withColumn("period", F.explode(_periods_near(F.col("order_date"), days))).alias("a")
    b = indexed.withColumn("period", _period(F.col("order_date"), days)).alias("b")
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("customer_code", "told", "period")]
    another = ~(F.col("b.is_new") & (F.col("a.so_number") == F.col("b.so_number")))
    close = F.abs(F.datediff("a.order_date", "b.order_date")) <= days
    both = F.size(F.array_intersect("a.lines", "b.lines"))
    either = F.size("a.lines") + F.size("b.lines") - both
    found = a.join(b, [*meet, another, close]).where(both >= F.lit(least) * either)
    return found.select(
        F.col("a.so_number").alias("so_number"), F.col("b.so_number").alias("other_so_number"),
        F.col("b.order_id").alias("other_order_id"), (both / either).alias("similarity"),
    ).distinct()


def price_check(new_lines: DataFrame, stored_lines: DataFrame, days: int = 30, tolerance: Decimal = Decimal("0.1")) -> DataFrame:
    """``new_lines`` with usual_price, lines_compared and unusual.

    Both tables have product_code, order_date and unit_price. A line is compared with all lines
    of its product at most ``days`` before or after it, itself included. The usual price is
    the one that most of them have, the lowest of several; a price is unusual where it is off by
    more than the ``tolerance`` share of it. A lasting change of price becomes usual by itself.
    """
    key = ["product_code", "order_date"]
    daily = new_lines.select(*key, "unit_price").unionByName(stored_lines.select(*key, "unit_price"))
    daily = daily.groupBy(*key, "unit_price").agg(F.count("*").alias("n")).withColumn("period", _period(F.col("order_date"), days))
    asked = new_lines.select(*key).distinct().withColumn("period", F.explode(_periods_near(F.col("order_date"), days)))
    near = asked.alias("a").join(
        daily.alias("d"),
        (F.col("a.product_code") == F.col("d.product_code")) & (F.col("a.period") == F.col("d.period"))
        & (F.abs(F.datediff("a.order_date", "d.order_date")) <= days),
    )
    by_price = near.groupBy("a.product_code", "a.order_date", "d.unit_price").agg(F.sum("d.n").alias("n"))
    usual = by_price.groupBy(*key).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "unit_price")).getField("unit_price").alias("usual_price"), F.sum("n").alias("lines_compared")
    )
    off = F.abs(F.col("unit_price") - F.col("usual_price")) > F.col("usual_price") * F.lit(tolerance)
    return new_lines.join(usual, key, "left").withColumn("unusual", off)


def compare_lines(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """missing_lines, extra_lines, amount_difference and same_lines of stored orders against their documents.

    ``documents`` has a row per document and stored order: source_path, so_number, order_id and
    ``lines``, an array with product_code, quantity, unit_price and line_total in stored form.
    ``stored`` has the same four columns and order_id. Lines are matched one to one whatever their
    order, so a line that stands twice needs two partners. Missing lines are those of the document
    that aren't stored, extra ones the reverse; the difference is the document's amount less the stored.
    """
    key, line = ["source_path", "so_number", "order_id"], ["product_code", "quantity", "unit_price", "line_total"]
    told = documents.select(*key, F.explode("lines").alias("l")).select(*key, *[F.col(f"l.{c}").alias(c) for c in line], F.lit(1).alias("n"))
    kept = documents.select(*key).join(stored.select("order_id", *line), "order_id").select(*key, *line, F.lit(-1).alias("n"))
    # Documents without any line keep their row.
    every = documents.select(*key, *[F.lit(None).alias(c) for c in line], F.lit(0).alias("n"))
    left_over = told.unionByName(kept).unionByName(every).groupBy(*key, *line).agg(F.sum("n").alias("n"))
    found = left_over.groupBy(*key).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_lines"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("extra_lines"),
        F.coalesce(F.sum(F.col("line_total") * F.col("n")), F.lit(0)).cast("decimal(25,2)").alias("amount_difference"),
    )
    return found.withColumn("same_lines", (F.col("missing_lines") == 0) & (F.col("extra_lines") == 0))


def lapsed_dealers(orders: DataFrame, lines: DataFrame, silence: int = 3) -> DataFrame:
    """customer_code, last_order_date, usual_gap, silent_days, lapsed, revenue for every dealer in ``orders``.

    usual_gap is the median number of days between a dealer's successive order days, null with
    a single one. A dealer has lapsed after more than ``silence`` such gaps without an order,
    counted to the latest order of anyone.
    """
    days = orders.select("customer_code", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_code").orderBy("order_date"))
    rhythm = days.withColumn("gap", F.datediff("order_date", before)).groupBy("customer_code").agg(
        F.max("order_date").alias("last_order_date"), F.median("gap").alias("usual_gap")
    )
    latest = orders.agg(F.max("order_date").alias("latest"))
    per_order = lines.groupBy("order_id").agg(F.sum("line_total").alias("revenue"))
    revenue = orders.select("order_id", "customer_code").join(per_order, "order_id").groupBy("customer_code").agg(F.sum("revenue").alias("revenue"))
    silent = F.datediff(F.lit(latest.first()["latest"]), "last_order_date")
    return rhythm.join(revenue, "customer_code", "left").select(
        "customer_code", "last_order_date", "usual_gap", silent.alias("silent_days"),
        F.coalesce(silent > silence * F.col("usual_gap"), F.lit(False)).alias("lapsed"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"),
    )


def previous_outcomes(emails: DataFrame, log: DataFrame) -> DataFrame:
    """``emails`` (from_address, received_at, ...) with the sender's latest earlier row of ``log``.

    Added are previous_message_id, previous_status and previous_received_at, null where there is
    none. Of several rows at one time the greatest log_id counts. Addresses are compared without
    regard to case and outer white space; blank ones match nothing.

    The log is reduced to the last row per sender and day first. An email then needs the last
    of the days before its own, and the rows of its own day.
    """
    sender = F.nullif(F.regexp_replace(F.lower("from_address"), r"(?U)^\s+|\s+$", ""), F.lit(""))
    row = F.struct("received_at", "log_id", "message_id", "processing_status")
    logged = log.select(sender.alias("_sender"), F.to_date("received_at").alias("_day"), row.alias("_row")).where("_sender IS NOT NULL")
    asked = emails.withColumns({"_sender": sender, "_day": F.to_date("received_at")})
    wanted = asked.select("_sender", "_day").where("_sender IS NOT NULL").distinct()
    daily = logged.groupBy("_sender", "_day").agg(F.max("_row").alias("_row"))

    # The last row before each wanted day: days without an email of their own are carried forward.
    marked = daily.unionByName(wanted.select("*", F.lit(None).alias("_row")))
    per_day = marked.groupBy("_sender", "_day").agg(F.max("_row").alias("_row"))
    earlier = Window.partitionBy("_sender").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("_sender", "_day", F.max("_row").over(earlier).alias("_before"))

    times = asked.select("_sender", "_day", "received_at").distinct()
    within = times.select("*", F.lit(None).alias("_row")).unionByName(logged.select("_sender", "_day", F.col("_row.received_at").alias("received_at"), "_row"))
    earlier = Window.partitionBy("_sender", "_day").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = within.select("*", F.max("_row").over(earlier).alias("_within")).drop("_row").distinct()
    found = asked.join(carried, ["_sender", "_day"], "left").join(same_day, ["_sender", "_day", "received_at"], "left")
    last = F.coalesce("_within", "_before")
    return found.select(
        *[F.col(c) for c in emails.columns],
        last["message_id"].alias("previous_message_id"), last["processing_status"].alias("previous_status"),
        last["received_at"].alias("previous_received_at"),
    )

"""A forecast of product demand from the order history.

A product's expected pieces per day are the mean of its earlier months, older ones discounted.
How much to discount is learned: each candidate forecasts every month of the history from the
months before it, and the one with the smallest total error wins. Days rather than months are
compared, so that February isn't taken for a fall in demand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The share of its weight that a month keeps when it grows a month older: 1 is the plain mean.
DISCOUNTS = (1.0, 0.95, 0.9, 0.8, 0.6, 0.3, 0.0)


def _days(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month)).cast("double")


def _daily_rate(state: Column) -> Column:
    return F.greatest(F.try_divide(state["total"], state["weight"]), F.lit(0.0))


def _follow(history: Column, discount: float) -> Column:
    """The discounted total and weight after all months, and the errors of the forecasts on the way."""
    start = F.struct(*[F.lit(0.0).alias(name) for name in ("total", "weight", "error")])

    def add_month(state: Column, month: Column) -> Column:
        missed = F.abs(_daily_rate(state) * month["days"] - month["pieces"])
        known = state["weight"] > 0
        return F.struct(
            (state["total"] * discount + month["pieces"] / month["days"]).alias("total"),
            (state["weight"] * discount + 1.0).alias("weight"),
            (state["error"] + F.when(known, missed).otherwise(0.0)).alias("error"),
        )

    return F.aggregate(history, start, add_month)


def forecast_demand(orders: DataFrame, lines: DataFrame, month: dt.date) -> DataFrame:
    """product_code, actual and forecast: the pieces ordered in the calendar month that starts at ``month``.

    There is a row for every product ordered before that month, and only earlier orders count for
    its forecast. ``actual`` is 0 where the month has no order of the product. Lines are summed by
    month before a product's months meet, so a popular product costs no more than another.
    """
    target = F.lit(month)
    dated = orders.where(F.col("order_date") < F.add_months(target, 1)).select("order_id", F.trunc("order_date", "month").alias("month"))
    monthly = lines.select("order_id", "product_code", "quantity").join(dated, "order_id").groupBy("product_code", "month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("pieces")
    )
    earlier = F.col("month") < target
    products = monthly.groupBy("product_code").agg(
        F.sum(F.when(~earlier, F.col("pieces"))).alias("actual"),
        F.min(F.when(earlier, F.col("month"))).alias("first"),
        F.map_from_entries(F.collect_list(F.when(earlier, F.struct("month", F.col("pieces").cast("double"))))).alias("pieces"),
    ).where("first IS NOT NULL")
    months = F.sequence("first", F.add_months(target, -1), F.expr("INTERVAL 1 MONTH"))
    history = F.transform(months, lambda m: F.struct(_days(m).alias("days"), F.coalesce(F.try_element_at("pieces", m), F.lit(0.0)).alias("pieces")))
    products = products.select("product_code", "actual", history.alias("history"))

    # One row, with an error per candidate.
    errors = products.agg(*[F.sum(_follow(F.col("history"), d)["error"]) for d in DISCOUNTS]).first()
    discount = min(zip((e or 0.0 for e in errors), DISCOUNTS), key=lambda pair: pair[0])[1]
    return products.select(
        "product_code", F.coalesce("actual", F.lit(0)).cast("decimal(25,2)").alias("actual"),
        (_daily_rate(_follow(F.col("history"), discount)) * _days(target)).alias("forecast"),
    )

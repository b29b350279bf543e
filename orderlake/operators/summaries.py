"""Run summaries: counts per status and per flag, headline counts and flag alerts.

Statuses and flags are fixed sets, so each summary is a single aggregation
(partial aggregation on every partition, one tiny final merge) that counts every
category and the total together; ``unpivot`` then turns the one row into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import PipelineConfig
from orderlake.operators import quality as Q

STATUSES = (Q.NO_ATTACHMENT, Q.OK, Q.PARSE_ERROR, Q.REVIEW_REQUIRED, Q.VALIDATION_ERROR)
FLAGS = (Q.GARBLED_CUSTOMER_NAME, Q.SELLER_AS_CUSTOMER, Q.NEW_MST, Q.UNKNOWN_PRODUCT)


def share_pct(count: Column, total: Column) -> Column:
    """100 x count / total, rounded half-even to one decimal."""
    pct = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.bround(pct, 1).cast("decimal(5,1)")


def _counts(processed: DataFrame, categories: tuple[str, ...], test) -> DataFrame:
    """One row per category with its count, plus the total of all rows (_total)."""
    aggs = [F.count_if(test(c)).alias(c) for c in categories]
    wide = processed.agg(F.count("*").alias("_total"), *aggs)
    return wide.unpivot("_total", list(categories), "category", "n")


def status_summary(processed: DataFrame) -> DataFrame:
    """Emails per status present, with their share of all emails."""
    long = _counts(processed, STATUSES, lambda s: F.col("processing_status") == s)
    return long.where(F.col("n") > 0).select(
        F.col("category").alias("processing_status"),
        F.col("n").alias("emails"),
        share_pct(F.col("n"), F.col("_total")).alias("pct"),
    )


def run_summary(processed: DataFrame) -> DataFrame:
    """Total, OK, review and error counts; errors are the rest."""
    return processed.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("processing_status") == Q.OK).alias("ok"),
        F.count_if(F.col("processing_status") == Q.REVIEW_REQUIRED).alias("review"),
    ).select("total", "ok", "review", (F.col("total") - F.col("ok") - F.col("review")).alias("errors"))


def _has_flag(name: str) -> Column:
    flags = F.coalesce(F.col("flags"), F.array().cast("array<string>"))
    return F.coalesce(F.col("is_valid"), F.lit(False)) & F.exists(
        flags, lambda f: F.substring_index(f, "(", 1) == name
    )


def flag_counts(processed: DataFrame) -> DataFrame:
    """flag, orders, _total: orders of every valid order carrying each flag seen."""
    long = _counts(processed, FLAGS, _has_flag)
    return long.where(F.col("n") > 0).select(
        F.col("category").alias("flag"), F.col("n").alias("orders"), "_total"
    )


def flag_summary(processed: DataFrame) -> DataFrame:
    """Orders per flag (count suffix dropped, hard rejects included), share of all emails."""
    return flag_counts(processed).select("flag", "orders", share_pct(F.col("orders"), F.col("_total")).alias("pct"))


def flag_alerts(processed: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Flags whose unrounded share of all emails is strictly above the alert share."""
    over = F.col("orders").cast("decimal(20,0)") > F.col("_total").cast("decimal(20,0)") * F.lit(cfg.alert_share)
    return flag_counts(processed).where(over).select("flag", "orders")

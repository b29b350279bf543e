"""Master data used by the review flags: known tax codes and product codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_masters(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (kind, code): 'tax' for every non-empty customer tax code as stored
    (spaces kept), 'product' for every non-empty product code, active or not."""
    taxes = customers.where(F.col("tax_code").isNotNull() & (F.col("tax_code") != "")).select(
        F.lit("tax").alias("kind"), F.col("tax_code").alias("code")
    )
    codes = products.where(F.col("product_code").isNotNull() & (F.col("product_code") != "")).select(
        F.lit("product").alias("kind"), F.col("product_code").alias("code")
    )
    return taxes.unionByName(codes).distinct()

"""Reading the input tables of a job from a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.mailbox import LISTING_DDL

# Input table -> warehouse table it seeds.
WAREHOUSE_SOURCES = {
    "customer": "dealer_master",
    "product": "product_master",
    "product_line": "product_lines",
    "product_group": "product_groups",
    "province": "provinces",
    "sales_order": "stored_orders",
    "order_line": "stored_order_lines",
    "email_log": "stored_email_log",
}


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def read_listing(self, name: str) -> DataFrame:
        """A file listing; without such a table the listing is empty."""
        try:
            return self.spark.read.schema(LISTING_DDL).parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LISTING_DDL)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        return {target: self.read(source) for target, source in WAREHOUSE_SOURCES.items()}

"""Reading the operational source tables.

The shop's operational system exports one Parquet dataset per table into a folder.
Readers here only name columns; Catalyst prunes unused columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("customers", "products", "order_lines", "customer_updates", "price_changes")


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of the folder, as stored."""
    return spark.read.parquet(source_path(source_dir, name))


class SourceFolder:
    """The five operational tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def price_changes(self) -> DataFrame:
        return self.table("price_changes")

"""Runnable change-data-capture and price-history jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import history, identity
from roastery.plans.layers import Warehouse
from roastery.plans.models import warehouse_from_folder
from roastery.plans.month_close import LEDGER, close_months
from roastery.session import new_work_dir
from roastery.sources.tables import SourceFolder
from roastery.streaming.customers import CustomerUpserts

def merge_feed_into_store(spark: SparkSession, root: str, base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into the stored customer state under ``root``, created from ``base`` if absent.

    The state is versioned: a merge writes a new version and then records it, so a
    stop at any point leaves the last recorded version intact, and re-running with
    the same feed applies nothing new.
    """
    return CustomerUpserts(spark, base, root).merge_feed(changes)


def customer_cdc_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table after the change feed is merged into a stored copy of it."""
    src = SourceFolder(spark, source_dir)
    return merge_feed_into_store(spark, new_work_dir(spark, "cdc"), src.customers, src.customer_updates)


def customer_master_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per identity cluster; the warehouse keeps which customer_id belongs to which."""
    src, wh = SourceFolder(spark, source_dir), Warehouse(spark, new_work_dir(spark, "masters"))
    wh.replace("marts", "customer_master_ids", identity.identity_clusters(src.customers).select("customer_id", "cluster_id"))
    lines = warehouse_from_folder(spark, source_dir)["int_orders_enriched"]
    return identity.master_records(src.customers, wh.read("marts", "customer_master_ids"), lines)


def sales_month_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales ledger after closing the months year by year and then those still to come."""
    wh, lines = Warehouse(spark, new_work_dir(spark, "ledger")), SourceFolder(spark, source_dir).order_lines
    for through in [dt.date(year, 12, 1) for year in range(2019, 2025)] + [dt.date(9999, 12, 1)]:
        close_months(wh, lines, through)
    return wh.read(*LEDGER)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.scd2_history(SourceFolder(spark, source_dir).customer_updates)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.price_history(SourceFolder(spark, source_dir).price_changes)


def _sales_and_prices(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    models = warehouse_from_folder(spark, source_dir)
    return models["stg_orders"], history.price_history(SourceFolder(spark, source_dir).price_changes), models["stg_products"]


def order_revenue_as_of_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.revenue_as_of_price(*_sales_and_prices(spark, source_dir))


def product_margin_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, profit and margin per product at order-time prices and profits."""
    return history.product_margin_by_month(*_sales_and_prices(spark, source_dir))


def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity sold in the 30 days before and after each effective list-price change."""
    models = warehouse_from_folder(spark, source_dir)
    prices = history.price_history(SourceFolder(spark, source_dir).price_changes)
    return history.price_change_impact(models["stg_orders"], prices, 30)


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.revenue_restatement(*_sales_and_prices(spark, source_dir))


def customer_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the customer table and the table after the change feed is merged."""
    src = SourceFolder(spark, source_dir)
    return history.snapshot_diff(src.customers, history.cdc_merge(src.customers, src.customer_updates))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.identity_clusters(SourceFolder(spark, source_dir).customers)


def duplicate_customer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.duplicate_candidates(SourceFolder(spark, source_dir).customers)

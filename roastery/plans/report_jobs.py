"""Runnable analytics reports over a folder of source tables.

Each function takes ``(spark, source_dir)`` and returns the report as a DataFrame,
computed from the warehouse models built lazily over one load of the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import analytics, sketches
from roastery.plans.layers import RAW, Warehouse
from roastery.plans.models import DEFAULT_AS_OF, warehouse_from_folder
from roastery.session import new_work_dir
from roastery.sources.tables import SOURCE_TABLES, SourceFolder

FRESHNESS_AS_OF = "2025-01-01T00:00:00"


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cohort_retention_matrix(warehouse_from_folder(spark, source_dir)["fct_customer_cohorts"])


def _lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_from_folder(spark, source_dir)
    return analytics.customer_lifetime_summary(t["fct_orders"], t["int_orders_enriched"])


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lifetime_summary(spark, source_dir)


def top_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_monthly(warehouse_from_folder(spark, source_dir)["int_orders_enriched"])


def country_roast_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_from_folder(spark, source_dir)
    return analytics.country_roast_sales(t["int_orders_enriched"], t["stg_customers"])


def loyalty_tier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_from_folder(spark, source_dir)
    return analytics.loyalty_tier_sales(t["fct_orders"], t["dim_customers"])


def repeat_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_purchase_intervals(warehouse_from_folder(spark, source_dir)["stg_orders"])


def customer_reactivation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers back after more than 180 days without an order, per month."""
    return analytics.customer_reactivations(warehouse_from_folder(spark, source_dir)["stg_orders"], 180)


def product_price_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return analytics.product_price_consistency(src.products, src.order_lines)


def basket_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_pair_counts(warehouse_from_folder(spark, source_dir)["stg_orders"])


def product_daily_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_daily_sales_anomalies(warehouse_from_folder(spark, source_dir)["stg_orders"])


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm_scores(_lifetime_summary(spark, source_dir), DEFAULT_AS_OF)


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_line_report(SourceFolder(spark, source_dir).order_lines)


def data_freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    tables = {name: src.table(name) for name, _ in analytics.FRESHNESS_COLUMNS}
    return analytics.data_freshness(tables, FRESHNESS_AS_OF, max_age_hours=48)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return analytics.column_profile({name: src.table(name) for name in SOURCE_TABLES})


def order_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_line_dedup(SourceFolder(spark, source_dir).order_lines)


def order_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the order lines; valid ones go to the raw layer, invalid ones to quarantine (returned)."""
    wh = Warehouse(spark, new_work_dir(spark, "quarantine"))
    valid, invalid = analytics.split_quarantine(SourceFolder(spark, source_dir).order_lines, DEFAULT_AS_OF)
    wh.replace("quarantine", "order_lines", invalid)
    wh.replace(RAW, "orders", valid)
    return wh.read("quarantine", "order_lines")


# --- approximate aggregates and sampling ----------------------------------------------


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_monthly_distinct_customers(warehouse_from_folder(spark, source_dir)["stg_orders"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_top_products(SourceFolder(spark, source_dir).order_lines)


def approx_monthly_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_monthly_sales_quantiles(warehouse_from_folder(spark, source_dir)["int_orders_enriched"])


def sampled_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.sampled_order_audit(warehouse_from_folder(spark, source_dir)["stg_orders"], seed=17, k=20)

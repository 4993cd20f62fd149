"""Runnable jobs over a folder of source tables.

Every function here takes ``(spark, source_dir)``, reads the operational tables of
that folder and returns a DataFrame.  Models are built lazily from one load of the
sources, so each job's work grows with the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import marts, quality
from roastery.plans.models import DEFAULT_AS_OF, DEFAULT_START, warehouse_from_folder
from roastery.sources.tables import SourceFolder


def _model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return warehouse_from_folder(spark, source_dir)[name]


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_orders")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_products")


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "int_orders_enriched")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_products")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_date(spark, DEFAULT_START, DEFAULT_AS_OF)


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "fct_orders")


def agg_daily_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "agg_daily_profitability")


def agg_daily_profitability_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = _model(spark, source_dir, "int_orders_enriched")
    return marts.agg_daily_profitability(enriched, weight_by_quantity=True)


def agg_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "agg_monthly_sales")


def agg_customer_product_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "agg_customer_product_lifetime")


def agg_customer_product_lifetime_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    models = warehouse_from_folder(spark, source_dir)
    return marts.agg_customer_product_lifetime(models["fct_orders"], models["dim_products"], include_product_id=True)


def fct_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "fct_customer_cohorts")


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_surrogate_keys(SourceFolder(spark, source_dir).customers)


# --- data-quality checks over the warehouse built from one load of the sources ------


def _warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return warehouse_from_folder(spark, source_dir)


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_counts(_warehouse(spark, source_dir))


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_violations(_warehouse(spark, source_dir))


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_values_violations(_warehouse(spark, source_dir)["dim_products"])


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _warehouse(spark, source_dir)
    return quality.relationship_violations(t["fct_orders"], t["dim_products"])


def dq_lifetime_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.lifetime_date_order(_warehouse(spark, source_dir)["agg_customer_product_lifetime"])


def dq_daily_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.daily_non_negative(_warehouse(spark, source_dir)["agg_daily_profitability"])


def dq_daily_profit_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.daily_profit_outliers(_warehouse(spark, source_dir)["agg_daily_profitability"])


def dq_monthly_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.monthly_non_negative(_warehouse(spark, source_dir)["agg_monthly_sales"])


def dq_tier_logic(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.tier_logic(_warehouse(spark, source_dir)["dim_customers"])


def dq_date_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with orders whose previous day with orders isn't the day before."""
    days = _warehouse(spark, source_dir)["stg_orders"].where("order_date is not null").select("order_date").distinct()
    return quality.date_gaps(days, "order_date")


def dq_product_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_non_negative(_warehouse(spark, source_dir)["dim_products"])


def dq_cohort_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cohort_period(_warehouse(spark, source_dir)["fct_customer_cohorts"])


def dq_order_customer_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _warehouse(spark, source_dir)
    return quality.order_customer_integrity(t["fct_orders"], t["dim_customers"])


def dq_sales_consistent(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_consistent(_warehouse(spark, source_dir)["int_orders_enriched"])


def dq_future_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.future_orders(_warehouse(spark, source_dir)["stg_orders"], DEFAULT_AS_OF)


def dq_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unit_price(_warehouse(spark, source_dir)["stg_products"])


def dq_profit_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profit_margin(_warehouse(spark, source_dir)["stg_products"])


def dq_duplicate_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_email(_warehouse(spark, source_dir)["stg_customers"])

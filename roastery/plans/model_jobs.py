"""Runnable model-based reports over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import analytics, learning, projection, recommendations
from roastery.plans.models import DEFAULT_AS_OF, warehouse_from_folder

CHURN_TRAIN_CUTOFF = dt.date(2024, 1, 1)
CHURN_SCORE_AS_OF = dt.date(2025, 1, 1)
CHURN_ACTIVE_SINCE = dt.date(2024, 1, 1)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.frequent_product_sets(warehouse_from_folder(spark, source_dir)["stg_orders"], min_support=0.001)


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = warehouse_from_folder(spark, source_dir)["agg_monthly_sales"]
    return learning.monthly_demand_forecast(monthly, train_end=dt.date(2024, 12, 1), horizon=3)


def customer_churn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the 2024-01-01 cut-off (a fifth of customers held out), score customers active in 2024."""
    fct = warehouse_from_folder(spark, source_dir)["fct_orders"]
    model, _ = learning.train_churn_model(fct, CHURN_TRAIN_CUTOFF)
    return learning.score_churn(model, fct, CHURN_SCORE_AS_OF, CHURN_ACTIVE_SINCE)


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_from_folder(spark, source_dir)
    summary = analytics.customer_lifetime_summary(t["fct_orders"], t["int_orders_enriched"])
    return learning.value_segments(analytics.customer_rfm_scores(summary, DEFAULT_AS_OF))


def customer_clv_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer will probably spend in 2025."""
    return projection.projected_spend(warehouse_from_folder(spark, source_dir)["fct_orders"], DEFAULT_AS_OF)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that it has not bought yet."""
    t = warehouse_from_folder(spark, source_dir)
    return recommendations.product_recommendations(t["stg_orders"], t["stg_products"])

"""The warehouse models that plain SQL states simply agree with plain SQL over the source tables."""

from __future__ import annotations

import pytest

from roastery.operators import warehouse_sql as sql
from roastery.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    ("stg_customers", jobs.stg_customers, sql.STG_CUSTOMERS_SQL),
    ("stg_orders", jobs.stg_orders, sql.STG_ORDERS_SQL),
    ("stg_products", jobs.stg_products, sql.STG_PRODUCTS_SQL),
    ("int_orders_enriched", jobs.int_orders_enriched, sql.INT_ORDERS_ENRICHED_SQL),
    ("dim_customers", jobs.dim_customers, sql.DIM_CUSTOMERS_SQL),
    ("dim_products", jobs.dim_products, sql.DIM_PRODUCTS_SQL),
    ("fct_orders", jobs.fct_orders, sql.FCT_ORDERS_SQL),
    ("agg_daily_profitability", jobs.agg_daily_profitability, sql.AGG_DAILY_PROFITABILITY_SQL),
    (
        "agg_daily_profitability_weighted",
        jobs.agg_daily_profitability_weighted,
        sql.AGG_DAILY_PROFITABILITY_WEIGHTED_SQL,
    ),
    ("agg_monthly_sales", jobs.agg_monthly_sales, sql.AGG_MONTHLY_SALES_SQL),
    ("customer_surrogate_key", jobs.customer_surrogate_key, sql.CUSTOMER_SURROGATE_KEY_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_sql(spark, data_root, name, job, statement, folder):
    source_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source_dir), source_dir, statement)

"""Each data-quality check agrees with plain SQL over the source tables."""

from __future__ import annotations

import pytest

from roastery.operators import quality_sql as sql
from roastery.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    ("dq_not_null", jobs.dq_not_null, sql.DQ_NOT_NULL_SQL),
    ("dq_unique", jobs.dq_unique, sql.DQ_UNIQUE_SQL),
    ("dq_accepted_values", jobs.dq_accepted_values, sql.DQ_ACCEPTED_VALUES_SQL),
    ("dq_relationships", jobs.dq_relationships, sql.DQ_RELATIONSHIPS_SQL),
    ("dq_lifetime_date_order", jobs.dq_lifetime_date_order, sql.DQ_LIFETIME_DATE_ORDER_SQL),
    ("dq_daily_non_negative", jobs.dq_daily_non_negative, sql.DQ_DAILY_NON_NEGATIVE_SQL),
    ("dq_daily_profit_outliers", jobs.dq_daily_profit_outliers, sql.DQ_DAILY_PROFIT_OUTLIERS_SQL),
    ("dq_monthly_non_negative", jobs.dq_monthly_non_negative, sql.DQ_MONTHLY_NON_NEGATIVE_SQL),
    ("dq_tier_logic", jobs.dq_tier_logic, sql.DQ_TIER_LOGIC_SQL),
    ("dq_date_gaps", jobs.dq_date_gaps, sql.DQ_DATE_GAPS_SQL),
    ("dq_product_non_negative", jobs.dq_product_non_negative, sql.DQ_PRODUCT_NON_NEGATIVE_SQL),
    ("dq_cohort_period", jobs.dq_cohort_period, sql.DQ_COHORT_PERIOD_SQL),
    ("dq_order_customer_integrity", jobs.dq_order_customer_integrity, sql.DQ_ORDER_CUSTOMER_INTEGRITY_SQL),
    ("dq_sales_consistent", jobs.dq_sales_consistent, sql.DQ_SALES_CONSISTENT_SQL),
    ("dq_future_orders", jobs.dq_future_orders, sql.DQ_FUTURE_ORDERS_SQL),
    ("dq_unit_price", jobs.dq_unit_price, sql.DQ_UNIT_PRICE_SQL),
    ("dq_profit_margin", jobs.dq_profit_margin, sql.DQ_PROFIT_MARGIN_SQL),
    ("dq_duplicate_email", jobs.dq_duplicate_email, sql.DQ_DUPLICATE_EMAIL_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, data_root, name, job, statement, folder):
    source_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source_dir), source_dir, statement)

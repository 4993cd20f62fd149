"""Analytics reports agree with plain SQL over the source tables."""

from __future__ import annotations

import pytest

from roastery.operators import analytics_sql as sql
from roastery.plans import report_jobs as jobs
from tests.oracle import assert_same_rows

CASES = [
    ("cohort_retention_matrix", jobs.cohort_retention_matrix, sql.COHORT_RETENTION_MATRIX_SQL),
    ("customer_lifetime_summary", jobs.customer_lifetime_summary, sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("top_products_monthly", jobs.top_products_monthly, sql.TOP_PRODUCTS_MONTHLY_SQL),
    ("country_roast_sales", jobs.country_roast_sales, sql.COUNTRY_ROAST_SALES_SQL),
    ("loyalty_tier_sales", jobs.loyalty_tier_sales, sql.LOYALTY_TIER_SALES_SQL),
    ("repeat_purchase_intervals", jobs.repeat_purchase_intervals, sql.REPEAT_PURCHASE_INTERVALS_SQL),
    ("product_price_consistency", jobs.product_price_consistency, sql.PRODUCT_PRICE_CONSISTENCY_SQL),
    ("basket_pair_counts", jobs.basket_pair_counts, sql.BASKET_PAIR_COUNTS_SQL),
    ("product_daily_sales_anomalies", jobs.product_daily_sales_anomalies, sql.PRODUCT_DAILY_SALES_ANOMALIES_SQL),
    ("customer_rfm_scores", jobs.customer_rfm_scores, sql.CUSTOMER_RFM_SCORES_SQL),
    ("late_line_report", jobs.late_line_report, sql.LATE_LINE_REPORT_SQL),
    ("data_freshness_check", jobs.data_freshness_check, sql.DATA_FRESHNESS_CHECK_SQL),
    ("order_line_dedup", jobs.order_line_dedup, sql.ORDER_LINE_DEDUP_SQL),
    ("order_line_quarantine", jobs.order_line_quarantine, sql.ORDER_LINE_QUARANTINE_SQL),
    ("customer_reactivation_report", jobs.customer_reactivation_report, sql.CUSTOMER_REACTIVATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, job, statement, folder):
    source_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source_dir), source_dir, statement)

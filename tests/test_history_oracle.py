"""Change-feed and price-history jobs agree with plain SQL over the source tables."""

from __future__ import annotations

import pytest

from roastery.operators import history_sql as sql
from roastery.plans import change_jobs as jobs
from tests.oracle import assert_same_rows

CASES = [
    ("customer_cdc_merge", jobs.customer_cdc_merge, sql.CUSTOMER_CDC_MERGE_SQL),
    ("customer_scd2_history", jobs.customer_scd2_history, sql.CUSTOMER_SCD2_HISTORY_SQL),
    ("product_price_history", jobs.product_price_history, sql.PRODUCT_PRICE_HISTORY_SQL),
    ("order_revenue_as_of_price", jobs.order_revenue_as_of_price, sql.ORDER_REVENUE_AS_OF_PRICE_SQL),
    ("revenue_restatement_by_month", jobs.revenue_restatement_by_month, sql.REVENUE_RESTATEMENT_BY_MONTH_SQL),
    ("customer_snapshot_diff", jobs.customer_snapshot_diff, sql.CUSTOMER_SNAPSHOT_DIFF_SQL),
    ("product_margin_by_month", jobs.product_margin_by_month, sql.PRODUCT_MARGIN_BY_MONTH_SQL),
    ("price_change_impact", jobs.price_change_impact, sql.PRICE_CHANGE_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, name, job, statement, folder):
    source_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source_dir), source_dir, statement)

"""Sums per customer do not gather the largest customer's lines in one task."""

from __future__ import annotations

import re

import pytest

from roastery.operators import analytics, learning, marts
from roastery.plans.models import DEFAULT_AS_OF, warehouse_from_folder
from tests.test_plans import plan_text


@pytest.mark.parametrize(
    "build",
    [
        lambda m: marts.agg_customer_product_lifetime(m["fct_orders"], m["dim_products"]),
        lambda m: marts.agg_customer_product_lifetime(m["fct_orders"], m["dim_products"], include_product_id=True),
        lambda m: marts.fct_customer_cohorts(m["fct_orders"]),
        lambda m: analytics.cohort_retention_matrix(marts.fct_customer_cohorts(m["fct_orders"])),
        lambda m: analytics.customer_lifetime_summary(m["fct_orders"], m["int_orders_enriched"]),
        lambda m: learning.churn_features(m["fct_orders"], DEFAULT_AS_OF),
    ],
    ids=["lifetime", "keyed", "cohorts", "retention", "summary", "churn"],
)
def test_lines_are_dealt_by_order_after_the_customer_join(spark, medium_dir, build):
    text = plan_text(build(warehouse_from_folder(spark, medium_dir)))
    assert re.search(r"hashpartitioning\(customer_id#\d+, order_id#\d+, \d+\), REPARTITION_BY_NUM", text)


def test_copies_are_counted_after_lines_are_dealt_out(spark):
    df = spark.createDataFrame([("1", 2), ("1", 2), (None, 2)], "order_id string, quantity long")
    out = analytics.order_line_dedup(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert {tuple(r) for r in out.collect()} == {("1", 2, 2), (None, 2, 1)}

"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from roastery.plans import jobs, report_jobs
from roastery.plans.models import MODEL_NAMES, warehouse_from_folder


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def models(spark, medium_dir):
    return warehouse_from_folder(spark, medium_dir)


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_models_stay_in_the_jvm_without_cartesian_products(models, name):
    text = plan_text(models[name])
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_null_key_filter_and_pruning_reach_the_scan(spark, medium_dir):
    text = plan_text(jobs.stg_orders(spark, medium_dir))
    assert "PushedFilters: [IsNotNull(order_id)]" in text
    assert "ReadSchema: struct<order_id:string,order_date:timestamp_ntz,customer_id:string,product_id:string,quantity:bigint>" in text


def test_monthly_sales_reads_only_needed_columns(spark, medium_dir):
    text = plan_text(jobs.agg_monthly_sales(spark, medium_dir))
    assert "ReadSchema: struct<order_id:string,order_date:timestamp_ntz,product_id:string,quantity:bigint>" in text
    assert "ReadSchema: struct<product_id:string,roast_type:string,unit_price:double>" in text


def test_cohorts_scan_the_fact_once(models):
    text = plan_text(models["fct_customer_cohorts"])
    assert text.count("order_lines.parquet") == 1


@pytest.mark.parametrize("job", [report_jobs.top_products_monthly, report_jobs.sampled_order_audit])
def test_rank_limits_apply_before_the_shuffle(spark, medium_dir, job):
    assert "WindowGroupLimit" in plan_text(job(spark, medium_dir))


def test_as_of_pricing_uses_equi_joins_only(spark, medium_dir):
    from roastery.plans import change_jobs

    text = plan_text(change_jobs.order_revenue_as_of_price(spark, medium_dir))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text

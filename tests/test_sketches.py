"""Approximate aggregates and sampling checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roastery.operators import sketches
from roastery.plans import report_jobs
from roastery.plans.models import warehouse_from_folder
from roastery.sources.tables import SourceFolder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_customers_within_five_percent(spark, folder):
    got = {r.sales_month: (r.customers, r.lines) for r in report_jobs.approx_monthly_distinct_customers(spark, folder).collect()}
    staged = warehouse_from_folder(spark, folder)["stg_orders"].where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    exact = staged.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count_distinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        est, lines = got[r.m]
        assert lines == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_month_sketches_merge_into_union_estimate(spark, folder):
    staged = warehouse_from_folder(spark, folder)["stg_orders"]
    merged = sketches.union_estimate(sketches.monthly_customer_sketches(staged)).first().customers
    exact = staged.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id").distinct().count()
    assert abs(merged - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, folder):
    lines = SourceFolder(spark, folder).order_lines
    exact = {r.product_id: r.n for r in lines.where("product_id IS NOT NULL").groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.product_id: r.lines for r in report_jobs.approx_top_products(spark, folder).collect()}
    for pid, cnt in exact.items():
        if cnt > 0.01 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.005 * n
        assert abs(est - exact[pid]) <= 0.005 * n


def test_heavy_hitters_with_tiny_sketch_still_bounded(spark, folder):
    lines = SourceFolder(spark, folder).order_lines.repartition(4)
    est = {r.product_id: r.estimate for r in sketches.heavy_hitters(lines, "product_id", k=20, tracked=70).collect()}
    exact = Counter(r.product_id for r in lines.where("product_id IS NOT NULL").select("product_id").collect())
    n = sum(exact.values())
    assert exact.most_common(1)[0][0] in est
    for pid, e in est.items():
        assert abs(e - exact[pid]) <= 3.5 / 70 * n


def test_quantiles_rank_error(spark, folder):
    enriched = warehouse_from_folder(spark, folder)["int_orders_enriched"]
    values = defaultdict(list)
    for r in enriched.where("order_date IS NOT NULL AND total_sales IS NOT NULL").select(
        F.trunc("order_date", "month").alias("m"), F.col("total_sales").cast("double").alias("v")
    ).collect():
        values[r.m].append(r.v)
    got = report_jobs.approx_monthly_sales_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r.sales_month])
        n = len(vals)
        assert r.lines == n
        for q, v in zip(sketches.QUANTILES, (r.p25, r.p50, r.p75, r.p99)):
            assert v in vals
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_audit_sample_is_stratified_and_reproducible(spark, folder):
    staged = warehouse_from_folder(spark, folder)["stg_orders"]
    first = sorted(tuple(r) for r in report_jobs.sampled_order_audit(spark, folder).collect())
    second = sorted(tuple(r) for r in report_jobs.sampled_order_audit(spark, folder).collect())
    assert first == second
    exact = {(r.m, r.order_id): (r.n, r.q) for r in staged.where("order_date IS NOT NULL").groupBy(
        F.trunc("order_date", "month").alias("m"), "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")).collect()}
    per_month = Counter(m for m, _ in exact)
    sampled = Counter(r[0] for r in first)
    for month, total in per_month.items():
        assert sampled[month] == min(20, total)
    for month, order_id, lines, qty in first:
        assert exact[(month, order_id)] == (lines, qty)
    other = sorted(tuple(r) for r in sketches.sampled_order_audit(staged, seed=18, k=20).collect())
    assert other != first

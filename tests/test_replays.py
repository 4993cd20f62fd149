"""Replaying a micro-batch (as after a failure before the checkpoint commit) changes nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from roastery.plans import jobs
from roastery.plans.models import warehouse_from_folder
from roastery.session import new_work_dir
from roastery.sources.tables import SourceFolder
from roastery.streaming.customers import CustomerUpserts
from roastery.streaming.orders import daily_sales_mart, monthly_roast_mart


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_mart_batches_replayed_give_the_batch_mart(spark, small_dir):
    lines = SourceFolder(spark, small_dir).order_lines
    products = warehouse_from_folder(spark, small_dir)["stg_products"]
    year = F.year("recorded_at")
    batches = [lines.where(year <= 2021), lines.where((year > 2021) & (year <= 2023)), lines.where(year > 2023)]
    for factory, batch_job in ((daily_sales_mart, jobs.agg_daily_profitability), (monthly_roast_mart, jobs.agg_monthly_sales)):
        mart = factory(spark, products, new_work_dir(spark, "replay"))
        mart.process(batches[0], 0)
        mart.process(batches[1], 1)
        mart.process(batches[1], 1)
        mart.process(batches[2], 2)
        mart.process(batches[2], 2)
        assert _rows(mart.read()) == _rows(batch_job(spark, small_dir))

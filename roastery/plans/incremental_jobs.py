"""Runnable incremental jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions.dates import utc_instant
from roastery.plans.incremental import merge_daily_profitability, run_yearly_loads
from roastery.plans.layers import Warehouse
from roastery.plans.models import warehouse_from_folder
from roastery.session import new_work_dir
from roastery.sources.tables import SourceFolder

MERGE_SPLIT = dt.datetime(2024, 1, 1)


def incremental_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders after yearly high-water-mark runs for 2019-2024 and a final run at 2099-01-01."""
    wh = Warehouse(spark, new_work_dir(spark, "incremental"))
    lines = SourceFolder(spark, source_dir).order_lines
    return run_yearly_loads(wh, lines, range(2019, 2025), dt.datetime(2099, 1, 1))


def incremental_daily_profitability_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mart built from lines recorded before 2024, then merged with the days later lines touch."""
    lines = SourceFolder(spark, source_dir).order_lines
    split = utc_instant(MERGE_SPLIT)
    batches = [lines.where(F.col("recorded_at") < split), lines.where(F.col("recorded_at") >= split)]
    products = warehouse_from_folder(spark, source_dir)["stg_products"]
    return merge_daily_profitability(spark, new_work_dir(spark, "daily-merge"), products, batches)

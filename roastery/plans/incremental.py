"""Incremental loads: order lines by recorded-at high-water mark, and touched-day mart merges.

Order-line runs load lines recorded after the stored high-water mark and at or
before the run's cut-off into their own partition of the raw table (overwriting
that partition, so a repeated run replaces rather than duplicates), and store the
cut-off as the new mark only after the rows are committed.  A run that stops before
its commit leaves neither rows nor a mark and is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions.dates import utc_instant
from roastery.operators.raw import ORDER_HINTS, apply_type_hints
from roastery.plans.layers import RAW, Warehouse
from roastery.streaming.orders import daily_sales_mart

MARKS = "order_ingest_marks"
LOAD = "_load"
ORDERS_INCREMENTAL = "orders_incremental"
# Sortable UTC timestamp text usable as a folder name.
MARK_FORMAT = "%Y%m%dT%H%M%S%fZ"


def _iso(cutoff: dt.datetime) -> str:
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    return cutoff.astimezone(dt.timezone.utc).strftime(MARK_FORMAT)


def high_water_mark(wh: Warehouse) -> str | None:
    marks = wh.done(MARKS, "cutoffs")
    return max(marks) if marks else None


def load_since_mark(wh: Warehouse, order_lines: DataFrame, cutoff: dt.datetime) -> None:
    """Load lines with mark < recorded_at <= cutoff, then move the mark to ``cutoff``."""
    mark = high_water_mark(wh)
    window = F.col("recorded_at") <= utc_instant(cutoff)
    if mark is not None:
        window = window & (F.col("recorded_at") > utc_instant(dt.datetime.strptime(mark, MARK_FORMAT)))
    rows = apply_type_hints(order_lines.where(window), ORDER_HINTS).withColumn(LOAD, F.lit(_iso(cutoff)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(
        wh.path(RAW, ORDERS_INCREMENTAL)
    )
    wh.mark_done(MARKS, "cutoffs", _iso(cutoff))


def incremental_orders(wh: Warehouse) -> DataFrame:
    """The raw order table built by the incremental runs, in the raw column order.

    Only loads whose mark was set count: rows of a load that stopped before its mark are
    loaded again by the next one, whatever its cut-off.
    """
    stored = wh.spark.read.parquet(wh.path(RAW, ORDERS_INCREMENTAL))
    return stored.where(F.col(LOAD).isin(sorted(wh.done(MARKS, "cutoffs")))).drop(LOAD)


def run_yearly_loads(wh: Warehouse, order_lines: DataFrame, years: range, final: dt.datetime) -> DataFrame:
    """Runs with cut-offs at the end of each year, then one final cut-off."""
    for year in years:
        load_since_mark(wh, order_lines, dt.datetime(year + 1, 1, 1))
    load_since_mark(wh, order_lines, final)
    return incremental_orders(wh)


def merge_daily_profitability(
    spark: SparkSession, root: str, stg_products: DataFrame, batches: list[DataFrame]
) -> DataFrame:
    """Build the daily mart from the first batch, then merge each later batch's touched days."""
    mart = daily_sales_mart(spark, stg_products, root)
    for batch_id, batch in enumerate(batches):
        mart.process(batch, batch_id)
    return mart.read()

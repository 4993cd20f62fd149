"""Closing sales months in a ledger that only grows.

Order lines are posted to the month in which they reached the source system, so a line
that arrives after its sales month was closed becomes an adjustment in a later month and
the published figures of closed months never change.  Each close adds one new folder with
the postings of the months it closes; folders of earlier closes are sealed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.dates import date_lit, month_start
from roastery.functions.money import as_written
from roastery.plans.layers import Warehouse

LEDGER = ("marts", "sales_ledger")
CLOSED = "sales_closed_through"


def month_postings(order_lines: DataFrame) -> DataFrame:
    """Lines, quantity and sales as charged per sales month and the month they are posted to."""
    recorded = F.to_date(F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int")))
    charged = F.when(~F.isnan("sales") & (F.abs("sales") < F.lit(float("inf"))), as_written("sales", 38, 2))
    lines = order_lines.where("order_id is not null and order_date is not null")
    month = month_start(F.col("order_date").cast("date"))
    return lines.groupBy(month.alias("sales_month"), F.greatest(month_start(recorded), month).alias("posted_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"), F.sum(charged).cast("decimal(38,2)").alias("sales")
    )


def close_months(wh: Warehouse, order_lines: DataFrame, through: dt.date) -> None:
    """Post all months up to and including ``through`` that are not closed yet; closing them again adds nothing."""
    closed = wh.listing()["marks"].get(CLOSED)
    if closed and dt.date.fromisoformat(closed) >= through:
        return
    postings = month_postings(order_lines).where(F.col("posted_month") <= date_lit(through))
    if closed:
        postings = postings.where(F.col("posted_month") > date_lit(closed))
    earlier = wh.read(*LEDGER).select(postings.columns) if wh.exists(*LEDGER) else postings.limit(0)
    # A row per pair of months, so the window holds no more rows than the calendar has months.
    so_far = Window.partitionBy("sales_month").orderBy("posted_month")
    known = postings.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    added = known.withColumn("sales_to_date", F.sum("sales").over(so_far).cast("decimal(38,2)")).where("new").drop("new")
    table = wh.extended(*LEDGER, added.withColumn("is_adjustment", F.col("posted_month") > F.col("sales_month")))
    wh.publish({LEDGER: table}, **{CLOSED: through.isoformat()})


SALES_MONTH_CLOSE_SQL = """WITH lines AS (
  SELECT date_trunc('month', order_date)::DATE AS sales_month,
         greatest(date_trunc('month', recorded_at AT TIME ZONE 'UTC'), date_trunc('month', order_date))::DATE AS posted_month, quantity,
         CASE WHEN isfinite(sales) THEN round(CAST(CAST(sales AS VARCHAR) AS DECIMAL(38,12)), 2) END AS charged
  FROM order_lines WHERE order_id IS NOT NULL AND order_date IS NOT NULL),
postings AS (
  SELECT sales_month, posted_month, count(*) AS lines, sum(quantity)::BIGINT AS quantity, sum(charged)::DECIMAL(38,2) AS sales
  FROM lines GROUP BY ALL)
SELECT *, sum(sales) OVER (PARTITION BY sales_month ORDER BY posted_month)::DECIMAL(38,2) AS sales_to_date, posted_month > sales_month AS is_adjustment
FROM postings"""

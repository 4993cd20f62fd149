"""Approximate aggregates and sampling for very large order volumes.

* Distinct customers per month use HyperLogLog sketches (``hll_sketch_agg``).  A
  sketch per month is kept as a column, so months merge with ``hll_union_agg``
  into an estimate for their union with the same error bound.
* Heavy-hitter products come from a frequent-items sketch (``approx_top_k``), whose
  size is fixed however many lines or products it sees.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) per month.
* The audit sample ranks orders by a seeded hash and keeps the k smallest per
  month; Spark applies the rank limit per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.dates import month_start

HLL_LG_K = 14


def monthly_customer_sketches(stg_orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per month: an HLL sketch of the ordering customer ids and the exact line count."""
    rows = stg_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy(month_start("order_date").alias("sales_month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("customer_sketch"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_monthly_distinct_customers(stg_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact lines per month."""
    sketches = monthly_customer_sketches(stg_orders)
    return sketches.select(
        "sales_month", F.hll_sketch_estimate("customer_sketch").alias("customers"), "lines"
    )


def union_estimate(sketches: DataFrame) -> DataFrame:
    """Distinct customers over all months of ``sketches`` (merged sketches, same error bound)."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers"))


def heavy_hitters(values: DataFrame, column: str, k: int = 1000, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values with estimated counts, from a sketch of at most ``tracked`` counters.

    Estimates are within 3.5 / ``tracked`` of the number of rows.
    """
    top = values.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("estimate"))


def approx_top_products(order_lines: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter products by lines: every product above 1% of lines, none below 0.5%.

    The estimates are within 0.04% of n of the true counts, so reporting estimates of
    at least 0.75% of n includes every product above 1% and excludes every product
    below 0.5%.
    """
    n = order_lines.where(F.col("product_id").isNotNull()).select(F.count(F.lit(1))).scalar()
    return heavy_hitters(order_lines, "product_id").where(F.col("estimate") >= F.lit(report_share) * n).select(
        "product_id", F.col("estimate").cast("bigint").alias("lines")
    )


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_monthly_sales_quantiles(int_orders_enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of line revenue per month (rank error <= n / accuracy)."""
    rows = int_orders_enriched.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    q = rows.groupBy(month_start("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("total_sales", list(QUANTILES), accuracy).alias("q"),
    )
    return q.select(
        "sales_month",
        "lines",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def sampled_order_audit(stg_orders: DataFrame, seed: int = 17, k: int = 20) -> DataFrame:
    """A reproducible sample of ``k`` orders per month, each order equally likely for a given seed."""
    per_order = (
        stg_orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("sales_month"), "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
    )
    draw = F.xxhash64(F.lit(seed), F.col("order_id"))
    w = Window.partitionBy("sales_month").orderBy(draw, F.col("order_id"))
    ranked = per_order.withColumn("_draw", F.row_number().over(w))
    return ranked.where(F.col("_draw") <= k).select("sales_month", "order_id", "lines", "quantity")

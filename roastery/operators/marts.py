"""Intermediate model, dimensions, facts and aggregate marts.

Plan notes (checked with ``explain``):

* Dimension lookups are left equi-joins with no hints.  The customer and product
  dimensions grow with the business, so Spark decides at run time: adaptive
  execution broadcasts a side whose measured size is under the broadcast threshold
  and otherwise keeps a sort-merge join whose skewed partitions (the house-blend
  product, the wholesale customer) it splits across tasks.  Given hot keys (the
  stored refresh counts them in one pass over the key column), the fact lookups spread
  their lines over many tasks and repeat the few dimension rows of those keys.
* Aggregates with one distinct count plan as partial aggregation on
  (group keys, order_id) first, so a hot key is combined map-side before any
  shuffle and the first exchange is spread over order ids.
* Cohorts aggregate to one row per (customer, month) before the customer window,
  so the window's shuffle moves at most one row per active month per customer,
  however many lines the largest customer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.functions.codes import loyalty_tier
from roastery.functions.dates import date_lit, month_start, months_apart
from roastery.functions.keys import surrogate_key
from roastery.operators.joins import deal_by_order, split_skewed_join

MONEY_SUM = "decimal(38,2)"

CALENDAR_START = dt.date(2022, 1, 1)


def int_orders_enriched(
    stg_orders: DataFrame, stg_products: DataFrame, hot_products: list[str] | None = None
) -> DataFrame:
    """Order lines with the listed product's attributes and revenue at the current list price.

    A product listed twice gives two rows; an unknown or NULL product keeps the line
    with NULL attributes.  ``total_sales`` is exact decimal arithmetic.  Lines of
    ``hot_products`` are spread over many tasks (see ``roastery.operators.joins``).
    """
    products = stg_products.select("product_id", "unit_price", "coffee_type", "roast_type", "size", "profit")
    joined = split_skewed_join(stg_orders, products, "product_id", "left", hot_products)
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("total_sales"),
        "unit_price",
        "coffee_type",
        "roast_type",
        "size",
        "profit",
    )


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Customers with an MD5 surrogate key, ``unknown`` for a missing email and a loyalty tier."""
    return stg_customers.select(
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id",
        "first_name",
        "last_name",
        F.coalesce(F.col("email"), F.lit("unknown")).alias("email"),
        "country",
        "has_loyalty_card",
        loyalty_tier("has_loyalty_card").alias("customer_tier"),
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """The staged product columns, published unchanged."""
    return stg_products.select(
        "product_id", "coffee_type", "roast_type", "size", "unit_price", "price_per_100g", "profit"
    )


def dim_date(
    spark: SparkSession,
    start: dt.date | str = CALENDAR_START,
    as_of: dt.date | str | None = None,
    iso_weekday: bool = False,
) -> DataFrame:
    """One row per day from ``start`` to ``as_of`` inclusive (``as_of`` defaults to today).

    ``day_of_week`` keeps the warehouse's historical numbering by default: its formula
    was written for Sunday = 1 input but receives ISO weekdays, so Tuesday is 1,
    Sunday 6 and Monday 7, and ``is_weekend`` marks Sunday and Monday.  With
    ``iso_weekday=True`` Monday is 1 to Sunday 7 and the weekend is Saturday and Sunday.
    ``week_of_year`` is the ISO week (2022-01-01 is in week 52).
    """
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    as_of_d = dt.date.today() if as_of is None else (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    if as_of_d < start_d:
        raise ValueError(f"calendar start {start_d} is after as_of {as_of_d}")
    days = (as_of_d - start_d).days + 1
    day = F.date_add(date_lit(start_d), F.col("id").cast("int"))
    iso_dow = (F.weekday(F.col("date_day")) + 1).cast("bigint")
    dow = iso_dow if iso_weekday else (iso_dow + 5) % 7 + 1
    return (
        spark.range(0, days)
        .select(day.alias("date_day"))
        .select(
            "date_day",
            F.year("date_day").cast("bigint").alias("year"),
            F.month("date_day").cast("bigint").alias("month"),
            F.dayofmonth("date_day").cast("bigint").alias("day_of_month"),
            F.quarter("date_day").cast("bigint").alias("quarter"),
            dow.alias("day_of_week"),
            F.weekofyear("date_day").cast("bigint").alias("week_of_year"),
            (F.col("date_day") == date_lit(as_of_d)).alias("is_today"),
            dow.isin(6, 7).alias("is_weekend"),
        )
    )


def fct_orders(
    int_orders_enriched: DataFrame, dim_customers: DataFrame, hot_customers: list[str] | None = None
) -> DataFrame:
    """Enriched lines with the customer surrogate key; unknown customers keep a NULL key.

    Lines of ``hot_customers`` are spread over many tasks.
    """
    keys = dim_customers.select("customer_id", "customer_sk")
    joined = split_skewed_join(int_orders_enriched, keys, "customer_id", "left", hot_customers)
    return joined.select(
        "customer_sk",
        "customer_id",
        "order_id",
        "order_date",
        "quantity",
        "unit_price",
        "total_sales",
        "product_id",
    )


def agg_daily_profitability(
    int_orders_enriched: DataFrame, weight_by_quantity: bool = False, ordered: bool = False
) -> DataFrame:
    """Daily sales, quantity, profit and distinct orders.

    By default profit is the per-package profit summed once per line, as the
    warehouse has always reported it; ``weight_by_quantity=True`` multiplies it by the
    line's quantity.
    """
    profit = F.col("profit") * F.col("quantity") if weight_by_quantity else F.col("profit")
    out = int_orders_enriched.groupBy("order_date").agg(
        F.sum("total_sales").cast(MONEY_SUM).alias("total_daily_sales"),
        F.sum("quantity").cast("bigint").alias("total_daily_quantity"),
        F.sum(profit).cast(MONEY_SUM).alias("total_daily_profit"),
        F.count_distinct("order_id").alias("total_daily_orders"),
    )
    return out.orderBy(F.asc_nulls_last("order_date")) if ordered else out


def agg_monthly_sales(int_orders_enriched: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct orders, quantity and sales per month and roast; an order counts under each of its roasts."""
    out = int_orders_enriched.groupBy(month_start("order_date").alias("sales_month"), "roast_type").agg(
        F.count_distinct("order_id").alias("number_of_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("total_sales").cast(MONEY_SUM).alias("total_monthly_sales"),
    )
    return out.orderBy(F.asc_nulls_last("sales_month")) if ordered else out


def agg_customer_product_lifetime(
    fct_orders: DataFrame, dim_products: DataFrame, include_product_id: bool = False
) -> DataFrame:
    """Per customer and product: first and last purchase, orders, quantity and spend, with labels.

    Totals are aggregated before the label join, so the join moves one row per
    (customer, product) rather than one per line.  By default ``product_id`` is not
    output, as in the published mart, so rows may repeat; ``include_product_id=True``
    keeps it as the second column.
    """
    totals = deal_by_order(fct_orders).groupBy("customer_id", "product_id").agg(
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity_purchased"),
        F.sum("total_sales").cast(MONEY_SUM).alias("total_lifetime_spend"),
    )
    labels = dim_products.select("product_id", "coffee_type", "roast_type")
    joined = totals.join(labels, on="product_id", how="left")
    cols = [
        "customer_id",
        "first_purchase_date",
        "last_purchase_date",
        "total_orders",
        "total_quantity_purchased",
        "total_lifetime_spend",
        "coffee_type",
        "roast_type",
    ]
    if include_product_id:
        cols.insert(1, "product_id")
    return joined.select(*cols)


def fct_customer_cohorts(fct_orders: DataFrame, ordered: bool = False) -> DataFrame:
    """Per customer and active month: sales, orders, first order date and months since it.

    Lines without a customer form their own monthly rows with NULL first date and period.
    """
    monthly = deal_by_order(fct_orders).groupBy("customer_id", month_start("order_date").alias("sales_month")).agg(
        F.sum("total_sales").cast(MONEY_SUM).alias("total_monthly_sales"),
        F.count_distinct("order_id").alias("monthly_order_count"),
        F.min("order_date").alias("_first_in_month"),
    )
    first = F.when(
        F.col("customer_id").isNotNull(), F.min("_first_in_month").over(Window.partitionBy("customer_id"))
    )
    out = monthly.withColumn("first_order_date", first).select(
        "customer_id",
        "sales_month",
        "first_order_date",
        months_apart("sales_month", "first_order_date").alias("cohort_period"),
        "total_monthly_sales",
        "monthly_order_count",
    )
    return out.orderBy(F.asc_nulls_last("customer_id"), F.asc_nulls_last("sales_month")) if ordered else out


def customer_surrogate_keys(customers: DataFrame) -> DataFrame:
    """One row per distinct non-NULL customer id with its MD5 surrogate key."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.select("customer_id", surrogate_key("customer_id").alias("customer_sk"))

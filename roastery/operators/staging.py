"""Staging models: typed, cleaned copies of the raw tables.

Each model is one filter plus one projection over its raw table, so the NULL-key
filter reaches the Parquet scan (``PushedFilters: [IsNotNull(...)]``) and only the
read columns are scanned.  Repeated rows and repeated ids are kept; keys are
checked by the quality suite, never enforced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.codes import coffee_name, loyalty_flag, roast_name
from roastery.functions.money import round_half_away, to_cents
from roastery.functions.text import clean_lower, split_name, strip_ws


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with an id: split name, cleaned email and text, parsed loyalty flag.

    ``customer_id`` is kept exactly as stored.  The name is split at its first space
    before stripping, so a leading space or a one-word name gives an empty first name.
    """
    first, last = split_name(F.col("customer_name"))
    return raw_customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("string").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        clean_lower("email").alias("email"),
        strip_ws("phone_number").alias("phone_number"),
        strip_ws("address_line_1").alias("address_line_1"),
        strip_ws("city").alias("city"),
        strip_ws("country").alias("country"),
        strip_ws("postcode").alias("postcode"),
        loyalty_flag("loyalty_card").alias("has_loyalty_card"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Order lines with an order id: ids as stored, the order's date, quantity as int."""
    return raw_orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("order_date").cast("date").alias("order_date"),
        F.col("quantity").cast("int").alias("quantity"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products with an id: expanded coffee and roast names, whole-unit size, money in cents."""
    return raw_products.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").cast("string").alias("product_id"),
        coffee_name("coffee_type").alias("coffee_type"),
        roast_name("roast_type").alias("roast_type"),
        round_half_away("size").alias("size"),
        to_cents("unit_price").alias("unit_price"),
        to_cents("price_per_100g").alias("price_per_100g"),
        to_cents("profit").alias("profit"),
    )

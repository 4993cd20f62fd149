"""The warehouse's twelve models as a dependency graph.

Each model names its inputs and a pure builder.  ``build_all`` chains the builders
lazily over raw DataFrames (one Spark plan per model); the stored refresh in
``roastery.plans.warehouse`` runs the same builders over tables it has just written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import marts, staging
from roastery.operators.joins import find_hot_keys
from roastery.operators.raw import raw_view
from roastery.sources.tables import SourceFolder

RAW_CUSTOMERS = "raw.customers"
RAW_ORDERS = "raw.orders"
RAW_PRODUCTS = "raw.products"

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_AS_OF = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class RunContext:
    """Parameters resolved once per refresh.

    With ``split_hot_keys`` the fact lookups find their hot keys first (one aggregation
    over the key column) and spread those keys' rows over many tasks.  Lazily built models
    leave skew to adaptive execution, which splits skewed partitions at run time.
    """

    spark: SparkSession
    start: dt.date = DEFAULT_START
    as_of: dt.date = DEFAULT_AS_OF
    split_hot_keys: bool = False


def _hot(ctx: RunContext, tables: dict[str, DataFrame], fact: str, key: str) -> list[str] | None:
    return find_hot_keys(tables[fact], key) if ctx.split_hot_keys else None


@dataclass(frozen=True)
class Model:
    """``PART_KEYS`` names the column by which a stored model can be cut into parts."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[[dict[str, DataFrame], RunContext], DataFrame]


MODELS: tuple[Model, ...] = (
    Model("stg_customers", "staging", (RAW_CUSTOMERS,), lambda t, c: staging.stg_customers(t[RAW_CUSTOMERS])),
    Model("stg_orders", "staging", (RAW_ORDERS,), lambda t, c: staging.stg_orders(t[RAW_ORDERS])),
    Model("stg_products", "staging", (RAW_PRODUCTS,), lambda t, c: staging.stg_products(t[RAW_PRODUCTS])),
    Model(
        "int_orders_enriched",
        "intermediate",
        ("stg_orders", "stg_products"),
        lambda t, c: marts.int_orders_enriched(
            t["stg_orders"], t["stg_products"], _hot(c, t, "stg_orders", "product_id")
        ),
    ),
    Model("dim_customers", "marts", ("stg_customers",), lambda t, c: marts.dim_customers(t["stg_customers"])),
    Model("dim_products", "marts", ("stg_products",), lambda t, c: marts.dim_products(t["stg_products"])),
    Model("dim_date", "marts", (), lambda t, c: marts.dim_date(c.spark, c.start, c.as_of)),
    Model(
        "fct_orders",
        "marts",
        ("int_orders_enriched", "dim_customers"),
        lambda t, c: marts.fct_orders(
            t["int_orders_enriched"], t["dim_customers"], _hot(c, t, "int_orders_enriched", "customer_id")
        ),
    ),
    Model(
        "agg_daily_profitability",
        "marts",
        ("int_orders_enriched",),
        lambda t, c: marts.agg_daily_profitability(t["int_orders_enriched"]),
    ),
    Model(
        "agg_monthly_sales",
        "marts",
        ("int_orders_enriched",),
        lambda t, c: marts.agg_monthly_sales(t["int_orders_enriched"]),
    ),
    Model(
        "agg_customer_product_lifetime",
        "marts",
        ("fct_orders", "dim_products"),
        lambda t, c: marts.agg_customer_product_lifetime(t["fct_orders"], t["dim_products"]),
    ),
    Model(
        "fct_customer_cohorts",
        "marts",
        ("fct_orders",),
        lambda t, c: marts.fct_customer_cohorts(t["fct_orders"]),
    ),
)

PART_KEYS: dict[str, str] = {
    "stg_customers": "customer_id",
    "dim_customers": "customer_id",
    "fct_customer_cohorts": "customer_id",
    "agg_customer_product_lifetime": "customer_id",
    "stg_products": "product_id",
    "dim_products": "product_id",
    "stg_orders": "product_id",
    "int_orders_enriched": "product_id",
    "fct_orders": "product_id",
    "agg_daily_profitability": "order_date",
    "agg_monthly_sales": "sales_month",
}

MODEL_NAMES: tuple[str, ...] = tuple(m.name for m in MODELS)
MODEL_LAYERS: dict[str, str] = {m.name: m.layer for m in MODELS}


def raw_tables(sources: SourceFolder) -> dict[str, DataFrame]:
    """The three raw tables as one load of the source folder would type them (no lineage columns)."""
    return {
        RAW_CUSTOMERS: raw_view(sources.customers, "customers"),
        RAW_ORDERS: raw_view(sources.order_lines, "order_lines"),
        RAW_PRODUCTS: raw_view(sources.products, "products"),
    }


def build_all(raw: dict[str, DataFrame], ctx: RunContext) -> dict[str, DataFrame]:
    """All twelve models as lazy DataFrames, each built from its inputs' plans."""
    tables = dict(raw)
    for model in MODELS:
        tables[model.name] = model.build(tables, ctx)
    return {name: tables[name] for name in MODEL_NAMES}


def warehouse_from_folder(
    spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START, as_of: dt.date = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """The twelve models over one load of the source folder, without writing anything."""
    return build_all(raw_tables(SourceFolder(spark, source_dir)), RunContext(spark, start, as_of))

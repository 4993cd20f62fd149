"""A small hand-worked warehouse: every model's rows and types checked against values worked by hand.

All customers, products and order lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roastery.operators import marts, quality
from roastery.plans.models import RunContext, build_all, raw_tables
from roastery.sources.tables import SourceFolder

CUSTOMERS = [
    ("C1", "Ada Park", " ADA@X.COM ", "Ireland", " Yes "),
    ("C2", "Bo de Vries", None, "France", "No"),
    ("C3", "Solo", "", "Peru", None),
    ("C4", " Lee Chan", "lee@x.com", "Peru", "1"),
    (None, "No Key", None, "Peru", None),
]
PRODUCTS = [
    ("P1", "Ara", "L", 1.0, 9.95, 0.995, 0.8955),
    ("P2", " ROB ", "d", 0.5, 5.37, 1.074, 0.3222),
    ("P3", "Lib", "M", 0.2, 4.365, 2.1825, 0.56745),
    ("P4", "Excelsa", "Medium", 2.5, 31.625, 1.265, 3.47875),
]
LINES = [
    ("O1", "2022-01-31", "C1", "P1", 2),
    ("O1", "2022-01-31", "C1", "P2", 1),
    ("O2", "2022-02-01", "C1", "P1", 3),
    ("O3", "2022-02-01", "C2", "P3", 4),
    ("O3", "2022-02-01", "C2", "P4", 1),
    ("O4", "2023-01-15", "C2", "P3", 1),
    ("O5", "2022-02-02", "C9", "P9", 2),
    (None, "2022-02-03", "C1", "P1", 1),
]


class _Folder(SourceFolder):
    def __init__(self, spark, tables):
        super().__init__(spark, "")
        self._tables = tables

    def table(self, name):
        return self._tables[name]


@pytest.fixture(scope="module")
def models(spark):
    customers = spark.createDataFrame(
        [(c[0], c[1], c[2], None, None, None, c[3], None, c[4]) for c in CUSTOMERS],
        "customer_id string, customer_name string, email string, phone_number string, address_line_1 string, "
        "city string, country string, postcode string, loyalty_card string",
    )
    products = spark.createDataFrame(
        PRODUCTS,
        "product_id string, coffee_type string, roast_type string, size double, unit_price double, "
        "price_per_100g double, profit double",
    )
    lines = spark.createDataFrame(
        [(o, dt.datetime.fromisoformat(d), c, p, q) for o, d, c, p, q in LINES],
        "order_id string, order_date timestamp_ntz, customer_id string, product_id string, quantity bigint",
    )
    folder = _Folder(spark, {"customers": customers, "products": products, "order_lines": lines})
    ctx = RunContext(spark, dt.date(2022, 1, 1), dt.date(2023, 12, 31))
    return build_all(raw_tables(folder), ctx)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_dim_customers(models):
    got = _rows(models["dim_customers"], "customer_id", "first_name", "last_name", "email", "customer_tier")
    assert got == sorted([
        ("C1", "Ada", "Park", "ada@x.com", "Loyal Customer"),
        ("C2", "Bo", "de Vries", "unknown", "Standard"),
        ("C3", "", "Solo", "", "Standard"),
        ("C4", "", "Lee Chan", "lee@x.com", "Loyal Customer"),
    ], key=repr)
    sk = {r.customer_id: r.customer_sk for r in models["dim_customers"].collect()}
    assert sk["C1"] == "1a2ddc2db4693cfd16d534cde5572cc1"


def test_stg_products(models):
    got = _rows(models["stg_products"], "product_id", "coffee_type", "roast_type", "size", "unit_price",
                "price_per_100g", "profit")
    assert got == [
        ("P1", "arabica", "light", 1, D("9.95"), D("1.00"), D("0.90")),
        ("P2", "robusta", "dark", 1, D("5.37"), D("1.07"), D("0.32")),
        ("P3", "liberica", "medium", 0, D("4.37"), D("2.18"), D("0.57")),
        ("P4", "excelsa", "medium", 3, D("31.63"), D("1.27"), D("3.48")),
    ]
    assert models["stg_products"].schema["unit_price"].dataType.simpleString() == "decimal(10,2)"


def test_int_orders_enriched(models):
    got = _rows(models["int_orders_enriched"], "order_id", "product_id", "quantity", "total_sales")
    assert got == sorted([
        ("O1", "P1", 2, D("19.90")), ("O1", "P2", 1, D("5.37")), ("O2", "P1", 3, D("29.85")),
        ("O3", "P3", 4, D("17.48")), ("O3", "P4", 1, D("31.63")), ("O4", "P3", 1, D("4.37")),
        ("O5", "P9", 2, None),
    ], key=repr)
    assert models["int_orders_enriched"].schema["total_sales"].dataType.simpleString() == "decimal(20,2)"


def test_daily_profitability_both_profit_rules(models):
    cols = ("order_date", "total_daily_sales", "total_daily_quantity", "total_daily_profit", "total_daily_orders")
    assert _rows(models["agg_daily_profitability"], *cols) == sorted([
        (dt.date(2022, 1, 31), D("25.27"), 3, D("1.22"), 1),
        (dt.date(2022, 2, 1), D("78.96"), 8, D("4.95"), 2),
        (dt.date(2022, 2, 2), None, 2, None, 1),
        (dt.date(2023, 1, 15), D("4.37"), 1, D("0.57"), 1),
    ], key=repr)
    weighted = marts.agg_daily_profitability(models["int_orders_enriched"], weight_by_quantity=True)
    assert {r.order_date: r.total_daily_profit for r in weighted.collect()} == {
        dt.date(2022, 1, 31): D("2.12"), dt.date(2022, 2, 1): D("8.46"),
        dt.date(2022, 2, 2): None, dt.date(2023, 1, 15): D("0.57"),
    }


def test_monthly_sales(models):
    got = _rows(models["agg_monthly_sales"], "sales_month", "roast_type", "number_of_orders",
                "total_quantity_sold", "total_monthly_sales")
    assert got == sorted([
        (dt.date(2022, 1, 1), "light", 1, 2, D("19.90")),
        (dt.date(2022, 1, 1), "dark", 1, 1, D("5.37")),
        (dt.date(2022, 2, 1), "light", 1, 3, D("29.85")),
        (dt.date(2022, 2, 1), "medium", 1, 5, D("49.11")),
        (dt.date(2022, 2, 1), None, 1, 2, None),
        (dt.date(2023, 1, 1), "medium", 1, 1, D("4.37")),
    ], key=repr)


def test_lifetime(models):
    got = _rows(models["agg_customer_product_lifetime"], "customer_id", "first_purchase_date",
                "last_purchase_date", "total_orders", "total_quantity_purchased", "total_lifetime_spend",
                "coffee_type", "roast_type")
    d = dt.date
    assert got == sorted([
        ("C1", d(2022, 1, 31), d(2022, 2, 1), 2, 5, D("49.75"), "arabica", "light"),
        ("C1", d(2022, 1, 31), d(2022, 1, 31), 1, 1, D("5.37"), "robusta", "dark"),
        ("C2", d(2022, 2, 1), d(2023, 1, 15), 2, 5, D("21.85"), "liberica", "medium"),
        ("C2", d(2022, 2, 1), d(2022, 2, 1), 1, 1, D("31.63"), "excelsa", "medium"),
        ("C9", d(2022, 2, 2), d(2022, 2, 2), 1, 2, None, None, None),
    ], key=repr)


def test_cohorts(models):
    got = _rows(models["fct_customer_cohorts"], "customer_id", "sales_month", "first_order_date",
                "cohort_period", "total_monthly_sales", "monthly_order_count")
    d = dt.date
    assert got == sorted([
        ("C1", d(2022, 1, 1), d(2022, 1, 31), 0, D("25.27"), 1),
        ("C1", d(2022, 2, 1), d(2022, 1, 31), 1, D("29.85"), 1),
        ("C2", d(2022, 2, 1), d(2022, 2, 1), 0, D("49.11"), 1),
        ("C2", d(2023, 1, 1), d(2022, 2, 1), 11, D("4.37"), 1),
        ("C9", d(2022, 2, 1), d(2022, 2, 2), 0, None, 1),
    ], key=repr)


def test_calendar_weekdays(spark):
    rows = marts.dim_date(spark, "2022-01-01", "2022-01-04").collect()
    assert [(r.week_of_year, r.is_today, r.day_of_week, r.is_weekend) for r in rows] == [
        (52, False, 5, False), (52, False, 6, True), (1, False, 7, True), (1, True, 1, False)]
    iso = marts.dim_date(spark, "2022-01-01", "2022-01-04", iso_weekday=True).collect()
    assert [(r.day_of_week, r.is_weekend) for r in iso] == [(6, True), (7, True), (1, False), (2, False)]


def test_suite_has_five_failures_from_the_orphan_line(models):
    report = quality.suite_report(models, dt.date(2023, 12, 31)).collect()
    assert len(report) == 70
    failing = sorted(r.check_name for r in report if r.status != "pass")
    assert failing == sorted([
        "relationships_fct_orders_product_id",
        "dq_order_customer_integrity",
        "not_null_int_orders_enriched_total_sales",
        "not_null_fct_orders_customer_sk",
        "not_null_agg_monthly_sales_roast_type",
    ])
    assert all(r.failures == 1 for r in report if r.status != "pass")

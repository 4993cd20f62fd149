"""Every data-quality check is seen to fire on a fault planted in real warehouse tables.

The faults (negated prices, flipped tiers, removed calendar days, ...) are made up
for the test and applied to the models built from the sf0.01 tables.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roastery.operators import marts, quality
from roastery.plans.models import warehouse_from_folder


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return warehouse_from_folder(spark, f"{data_root}/sf0.01")


def test_lifetime_date_order_fires(wh):
    t = wh["agg_customer_product_lifetime"]
    swapped = t.select(
        "customer_id",
        F.col("last_purchase_date").alias("first_purchase_date"),
        F.col("first_purchase_date").alias("last_purchase_date"),
    )
    expected = t.where("first_purchase_date < last_purchase_date").count()
    assert expected > 0
    assert quality.lifetime_date_order(swapped).count() == expected


def test_non_negative_marts_fire(wh):
    lines = wh["int_orders_enriched"].withColumn(
        "quantity", F.when(F.month("order_date") == 2, -F.col("quantity") * 1000).otherwise(F.col("quantity"))
    )
    assert quality.daily_non_negative(marts.agg_daily_profitability(lines)).count() > 0
    assert quality.monthly_non_negative(marts.agg_monthly_sales(lines)).count() > 0


def test_profit_outlier_fires_only_on_the_outlier(spark):
    days = [(dt.date(2024, 1, i + 1), "1.00") for i in range(10)] + [(dt.date(2024, 1, 11), "100.00")]
    df = spark.createDataFrame(days, "order_date date, p string").select(
        "order_date", F.col("p").cast("decimal(38,2)").alias("total_daily_profit")
    )
    got = [r.order_date for r in quality.daily_profit_outliers(df).collect()]
    assert got == [dt.date(2024, 1, 11)]
    assert quality.daily_profit_outliers(df.limit(1)).count() == 0


def test_tier_logic_fires(wh):
    flipped = wh["dim_customers"].withColumn(
        "customer_tier",
        F.when(F.col("customer_id").endswith("7"),
               F.when(F.col("customer_tier") == "Standard", "Loyal Customer").otherwise("Standard"))
        .otherwise(F.col("customer_tier")),
    )
    expected = wh["dim_customers"].where(F.col("customer_id").endswith("7")).count()
    assert quality.tier_logic(flipped).count() == expected > 0


def test_date_gaps_fire(wh):
    cal = wh["dim_date"]
    broken = cal.where(F.dayofmonth("date_day") != 15).unionByName(cal.where(F.col("date_day") == dt.date(2020, 3, 3)))
    got = quality.date_gaps(broken)
    months = cal.where(F.dayofmonth("date_day") == 15).count()
    assert got.count() == months + 1


def test_product_checks_fire(wh):
    negated = wh["stg_products"].withColumn("unit_price", -F.col("unit_price"))
    n = wh["stg_products"].where("unit_price > 0").count()
    assert quality.unit_price(negated).count() == n
    assert quality.product_non_negative(negated).count() >= n
    assert quality.profit_margin(negated).count() >= n
    same = wh["stg_products"].withColumn("profit", F.col("unit_price"))
    assert quality.profit_margin(same).count() == wh["stg_products"].where("unit_price IS NOT NULL").count()


def test_cohort_period_fires(wh):
    shifted = wh["fct_customer_cohorts"].withColumn("cohort_period", F.col("cohort_period") - 1)
    assert quality.cohort_period(shifted).count() == wh["fct_customer_cohorts"].where("cohort_period = 0").count()


def test_integrity_and_relationships_fire(wh):
    fct = wh["fct_orders"]
    assert quality.order_customer_integrity(fct, wh["dim_customers"]).count() == fct.where("customer_sk IS NULL").count()
    dims = wh["dim_products"].where(~F.col("product_id").endswith("1"))
    orphans = fct.where(F.col("product_id").isNotNull() & F.col("product_id").endswith("1")).count()
    assert quality.relationship_violations(fct, dims).count() >= orphans > 0


def test_sales_consistency_fires(wh):
    bumped = wh["int_orders_enriched"].withColumn(
        "total_sales",
        F.when(F.col("quantity") == 5, F.col("total_sales") + F.lit(0.01).cast("decimal(3,2)")).otherwise(F.col("total_sales")),
    )
    expected = wh["int_orders_enriched"].where("quantity = 5 AND unit_price IS NOT NULL").count()
    assert quality.sales_consistent(bumped).count() == expected > 0


def test_future_orders_fire(wh):
    staged = wh["stg_orders"]
    later = staged.where("order_date > DATE'2023-06-30'").count()
    assert quality.future_orders(staged, dt.date(2023, 6, 30)).count() == later > 0


def test_duplicate_email_and_unique_fire(wh, spark):
    shared = wh["stg_customers"].withColumn(
        "email", F.when(F.col("customer_id").endswith("3"), F.lit("shared@x.test")).otherwise(F.col("email"))
    )
    got = {r.email: r.email_count for r in quality.duplicate_email(shared).collect()}
    assert got["shared@x.test"] == wh["stg_customers"].where(F.col("customer_id").endswith("3")).count()
    tables = dict(wh, stg_customers=shared)
    unique = quality.unique_violations(tables).where("table_name = 'stg_customers' AND column_name = 'email'")
    assert "shared@x.test" in {r.value for r in unique.collect()}


def test_accepted_values_and_not_null_fire(wh):
    odd = wh["dim_products"].withColumn("coffee_type", F.lit("kona")).withColumn("roast_type", F.lit(None).cast("string"))
    got = {(r.column_name, r.value) for r in quality.accepted_values_violations(odd).collect()}
    assert got == {("coffee_type", "kona")}
    nulls = {(r.table_name, r.column_name): r.null_rows for r in quality.not_null_counts(dict(wh, dim_products=odd)).collect()}
    assert nulls[("dim_products", "roast_type")] == wh["dim_products"].count()

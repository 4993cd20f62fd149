"""What each customer will probably spend in the next twelve months.

Spend repeats only for customers who buy again, and how likely that is shows in how long
they have been silent.  For each band of silence the share of a year's spend that repeated
in the year after is learned from the last two years, and applied to the latest year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.dates import date_lit

# Bands of days since the last order, by their upper ends.
SILENCE = (30, 60, 90, 120, 180, 270, 365)
SHARES = tuple(i / 40 for i in range(61))
LEAST_CUSTOMERS = 20


def _year_of_spend(fct_orders: DataFrame, until: Column) -> DataFrame:
    """Per customer with lines dated up to ``until``: spend of the last twelve months, 0 if negative, and the band of silence."""
    lines = fct_orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= until))
    recent = F.when(F.col("order_date") > F.add_months(until, -12), F.col("total_sales").cast("double"))
    silent = F.datediff(until, F.max("order_date"))
    return lines.groupBy("customer_id").agg(
        F.greatest(F.coalesce(F.sum(recent), F.lit(0.0)), F.lit(0.0)).alias("spend"), sum((silent > days).cast("int") for days in SILENCE).alias("band")
    )


def repeating_shares(fct_orders: DataFrame, as_of: dt.date) -> dict[int, float]:
    """For each band, the share of a year's spend that came nearest to the spend of the year up to ``as_of``, over all customers."""
    until = date_lit(as_of)
    before = _year_of_spend(fct_orders, F.add_months(until, -12))
    after = _year_of_spend(fct_orders, until).select("customer_id", F.col("spend").alias("actual"))
    missed = [F.sum(F.abs(F.lit(share) * F.col("spend") - F.coalesce("actual", F.lit(0.0)))) for share in SHARES]
    errors = before.join(after, "customer_id", "left").groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.array(*missed).alias("missed"))
    found = errors.where(F.col("n") >= LEAST_CUSTOMERS).collect()  # one row per band
    # Of equal shares, the one nearest to plain repetition.
    return {r.band: min(zip(r.missed, SHARES, strict=True), key=lambda m: (m[0], abs(m[1] - 1)))[1] for r in found}


def projected_spend(fct_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """(customer_id, projected_spend) for every customer with an order line.

    Lines dated after ``as_of`` are typing errors and count for nothing.  Bands with few
    customers to learn from repeat the last year.
    """
    shares = repeating_shares(fct_orders, as_of)
    share = F.lit(1.0)
    for band, value in shares.items():
        share = F.when(F.col("band") == band, F.lit(value)).otherwise(share)
    everyone = fct_orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = _year_of_spend(fct_orders, date_lit(as_of)).select("customer_id", (share * F.col("spend")).alias("projected"))
    return everyone.join(known, "customer_id", "left").select("customer_id", F.coalesce("projected", F.lit(0.0)).alias("projected_spend"))

"""Spend projections and recommendations are backtested on the last year of orders."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roastery.operators.projection import projected_spend
from roastery.operators.recommendations import product_recommendations
from roastery.plans import model_jobs
from roastery.plans.models import warehouse_from_folder


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_projection_beats_repeating_the_last_year(spark, data_root, folder):
    lines = warehouse_from_folder(spark, f"{data_root}/{folder}")["fct_orders"]
    past = lines.where(F.col("order_date") < "2024-01-01")
    year = lambda y: lines.where(F.col("customer_id").isNotNull() & (F.year("order_date") == y)).groupBy("customer_id").agg(F.sum("total_sales").cast("double").alias("spend"))
    before, after = ({r.customer_id: r.spend or 0.0 for r in year(y).collect()} for y in (2023, 2024))
    projected = {r.customer_id: r.projected_spend for r in projected_spend(past, dt.date(2023, 12, 31)).collect()}
    assert all(math.isfinite(p) and p >= 0 for p in projected.values())
    repeated = {c: max(0.0, before.get(c, 0.0)) for c in projected}
    missed = lambda guess: sum(abs(guess[c] - after.get(c, 0.0)) for c in projected)
    assert missed(projected) <= missed(repeated)
    top = lambda guess: sum(after.get(c, 0.0) for c in sorted(projected, key=lambda c: (-guess[c], c))[: -(-len(projected) // 10)])
    assert top(projected) >= top(repeated)


def test_recommended_products_are_new_listed_and_complete(spark, data_root):
    t = warehouse_from_folder(spark, f"{data_root}/odd")
    lines = t["stg_orders"].where("customer_id is not null and product_id is not null")
    bought: dict[str, set[str]] = {}
    for r in lines.select("customer_id", "product_id").distinct().collect():
        bought.setdefault(r.customer_id, set()).add(r.product_id)
    listed = {r[0] for r in t["stg_products"].select("product_id").collect()}
    found: dict[str, dict[int, str]] = {}
    for r in model_jobs.product_recommendations(spark, f"{data_root}/odd").collect():
        found.setdefault(r.customer_id, {})[r.rank] = r.product_id
    for customer, own in bought.items():
        mine = found.get(customer, {})
        assert sorted(mine) == list(range(1, min(10, len(listed - own)) + 1))
        assert len(set(mine.values())) == len(mine) and set(mine.values()) <= listed - own


def test_recommendations_hit_as_often_as_the_best_sellers(spark, medium_dir):
    t = warehouse_from_folder(spark, medium_dir)
    lines = t["stg_orders"].where("customer_id is not null and product_id is not null").select("customer_id", "product_id", "order_date")
    past = lines.where(F.col("order_date") < "2024-07-01")
    listed = {r[0] for r in t["stg_products"].select("product_id").collect()}
    own, later, sold = {}, {}, {}
    for r in past.collect():
        own.setdefault(r.customer_id, set()).add(r.product_id)
        sold[r.product_id] = sold.get(r.product_id, 0) + 1
    for r in lines.where(F.col("order_date").between("2024-07-01", "2024-12-31")).collect():
        if r.customer_id in own and r.product_id in listed - own[r.customer_id]:
            later.setdefault(r.customer_id, set()).add(r.product_id)
    best = sorted(listed & set(sold), key=lambda p: (-sold[p], p))
    guesses: dict[str, set[str]] = {}
    for r in product_recommendations(past, t["stg_products"]).collect():
        guesses.setdefault(r.customer_id, set()).add(r.product_id)
    hits = sum(bool(guesses.get(c, set()) & new) for c, new in later.items())
    popular = sum(bool(set([p for p in best if p not in own[c]][:10]) & new) for c, new in later.items())
    assert hits >= 0.9 * popular, (hits, popular, len(later))

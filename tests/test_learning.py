"""Model-based reports checked by brute force, backtest and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from roastery.operators import analytics, learning
from roastery.plans import model_jobs
from roastery.plans.models import DEFAULT_AS_OF, warehouse_from_folder


def _apriori(baskets: list[frozenset], min_count: int) -> dict[tuple, int]:
    counts = Counter(item for b in baskets for item in b)
    level = {frozenset([i]) for i, c in counts.items() if c >= min_count}
    found = {tuple(sorted(s)): counts[next(iter(s))] for s in level}
    size = 1
    while level:
        size += 1
        cands = {a | b for a, b in itertools.combinations(level, 2) if len(a | b) == size}
        cands = {c for c in cands if all(frozenset(sub) in level for sub in itertools.combinations(c, size - 1))}
        tally = Counter()
        for b in baskets:
            if len(b) < size:
                continue
            for c in cands:
                if c <= b:
                    tally[c] += 1
        level = {c for c, n in tally.items() if n >= min_count}
        found.update({tuple(sorted(c)): tally[c] for c in level})
    return found


def test_frequent_sets_match_apriori(spark, data_root):
    folder = f"{data_root}/sf0.01"
    staged = warehouse_from_folder(spark, folder)["stg_orders"]
    baskets = [frozenset(r.items) for r in staged.where("product_id IS NOT NULL").groupBy("order_id")
               .agg(F.collect_set("product_id").alias("items")).collect()]
    n = len(baskets)
    expected = _apriori(baskets, math.ceil(0.001 * n))
    got = {tuple(r.items): (r.size, r.orders, r.support) for r in model_jobs.frequent_product_sets(spark, folder).collect()}
    assert set(got) == set(expected)
    for items, (size, orders, support) in got.items():
        assert size == len(items)
        assert orders == expected[items]
        assert support == pytest.approx(orders / n)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_backtest_beats_trailing_mean(spark, data_root, folder):
    monthly = warehouse_from_folder(spark, f"{data_root}/{folder}")["agg_monthly_sales"]
    forecast = learning.monthly_demand_forecast(monthly, train_end=dt.date(2023, 12, 1), horizon=3)
    preds = {(r.roast_type, r.forecast_month): r.forecast_quantity for r in forecast.collect()}
    actual = {(r.roast_type, r.sales_month): r.total_quantity_sold for r in monthly.collect() if r.sales_month}
    for roast in learning.FORECAST_ROASTS:
        train = sorted(m for (rt, m) in actual if rt == roast and dt.date(2019, 1, 1) <= m <= dt.date(2023, 12, 1))
        baseline = np.mean([actual[(roast, m)] for m in train[-12:]])
        test = [dt.date(2024, mo, 1) for mo in (1, 2, 3)]
        mae = np.mean([abs(actual[(roast, m)] - preds[(roast, m)]) for m in test])
        mae_base = np.mean([abs(actual[(roast, m)] - baseline) for m in test])
        assert mae <= mae_base + 1e-9, (roast, mae, mae_base)
        assert all(preds[(roast, m)] >= 0 for m in test)


def _auc(scores_labels):
    pos = [s for s, y in scores_labels if y == 1]
    neg = [s for s, y in scores_labels if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_churn_holdout_auc(spark, data_root, folder):
    fct = warehouse_from_folder(spark, f"{data_root}/{folder}")["fct_orders"]
    model, held = learning.train_churn_model(fct, dt.date(2024, 1, 1))
    scored = model.transform(held).select(
        F.element_at(vector_to_array("probability"), 2).alias("p"),
        "label",
    ).collect()
    assert _auc([(r.p, int(r.label)) for r in scored]) >= 0.75


def test_churn_scores_cover_customers_active_in_2024(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fct = warehouse_from_folder(spark, folder)["fct_orders"]
    active = {r.customer_id for r in fct.where(
        "customer_id IS NOT NULL AND order_date >= DATE'2024-01-01' AND order_date < DATE'2025-01-01'"
    ).select("customer_id").distinct().collect()}
    rows = model_jobs.customer_churn_scores(spark, folder).collect()
    assert {r.customer_id for r in rows} == active
    assert len(rows) == len(active)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_value_segments_are_a_local_optimum(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = warehouse_from_folder(spark, folder)
    rfm = analytics.customer_rfm_scores(analytics.customer_lifetime_summary(t["fct_orders"], t["int_orders_enriched"]), DEFAULT_AS_OF)
    feats = {r.customer_id: (r.monetary, np.array([r.f_recency, r.f_frequency, r.f_monetary]))
             for r in learning.segment_features(rfm).collect()}
    seg = {r.customer_id: r.segment for r in learning.value_segments(rfm).collect()}
    assert set(seg) == set(feats) and set(seg.values()) <= set(range(5))
    cents = {s: np.mean([feats[c][1] for c in seg if seg[c] == s], axis=0) for s in set(seg.values())}
    for c, s in seg.items():
        own = np.sum((feats[c][1] - cents[s]) ** 2)
        assert all(own <= np.sum((feats[c][1] - v) ** 2) + 1e-6 for v in cents.values())
    mean_money = [np.mean([feats[c][0] for c in seg if seg[c] == s]) for s in sorted(cents)]
    assert mean_money == sorted(mean_money)

"""Models trained on the order history: itemsets, demand forecast, churn scores, value segments.

* Frequent product sets use Spark ML's parallel FP-growth over per-order baskets.
* The demand forecast is a trailing mean over the monthly mart.
* Churn scores come from a logistic regression (Spark ML) on recency, frequency,
  spend and recent-activity features computed with aggregates as of a cut-off.
* Value segments are k-means clusters (Spark ML) on standardised recency, log
  frequency and log spend, polished with Lloyd steps until every customer is
  nearest to its own segment's mean.  Only the k centroids reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.dates import date_lit
from roastery.operators.joins import deal_by_order
from roastery.session import cut_lineage, new_work_dir

# --- frequent product sets -------------------------------------------------------------


def frequent_product_sets(stg_orders: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every set of products found together in at least ``min_support`` of the orders."""
    baskets = (
        stg_orders.where(F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
    )
    n = baskets.select(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"),
    )


# --- monthly demand forecast -------------------------------------------------------------

FORECAST_ROASTS = ("light", "medium", "dark")


def monthly_demand_forecast(
    agg_monthly_sales: DataFrame, train_end: dt.date = dt.date(2024, 12, 1), horizon: int = 3
) -> DataFrame:
    """Forecast quantity per roast for the ``horizon`` months after ``train_end``.

    Each month is forecast as the mean of the last twelve calendar months.  On small
    shops' histories, fitted trends missed by more than that mean.
    """
    last = date_lit(train_end)
    history = agg_monthly_sales.where(F.col("roast_type").isin(*FORECAST_ROASTS) & (F.col("sales_month") <= last))
    recent = F.when(F.col("sales_month") > F.add_months(last, -12), F.coalesce("total_quantity_sold", F.lit(0)).cast("double"))
    level = history.groupBy("roast_type").agg(F.greatest(F.avg(recent), F.lit(0.0)).alias("forecast_quantity"))
    months = F.array(*[F.add_months(last, h) for h in range(1, horizon + 1)])
    return level.select("roast_type", F.explode(months).alias("forecast_month"), "forecast_quantity")


# --- churn -------------------------------------------------------------------------------

CHURN_FEATURES = (
    "recency_days",
    "tenure_days",
    "orders",
    "log_spend",
    "orders_90",
    "orders_180",
    "orders_365",
    "active_months_365",
    "avg_gap_days",
)


def churn_features(fct_orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with an order before ``cutoff``: activity features as of ``cutoff``."""
    c = date_lit(cutoff)
    lines = fct_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") < c)
    )
    age = F.datediff(c, F.col("order_date"))

    def orders_within(days: int) -> Column:
        return F.count_distinct(F.when(age <= days, F.col("order_id")))

    per = deal_by_order(lines).groupBy("customer_id").agg(
        F.datediff(c, F.max("order_date")).alias("recency_days"),
        F.datediff(c, F.min("order_date")).alias("tenure_days"),
        F.count_distinct("order_id").alias("orders"),
        F.log1p(F.greatest(F.coalesce(F.sum("total_sales").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        orders_within(90).alias("orders_90"),
        orders_within(180).alias("orders_180"),
        orders_within(365).alias("orders_365"),
        F.count_distinct(F.when(age <= 365, F.trunc("order_date", "month"))).alias("active_months_365"),
        F.count_distinct("order_date").alias("_days"),
    )
    return per.withColumn(
        "avg_gap_days", F.col("tenure_days") / F.greatest(F.col("_days") - 1, F.lit(1))
    ).drop("_days").select("customer_id", *[F.col(f).cast("double").alias(f) for f in CHURN_FEATURES])


def churn_labels(fct_orders: DataFrame, cutoff: dt.date, horizon_days: int = 180) -> DataFrame:
    """Customers with an order before ``cutoff``; label 1 when none follows from ``cutoff`` to ``horizon_days`` later, both included."""
    c = date_lit(cutoff)
    end = F.date_add(c, horizon_days)
    lines = fct_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.max(F.col("order_date") < c).alias("_before"),
        F.max((F.col("order_date") >= c) & (F.col("order_date") <= end)).alias("_after"),
    ).where(F.col("_before")).select("customer_id", F.when(F.col("_after"), 0.0).otherwise(1.0).alias("label"))


def holdout_fold(customer_id: Column, folds: int = 5) -> Column:
    """A stable fold number per customer (0 is held out)."""
    return F.pmod(F.xxhash64(F.lit("churn-holdout"), customer_id), F.lit(folds))


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, scaler, model])


def train_churn_model(fct_orders: DataFrame, cutoff: dt.date, holdout: bool = True, model_dir: str | None = None):
    """Fit on customers of the training folds; returns (model, held-out rows with label and features).

    The fitted pipeline is saved to ``model_dir`` (default: a new folder below the
    shared checkpoint directory) and loaded back, so the scoring model is the stored
    artifact, free of the in-memory training summary.
    """
    data = churn_features(fct_orders, cutoff).join(churn_labels(fct_orders, cutoff), "customer_id")
    data = data.withColumn("_fold", holdout_fold(F.col("customer_id")))
    train = data.where(F.col("_fold") != 0) if holdout else data
    fitted = churn_pipeline().fit(train)
    path = model_dir or new_work_dir(fct_orders.sparkSession, "churn-model")
    fitted.write().save(path)
    return PipelineModel.load(path), data.where(F.col("_fold") == 0)


def score_churn(model, fct_orders: DataFrame, as_of: dt.date, active_since: dt.date) -> DataFrame:
    """Churn probability for every customer with an order in [active_since, as_of)."""
    features = churn_features(fct_orders, as_of)
    active = (
        fct_orders.where(
            F.col("customer_id").isNotNull()
            & (F.col("order_date") >= date_lit(active_since))
            & (F.col("order_date") < date_lit(as_of))
        )
        .select("customer_id")
        .distinct()
    )
    scored = model.transform(features.join(active, "customer_id"))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


# --- value segments ------------------------------------------------------------------------

SEGMENT_FEATURES = ("f_recency", "f_frequency", "f_monetary")


def segment_features(rfm: DataFrame) -> DataFrame:
    """Standardised recency, log(1 + frequency) and log(1 + monetary) per customer."""
    raw = rfm.select(
        "customer_id",
        F.col("monetary").cast("double").alias("monetary"),
        F.col("recency_days").cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    max_r = raw.select(F.max("r")).scalar()
    raw = raw.withColumn("r", F.coalesce(F.col("r"), max_r))
    stats = raw.select(*[F.struct(F.avg(c).alias("mu"), F.stddev_pop(c).alias("sd")).alias(c) for c in ("r", "f", "m")])
    out = raw
    for c, name in zip(("r", "f", "m"), SEGMENT_FEATURES):
        mu = stats.select(F.col(f"{c}.mu")).scalar()
        sd = stats.select(F.col(f"{c}.sd")).scalar()
        out = out.withColumn(name, (F.col(c) - mu) / F.when(sd > 0, sd).otherwise(F.lit(1.0)))
    return out.select("customer_id", "monetary", *SEGMENT_FEATURES)


def _nearest(centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid (lowest index on ties), as an expression over the features."""
    dists = [
        sum((F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(SEGMENT_FEATURES)) for c in centroids
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def _centroids(assigned: DataFrame, k: int, previous: list[list[float]]) -> list[list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in SEGMENT_FEATURES]).collect()
    found = {r["cluster"]: [r[f] for f in SEGMENT_FEATURES] for r in rows}
    return [found.get(i, previous[i]) for i in range(k)]


def value_segments(rfm: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """customer_id and segment 0..k-1, numbered by ascending mean monetary of the segment."""
    feats = cut_lineage(segment_features(rfm))
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = cut_lineage(feats.withColumn("cluster", _nearest(centroids)))
    while True:  # until no customer is nearer to another segment's mean
        centroids = _centroids(assigned, k, centroids)
        moved = cut_lineage(assigned.withColumn("next", _nearest(centroids)))
        changed = moved.where(F.col("next") != F.col("cluster")).limit(1).count()
        assigned = moved.drop("cluster").withColumnRenamed("next", "cluster")
        if changed == 0:
            break
    order = assigned.groupBy("cluster").agg(F.avg("monetary").alias("mean_monetary")).collect()
    ranking = sorted(order, key=lambda r: (math.inf if r["mean_monetary"] is None else r["mean_monetary"], r["cluster"]))
    mapping = {r["cluster"]: i for i, r in enumerate(ranking)}
    segment = F.lit(None).cast("int")
    for cluster, seg in mapping.items():
        segment = F.when(F.col("cluster") == cluster, F.lit(seg)).otherwise(segment)
    return assigned.select("customer_id", segment.alias("segment"))

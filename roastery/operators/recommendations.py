"""Products that customers have not bought yet but probably would.

Factors of customers and products are learned from all purchases, and customers with
similar factors form taste groups.  Each group has one list of all products, ordered by how
well they sell in the group and in the whole shop.  A customer who bought ``n`` products
finds its best ``k`` new ones among the first ``n + k`` of its list, so the work grows with
the purchases and not with all pairs of customers and products.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators.ranking import with_global_position
from roastery.session import cut_lineage

# The shop's overall sales weigh as much as this many lines of a group.
SHOP_LINES = 2_000


def taste_groups(purchases: DataFrame, groups: int, factors: int = 8, seed: int = 11) -> DataFrame:
    """(customer_id, group) from learned factors; ``purchases`` has the lines of each customer and product."""
    numbered = purchases
    for column in ("customer_id", "product_id"):
        ids = with_global_position(purchases.select(column).distinct(), [F.col(column)], f"{column}_number")
        numbered = numbered.join(ids.withColumn(f"{column}_number", F.col(f"{column}_number").cast("int")), column)
    numbered = cut_lineage(numbered)
    learner = ALS(
        rank=factors, implicitPrefs=True, alpha=10.0, maxIter=8, seed=seed, userCol="customer_id_number", itemCol="product_id_number", ratingCol="lines"
    )
    tastes = learner.fit(numbered).userFactors.select(F.col("id").alias("customer_id_number"), array_to_vector("features").alias("features"))
    grouped = KMeans(k=groups, seed=seed, maxIter=20).fit(tastes).transform(tastes).select("customer_id_number", F.col("prediction").alias("group"))
    return numbered.select("customer_id", "customer_id_number").distinct().join(grouped, "customer_id_number").select("customer_id", "group")


def product_recommendations(stg_orders: DataFrame, stg_products: DataFrame, k: int = 10, groups: int = 6) -> DataFrame:
    """(customer_id, rank, product_id): the ``k`` best listed products that each customer never bought, fewer if there are no more."""
    lines = stg_orders.where("customer_id is not null and product_id is not null")
    purchases = cut_lineage(lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("lines")))
    if purchases.isEmpty():
        return purchases.select("customer_id", F.lit(1).alias("rank"), "product_id")
    tastes = cut_lineage(taste_groups(purchases, groups))
    listed = stg_products.select("product_id").distinct()

    sold = purchases.join(tastes, "customer_id").groupBy("group", "product_id").agg(F.sum("lines").alias("lines"))
    shop = sold.groupBy("product_id").agg((F.sum("lines") * SHOP_LINES).alias("overall"))
    total = sold.select(F.sum("lines")).scalar()
    every = listed.join(shop, "product_id", "left").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    worth = F.coalesce("lines", F.lit(0.0)) + F.coalesce("overall", F.lit(0.0)) / total
    best = Window.partitionBy("group").orderBy(F.desc("worth"), "product_id")
    lists = every.join(sold, ["group", "product_id"], "left").withColumn("worth", worth).select(
        "group", "product_id", F.row_number().over(best).alias("place")
    )

    depth = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("bought"))
    places = tastes.join(depth, "customer_id").select("customer_id", "group", F.explode(F.sequence(F.lit(1), F.col("bought") + k)).alias("place"))
    fresh = places.join(lists, ["group", "place"]).join(purchases, ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return fresh.select("customer_id", rank.cast("int").alias("rank"), "product_id").where(F.col("rank") <= k)

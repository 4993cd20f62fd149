"""Fact-to-dimension lookups that spread hot keys over many tasks.

A key holding a large share of the fact (the house-blend product, the wholesale
customer) lands in one shuffle partition of a sort-merge join.  Adaptive execution
splits such partitions at run time; this module does it in the plan when asked:

1. hot keys are found in one aggregation over the key column (keys with at least
   ``hot_share`` of the fact's rows, so at most 1 / ``hot_share`` keys);
2. their fact rows get a piece number, and their few dimension rows are repeated for
   each piece, so the join on key and piece spreads them.  Rows with a NULL key match
   nothing and are spread alike.

The fact is scanned once, and every other row is joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE = "_piece"


def deal_by_order(lines: DataFrame) -> DataFrame:
    """Order lines dealt out by customer and order before they are summed per customer.

    Lines that were joined by customer lie together by customer, and Spark would sum them
    where they lie, the largest customer's all in one task.

    They keep the session's number of shuffle partitions.  Adaptive execution would merge
    partitions by their packed size, and the sums of a task take many times that in memory.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(parts, "customer_id", "order_id")


def find_hot_keys(fact: DataFrame, key: str, hot_share: float = 0.01) -> list[str]:
    """Keys holding at least ``hot_share`` of the fact's non-NULL rows (so at most 1 / hot_share keys).

    One pass over the key column: rows are counted per key with partial aggregation
    (map-side, in the JVM), and the share threshold is a scalar subquery over the
    same counts; only the hot keys reach the driver.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    hot = counts.where(F.col("_n") >= F.lit(hot_share) * total)
    return [r[key] for r in hot.select(key).collect()]


def split_skewed_join(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "left", hot_keys: list[str] | None = None, pieces: int | None = None
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of ``hot_keys`` spread over ``pieces`` (one per shuffle partition by default)."""
    if how not in ("left", "inner"):
        raise ValueError("split joins keep the fact whole: use how='left' or 'inner'")
    if not hot_keys:
        return fact.join(dim, key, how)
    pieces = pieces or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot, first = F.col(key).isin(*hot_keys), F.lit(0).cast("long")
    own = F.pmod(F.xxhash64(*fact.columns), F.lit(pieces).cast("long"))
    spread = fact.withColumn(_PIECE, F.when(hot | F.col(key).isNull(), own).otherwise(first))
    repeated = dim.withColumn(_PIECE, F.explode(F.when(hot, F.sequence(first, F.lit(pieces - 1).cast("long"))).otherwise(F.array(first))))
    return spread.join(repeated, [key, _PIECE], how).drop(_PIECE)

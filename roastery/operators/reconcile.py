"""Reconciliation of row counts and control totals across source, raw and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source table, raw table, staged table, key column, whether quantity is totalled.
PAIRS = (
    ("order_lines", "orders", "stg_orders", "order_id", True),
    ("customers", "customers", "stg_customers", "customer_id", False),
    ("products", "products", "stg_products", "product_id", False),
)

MEASURES = ("source_rows", "raw_rows", "staged_rows", "dropped_null_keys", "source_quantity", "staged_quantity")


def reconcile(sources: dict[str, DataFrame], raw: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """One row per table: source, raw and staged rows, NULL keys dropped, quantity totals, matches.

    Each layer is reduced by one global aggregate (one scan per table); the one-row
    results are unioned and folded per table, so no join is needed.
    """
    parts = []
    for source_name, raw_name, staged_name, key, with_qty in PAIRS:
        name = F.lit(raw_name).alias("table_name")
        qty = F.sum("quantity").cast("bigint") if with_qty else F.lit(None).cast("bigint")
        parts.append(sources[source_name].agg(F.count(F.lit(1)).alias("source_rows"), qty.alias("source_quantity")).select(name, "*"))
        parts.append(
            raw[raw_name]
            .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col(key).isNull()).cast("bigint").alias("dropped_null_keys"))
            .select(name, "*")
        )
        qty = F.sum("quantity").cast("bigint") if with_qty else F.lit(None).cast("bigint")
        parts.append(staged[staged_name].agg(F.count(F.lit(1)).alias("staged_rows"), qty.alias("staged_quantity")).select(name, "*"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    folded = stacked.groupBy("table_name").agg(*[F.max(m).alias(m) for m in MEASURES])
    matches = (F.col("raw_rows") == F.col("source_rows")) & (
        F.col("staged_rows") == F.col("raw_rows") - F.col("dropped_null_keys")
    )
    return folded.select("table_name", "source_rows", "raw_rows", "staged_rows", "dropped_null_keys",
                         "source_quantity", "staged_quantity", matches.alias("matches"))

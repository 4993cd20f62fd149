"""Data-quality checks over the warehouse tables.

Every check returns the violating rows (or values); an empty result passes.
``suite_report`` runs all 70 declared and hand-written checks as one Spark job and
reports each check's failure count, severity and status.

Plan notes:

* Not-null checks and row-level hand-written checks on one table are fused into a
  single aggregate of ``count_if`` expressions, so the suite passes over each table
  once for all of them.
* Statistics of the outlier check are uncorrelated scalar subqueries: Spark runs the
  one-row aggregate first and filters with its values, with no join.
* Key checks are anti joins against the distinct parent keys; NULL child keys are
  kept or dropped as each check defines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.codes import ACCEPTED_COFFEE_TYPES, ACCEPTED_ROAST_TYPES, LOYAL_TIER, STANDARD_TIER
from roastery.functions.dates import date_lit
from roastery.operators.sequences import next_in_group
from roastery.operators.signed import COPIES, gained

# Columns the warehouse declares not null, per table.
NOT_NULL_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_customers", ("customer_id", "first_name", "has_loyalty_card")),
    ("stg_orders", ("order_id", "customer_id", "product_id", "order_date", "quantity")),
    ("stg_products", ("product_id", "coffee_type", "roast_type", "size", "unit_price", "price_per_100g", "profit")),
    ("int_orders_enriched", ("order_id", "order_date", "customer_id", "product_id", "quantity", "total_sales")),
    ("agg_customer_product_lifetime", ("customer_id", "first_purchase_date", "last_purchase_date")),
    ("agg_daily_profitability", ("order_date",)),
    ("agg_monthly_sales", ("sales_month", "roast_type")),
    ("dim_customers", ("customer_sk", "customer_id", "email", "country")),
    ("dim_date", ("date_day",)),
    ("dim_products", ("product_id", "coffee_type", "roast_type", "size", "unit_price")),
    ("fct_customer_cohorts", ("customer_id", "sales_month", "first_order_date", "cohort_period")),
    ("fct_orders", ("customer_sk", "order_id", "order_date", "product_id")),
)

# Columns the warehouse declares unique.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_products", "product_id"),
    ("agg_daily_profitability", "order_date"),
    ("dim_customers", "customer_sk"),
    ("dim_customers", "customer_id"),
    ("dim_date", "date_day"),
    ("dim_products", "product_id"),
)

# Accepted values of the product dimension.
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("dim_products", "coffee_type", ACCEPTED_COFFEE_TYPES),
    ("dim_products", "roast_type", ACCEPTED_ROAST_TYPES),
)


def _any_negative(*cols: str) -> Column:
    cond = None
    for c in cols:
        term = F.col(c) < 0
        cond = term if cond is None else (cond | term)
    return cond


# --- declared checks --------------------------------------------------------------


def not_null_counts(tables: dict[str, DataFrame], declared=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per declared (table, column): rows where the column is NULL."""
    parts = []
    for table, cols in declared:
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], list(cols), "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(parts)


def unique_violations(tables: dict[str, DataFrame], declared=UNIQUE_COLUMNS) -> DataFrame:
    """One row per (table, column, value) where a non-NULL value occurs more than once."""
    parts = []
    for table, col in declared:
        counts = (
            tables[table]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_records")
        )
    return _union(parts)


def accepted_values_violations(dim_products: DataFrame, accepted=ACCEPTED_VALUES) -> DataFrame:
    """One row per (column, value) for non-NULL values outside the column's accepted list."""
    parts = []
    for _, col, values in accepted:
        bad = (
            dim_products.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
        parts.append(bad.select(F.lit(col).alias("column_name"), "value", "n_records"))
    return _union(parts)


def _orphans(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The key of each line whose key is not among ``keys``; lines are counted per key before they meet the keys."""
    counted = lines.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias(COPIES))
    return gained(counted.join(keys, keys.columns, "left_anti"))


def relationship_violations(fct_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL product id has no row in the product dimension; repeats kept."""
    parents = dim_products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return _orphans(fct_orders.where(F.col("product_id").isNotNull()), parents)


# --- hand-written checks -------------------------------------------------------------

# Row-level hand-written checks: (check name, table, predicate of a violating row).
# The predicate takes the run date; a NULL predicate counts as passing.


def _tier_wrong(as_of=None) -> Column:
    flag, tier = F.col("has_loyalty_card"), F.col("customer_tier")
    return (flag & (tier != F.lit(LOYAL_TIER))) | (~flag & (tier != F.lit(STANDARD_TIER)))


def _future(as_of=None) -> Column:
    cutoff = F.current_date() if as_of is None else date_lit(as_of)
    return F.col("order_date") > cutoff


ROW_CHECKS: tuple[tuple[str, str, Callable], ...] = (
    ("dq_lifetime_date_order", "agg_customer_product_lifetime",
     lambda d=None: F.col("first_purchase_date") > F.col("last_purchase_date")),
    ("dq_daily_non_negative", "agg_daily_profitability",
     lambda d=None: _any_negative("total_daily_sales", "total_daily_quantity", "total_daily_profit", "total_daily_orders")),
    ("dq_monthly_non_negative", "agg_monthly_sales",
     lambda d=None: _any_negative("number_of_orders", "total_quantity_sold", "total_monthly_sales")),
    ("dq_tier_logic", "dim_customers", _tier_wrong),
    ("dq_product_non_negative", "dim_products", lambda d=None: _any_negative("unit_price", "price_per_100g", "profit")),
    ("dq_cohort_period", "fct_customer_cohorts", lambda d=None: F.col("cohort_period") < 0),
    ("dq_sales_consistent", "int_orders_enriched",
     lambda d=None: F.col("total_sales") != F.col("quantity") * F.col("unit_price")),
    ("dq_future_orders", "stg_orders", _future),
    ("dq_unit_price", "stg_products", lambda d=None: F.col("unit_price") < 0),
    ("dq_profit_margin", "stg_products", lambda d=None: F.col("profit") >= F.col("unit_price")),
)
_ROW_CHECK = {name: (table, pred) for name, table, pred in ROW_CHECKS}


def lifetime_date_order(agg_customer_product_lifetime: DataFrame) -> DataFrame:
    return agg_customer_product_lifetime.where(_ROW_CHECK["dq_lifetime_date_order"][1]()).select(
        "customer_id", "first_purchase_date", "last_purchase_date"
    )


def daily_non_negative(agg_daily_profitability: DataFrame) -> DataFrame:
    return agg_daily_profitability.where(_ROW_CHECK["dq_daily_non_negative"][1]())


def daily_profit_outliers(agg_daily_profitability: DataFrame, k: float = 3.0) -> DataFrame:
    """Days whose profit is more than ``k`` sample standard deviations from the mean daily profit.

    The mean is rounded to cents, halves away from zero.  With fewer than two days the
    deviation is NULL and nothing is reported.
    """
    days = agg_daily_profitability.where(F.col("total_daily_profit").isNotNull())
    mean = days.select(F.round(F.avg("total_daily_profit"), 2)).scalar()
    sd = days.select(F.stddev_samp(F.col("total_daily_profit").cast("double"))).scalar()
    return days.where(F.abs(F.col("total_daily_profit") - mean).cast("double") > F.lit(k) * sd).select(
        "order_date", "total_daily_profit"
    )


def monthly_non_negative(agg_monthly_sales: DataFrame) -> DataFrame:
    return agg_monthly_sales.where(_ROW_CHECK["dq_monthly_non_negative"][1]())


def tier_logic(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.where(_tier_wrong()).select("customer_id", "has_loyalty_card", "customer_tier")


def date_gaps(dim_date: DataFrame, date_col: str = "date_day", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Days that are not the previous day plus one (duplicates included), with that previous day.

    Each day is paired with the next day of its series by the range-partitioned
    next-row operator, so no series has to fit in one task; pass ``partition_by``
    columns to check many per-entity series at once.
    """
    days = dim_date.select(*partition_by, date_col)
    paired = next_in_group(days, list(partition_by), [date_col], date_col, "_next")
    gaps = paired.where(F.col("_next").isNotNull() & (F.col("_next") != F.date_add(F.col(date_col), 1)))
    return gaps.select(*partition_by, F.col("_next").alias(date_col), F.col(date_col).alias("prev_date"))


def product_non_negative(dim_products: DataFrame) -> DataFrame:
    return dim_products.where(_ROW_CHECK["dq_product_non_negative"][1]()).select(
        "product_id", "unit_price", "price_per_100g", "profit"
    )


def cohort_period(fct_customer_cohorts: DataFrame) -> DataFrame:
    return fct_customer_cohorts.where(_ROW_CHECK["dq_cohort_period"][1]()).select(
        "customer_id", "sales_month", "first_order_date", "cohort_period"
    )


def order_customer_integrity(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact rows whose customer key is NULL or unknown to the dimension (NULL keys reported)."""
    keys = dim_customers.select("customer_sk").where(F.col("customer_sk").isNotNull()).distinct()
    return _orphans(fct_orders, keys)


def sales_consistent(int_orders_enriched: DataFrame) -> DataFrame:
    return int_orders_enriched.where(_ROW_CHECK["dq_sales_consistent"][1]()).select(
        "order_id", "total_sales", "quantity", "unit_price"
    )


def future_orders(stg_orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return stg_orders.where(_future(as_of)).select("order_id", "order_date")


def unit_price(stg_products: DataFrame) -> DataFrame:
    """Products with a negative price; a zero price passes."""
    return stg_products.where(_ROW_CHECK["dq_unit_price"][1]()).select("product_id", "unit_price")


def profit_margin(stg_products: DataFrame) -> DataFrame:
    return stg_products.where(_ROW_CHECK["dq_profit_margin"][1]()).select("product_id", "unit_price", "profit")


def duplicate_email(stg_customers: DataFrame) -> DataFrame:
    return (
        stg_customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("email_count"))
        .where(F.col("email_count") > 1)
    )


# --- the suite -----------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    name: str
    table: str
    run: Callable[[dict[str, DataFrame], dt.date], DataFrame]
    severity: str = "error"


# Hand-written checks that group, join or compare rows, run as their own branches.
SET_CHECKS: tuple[Check, ...] = (
    Check("dq_daily_profit_outliers", "agg_daily_profitability",
          lambda t, d: daily_profit_outliers(t["agg_daily_profitability"]), "warn"),
    Check("dq_date_gaps", "dim_date", lambda t, d: date_gaps(t["dim_date"])),
    Check("dq_order_customer_integrity", "fct_orders",
          lambda t, d: order_customer_integrity(t["fct_orders"], t["dim_customers"])),
    Check("dq_duplicate_email", "stg_customers", lambda t, d: duplicate_email(t["stg_customers"])),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report_row(check: str, table: str, severity: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _row_level_counts(tables: dict[str, DataFrame], as_of: dt.date) -> list[DataFrame]:
    """One aggregate per table holding all its not-null and row-level check counts."""
    per_table: dict[str, list[tuple[str, Column]]] = {}
    for table, cols in NOT_NULL_COLUMNS:
        for c in cols:
            per_table.setdefault(table, []).append((f"not_null_{table}_{c}", F.col(c).isNull()))
    for name, table, pred in ROW_CHECKS:
        per_table.setdefault(table, []).append((name, pred(as_of)))
    parts = []
    for table, checks in per_table.items():
        names = [n for n, _ in checks]
        counts = tables[table].agg(*[F.count_if(cond).cast("bigint").alias(n) for n, cond in checks])
        parts.append(
            counts.unpivot([], names, "check_name", "failures").select(
                "check_name", F.lit(table).alias("table_name"), F.lit("error").alias("severity"), "failures"
            )
        )
    return parts


def suite_report(tables: dict[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """All 70 checks as one DataFrame: check_name, table_name, severity, failures, status.

    Declared checks are named ``kind_table_column``; hand-written ones by their own
    name.  The not-null checks and row-level hand-written checks of a table are one
    aggregate over that table; grouped and joined checks are their own branches.  A
    failing check does not stop the others: every count is computed in the same job
    and graded afterwards (pass at zero, otherwise warn or fail).
    """
    as_of_d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    parts: list[DataFrame] = _row_level_counts(tables, as_of_d)

    declared_unique = unique_violations(tables)
    unique_counts = declared_unique.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n"))
    all_unique = tables["dim_date"].sparkSession.createDataFrame(
        [(t, c) for t, c in UNIQUE_COLUMNS], "table_name string, column_name string"
    )
    parts.append(
        all_unique.join(unique_counts, on=["table_name", "column_name"], how="left").select(
            F.concat(F.lit("unique_"), F.col("table_name"), F.lit("_"), F.col("column_name")).alias("check_name"),
            "table_name",
            F.lit("error").alias("severity"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failures"),
        )
    )

    bad = tables["dim_products"].agg(
        *[
            F.count_distinct(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*values), F.col(col))).alias(col)
            for _, col, values in ACCEPTED_VALUES
        ]
    )
    parts.append(
        bad.unpivot([], [c for _, c, _ in ACCEPTED_VALUES], "column_name", "failures").select(
            F.concat(F.lit("accepted_values_dim_products_"), F.col("column_name")).alias("check_name"),
            F.lit("dim_products").alias("table_name"),
            F.lit("error").alias("severity"),
            F.col("failures").cast("bigint").alias("failures"),
        )
    )

    orphans = relationship_violations(tables["fct_orders"], tables["dim_products"])
    parts.append(
        _report_row(
            "relationships_fct_orders_product_id", "fct_orders", "error",
            orphans.agg(F.count(F.lit(1)).alias("failures")),
        )
    )

    for check in SET_CHECKS:
        failures = check.run(tables, as_of_d).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(_report_row(check.name, check.table, check.severity, failures))

    report = _union(parts)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status)

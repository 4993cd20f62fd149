"""Sales analytics over the warehouse models.

Most reports aggregate before they join or rank, so hot keys (the house-blend product,
the wholesale customer) are combined map-side and later shuffles move one row per
group rather than one per order line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.dates import date_lit, month_start, utc_instant
from roastery.functions.text import strip_ws
from roastery.operators.joins import deal_by_order
from roastery.operators.ranking import with_global_position

MONEY_SUM = "decimal(38,2)"


def cohort_retention_matrix(fct_customer_cohorts: DataFrame) -> DataFrame:
    """Share of each monthly acquisition cohort's customers active in each later period."""
    rows = fct_customer_cohorts.where(F.col("customer_id").isNotNull()).withColumn(
        "cohort_month", month_start("first_order_date")
    )
    sizes = (
        rows.select("cohort_month", "customer_id")
        .distinct()
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    periods = rows.groupBy("cohort_month", "cohort_period").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("total_monthly_sales").cast(MONEY_SUM).alias("period_sales"),
    )
    joined = periods.join(sizes, periods["cohort_month"].eqNullSafe(sizes["cohort_month"]), "left")
    return joined.select(
        periods["cohort_month"],
        "cohort_period",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
        "period_sales",
    )


def favourite_roasts(int_orders_enriched: DataFrame) -> DataFrame:
    """Per customer, the roast with the largest summed quantity (ties to the first name)."""
    per_roast = (
        int_orders_enriched.where(F.col("customer_id").isNotNull() & F.col("roast_type").isNotNull())
        .groupBy("customer_id", "roast_type")
        .agg(F.sum("quantity").alias("qty"))
    )
    order_key = F.struct(F.col("qty").isNull().alias("no_qty"), (-F.col("qty")).alias("neg_qty"), F.col("roast_type"))
    return per_roast.groupBy("customer_id").agg(F.min_by("roast_type", order_key).alias("favourite_roast"))


def customer_lifetime_summary(fct_orders: DataFrame, int_orders_enriched: DataFrame) -> DataFrame:
    """One row per customer: first and last order, orders, quantity, spend, active months, favourite roast."""
    totals = (
        deal_by_order(fct_orders.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("total_sales").cast(MONEY_SUM).alias("spend"),
            F.count_distinct(month_start("order_date")).alias("active_months"),
        )
    )
    return totals.join(favourite_roasts(int_orders_enriched), "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date", "orders", "quantity", "spend", "active_months",
        "favourite_roast",
    )


def top_products_monthly(int_orders_enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue per month, ranked without ties.

    Spark plans the rank filter as a partial per-partition top-k before the shuffle,
    so at most ``k`` rows per month leave each map task.
    """
    monthly = (
        int_orders_enriched.where(
            F.col("order_date").isNotNull() & F.col("product_id").isNotNull() & F.col("total_sales").isNotNull()
        )
        .groupBy(month_start("order_date").alias("sales_month"), "product_id")
        .agg(
            F.sum("total_sales").cast(MONEY_SUM).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
    )
    w = Window.partitionBy("sales_month").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "sales_month", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "quantity"
    )


def country_roast_sales(int_orders_enriched: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Yearly revenue and quantity by customer country and roast, with the roast's share of the country."""
    countries = stg_customers.select("customer_id", "country")
    # Summed per customer first, so that the join moves a few rows even of the largest one.
    per_customer = int_orders_enriched.groupBy("customer_id", F.year("order_date").cast("int").alias("year"), "roast_type").agg(
        F.sum("total_sales").cast(MONEY_SUM).alias("total_sales"), F.sum("quantity").alias("quantity")
    )
    groups = per_customer.join(countries, "customer_id", "left").groupBy("year", "country", "roast_type").agg(
        F.sum("total_sales").cast(MONEY_SUM).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )
    total = F.sum("revenue").over(Window.partitionBy("year", "country"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return groups.select("year", "country", "roast_type", "revenue", "quantity", share.alias("share"))


def loyalty_tier_sales(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Monthly revenue, orders and average order value per customer tier ('Unknown' without a key)."""
    tiers = dim_customers.select("customer_sk", "customer_tier").distinct()
    # Summed per customer and order first, so that single lines never meet the tiers.
    orders = fct_orders.groupBy("customer_sk", month_start("order_date").alias("sales_month"), "order_id").agg(F.sum("total_sales").alias("total_sales"))
    tiered = orders.join(tiers, "customer_sk", "left").withColumn(
        "customer_tier", F.when(F.col("customer_sk").isNull(), F.lit("Unknown")).otherwise(F.col("customer_tier"))
    )
    out = tiered.groupBy("sales_month", "customer_tier").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_sales").cast(MONEY_SUM).alias("revenue"),
    )
    return out.withColumn("avg_order_value", (F.col("revenue").cast("double") / F.col("orders")).cast("double"))


def repeat_purchase_intervals(stg_orders: DataFrame) -> DataFrame:
    """Days between each customer's consecutive distinct order dates."""
    dates = (
        stg_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    seq = dates.select(
        "customer_id",
        "order_date",
        F.lag("order_date").over(w).alias("previous_date"),
        F.row_number().over(w).alias("order_number"),
    )
    return seq.where(F.col("previous_date").isNotNull()).select(
        "customer_id",
        "order_date",
        "previous_date",
        F.datediff("order_date", "previous_date").cast("int").alias("gap_days"),
        F.col("order_number").cast("int").alias("order_number"),
    )


def customer_reactivations(stg_orders: DataFrame, min_gap_days: int = 180) -> DataFrame:
    """Per month: customers returning after more than ``min_gap_days`` without an order, and their gaps."""
    returns = repeat_purchase_intervals(stg_orders).where(F.col("gap_days") > min_gap_days)
    return returns.groupBy(month_start("order_date").alias("sales_month")).agg(
        F.count_distinct("customer_id").alias("reactivated_customers"),
        F.avg(F.col("gap_days").cast("double")).alias("avg_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
    )


def product_price_consistency(products: DataFrame, order_lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Listings whose price per 100 g disagrees with price and size, with lines charged off that price.

    Order lines are first reduced to (product, charged price, lines), so the join
    moves one row per distinct charged price rather than one per line.
    """
    listed = products.where(
        F.col("product_id").isNotNull()
        & (F.col("size") > 0)
        & F.col("unit_price").isNotNull()
        & F.col("price_per_100g").isNotNull()
    ).withColumn("expected", F.col("unit_price") / (F.col("size") * 10))
    flagged = listed.where(F.abs(F.col("price_per_100g") - F.col("expected")) > tolerance).withColumn(
        "_listing", F.monotonically_increasing_id()
    )
    charged = (
        order_lines.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id", F.col("unit_price").alias("charged"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = flagged.join(charged, "product_id", "left")
    off = F.when(F.abs(F.col("charged") - F.col("unit_price")) > tolerance, F.col("n")).otherwise(F.lit(0))
    return joined.groupBy("_listing", "product_id", "unit_price", "size", "price_per_100g", "expected").agg(
        F.coalesce(F.sum(off), F.lit(0)).cast("bigint").alias("off_list_lines")
    ).drop("_listing")


def basket_pair_counts(stg_orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs bought in the same order at least ``min_orders`` times, with support.

    Baskets are the distinct products of an order.  The pair join is on order id, so
    each order contributes pairs of its own products only: work per order is bounded
    by the basket size, which does not grow with the number of orders.
    """
    baskets = stg_orders.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    n_baskets = baskets.select(F.count_distinct("order_id")).scalar()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders).select(
        "product_a", "product_b", "orders", (F.col("orders") / n_baskets).cast("double").alias("support")
    )


def product_daily_sales_anomalies(stg_orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Product-days whose quantity is more than ``k`` standard deviations from the product's daily mean."""
    daily = (
        stg_orders.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    w = Window.partitionBy("product_id")
    stats = daily.select(
        "*",
        F.avg(F.col("quantity").cast("double")).over(w).alias("mean"),
        F.stddev_samp(F.col("quantity").cast("double")).over(w).alias("sd"),
    )
    return stats.where(
        F.col("sd").isNotNull() & (F.col("sd") > 0) & (F.abs(F.col("quantity") - F.col("mean")) > F.lit(k) * F.col("sd"))
    ).select("product_id", "order_date", "quantity", "mean", ((F.col("quantity") - F.col("mean")) / F.col("sd")).alias("z"))


def _quintile(position: Column, n: Column) -> Column:
    return (F.floor(F.lit(5) * (position - 1) / n) + 1).cast("int")


def customer_rfm_scores(customer_lifetime_summary: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) per customer.

    Positions come from exact distributed global ranks (see ``with_global_position``),
    ties broken by customer id.
    """
    base = customer_lifetime_summary.select(
        "customer_id",
        F.datediff(date_lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce(F.col("spend"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("monetary"),
    )
    n = base.select(F.count(F.lit(1)).cast("double")).scalar()
    ranked = with_global_position(base, [F.col("frequency").asc(), F.col("customer_id").asc()], "f_pos")
    ranked = with_global_position(ranked, [F.col("monetary").asc(), F.col("customer_id").asc()], "m_pos")
    ranked = with_global_position(
        ranked, [F.col("recency_days").desc_nulls_last(), F.col("customer_id").asc()], "r_pos"
    )
    scored = ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _quintile(F.col("r_pos"), n).alias("r_score"),
        _quintile(F.col("f_pos"), n).alias("f_score"),
        _quintile(F.col("m_pos"), n).alias("m_score"),
    )
    return scored.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                             F.col("m_score").cast("string")))


def _epoch_micros_of_wall_time(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def late_line_report(order_lines: DataFrame) -> DataFrame:
    """Per order month: lines by how late they reached the source system, and the largest delay in days."""
    day = 86_400_000_000
    lines = order_lines.where(F.col("order_date").isNotNull()).select(
        month_start(F.col("order_date").cast("date")).alias("order_month"),
        (F.unix_micros("recorded_at") - _epoch_micros_of_wall_time(F.col("order_date").cast("timestamp_ntz"))).alias("late"),
    )
    late = F.col("late")
    return lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((late >= 0) & (late < day)).alias("on_time"),
        F.count_if((late >= day) & (late < 7 * day)).alias("late_1_7"),
        F.count_if((late >= 7 * day) & (late < 30 * day)).alias("late_7_30"),
        F.count_if(late >= 30 * day).alias("late_30_plus"),
        F.count_if(late < 0).alias("before_order"),
        F.floor(F.max(late) / F.lit(day)).cast("bigint").alias("max_late_days"),
    )


FRESHNESS_COLUMNS = (("order_lines", "recorded_at"), ("customer_updates", "changed_at"), ("price_changes", "recorded_at"))


def data_freshness(tables: dict[str, DataFrame], as_of: str | dt.datetime, max_age_hours: int = 48) -> DataFrame:
    """Per source table: its newest time value, whole hours before ``as_of`` (UTC) and a stale flag."""
    as_of_ts = utc_instant(as_of)
    parts = []
    for name, col in FRESHNESS_COLUMNS:
        parts.append(tables[name].agg(F.max(col).alias("newest")).select(F.lit(name).alias("table_name"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("newest")) / F.lit(3_600_000_000)).cast("bigint")
    return out.select("table_name", "newest", age.alias("age_hours")).withColumn(
        "stale", F.col("age_hours") > F.lit(max_age_hours)
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and text length extremes for every column of every table.

    Each table is unpivoted to (column, value as text) and counted per value first, so
    repeated values combine map-side; the per-column profile is a second, small
    aggregation over the distinct values.  Columns of an empty table have zero rows.
    """
    parts = []
    for table, df in tables.items():
        text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), (F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string").alias("value"))
            for c, kind in df.dtypes
        ])
        none = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n")) for c in df.columns])
        long = df.select(F.inline(entries))
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_value = per_value.unionByName(df.sparkSession.range(1).select(F.inline(none)))
        is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
            F.count("value").cast("bigint").alias("distinct_values"),
            F.min(F.length("value")).alias("min_len"),
            F.max(F.length("value")).alias("max_len"),
            F.sum(F.when(strip_ws(F.col("value")) == "", F.col("n")).otherwise(0)).cast("bigint").alias("blank_n"),
        )
        parts.append(
            prof.select(
                F.lit(table).alias("table_name"),
                "column_name",
                "rows",
                "nulls",
                "distinct_values",
                F.when(is_text, F.col("min_len")).cast("int").alias("min_length"),
                F.when(is_text, F.col("max_len")).cast("int").alias("max_length"),
                F.when(is_text, F.col("blank_n")).cast("bigint").alias("blank"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_line_dedup(order_lines: DataFrame) -> DataFrame:
    """One row per distinct full order line (NULL equal to NULL) with the number of copies.

    Few lines have copies, so counting them file by file first would hold whole files in
    memory and save nothing; lines are dealt out before they are counted.
    """
    dealt = order_lines.repartition(*order_lines.columns)
    return dealt.groupBy(*order_lines.columns).agg(F.count(F.lit(1)).alias("copies"))


QUARANTINE_REASONS = (
    "missing_order_id",
    "missing_customer_id",
    "missing_product_id",
    "missing_order_date",
    "missing_quantity",
    "non_positive_quantity",
    "future_date",
)


def quarantine_reasons(order_lines: DataFrame, as_of: dt.date | str) -> Column:
    """The failed validation reasons of a raw order line, in a fixed order."""
    d = F.col("order_date").cast("date")
    tests = (
        F.col("order_id").isNull(),
        F.col("customer_id").isNull(),
        F.col("product_id").isNull(),
        F.col("order_date").isNull(),
        F.col("quantity").isNull(),
        F.col("quantity") <= 0,
        d > date_lit(as_of),
    )
    flags = F.array(*[F.when(t, F.lit(r)) for t, r in zip(tests, QUARANTINE_REASONS)])
    return F.filter(flags, lambda x: x.isNotNull())


def split_quarantine(order_lines: DataFrame, as_of: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """(valid lines unchanged, invalid lines with their reasons); every line lands in exactly one."""
    checked = order_lines.withColumn("_reasons", quarantine_reasons(order_lines, as_of))
    valid = checked.where(F.size("_reasons") == 0).drop("_reasons")
    invalid = checked.where(F.size("_reasons") > 0).select(
        "order_id",
        "customer_id",
        "product_id",
        F.col("order_date").cast("date").alias("order_date"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("_reasons").alias("reasons"),
    )
    return valid, invalid


__all__ = [
    "basket_pair_counts",
    "cohort_retention_matrix",
    "column_profile",
    "country_roast_sales",
    "customer_lifetime_summary",
    "customer_reactivations",
    "customer_rfm_scores",
    "data_freshness",
    "late_line_report",
    "loyalty_tier_sales",
    "order_line_dedup",
    "product_daily_sales_anomalies",
    "product_price_consistency",
    "repeat_purchase_intervals",
    "split_quarantine",
    "top_products_monthly",
]

"""Plain SQL statements of the data-quality checks, for cross-checking the DataFrame code.

Each constant is a complete DuckDB query over the operational tables registered as
views, building the warehouse models as common table expressions first.
"""

from __future__ import annotations

from roastery.operators.quality import ACCEPTED_VALUES, NOT_NULL_COLUMNS, UNIQUE_COLUMNS
from roastery.operators.warehouse_sql import MART_CTES

AS_OF = "DATE '2024-12-31'"
CALENDAR_START = "DATE '2019-01-01'"

_MORE_CTES = f""",
dim_date AS (
    SELECT CAST(range AS DATE) AS date_day
    FROM range({CALENDAR_START}, {AS_OF} + INTERVAL 1 DAY, INTERVAL 1 DAY)
),
agg_daily_profitability AS (
    SELECT order_date,
           CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_daily_sales,
           CAST(sum(quantity) AS BIGINT) AS total_daily_quantity,
           CAST(sum(profit) AS DECIMAL(38,2)) AS total_daily_profit,
           count(DISTINCT order_id) AS total_daily_orders
    FROM int_orders_enriched GROUP BY order_date
),
agg_monthly_sales AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, roast_type,
           count(DISTINCT order_id) AS number_of_orders,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_monthly_sales
    FROM int_orders_enriched GROUP BY 1, 2
),
agg_customer_product_lifetime AS (
    SELECT t.customer_id, t.first_purchase_date, t.last_purchase_date, t.total_orders,
           t.total_quantity_purchased, t.total_lifetime_spend, p.coffee_type, p.roast_type
    FROM (SELECT customer_id, product_id, min(order_date) AS first_purchase_date,
                 max(order_date) AS last_purchase_date, count(DISTINCT order_id) AS total_orders,
                 CAST(sum(quantity) AS BIGINT) AS total_quantity_purchased,
                 CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_lifetime_spend
          FROM fct_orders GROUP BY customer_id, product_id) t
    LEFT JOIN dim_products p ON t.product_id = p.product_id
),
fct_customer_cohorts AS (
    SELECT m.customer_id, m.sales_month, f.first_order_date,
           CAST((year(m.sales_month) * 12 + month(m.sales_month))
                - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS BIGINT) AS cohort_period,
           m.total_monthly_sales, m.monthly_order_count
    FROM (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
                 CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_monthly_sales,
                 count(DISTINCT order_id) AS monthly_order_count
          FROM fct_orders GROUP BY 1, 2) m
    LEFT JOIN (SELECT customer_id, min(order_date) AS first_order_date FROM fct_orders GROUP BY customer_id) f
      ON m.customer_id = f.customer_id
)"""

WAREHOUSE_CTES = MART_CTES + _MORE_CTES


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{body}"


DQ_NOT_NULL_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows FROM {table}"
        for table, cols in NOT_NULL_COLUMNS
        for col in cols
    )
)

DQ_UNIQUE_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
        f"count(*) AS n_records FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
        for table, col in UNIQUE_COLUMNS
    )
)

DQ_ACCEPTED_VALUES_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{col}' AS column_name, {col} AS value, count(*) AS n_records FROM {table} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {col}"
        for table, col, values in ACCEPTED_VALUES
    )
)

_RELATIONSHIPS = """SELECT f.product_id FROM fct_orders f
WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)"""
DQ_RELATIONSHIPS_SQL = _with(_RELATIONSHIPS)

_LIFETIME_DATE_ORDER = """SELECT customer_id, first_purchase_date, last_purchase_date FROM agg_customer_product_lifetime
WHERE first_purchase_date > last_purchase_date"""
DQ_LIFETIME_DATE_ORDER_SQL = _with(_LIFETIME_DATE_ORDER)

_DAILY_NON_NEGATIVE = """SELECT * FROM agg_daily_profitability
WHERE total_daily_sales < 0 OR total_daily_quantity < 0 OR total_daily_profit < 0 OR total_daily_orders < 0"""
DQ_DAILY_NON_NEGATIVE_SQL = _with(_DAILY_NON_NEGATIVE)

_DAILY_PROFIT_OUTLIERS = """SELECT d.order_date, d.total_daily_profit
FROM agg_daily_profitability d,
     (SELECT round(avg(total_daily_profit), 2) AS mean, stddev_samp(CAST(total_daily_profit AS DOUBLE)) AS sd
      FROM agg_daily_profitability WHERE total_daily_profit IS NOT NULL) s
WHERE d.total_daily_profit IS NOT NULL AND CAST(abs(d.total_daily_profit - s.mean) AS DOUBLE) > 3 * s.sd"""
DQ_DAILY_PROFIT_OUTLIERS_SQL = _with(_DAILY_PROFIT_OUTLIERS)

_MONTHLY_NON_NEGATIVE = """SELECT * FROM agg_monthly_sales
WHERE number_of_orders < 0 OR total_quantity_sold < 0 OR total_monthly_sales < 0"""
DQ_MONTHLY_NON_NEGATIVE_SQL = _with(_MONTHLY_NON_NEGATIVE)

_TIER_LOGIC = """SELECT customer_id, has_loyalty_card, customer_tier FROM dim_customers
WHERE (has_loyalty_card AND customer_tier <> 'Loyal Customer')
   OR (NOT has_loyalty_card AND customer_tier <> 'Standard')"""
DQ_TIER_LOGIC_SQL = _with(_TIER_LOGIC)

_DATE_GAPS = """SELECT date_day, prev_date FROM (
    SELECT date_day, lag(date_day) OVER (ORDER BY date_day) AS prev_date FROM dim_date) g
WHERE prev_date IS NOT NULL AND date_day <> CAST(prev_date + INTERVAL 1 DAY AS DATE)"""
DQ_DATE_GAPS_SQL = _with("""SELECT order_date, prev_date FROM (
    SELECT order_date, lag(order_date) OVER (ORDER BY order_date) AS prev_date
    FROM (SELECT DISTINCT order_date FROM stg_orders WHERE order_date IS NOT NULL)) g
WHERE order_date > prev_date + INTERVAL 1 DAY""")

_PRODUCT_NON_NEGATIVE = """SELECT product_id, unit_price, price_per_100g, profit FROM dim_products
WHERE unit_price < 0 OR price_per_100g < 0 OR profit < 0"""
DQ_PRODUCT_NON_NEGATIVE_SQL = _with(_PRODUCT_NON_NEGATIVE)

_COHORT_PERIOD = """SELECT customer_id, sales_month, first_order_date, cohort_period FROM fct_customer_cohorts
WHERE cohort_period < 0"""
DQ_COHORT_PERIOD_SQL = _with(_COHORT_PERIOD)

_ORDER_CUSTOMER_INTEGRITY = """SELECT f.customer_sk FROM fct_orders f
WHERE f.customer_sk IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_sk = f.customer_sk)"""
DQ_ORDER_CUSTOMER_INTEGRITY_SQL = _with(_ORDER_CUSTOMER_INTEGRITY)

_SALES_CONSISTENT = """SELECT order_id, total_sales, quantity, unit_price FROM int_orders_enriched
WHERE total_sales <> quantity * unit_price"""
DQ_SALES_CONSISTENT_SQL = _with(_SALES_CONSISTENT)

_FUTURE_ORDERS = f"SELECT order_id, order_date FROM stg_orders WHERE order_date > {AS_OF}"
DQ_FUTURE_ORDERS_SQL = _with(_FUTURE_ORDERS)

_UNIT_PRICE = "SELECT product_id, unit_price FROM stg_products WHERE unit_price < 0"
DQ_UNIT_PRICE_SQL = _with(_UNIT_PRICE)

_PROFIT_MARGIN = "SELECT product_id, unit_price, profit FROM stg_products WHERE profit >= unit_price"
DQ_PROFIT_MARGIN_SQL = _with(_PROFIT_MARGIN)

_DUPLICATE_EMAIL = """SELECT email, count(*) AS email_count FROM stg_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""
DQ_DUPLICATE_EMAIL_SQL = _with(_DUPLICATE_EMAIL)


# Hand-written checks of the suite: (check name, table, severity, body returning violations).
HAND_WRITTEN = (
    ("dq_lifetime_date_order", "agg_customer_product_lifetime", "error", _LIFETIME_DATE_ORDER),
    ("dq_daily_non_negative", "agg_daily_profitability", "error", _DAILY_NON_NEGATIVE),
    ("dq_daily_profit_outliers", "agg_daily_profitability", "warn", _DAILY_PROFIT_OUTLIERS),
    ("dq_monthly_non_negative", "agg_monthly_sales", "error", _MONTHLY_NON_NEGATIVE),
    ("dq_tier_logic", "dim_customers", "error", _TIER_LOGIC),
    ("dq_date_gaps", "dim_date", "error", _DATE_GAPS),
    ("dq_product_non_negative", "dim_products", "error", _PRODUCT_NON_NEGATIVE),
    ("dq_cohort_period", "fct_customer_cohorts", "error", _COHORT_PERIOD),
    ("dq_order_customer_integrity", "fct_orders", "error", _ORDER_CUSTOMER_INTEGRITY),
    ("dq_sales_consistent", "int_orders_enriched", "error", _SALES_CONSISTENT),
    ("dq_future_orders", "stg_orders", "error", _FUTURE_ORDERS),
    ("dq_unit_price", "stg_products", "error", _UNIT_PRICE),
    ("dq_profit_margin", "stg_products", "error", _PROFIT_MARGIN),
    ("dq_duplicate_email", "stg_customers", "error", _DUPLICATE_EMAIL),
)


def _suite_rows() -> list[str]:
    rows = []
    for table, cols in NOT_NULL_COLUMNS:
        for c in cols:
            rows.append(f"SELECT 'not_null_{table}_{c}' AS check_name, '{table}' AS table_name, 'error' AS severity, "
                        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {table}")
    for table, c in UNIQUE_COLUMNS:
        rows.append(f"SELECT 'unique_{table}_{c}', '{table}', 'error', CAST(count(*) AS BIGINT) FROM "
                    f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) u")
    for table, c, values in ACCEPTED_VALUES:
        listed = ", ".join(repr(v) for v in values)
        rows.append(f"SELECT 'accepted_values_{table}_{c}', '{table}', 'error', "
                    f"CAST(count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})) AS BIGINT) FROM {table}")
    rows.append(f"SELECT 'relationships_fct_orders_product_id', 'fct_orders', 'error', CAST(count(*) AS BIGINT) "
                f"FROM ({_RELATIONSHIPS}) r")
    for name, table, severity, body in HAND_WRITTEN:
        rows.append(f"SELECT '{name}', '{table}', '{severity}', CAST(count(*) AS BIGINT) FROM ({body}) v")
    return rows


QUALITY_SUITE_REPORT_SQL = _with(
    "SELECT check_name, table_name, severity, failures, "
    "CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_suite_rows())
    + "\n) s"
)

"""Plain SQL statements of the analytics reports, for cross-checking the DataFrame code.

Each constant is a complete DuckDB query over the operational tables registered as
views, with the warehouse models as common table expressions.
"""

from __future__ import annotations

from roastery.operators.quality_sql import WAREHOUSE_CTES


def _with(body: str, ctes: str = "") -> str:
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {WAREHOUSE_CTES}{more}\n{body}"


COHORT_RETENTION_MATRIX_SQL = _with(
    """SELECT r.cohort_month, r.cohort_period, s.cohort_size, r.active_customers,
       r.active_customers / s.cohort_size AS retention, r.period_sales
FROM (SELECT cohort_month, cohort_period, count(DISTINCT customer_id) AS active_customers,
             CAST(sum(total_monthly_sales) AS DECIMAL(38,2)) AS period_sales
      FROM c GROUP BY 1, 2) r
LEFT JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1) s
  ON r.cohort_month IS NOT DISTINCT FROM s.cohort_month""",
    """c AS (SELECT *, CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month
      FROM fct_customer_cohorts WHERE customer_id IS NOT NULL)""",
)

_LIFETIME_CTES = """fav AS (
    SELECT customer_id, arg_min(roast_type, (qty IS NULL, -qty, roast_type)) AS favourite_roast
    FROM (SELECT customer_id, roast_type, sum(quantity) AS qty FROM int_orders_enriched
          WHERE customer_id IS NOT NULL AND roast_type IS NOT NULL GROUP BY 1, 2) x
    GROUP BY customer_id
), lifetime AS (
    SELECT t.*, f.favourite_roast FROM (
        SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
               count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
               CAST(sum(total_sales) AS DECIMAL(38,2)) AS spend,
               count(DISTINCT date_trunc('month', order_date)) AS active_months
        FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) t
    LEFT JOIN fav f ON t.customer_id = f.customer_id
)"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _with("SELECT * FROM lifetime", _LIFETIME_CTES)

TOP_PRODUCTS_MONTHLY_SQL = _with(
    """SELECT sales_month, CAST(rank AS INTEGER) AS rank, product_id, revenue, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_month ORDER BY revenue DESC, product_id) AS rank
    FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, product_id,
                 CAST(sum(total_sales) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
          FROM int_orders_enriched
          WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND total_sales IS NOT NULL
          GROUP BY 1, 2) m) r
WHERE rank <= 10"""
)

COUNTRY_ROAST_SALES_SQL = _with(
    """SELECT year, country, roast_type, revenue, quantity,
       CASE WHEN sum(revenue) OVER (PARTITION BY year, country) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, country) AS DOUBLE) END AS share
FROM (SELECT CAST(year(e.order_date) AS INTEGER) AS year, c.country, e.roast_type,
             CAST(sum(e.total_sales) AS DECIMAL(38,2)) AS revenue, CAST(sum(e.quantity) AS BIGINT) AS quantity
      FROM int_orders_enriched e LEFT JOIN stg_customers c ON e.customer_id = c.customer_id
      GROUP BY 1, 2, 3) g"""
)

LOYALTY_TIER_SALES_SQL = _with(
    """SELECT sales_month, customer_tier, orders, revenue, CAST(revenue AS DOUBLE) / orders AS avg_order_value
FROM (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS sales_month,
             CASE WHEN f.customer_sk IS NULL THEN 'Unknown' ELSE t.customer_tier END AS customer_tier,
             count(DISTINCT f.order_id) AS orders, CAST(sum(f.total_sales) AS DECIMAL(38,2)) AS revenue
      FROM fct_orders f
      LEFT JOIN (SELECT DISTINCT customer_sk, customer_tier FROM dim_customers) t ON f.customer_sk = t.customer_sk
      GROUP BY 1, 2) g"""
)

REPEAT_PURCHASE_INTERVALS_SQL = _with(
    """SELECT customer_id, order_date, previous_date, CAST(order_date - previous_date AS INTEGER) AS gap_days,
       CAST(order_number AS INTEGER) AS order_number
FROM (SELECT customer_id, order_date,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS order_number
      FROM (SELECT DISTINCT customer_id, order_date FROM stg_orders
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) d) s
WHERE previous_date IS NOT NULL"""
)

PRODUCT_PRICE_CONSISTENCY_SQL = """SELECT p.product_id, p.unit_price, p.size, p.price_per_100g, p.expected,
       CAST((SELECT count(*) FROM order_lines o
             WHERE o.product_id = p.product_id AND abs(o.unit_price - p.unit_price) > 0.005) AS BIGINT) AS off_list_lines
FROM (SELECT *, unit_price / (size * 10) AS expected FROM products
      WHERE product_id IS NOT NULL AND size > 0 AND unit_price IS NOT NULL AND price_per_100g IS NOT NULL) p
WHERE abs(p.price_per_100g - p.expected) > 0.005"""

BASKET_PAIR_COUNTS_SQL = _with(
    """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2""",
    "baskets AS (SELECT DISTINCT order_id, product_id FROM stg_orders WHERE product_id IS NOT NULL)",
)

PRODUCT_DAILY_SALES_ANOMALIES_SQL = _with(
    """SELECT product_id, order_date, quantity, mean, (quantity - mean) / sd AS z
FROM (SELECT *, avg(quantity) OVER (PARTITION BY product_id) AS mean,
             stddev_samp(quantity) OVER (PARTITION BY product_id) AS sd
      FROM (SELECT product_id, order_date, CAST(sum(quantity) AS BIGINT) AS quantity FROM stg_orders
            WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2) d) s
WHERE sd IS NOT NULL AND sd > 0 AND abs(quantity - mean) > 3 * sd"""
)

CUSTOMER_RFM_SCORES_SQL = _with(
    """SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (SELECT customer_id, recency_days, frequency, monetary,
             CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) - 1)
                        / count(*) OVER ()) + 1 AS INTEGER) AS r_score,
             CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                        / count(*) OVER ()) + 1 AS INTEGER) AS f_score,
             CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)
                        / count(*) OVER ()) + 1 AS INTEGER) AS m_score
      FROM (SELECT customer_id, CAST(DATE '2024-12-31' - last_order_date AS INTEGER) AS recency_days,
                   orders AS frequency, CAST(coalesce(spend, 0) AS DECIMAL(38,2)) AS monetary
            FROM lifetime) b) s""",
    _LIFETIME_CTES,
)

LATE_LINE_REPORT_SQL = """SELECT order_month, count(*) AS lines,
       count(*) FILTER (WHERE late >= 0 AND late < 86400000000) AS on_time,
       count(*) FILTER (WHERE late >= 86400000000 AND late < 7 * 86400000000) AS late_1_7,
       count(*) FILTER (WHERE late >= 7 * 86400000000 AND late < 30 * 86400000000) AS late_7_30,
       count(*) FILTER (WHERE late >= 30 * 86400000000) AS late_30_plus,
       count(*) FILTER (WHERE late < 0) AS before_order,
       CAST(floor(max(late) / 86400000000) AS BIGINT) AS max_late_days
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             epoch_us(recorded_at) - epoch_us(order_date) AS late
      FROM order_lines WHERE order_date IS NOT NULL) l
GROUP BY order_month"""

DATA_FRESHNESS_CHECK_SQL = """SELECT table_name, newest,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(newest)) / 3600000000) AS BIGINT) AS age_hours,
       floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(newest)) / 3600000000) > 48 AS stale
FROM (SELECT 'order_lines' AS table_name, max(recorded_at) AS newest FROM order_lines
      UNION ALL SELECT 'customer_updates', max(changed_at) FROM customer_updates
      UNION ALL SELECT 'price_changes', max(recorded_at) FROM price_changes) t"""

ORDER_LINE_DEDUP_SQL = """SELECT order_id, order_date, customer_id, product_id, quantity, customer_name, email, country,
       coffee_type, roast_type, size, unit_price, sales, recorded_at, count(*) AS copies
FROM order_lines
GROUP BY ALL"""

ORDER_LINE_QUARANTINE_SQL = """SELECT order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date, quantity, reasons
FROM (SELECT *, list_filter([
        CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
        CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
        CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
        CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
        CASE WHEN quantity <= 0 THEN 'non_positive_quantity' END,
        CASE WHEN CAST(order_date AS DATE) > DATE '2024-12-31' THEN 'future_date' END], lambda x: x IS NOT NULL) AS reasons
      FROM order_lines) q
WHERE len(reasons) > 0"""


# Source tables and their columns, with whether each column holds text.
SOURCE_COLUMNS = {
    "customers": [(c, True) for c in ("customer_id", "customer_name", "email", "phone_number", "address_line_1",
                                      "city", "country", "postcode", "loyalty_card")],
    "products": [("product_id", True), ("coffee_type", True), ("roast_type", True), ("size", False),
                 ("unit_price", False), ("price_per_100g", False), ("profit", False)],
    "order_lines": [("order_id", True), ("order_date", False), ("customer_id", True), ("product_id", True),
                    ("quantity", False), ("customer_name", True), ("email", True), ("country", True),
                    ("coffee_type", True), ("roast_type", True), ("size", False), ("unit_price", False),
                    ("sales", False), ("recorded_at", False)],
    "customer_updates": [("change_id", False), ("customer_id", True), ("op", True), ("changed_at", False)]
    + [(c, True) for c in ("customer_name", "email", "phone_number", "address_line_1", "city", "country",
                           "postcode", "loyalty_card")],
    "price_changes": [("change_id", False), ("product_id", True), ("effective_at", False), ("unit_price", False),
                      ("price_per_100g", False), ("profit", False), ("recorded_at", False)],
}


def _profile_row(table: str, col: str, text: bool) -> str:
    lengths = (
        f"CAST(min(length({col})) AS INTEGER) AS min_length, CAST(max(length({col})) AS INTEGER) AS max_length, "
        f"CAST(count(*) FILTER (WHERE regexp_replace({col}, '^\\s+|\\s+$', '', 'g') = '') AS BIGINT) AS blank"
        if text
        else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length, CAST(NULL AS BIGINT) AS blank"
    )
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, count(*) - count({col}) AS nulls, "
        f"count(DISTINCT {col}) AS distinct_values, {lengths} FROM {table}"
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(t, c, text) for t, cols in SOURCE_COLUMNS.items() for c, text in cols
)

CUSTOMER_REACTIVATION_REPORT_SQL = _with(
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
       count(DISTINCT customer_id) AS reactivated_customers, avg(CAST(gap_days AS DOUBLE)) AS avg_gap_days,
       max(gap_days) AS max_gap_days
FROM (SELECT customer_id, order_date, CAST(order_date - previous_date AS INTEGER) AS gap_days
      FROM (SELECT customer_id, order_date,
                   lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_date
            FROM (SELECT DISTINCT customer_id, order_date FROM stg_orders
                  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) d) s
      WHERE previous_date IS NOT NULL) g
WHERE gap_days > 180
GROUP BY 1"""
)

"""Plain SQL statements of the warehouse models, for cross-checking the DataFrame code.

Each constant is a complete DuckDB query over the operational tables registered as
views under their own names (``customers``, ``products``, ``order_lines``).  Tests
run them next to the DataFrame builders and compare the row multisets.
"""

from __future__ import annotations

_STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(expr)


def _cents(col: str) -> str:
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))"


STAGING_CTES = f"""
stg_customers AS (
    SELECT
        customer_id,
        CASE WHEN customer_name IS NULL THEN NULL
             WHEN position(' ' IN customer_name) = 0 THEN ''
             ELSE {_strip("substring(customer_name, 1, position(' ' IN customer_name) - 1)")} END AS first_name,
        CASE WHEN position(' ' IN customer_name) = 0 THEN {_strip("customer_name")}
             ELSE {_strip("substring(customer_name, position(' ' IN customer_name) + 1)")} END AS last_name,
        {_strip("lower(email)")} AS email,
        {_strip("phone_number")} AS phone_number,
        {_strip("address_line_1")} AS address_line_1,
        {_strip("city")} AS city,
        {_strip("country")} AS country,
        {_strip("postcode")} AS postcode,
        coalesce({_strip("lower(loyalty_card)")} IN ('yes', 'true', '1'), false) AS has_loyalty_card
    FROM customers
    WHERE customer_id IS NOT NULL
),
stg_orders AS (
    SELECT order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date,
           CAST(quantity AS INTEGER) AS quantity
    FROM order_lines
    WHERE order_id IS NOT NULL
),
stg_products AS (
    SELECT
        product_id,
        CASE WHEN c LIKE 'ara%' THEN 'arabica' WHEN c LIKE 'exc%' THEN 'excelsa'
             WHEN c LIKE 'lib%' THEN 'liberica' WHEN c LIKE 'rob%' THEN 'robusta' ELSE c END AS coffee_type,
        CASE WHEN r = 'd' THEN 'dark' WHEN r = 'm' THEN 'medium' WHEN r = 'l' THEN 'light' ELSE r END AS roast_type,
        CAST(round(size) AS INTEGER) AS size,
        {_cents("unit_price")} AS unit_price,
        {_cents("price_per_100g")} AS price_per_100g,
        {_cents("profit")} AS profit
    FROM (SELECT *, {_strip("lower(coffee_type)")} AS c, {_strip("lower(roast_type)")} AS r
          FROM products WHERE product_id IS NOT NULL) p
)"""

MART_CTES = (
    STAGING_CTES
    + """,
int_orders_enriched AS (
    SELECT o.order_id, o.order_date, o.customer_id, o.product_id, o.quantity,
           CAST(o.quantity * p.unit_price AS DECIMAL(20,2)) AS total_sales,
           p.unit_price, p.coffee_type, p.roast_type, p.size, p.profit
    FROM stg_orders o LEFT JOIN stg_products p ON o.product_id = p.product_id
),
dim_customers AS (
    SELECT md5(customer_id) AS customer_sk, customer_id, first_name, last_name,
           coalesce(email, 'unknown') AS email, country, has_loyalty_card,
           CASE WHEN has_loyalty_card THEN 'Loyal Customer' ELSE 'Standard' END AS customer_tier
    FROM stg_customers
),
dim_products AS (
    SELECT product_id, coffee_type, roast_type, size, unit_price, price_per_100g, profit FROM stg_products
),
fct_orders AS (
    SELECT c.customer_sk, e.customer_id, e.order_id, e.order_date, e.quantity, e.unit_price, e.total_sales, e.product_id
    FROM int_orders_enriched e LEFT JOIN dim_customers c ON e.customer_id = c.customer_id
)"""
)


def _with(body: str, ctes: str = "") -> str:
    """A query over the mart CTEs, optionally with further CTEs after them."""
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {MART_CTES}{more}\n{body}"


STG_CUSTOMERS_SQL = _with("SELECT * FROM stg_customers")
STG_ORDERS_SQL = _with("SELECT * FROM stg_orders")
STG_PRODUCTS_SQL = _with("SELECT * FROM stg_products")
INT_ORDERS_ENRICHED_SQL = _with("SELECT * FROM int_orders_enriched")
DIM_CUSTOMERS_SQL = _with("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _with("SELECT * FROM dim_products")
FCT_ORDERS_SQL = _with("SELECT * FROM fct_orders")

AGG_DAILY_PROFITABILITY_SQL = _with(
    """SELECT order_date,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_daily_sales,
       CAST(sum(quantity) AS BIGINT) AS total_daily_quantity,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_daily_profit,
       count(DISTINCT order_id) AS total_daily_orders
FROM int_orders_enriched GROUP BY order_date"""
)

AGG_DAILY_PROFITABILITY_WEIGHTED_SQL = _with(
    """SELECT order_date,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_daily_sales,
       CAST(sum(quantity) AS BIGINT) AS total_daily_quantity,
       CAST(sum(profit * quantity) AS DECIMAL(38,2)) AS total_daily_profit,
       count(DISTINCT order_id) AS total_daily_orders
FROM int_orders_enriched GROUP BY order_date"""
)

AGG_MONTHLY_SALES_SQL = _with(
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, roast_type,
       count(DISTINCT order_id) AS number_of_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_monthly_sales
FROM int_orders_enriched GROUP BY 1, 2"""
)

CUSTOMER_SURROGATE_KEY_SQL = """SELECT DISTINCT customer_id, md5(customer_id) AS customer_sk
FROM customers WHERE customer_id IS NOT NULL"""

"""Plain SQL statements of the change-feed and price-history jobs, for cross-checking.

Each constant is a complete DuckDB query over the operational tables registered as views.
"""

from __future__ import annotations

from roastery.operators.warehouse_sql import MART_CTES

_ATTRS = "customer_name, email, phone_number, address_line_1, city, country, postcode, loyalty_card"

_CHANGE_CTES = """changes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM customer_updates) d WHERE rn = 1
), winners AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS r
        FROM changes) w WHERE r = 1
)"""

_MERGED = f"""merged AS (
    SELECT customer_id, {_ATTRS} FROM winners WHERE op IN ('I', 'U')
    UNION ALL
    SELECT DISTINCT customer_id, {_ATTRS} FROM customers
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM changes)
)"""

CUSTOMER_CDC_MERGE_SQL = f"WITH {_CHANGE_CTES}, {_MERGED}\nSELECT * FROM merged"

CUSTOMER_SCD2_HISTORY_SQL = f"""WITH {_CHANGE_CTES}
SELECT change_id, customer_id, {_ATTRS}, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to
      FROM changes) h
WHERE op IN ('I', 'U')"""

_HISTORY_CTE = """history AS (
    SELECT product_id, effective_at AS valid_from,
           lead(effective_at) OVER (PARTITION BY product_id ORDER BY effective_at) AS valid_to,
           unit_price, price_per_100g, profit, change_id
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, effective_at
                                       ORDER BY recorded_at DESC, change_id DESC) AS r
          FROM (SELECT * EXCLUDE (rn) FROM (
                    SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM price_changes) d
                WHERE rn = 1 AND unit_price IS NOT NULL) p) w
    WHERE r = 1
)"""

PRODUCT_PRICE_HISTORY_SQL = f"WITH {_HISTORY_CTE}\nSELECT * FROM history"

_AS_OF_CTES = f"""{_HISTORY_CTE}, listed AS (
    SELECT product_id, count(*) AS n, min(unit_price) AS p FROM stg_products GROUP BY product_id
), priced AS (
    SELECT o.order_id, o.order_date, o.product_id, o.quantity,
           coalesce(CAST(round(CAST(CAST(h.unit_price AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)),
                    CASE WHEN l.n = 1 THEN l.p END) AS as_of_price,
           CASE WHEN l.n = 1 THEN l.p END AS current_price
    FROM stg_orders o
    LEFT JOIN history h ON h.product_id = o.product_id
        AND epoch_us(h.valid_from) <= epoch_us(CAST(o.order_date AS TIMESTAMP))
        AND (h.valid_to IS NULL OR epoch_us(h.valid_to) > epoch_us(CAST(o.order_date AS TIMESTAMP)))
    LEFT JOIN listed l ON l.product_id = o.product_id
), as_of AS (
    SELECT order_id, order_date, product_id, quantity, as_of_price,
           CAST(quantity * as_of_price AS DECIMAL(20,2)) AS as_of_sales,
           CAST(quantity * current_price AS DECIMAL(20,2)) AS current_sales
    FROM priced
)"""

ORDER_REVENUE_AS_OF_PRICE_SQL = f"WITH {MART_CTES}, {_AS_OF_CTES}\nSELECT * FROM as_of"

REVENUE_RESTATEMENT_BY_MONTH_SQL = f"""WITH {MART_CTES}, {_AS_OF_CTES}
SELECT sales_month, lines, current_revenue, as_of_revenue,
       CAST(current_revenue - as_of_revenue AS DECIMAL(38,2)) AS restatement
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, count(*) AS lines,
             CAST(sum(current_sales) AS DECIMAL(38,2)) AS current_revenue,
             CAST(sum(as_of_sales) AS DECIMAL(38,2)) AS as_of_revenue
      FROM as_of GROUP BY 1) m"""

_ATTR_LIST = [a.strip() for a in _ATTRS.split(",")]


def _per_id(source: str, tag: str) -> str:
    sets = ",\n           ".join(f"list_sort(list(DISTINCT {{'v': {a}}})) AS {tag}_{a}" for a in _ATTR_LIST)
    row = ", ".join(f"'{a}': {a}" for a in _ATTR_LIST)
    return f"""{tag} AS (
    SELECT customer_id, list_sort(list(DISTINCT {{{row}}})) AS {tag}_rows,
           {sets}
    FROM {source} WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""


_DIFF_COLUMNS = "list_filter([" + ", ".join(
    f"CASE WHEN o.old_{a} IS DISTINCT FROM n.new_{a} THEN '{a}' END" for a in sorted(_ATTR_LIST)
) + "], lambda x: x IS NOT NULL)"

CUSTOMER_SNAPSHOT_DIFF_SQL = f"""WITH {_CHANGE_CTES}, {_MERGED}, {_per_id("customers", "old")}, {_per_id("merged", "new")}
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN o.customer_id IS NOT NULL AND n.customer_id IS NOT NULL THEN {_DIFF_COLUMNS}
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id
WHERE o.old_rows IS DISTINCT FROM n.new_rows"""

PRODUCT_MARGIN_BY_MONTH_SQL = f"""WITH {MART_CTES}, {_HISTORY_CTE}, listed AS (
    SELECT product_id, count(*) AS n, min(unit_price) AS p, min(profit) AS pr FROM stg_products GROUP BY product_id
), priced AS (
    SELECT o.order_date, o.product_id, o.quantity,
           CASE WHEN h.product_id IS NOT NULL
                THEN CAST(round(CAST(CAST(h.unit_price AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))
                WHEN l.n = 1 THEN l.p END AS price,
           CASE WHEN h.product_id IS NOT NULL
                THEN CAST(round(CAST(CAST(h.profit AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))
                WHEN l.n = 1 THEN l.pr END AS profit
    FROM stg_orders o
    LEFT JOIN history h ON h.product_id = o.product_id
        AND epoch_us(h.valid_from) <= epoch_us(CAST(o.order_date AS TIMESTAMP))
        AND (h.valid_to IS NULL OR epoch_us(h.valid_to) > epoch_us(CAST(o.order_date AS TIMESTAMP)))
    LEFT JOIN listed l ON l.product_id = o.product_id
    WHERE o.order_date IS NOT NULL AND o.product_id IS NOT NULL
), monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, product_id, count(*) AS lines,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(quantity * profit) AS DECIMAL(38,2)) AS profit
    FROM priced GROUP BY 1, 2
)
SELECT *, CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin FROM monthly"""

PRICE_CHANGE_IMPACT_SQL = f"""WITH {MART_CTES}, {_HISTORY_CTE}, changes AS (
    SELECT product_id, valid_from, unit_price AS new_price,
           lag(unit_price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price,
           CAST(to_timestamp(ceil(epoch(valid_from) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day0
    FROM history
), impact AS (
    SELECT c.product_id, c.valid_from, c.new_price, c.previous_price,
           CAST(coalesce((SELECT sum(quantity) FROM stg_orders o WHERE o.product_id = c.product_id
                 AND o.order_date >= c.day0 - 30 AND o.order_date < c.day0), 0) AS BIGINT) AS qty_before,
           CAST(coalesce((SELECT sum(quantity) FROM stg_orders o WHERE o.product_id = c.product_id
                 AND o.order_date >= c.day0 AND o.order_date < c.day0 + 30), 0) AS BIGINT) AS qty_after
    FROM changes c WHERE c.previous_price IS NOT NULL
)
SELECT product_id, valid_from AS effective_at, new_price, previous_price, qty_before, qty_after,
       CASE WHEN qty_before > 0 THEN CAST(qty_after - qty_before AS DOUBLE) / qty_before END AS quantity_change
FROM impact"""

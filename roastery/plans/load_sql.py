"""Plain SQL statements of the load, refresh and incremental jobs, for cross-checking.

Each constant is a complete DuckDB query over the operational tables registered as
views.  A single load of the sources is the identity on rows, so raw-layer results
are stated directly on the source tables.
"""

from __future__ import annotations

from roastery.operators.quality_sql import WAREHOUSE_CTES
from roastery.operators.warehouse_sql import AGG_DAILY_PROFITABILITY_SQL, STAGING_CTES
from roastery.plans.models import MODEL_LAYERS, MODEL_NAMES


def _money9(col: str) -> str:
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)), 9) AS DECIMAL(38,9))"


RAW_TYPE_HINTS_SQL = f"""SELECT order_id, CAST(order_date AS DATE) AS order_date, customer_id, product_id, quantity,
       customer_name, email, country, coffee_type, roast_type, CAST(size AS VARCHAR) AS size,
       {_money9("unit_price")} AS unit_price, {_money9("sales")} AS sales, recorded_at
FROM order_lines"""

INGEST_SOURCE_TABLES_SQL = """SELECT 'customers' AS table_name, count(*) AS rows_loaded FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM order_lines"""

RAW_LINEAGE_STAMP_SQL = """SELECT 'customers' AS table_name, count(*) AS row_count, 1 AS load_ids, count(*) AS row_ids FROM customers
UNION ALL SELECT 'products', count(*), 1, count(*) FROM products
UNION ALL SELECT 'orders', count(*), 1, count(*) FROM order_lines"""

SOURCE_RAW_RECONCILIATION_SQL = """SELECT 'orders' AS table_name, count(*) AS source_rows, count(*) AS raw_rows,
       count(order_id) AS staged_rows, count(*) - count(order_id) AS dropped_null_keys,
       CAST(sum(quantity) AS BIGINT) AS source_quantity,
       CAST(sum(quantity) FILTER (WHERE order_id IS NOT NULL) AS BIGINT) AS staged_quantity, true AS matches
FROM order_lines
UNION ALL SELECT 'customers', count(*), count(*), count(customer_id), count(*) - count(customer_id), NULL, NULL, true
FROM customers
UNION ALL SELECT 'products', count(*), count(*), count(product_id), count(*) - count(product_id), NULL, NULL, true
FROM products"""


def _counts(prefix_cols: str = "", extra: dict[str, str] | None = None) -> str:
    rows = []
    for name in MODEL_NAMES:
        head = prefix_cols.format(layer=MODEL_LAYERS[name], name=name)
        tail = (extra or {}).get(name, "")
        rows.append(f"SELECT {head}'{name}' AS table_name, count(*) AS row_count{tail} FROM {name}")
    return "\nUNION ALL ".join(rows)


WAREHOUSE_REFRESH_SQL = f"WITH {WAREHOUSE_CTES}\n" + _counts()

NIGHTLY_ELT_RUN_SQL = (
    f"WITH {WAREHOUSE_CTES}\n"
    "SELECT 'raw' AS layer, 'customers' AS table_name, count(*) AS row_count FROM customers\n"
    "UNION ALL SELECT 'raw', 'products', count(*) FROM products\n"
    "UNION ALL SELECT 'raw', 'orders', count(*) FROM order_lines\n"
    "UNION ALL " + _counts("'{layer}' AS layer, ")
)

_AFTER_STOP = MODEL_NAMES[MODEL_NAMES.index("fct_orders") + 1:]
REFRESH_RESTART_AFTER_STOP_SQL = f"WITH {WAREHOUSE_CTES}\n" + _counts(
    extra={name: f", {'true' if name in _AFTER_STOP else 'false'} AS rebuilt" for name in MODEL_NAMES}
)

INGEST_REPEAT_LOADS_SQL = f"""WITH {STAGING_CTES},
matches AS (
    SELECT o.product_id, o.customer_id,
           (SELECT count(*) FROM stg_products p WHERE p.product_id = o.product_id) AS m,
           (SELECT count(*) FROM stg_customers c WHERE c.customer_id = o.customer_id) AS c
    FROM stg_orders o
)
SELECT 'append' AS mode, 'orders' AS table_name, 2 * count(*) AS row_count FROM order_lines
UNION ALL SELECT 'append', 'products', 2 * count(*) FROM products
UNION ALL SELECT 'append', 'customers', 2 * count(*) FROM customers
UNION ALL SELECT 'append', 'int_orders_enriched',
       CAST(sum(2 * CASE WHEN m > 0 THEN 2 * m ELSE 1 END) AS BIGINT) FROM matches
UNION ALL SELECT 'append', 'fct_orders',
       CAST(sum(2 * CASE WHEN m > 0 THEN 2 * m ELSE 1 END * CASE WHEN c > 0 THEN 2 * c ELSE 1 END) AS BIGINT)
       FROM matches
UNION ALL SELECT 'overwrite', 'orders', count(*) FROM order_lines
UNION ALL SELECT 'overwrite', 'products', count(*) FROM products
UNION ALL SELECT 'overwrite', 'customers', count(*) FROM customers
UNION ALL SELECT 'overwrite', 'int_orders_enriched',
       CAST(sum(CASE WHEN m > 0 THEN m ELSE 1 END) AS BIGINT) FROM matches
UNION ALL SELECT 'overwrite', 'fct_orders',
       CAST(sum(CASE WHEN m > 0 THEN m ELSE 1 END * CASE WHEN c > 0 THEN c ELSE 1 END) AS BIGINT) FROM matches"""

INCREMENTAL_ORDER_INGEST_SQL = RAW_TYPE_HINTS_SQL
INCREMENTAL_DAILY_PROFITABILITY_MERGE_SQL = AGG_DAILY_PROFITABILITY_SQL

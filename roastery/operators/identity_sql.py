"""Plain SQL statements of the identity jobs, for cross-checking (small tables only).

These compare every pair within a block and follow links recursively, which is
fine as a test on small tables; the DataFrame code avoids both.
"""

from __future__ import annotations

from roastery.operators.warehouse_sql import INT_ORDERS_ENRICHED_SQL

_STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(expr)


DUPLICATE_CUSTOMER_CANDIDATES_SQL = f"""WITH n AS (
    SELECT DISTINCT customer_id,
           regexp_replace({_strip("lower(customer_name)")}, '\\s+', ' ', 'g') AS name,
           lower({_strip("country")}) AS country_n, lower({_strip("postcode")}) AS postcode_n
    FROM customers
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND country IS NOT NULL AND postcode IS NOT NULL
), pairs AS (
    SELECT a.customer_id AS id_a, b.customer_id AS id_b, a.name AS name_a, b.name AS name_b,
           levenshtein(a.name, b.name) AS distance
    FROM n a JOIN n b
      ON a.country_n = b.country_n AND a.postcode_n = b.postcode_n AND a.customer_id < b.customer_id
)
SELECT id_a, id_b, min_by(name_a, (distance, name_a, name_b)) AS name_a, min_by(name_b, (distance, name_a, name_b)) AS name_b,
       CAST(min(distance) AS INTEGER) AS distance
FROM pairs WHERE distance <= 2 GROUP BY id_a, id_b"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE keys AS (
    SELECT DISTINCT customer_id, 'e:' || {_strip("lower(email)")} AS k FROM customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL AND {_strip("lower(email)")} <> ''
    UNION
    SELECT DISTINCT customer_id, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customers
    WHERE customer_id IS NOT NULL AND length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7
), edges AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b ON a.k = b.k
), reach(id, label) AS (
    SELECT DISTINCT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON r.id = e.a
), clusters AS (
    SELECT id AS customer_id, min(label) AS cluster_id FROM reach GROUP BY id
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters"""

_DETAILS = ("customer_name", "email", "phone_number", "address_line_1", "city", "country", "postcode", "loyalty_card")

CUSTOMER_MASTER_RECORDS_SQL = f"""WITH clusters AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}), lines AS ({INT_ORDERS_ENRICHED_SQL}),
votes AS (
    SELECT cluster_id, detail, value, count(*) AS n
    FROM (
        {" UNION ALL ".join(f"SELECT customer_id, '{c}' AS detail, {_strip(f'lower({c})' if c == 'email' else c)} AS value FROM customers" for c in _DETAILS)}
    ) JOIN clusters USING (customer_id) WHERE value <> '' GROUP BY ALL
), chosen AS (
    SELECT cluster_id, detail, value FROM votes
    QUALIFY row_number() OVER (PARTITION BY cluster_id, detail ORDER BY n DESC, value) = 1
), bought AS (
    SELECT cluster_id, count(DISTINCT order_id) AS orders, sum(total_sales)::DECIMAL(38,2) AS spend
    FROM lines JOIN clusters USING (customer_id) GROUP BY cluster_id
), sizes AS (SELECT cluster_id, count(*) AS member_ids FROM clusters GROUP BY cluster_id)
SELECT cluster_id AS master_id, member_ids,
       {", ".join(f"(SELECT value FROM chosen c WHERE c.cluster_id = s.cluster_id AND detail = '{c}') AS {c}" for c in _DETAILS)},
       coalesce(orders, 0) AS orders, spend
FROM sizes s LEFT JOIN bought USING (cluster_id)"""

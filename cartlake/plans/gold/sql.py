"""DuckDB reference SQL for the Gold star schema query."""

from cartlake.plans.silver import sql as silver


def _version(table: str, key: str) -> str:
    return f"""LEFT JOIN LATERAL (
        SELECT * FROM {table} v WHERE v.{key} = f.{key}
        ORDER BY if(v.created_at <= f.first_seen, v.created_at, NULL) DESC NULLS LAST, v.created_at
        LIMIT 1
    )"""


# Surrogate key values are unspecified, so each version is identified by its `created_at` instead.
FACTS_WITH_VERSIONS = f"""
WITH customers AS MATERIALIZED ({silver.CLEAN_CUSTOMERS}),
products AS MATERIALIZED ({silver.CLEAN_PRODUCTS}),
sightings (dataset, record_id, customer_id, product_id, business_date, status, amount, seen) AS (
    SELECT 'orders', order_id, customer_id, product_id, order_date, order_status, total_amount,
        created_at FROM ({silver.CLEAN_ORDERS})
    UNION ALL SELECT 'payments', payment_id, customer_id, NULL, payment_date, payment_status,
        amount, created_at FROM ({silver.CLEAN_PAYMENTS})
    UNION ALL SELECT 'returns', return_id, customer_id, product_id, return_date, refund_status,
        refund_amount, created_at FROM ({silver.CLEAN_RETURNS})
), facts AS MATERIALIZED (
    SELECT *, min(seen) OVER record AS first_seen FROM sightings
    WINDOW record AS (PARTITION BY dataset, record_id) QUALIFY seen = max(seen) OVER record
)
SELECT dataset, record_id, first_seen, business_date, status, amount,
    c.created_at AS customer_version, c.state, c.loyalty_level,
    p.created_at AS product_version, p.category, p.cost_price
FROM facts f
{_version("customers", "customer_id")} c ON true
{_version("products", "product_id")} p ON true
"""

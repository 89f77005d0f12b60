"""DuckDB reference SQL for the non-random queries in this package."""

from cartlake.datasets import CUSTOMERS, PRODUCTS
from cartlake.plans.sql_fragments import latest_rows, line_total, cast_money

ENRICHED_ORDERS = f"""
SELECT o.order_id, o.created_at, o.customer_id, o.product_id, c.customer_name, c.city, c.state,
    p.product_name, p.category, p.brand, o.quantity, {cast_money("selling_price")} AS unit_price,
    {line_total("o.quantity", cast_money("selling_price"))} AS total_amount
FROM bronze_orders o
JOIN {latest_rows(CUSTOMERS)} c ON c.customer_id = o.customer_id
JOIN {latest_rows(PRODUCTS)} p ON p.product_id = o.product_id
"""

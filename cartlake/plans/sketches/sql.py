"""DuckDB reference SQL for the exact results that this package's queries approximate."""

from cartlake.datasets import ORDERS
from cartlake.plans.sql_fragments import (
    DATE_SPINE,
    NON_CANCELLED_ORDERS,
    all_normalized_rows,
    is_not_blank,
)

ACTIVE_BUYERS = f"""
SELECT day AS activity_date, count(DISTINCT customer_id) FILTER (day = partition_date) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (day - partition_date < 7) AS buyers_7d,
    count(DISTINCT customer_id) FILTER (day - partition_date < 28) AS buyers_28d
FROM {DATE_SPINE} JOIN {all_normalized_rows(ORDERS)} ON partition_date <= day GROUP BY day
"""

SORTED_ORDER_VALUES = f"""
SELECT state, category, list_sort(list(total_amount)) AS amounts FROM {NON_CANCELLED_ORDERS} GROUP BY ALL
"""

HOT_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS key_value, count(*) AS estimated_rows,
        (SELECT count(*) FROM bronze_orders) AS total_rows
    FROM bronze_orders WHERE {is_not_blank(name)} GROUP BY {name} HAVING count(*) * 100 >= total_rows"""
    for name in ("customer_id", "product_id")
)

UNKNOWN_ORDERS = f"""
SELECT order_id, count(*) AS payment_rows, min(partition_date) AS first_date
FROM bronze_payments ANTI JOIN bronze_orders USING (order_id)
WHERE {is_not_blank("order_id")} GROUP BY order_id
"""

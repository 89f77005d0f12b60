"""DuckDB reference queries for the incremental tables after all partitions are processed."""

from cartlake.datasets import CUSTOMERS
from cartlake.plans.sql_fragments import (
    NON_CANCELLED_ORDERS,
    all_normalized_rows,
    is_not_blank,
    total,
)

_LATEST_VALUES = ", ".join(
    f"arg_max({name}, created_at) FILTER ({is_not_blank(name)}) AS {name}"
    for name in ("customer_name", "email", "phone", "city", "state", "loyalty_level")
)

CUSTOMER_MASTER = f"""
SELECT customer_id, {_LATEST_VALUES}, min(signup_date) AS signup_date,
    min(created_at) AS first_seen, max(created_at) AS last_seen
FROM bronze_customers WHERE {is_not_blank("customer_id")} GROUP BY customer_id
"""

CUSTOMER_VERSIONS = f"""
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, city, state, loyalty_level,
    created_at AS valid_from, lead(created_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM {all_normalized_rows(CUSTOMERS)} WHERE customer_id IS NOT NULL
    QUALIFY [city, state, loyalty_level] IS DISTINCT FROM
        lag([city, state, loyalty_level]) OVER (PARTITION BY customer_id ORDER BY created_at)
)
WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)
"""

CURRENT_ORDERS = f"""
SELECT *, min(partition_date) OVER (PARTITION BY order_id) AS first_partition_date
FROM bronze_orders WHERE {is_not_blank("order_id")}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
"""

DAILY_SALES = f"""
SELECT order_date, category, count(*) AS sale_count,
    try_cast(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS BIGINT) AS units,
    {total("sum(total_amount)")} AS revenue
FROM {NON_CANCELLED_ORDERS} GROUP BY ALL
"""

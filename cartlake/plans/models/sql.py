"""DuckDB reference queries for the deterministic parts of the model outputs, such as labels."""

from cartlake.datasets import ORDERS, PAYMENTS
from cartlake.plans.customers.sql import RFM_SCORES
from cartlake.plans.sql_fragments import LAST_DAY, current, earliest_normalized_rows

RETURN_LABELS = f"""
SELECT order_id, coalesce(order_id IN (SELECT order_id FROM bronze_returns), false) AS was_returned
FROM {current(ORDERS)} WHERE order_status = 'delivered' AND created_at::DATE > {LAST_DAY} - 21
"""

FAILURE_LABELS = f"""
SELECT payment_id, payment_status = 'failed' AS has_failed FROM {current(PAYMENTS)}
WHERE payment_status IN ('success', 'failed')
    AND created_at::DATE > (SELECT max(partition_date) FROM bronze_payments) - 21
"""

REPEAT_LABELS = f"""
SELECT customer_id, bool_or(age BETWEEN 0 AND 20) AS bought_again
FROM (SELECT customer_id, {LAST_DAY} - created_at::DATE AS age FROM {earliest_normalized_rows(ORDERS)})
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(age) >= 21
"""

RFM_METRICS = (
    f"SELECT customer_id, recency_days, frequency, monetary FROM ({RFM_SCORES})"
)

PURCHASES_IN_ORDER = f"""
SELECT customer_id, product_id, created_at::DATE > {LAST_DAY} - 14 AS held_out
FROM {earliest_normalized_rows(ORDERS)} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
ORDER BY created_at, order_id
"""

DAILY_UNITS = f"""
SELECT category, created_at::DATE AS day, sum(quantity) AS units
FROM {earliest_normalized_rows(ORDERS)} WHERE quantity > 0 GROUP BY ALL
"""

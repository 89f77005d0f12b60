"""DuckDB reference SQL for the finance queries."""

from cartlake.datasets import PAYMENTS
from cartlake.plans.sql_fragments import (
    BOOKED_ORDERS,
    BOOKED_PAYMENTS,
    BOOKED_RETURNS,
    SUCCESSFUL_PAYMENTS,
    NON_CANCELLED_ORDERS,
    current,
    total,
)

UNRECONCILED_ORDERS = f"""
SELECT order_id,
    CASE WHEN o.order_id IS NULL OR order_status = 'cancelled' THEN 0
        ELSE total_amount END::DECIMAL(14,2) AS due_amount,
    {total("paid")} AS paid_amount, coalesce(payments, 0) AS payment_count,
    CASE WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN order_status = 'cancelled' THEN 'paid_cancelled'
        WHEN paid_amount = 0 THEN 'unpaid'
        WHEN paid_amount < due_amount THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM {BOOKED_ORDERS} o
FULL JOIN (SELECT order_id, sum(amount) AS paid, count(*) AS payments FROM {SUCCESSFUL_PAYMENTS} GROUP BY ALL)
    USING (order_id)
WHERE due_amount <> paid_amount
"""

DUPLICATE_CHARGES = f"""
SELECT payment_id, order_id, amount, created_at, first(payment_id) OVER w AS original_payment_id,
    (epoch_us(created_at) - epoch_us(first(created_at) OVER w)) // 1000000 AS seconds_after
FROM {SUCCESSFUL_PAYMENTS} WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id, amount ORDER BY created_at, payment_id)
QUALIFY row_number() OVER w > 1
"""

PAYMENT_METHOD_OUTCOMES = f"""
WITH payments AS {current(PAYMENTS)}
SELECT date_trunc('week', created_at)::DATE AS week_start, payment_method,
    count(*) AS payment_count,
    count(*) FILTER (payment_status = 'success') AS success_count,
    count(*) FILTER (payment_status = 'failed') AS failed_count,
    count(*) FILTER (payment_status = 'failed' AND paid_later) AS recovered_count,
    success_count / payment_count AS success_rate
FROM (
    SELECT *, EXISTS (
        FROM payments later
        WHERE later.order_id = p.order_id AND later.payment_status = 'success'
            AND later.created_at > p.created_at
    ) AS paid_later
    FROM payments p
)
GROUP BY week_start, payment_method
"""

ORDER_FACTS = f"""
SELECT order_id, customer_id, product_id, order_date, order_status, total_amount,
    coalesce(payments, 0) AS payment_count, {total("paid")} AS paid_amount, last_payment_method,
    coalesce(claims, 0) AS return_count, {total("refunded")} AS refunded_amount,
    {total("paid_amount - refunded_amount")} AS net_amount
FROM {BOOKED_ORDERS}
LEFT JOIN (
    SELECT order_id, count(*) AS payments, sum(amount) FILTER (payment_status = 'success') AS paid,
        first(payment_method ORDER BY created_at DESC, payment_id DESC) AS last_payment_method
    FROM {BOOKED_PAYMENTS} GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS claims,
        sum(refund_amount) FILTER (refund_status IN ('processed', 'completed')) AS refunded
    FROM {BOOKED_RETURNS} GROUP BY ALL
) USING (order_id)
"""

LEDGER = f"""
SELECT entry_type, entry_id, customer_id, created_at, row_number() OVER w AS entry_no, entry_amount,
    {total("sum(entry_amount) OVER w")} AS balance
FROM (
    SELECT 'order' AS entry_type, order_id AS entry_id, customer_id, created_at,
        total_amount AS entry_amount
    FROM {NON_CANCELLED_ORDERS}
    UNION ALL
    SELECT 'payment', payment_id, customer_id, created_at, -amount FROM {SUCCESSFUL_PAYMENTS}
)
WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, entry_type, entry_id)
"""

REFUND_FINDINGS = f"""
SELECT return_id, r.order_id, refund_amount, total_amount AS order_total,
    CASE WHEN o.order_id IS NOT NULL THEN {total("sum(refund_amount) OVER w")} END
        AS refunded_so_far,
    CASE WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
        WHEN r.customer_id IS DISTINCT FROM o.customer_id
            OR r.product_id IS DISTINCT FROM o.product_id THEN 'mismatch'
        WHEN refunded_so_far > order_total THEN 'over_refund' ELSE 'ok' END AS finding
FROM {BOOKED_RETURNS} r LEFT JOIN {BOOKED_ORDERS} o ON o.order_id = r.order_id
WINDOW w AS (PARTITION BY r.order_id ORDER BY r.created_at, return_id)
"""

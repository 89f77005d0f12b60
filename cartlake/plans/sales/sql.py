"""DuckDB reference SQL for the queries in this package that can be expressed in SQL."""

from cartlake.datasets import ORDERS, PRODUCTS, RETURNS
from cartlake.plans.sql_fragments import (
    BOOKED_RETURNS,
    DATE_SPINE,
    FIRST_DAY,
    LAST_DAY,
    NON_CANCELLED_ORDERS,
    current,
    all_normalized_rows,
    total,
)

REVENUE_CUBE = f"""
SELECT grouping(month_start, state, category)::INTEGER AS rollup_level, month_start, state,
    category, count(*) AS sale_count, {total("sum(total_amount)")} AS gross_revenue,
    {total("sum(refunded)")} AS refunds, {total("gross_revenue - refunds")} AS net_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM {NON_CANCELLED_ORDERS})
LEFT JOIN (
    SELECT order_id, sum(refund_amount) AS refunded FROM {BOOKED_RETURNS}
    WHERE refund_status IN ('processed', 'completed') GROUP BY ALL
) USING (order_id)
GROUP BY CUBE (month_start, state, category) HAVING count(*) > 0
"""

SUPPLIER_MARGINS = f"""
SELECT supplier, p.category, count(DISTINCT product_id) AS products_sold,
    try_cast(sum(quantity) AS BIGINT) AS units, {total("sum(total_amount)")} AS revenue,
    try_cast(sum(quantity::DECIMAL(20,0) * cost_price) AS DECIMAL(24,2)) AS cost,
    (revenue - cost)::DECIMAL(24,2) AS gross_profit, gross_profit / revenue AS margin_ratio
FROM {NON_CANCELLED_ORDERS} JOIN {current(PRODUCTS)} p USING (product_id)
WHERE quantity > 0 AND cost_price IS NOT NULL
GROUP BY supplier, p.category
"""

STATE_SALES_SERIES = f"""
WITH sold AS (
    FROM {NON_CANCELLED_ORDERS} WHERE state IS NOT NULL AND order_date BETWEEN {FIRST_DAY} AND {LAST_DAY}
)
SELECT state, day AS sales_date,
    {total("sum(total_amount) FILTER (order_date = day)")} AS revenue,
    {total("sum(total_amount) FILTER (day - order_date BETWEEN 0 AND 6)")} AS revenue_7d,
    {total("sum(total_amount) FILTER (day - order_date BETWEEN 0 AND 27)")} AS revenue_28d,
    revenue_7d / sum(total_amount) FILTER (day - order_date BETWEEN 7 AND 13) AS weekly_ratio
FROM (SELECT *, unnest((SELECT list(day) FROM {DATE_SPINE})) AS day FROM sold)
GROUP BY state, day
"""

WEEKLY_BEST_SELLERS = f"""
SELECT week_start, category,
    (row_number() OVER (shelf ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
    product_id, sale_count, revenue, revenue / sum(revenue) OVER shelf AS revenue_share
FROM (
    SELECT date_trunc('week', order_date)::DATE AS week_start, category, product_id,
        count(*) AS sale_count, {total("sum(total_amount)")} AS revenue
    FROM {NON_CANCELLED_ORDERS} WHERE product_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY week_start, category)
QUALIFY product_rank <= 10
"""

ABC_CLASSES = f"""
SELECT product_id, revenue, row_number() OVER w AS product_rank,
    {total("sum(revenue) OVER w")} AS cumulative_revenue,
    CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, {total("sum(total_amount)")} AS revenue
    FROM {NON_CANCELLED_ORDERS} WHERE product_id IS NOT NULL GROUP BY ALL
)
WINDOW w AS (ORDER BY revenue DESC, product_id)
"""

STOCK_COVER = f"""
SELECT product_id, supplier, stock_quantity, try_cast(coalesce(units, 0) AS BIGINT) AS units_28d,
    CASE WHEN stock_quantity > 0 AND units > 0 THEN 28 * stock_quantity::DOUBLE / units END
        AS cover_days,
    CASE WHEN stock_quantity IS NULL THEN 'unknown' WHEN stock_quantity <= 0 THEN 'out'
        WHEN units_28d = 0 THEN 'idle' WHEN cover_days < 14 THEN 'reorder' ELSE 'ok' END AS verdict
FROM {current(PRODUCTS)}
LEFT JOIN (
    SELECT product_id, sum(quantity) AS units FROM {NON_CANCELLED_ORDERS}
    WHERE quantity > 0 AND {LAST_DAY} - order_date BETWEEN 0 AND 27 GROUP BY ALL
) USING (product_id)
"""

RETURN_RATES = f"""
WITH delivered AS (
    SELECT category, brand, order_id, return_id, return_reason
    FROM {current(ORDERS)} LEFT JOIN {current(RETURNS)} USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT category, brand, count(DISTINCT order_id) AS delivered_orders,
    count(DISTINCT order_id) FILTER (return_id IS NOT NULL) AS returned_orders,
    returned_orders / delivered_orders AS return_rate,
    first(return_reason ORDER BY mentions DESC, return_reason) AS top_reason
FROM (
    SELECT *, count(return_reason) OVER (PARTITION BY category, brand, return_reason) AS mentions
    FROM delivered
)
GROUP BY category, brand
"""

STATUS_TRANSITIONS = f"""
WITH stays AS (
    FROM {all_normalized_rows(ORDERS)} WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY order_status
        IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY created_at)
),
changes AS (
    SELECT order_status AS from_status, lead(order_status) OVER w AS to_status,
        (epoch_us(lead(created_at) OVER w) - epoch_us(created_at)) // 1000000 AS seconds
    FROM stays WINDOW w AS (PARTITION BY order_id ORDER BY created_at)
)
SELECT from_status, to_status, count(*) AS transition_count,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM changes WHERE to_status IS NOT NULL GROUP BY from_status, to_status
"""

DAILY_BACKLOG = f"""
SELECT day AS snapshot_date, order_status, count(*) AS open_orders,
    count(*) FILTER (day - order_date > estimated_delivery_days) AS overdue_orders
FROM (
    FROM {DATE_SPINE} JOIN {all_normalized_rows(ORDERS)} ON created_at::DATE <= day WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY created_at DESC) = 1
)
WHERE order_status IN ('placed', 'confirmed', 'packed', 'shipped') GROUP BY ALL
"""


def _basket_items(item: str, max_size: int) -> str:
    return f"""(
        FROM (
            SELECT DISTINCT {{'customer': customer_id, 'day': order_date}} AS basket, {item} AS item
            FROM {current(ORDERS)}
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND {item} IS NOT NULL
        )
        QUALIFY count(*) OVER (PARTITION BY basket) <= {max_size}
    )"""


PRODUCT_PAIRS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM {_basket_items("product_id", 30)}
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets HAVING count(*) >= 2
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE items AS {_basket_items("product_name", 10)},
subsets AS (
    SELECT basket, [item] AS product_names FROM items
    UNION ALL
    SELECT basket, list_append(product_names, item) FROM subsets JOIN items USING (basket)
    WHERE item > product_names[-1]
)
SELECT product_names, len(product_names)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / (SELECT count(DISTINCT basket) FROM items) AS support
FROM subsets GROUP BY product_names
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT basket) FROM items)
"""

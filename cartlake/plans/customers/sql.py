"""DuckDB reference SQL for the customer queries that can be expressed in SQL."""

from cartlake.datasets import CUSTOMERS
from cartlake.plans.silver import sql as silver
from cartlake.plans.sql_fragments import (
    FIRST_DAY,
    LAST_DAY,
    NON_CANCELLED_ORDERS,
    current,
    all_normalized_rows,
    is_not_blank,
    normalize_whitespace,
    total,
)


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


RFM_SCORES = f"""
SELECT *, {_quintile_score("recency_days DESC")} AS r_score, {_quintile_score("frequency")} AS f_score,
    {_quintile_score("monetary")} AS m_score
FROM (
    SELECT customer_id, ({LAST_DAY} - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency, {total("sum(total_amount)")} AS monetary
    FROM {NON_CANCELLED_ORDERS} WHERE customer_id IS NOT NULL AND order_date <= {LAST_DAY} GROUP BY customer_id
)
"""

WEEKLY_COHORTS = f"""
WITH sold AS (
    SELECT customer_id, total_amount, date_trunc('week', order_date)::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {NON_CANCELLED_ORDERS} WHERE customer_id IS NOT NULL AND order_date BETWEEN {FIRST_DAY} AND {LAST_DAY}
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    {total("sum(total_amount)")} AS revenue
FROM sold
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM sold GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""

CUSTOMER_PROFILES = f"""
WITH sold AS (
    SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
        sum(total_amount) OVER (PARTITION BY customer_id, category) AS category_revenue
    FROM {NON_CANCELLED_ORDERS}
)
SELECT customer_id, loyalty_level, count(order_id) AS sale_count,
    {total("sum(total_amount)")} AS revenue, count(DISTINCT product_id) AS products_bought,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days,
    first(category ORDER BY category_revenue DESC, category) FILTER (category IS NOT NULL)
        AS favourite_category
FROM {current(CUSTOMERS)} LEFT JOIN sold USING (customer_id) GROUP BY customer_id, loyalty_level
"""

ACCOUNT_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, email, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits
    FROM {all_normalized_rows(CUSTOMERS)} WHERE customer_id IS NOT NULL
),
contacts AS (
    SELECT customer_id, email AS contact FROM accounts WHERE contains(email, '@')
    UNION
    SELECT customer_id, digits FROM accounts
    WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

SIMILAR_NAME_PAIRS = f"""
WITH accounts AS (SELECT customer_id, customer_name AS n, city, state FROM {current(CUSTOMERS)})
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, city, state,
    (a.n <> b.n)::INTEGER AS name_distance
FROM accounts a JOIN accounts b USING (city, state)
WHERE a.customer_id < b.customer_id AND CASE WHEN abs(length(a.n) - length(b.n)) <= 1 THEN
    list_bool_or([
        left(a.n, i) = left(b.n, i) AND (
            a.n[i + 2:] = b.n[i + 2:] OR a.n[i + 1:] = b.n[i + 2:] OR a.n[i + 2:] = b.n[i + 1:]
        )
        FOR i IN range(length(a.n) + 1)
    ]) END
"""

SIMILAR_NAME_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({SIMILAR_NAME_PAIRS}), links AS MATERIALIZED (
    SELECT customer_a AS customer_id, customer_b AS other, city, state, name_distance FROM pairs
    UNION ALL SELECT customer_b, customer_a, city, state, name_distance FROM pairs
), reached AS (
    SELECT customer_id, other FROM links
    UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other
)
SELECT * FROM (
    SELECT customer_id, city, state,
        least(customer_id, min(other) FILTER (name_distance = 0)) AS spelling_id,
        1 + count(*) FILTER (name_distance = 0) AS spelling_size
    FROM links GROUP BY customer_id, city, state
) JOIN (
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
) USING (customer_id)
"""

_ALL_LAYER_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{layer}' AS layer, '{entity}s' AS dataset, {entity}_id AS record_id, * FROM ({query})"
    for layer, entity, query in [
        ("bronze", "customer", "FROM bronze_customers"),
        ("bronze", "order", "FROM bronze_orders"),
        ("silver", "customer", silver.CLEAN_CUSTOMERS),
        ("silver", "order", silver.CLEAN_ORDERS),
        ("quarantine", "customer", silver.QUARANTINED_CUSTOMERS),
        ("quarantine", "order", silver.QUARANTINED_ORDERS),
    ]
)

LAYERS_AFTER_ERASURE = f"""
WITH stored AS (
    SELECT *, [customer_name, email, phone, city, state] AS before,
        CASE WHEN customer_id = (
            SELECT customer_id FROM bronze_orders WHERE {is_not_blank("customer_id")}
            GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1 OFFSET 1
        ) THEN [
            NULL,
            CASE WHEN regexp_full_match({normalize_whitespace("email")}, '{silver.EMAIL_PATTERN}')
                THEN 'erased@example.invalid' END,
            NULL, NULL, NULL
        ] ELSE before END AS after
    FROM ({_ALL_LAYER_ROWS})
)
SELECT layer, dataset, record_id, customer_id, after[1] AS customer_name, after[2] AS email,
    after[3] AS phone, after[4] AS city, after[5] AS state, created_at, partition_date,
    bool_or(before IS DISTINCT FROM after) OVER (PARTITION BY layer, dataset, partition_date)
        AS day_rewritten
FROM stored
"""

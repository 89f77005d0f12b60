"""DuckDB SQL reference implementations of this package's queries."""

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    DOUBLE,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    TEXT,
    get_column_types,
)
from cartlake.plans.silver.sql import canonical_term
from cartlake.plans.sql_fragments import (
    blank_to_null,
    current,
    all_normalized_rows,
    union_all_datasets,
    latest_rows,
    line_total,
    cast_money,
    earliest_normalized_rows,
    is_not_blank,
    normalize_whitespace,
)

ROWS_PER_DAY = union_all_datasets("""
    SELECT '$name' AS dataset, partition_date, count(*) AS row_count
    FROM bronze_$name GROUP BY partition_date""")

_INGESTION_DELAYS = union_all_datasets("""
    SELECT '$name' AS dataset, partition_date, partition_date - created_at::DATE AS delay
    FROM bronze_$name""")

DAILY_VOLUME_CHECKS = f"""
WITH delays AS ({_INGESTION_DELAYS}),
calendar AS (
    SELECT unnest(generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY))::DATE
        AS partition_date
    FROM delays
),
days AS (
    SELECT dataset, partition_date, count(delay) AS row_count,
        count(*) FILTER (delay > 0) AS late_rows, max(delay)::INTEGER AS max_delay_days
    FROM ({union_all_datasets("SELECT '$name' AS dataset, partition_date FROM calendar")})
    LEFT JOIN delays USING (dataset, partition_date) GROUP BY ALL
)
SELECT *, CASE
    WHEN row_count = 0 THEN 'missing'
    WHEN count(*) OVER w = 7 AND row_count * 7 > 2 * sum(row_count) OVER w THEN 'spike'
    ELSE 'ok' END AS verdict
FROM days
WINDOW w AS (PARTITION BY dataset ORDER BY partition_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{dataset.name}' AS dataset, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count({name}) FILTER ({f"NOT {is_not_blank(name)}" if dtype == TEXT else "false"}) AS blank_count,
        count({name}) FILTER ({f"NOT isfinite({name})" if dtype == DOUBLE else "false"})
            AS non_finite_count,
        count(DISTINCT {name}) AS distinct_count,
        {f"max(length({name}))" if dtype == TEXT else "NULL"}::INTEGER AS max_length
    FROM bronze_{dataset.name}"""
    for dataset in DATASETS
    for name, dtype in get_column_types(dataset.schema).items()
)

SPELLINGS = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field_name, raw_value,
        coalesce({canonical_term(field, "raw_value")}, {normalize_whitespace("raw_value")}) AS standard_value,
        {canonical_term(field, "raw_value")} IS NOT NULL AS is_known, row_count, first_date
    FROM (
        SELECT {field} AS raw_value, count(*) AS row_count, min(partition_date) AS first_date
        FROM bronze_{feed} WHERE {field} IS NOT NULL GROUP BY ALL
    )"""
    for feed, fields in {
        "products": ("category", "brand"),
        "orders": ("order_status",),
        "payments": ("payment_method", "payment_status"),
        "returns": ("return_reason", "refund_status"),
    }.items()
    for field in fields
)

STATUS_DRIFT = f"""
WITH firsts AS (
    SELECT * FROM {all_normalized_rows(PAYMENTS)} WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY partition_date, payment_id ORDER BY created_at) = 1
),
days AS (
    SELECT partition_date, count(*) AS n,
        count(*) FILTER (payment_status = 'success') AS success_count,
        count(*) FILTER (payment_status = 'pending') AS pending_count,
        count(*) FILTER (payment_status = 'failed') AS failed_count,
        count(*) FILTER (payment_status = 'refunded') AS refunded_count,
        abs(100 * success_count - 85 * n) + abs(100 * pending_count - 7 * n)
            + abs(100 * failed_count - 5 * n) + abs(100 * refunded_count - 3 * n) AS gap
    FROM firsts WHERE payment_status IN ('success', 'pending', 'failed', 'refunded')
    GROUP BY partition_date
)
SELECT * EXCLUDE (n, gap), gap / (200 * n) AS distance, gap > 10 * n AS drifted FROM days
"""

DUPLICATE_IDS = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, {dataset.key} AS record_id, count(*) AS row_count,
        count(DISTINCT partition_date) AS day_count,
        min(partition_date) AS first_date, max(partition_date) AS last_date,
        CASE WHEN count(DISTINCT ({", ".join(dataset.schema.names)})) = 1 THEN 'copy'
            WHEN count(DISTINCT ({", ".join(dataset.schema.names[:-2])})) = 1 THEN 'resent'
            ELSE 'changed' END AS kind
    FROM bronze_{dataset.name} WHERE {is_not_blank(dataset.key)}
    GROUP BY {dataset.key} HAVING count(*) > 1""" for dataset in DATASETS)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child.name}' AS dataset, '{parent.key}' AS column_name,
        {blank_to_null(parent.key)} AS missing_id, count(*) AS row_count,
        min(partition_date) AS first_date, max(partition_date) AS last_date
    FROM bronze_{child.name} c
    WHERE NOT {is_not_blank(parent.key)}
        OR NOT EXISTS (FROM bronze_{parent.name} p WHERE p.{parent.key} = c.{parent.key})
    GROUP BY missing_id"""
    for child in DATASETS
    for parent in DATASETS
    if parent.key in child.schema.names[1:]
)

ORDERS_WITH_KNOWN_PARENTS = f"""
SELECT * FROM bronze_orders
WHERE {is_not_blank("customer_id")} AND customer_id IN (SELECT customer_id FROM bronze_customers)
    AND {is_not_blank("product_id")} AND product_id IN (SELECT product_id FROM bronze_products)
"""

DUPLICATE_CODES = " UNION ALL ".join(
    f"""
    SELECT '{code_col}' AS code_type, upper({normalize_whitespace(code_col)}) AS code,
        count(DISTINCT {dataset.key}) AS id_count,
        list_sort(list(DISTINCT {dataset.key})) AS record_ids
    FROM bronze_{dataset.name} WHERE {is_not_blank(code_col)} AND {is_not_blank(dataset.key)}
    GROUP BY code HAVING id_count > 1"""
    for code_col, dataset in (("sku", PRODUCTS), ("transaction_id", PAYMENTS))
)

RECORDS_WITH_DUPLICATE_CODES = f"""
SELECT code_type, code, unnest(record_ids) AS record_id, id_count FROM ({DUPLICATE_CODES})
"""

DATE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, c.{child.key} AS record_id, p.{parent.key} AS parent_id,
        c.{child_date} AS record_date, p.{parent_date} AS parent_date,
        (p.{parent_date} - c.{child_date})::INTEGER AS days_early
    FROM {current(child)} c JOIN {current(parent)} p ON c.{parent.key} = p.{parent.key}
    WHERE c.{child_date} < p.{parent_date}"""
    for rule_name, child, child_date, parent, parent_date in (
        ("order_before_signup", ORDERS, "order_date", CUSTOMERS, "signup_date"),
        ("order_before_launch", ORDERS, "order_date", PRODUCTS, "launch_date"),
        ("payment_before_order", PAYMENTS, "payment_date", ORDERS, "order_date"),
        ("return_before_order", RETURNS, "return_date", ORDERS, "order_date"),
    )
)

MARKUP_CHECKS = f"""
SELECT *,
    try_cast(round(cost_price * (100 + margin_percent::DECIMAL(20,0)) * 0.01, 2) AS DECIMAL(12,2))
        AS expected_price,
    CASE WHEN selling_price IS NULL OR expected_price IS NULL THEN 'unknown'
        WHEN abs(selling_price - expected_price) <= 0.01 THEN 'ok'
        WHEN selling_price > expected_price THEN 'above' ELSE 'below' END AS verdict
FROM (
    SELECT product_id, created_at, margin_percent, {cast_money("cost_price")} AS cost_price,
        {cast_money("selling_price")} AS selling_price
    FROM bronze_products
)
"""

LINE_TOTAL_MISMATCHES = f"""
SELECT *, CASE WHEN total_amount IS NULL OR expected_total IS NULL THEN 'unknown'
    WHEN total_amount > expected_total THEN 'above' ELSE 'below' END AS verdict
FROM (
    SELECT order_id, created_at, quantity, {cast_money("unit_price")} AS unit_price,
        {cast_money("total_amount")} AS total_amount,
        {line_total("quantity", cast_money("unit_price"))} AS expected_total
    FROM bronze_orders
)
WHERE NOT coalesce(total_amount = expected_total, false)
"""

PRICES_AS_OF_ORDER = f"""
SELECT o.order_id, raw.product_id, o.created_at AS ordered_at, o.unit_price,
    p.selling_price AS list_price, p.created_at AS list_price_since,
    CASE WHEN o.unit_price IS NULL OR list_price IS NULL THEN 'unknown'
        WHEN o.unit_price = list_price THEN 'equal'
        WHEN o.unit_price > list_price THEN 'above' ELSE 'below' END AS verdict
FROM {earliest_normalized_rows(ORDERS)} o
JOIN {latest_rows(ORDERS, "ASC")} raw ON raw.order_id = o.order_id
LEFT JOIN {all_normalized_rows(PRODUCTS)} p
    ON p.product_id = o.product_id AND p.selling_price IS NOT NULL AND p.created_at <= o.created_at
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.created_at DESC) = 1
"""

PRICE_OUTLIERS = f"""
SELECT *, CASE WHEN selling_price > median_price THEN 'high' ELSE 'low' END AS verdict
FROM (
    SELECT product_id, product_name, selling_price,
        list_sort(list(selling_price) OVER w)[(count(*) OVER w + 1) // 2] AS median_price,
        count(*) OVER w AS peer_count
    FROM {current(PRODUCTS)} WHERE product_name IS NOT NULL AND selling_price IS NOT NULL
    WINDOW w AS (PARTITION BY product_name)
)
WHERE selling_price > 5 * median_price OR selling_price * 5 < median_price
"""

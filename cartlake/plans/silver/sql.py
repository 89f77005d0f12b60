"""DuckDB reference SQL for this package's queries."""

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, RETURNS, Dataset
from cartlake.plans.sql_fragments import cast_money, is_not_blank, normalize_whitespace

EMAIL_PATTERN = r"[A-Za-z0-9_%+-]+(\.[A-Za-z0-9_%+-]+)*@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}"


def title_case(name: str) -> str:
    words = f"string_split({normalize_whitespace(name)}, ' ')"
    return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {words}], ' ')"


def canonical_term(field: str, expr: str | None = None) -> str:
    return f"""(
        SELECT term FROM vocabulary
        WHERE field_name = '{field}' AND lower(term) = lower({normalize_whitespace(expr or field)})
    )"""


def _standardize_label(field: str) -> str:
    return (
        f"coalesce({canonical_term(field)}, {normalize_whitespace(field)}) AS {field}"
    )


def _round_amounts(*names: str) -> str:
    return ", ".join(f"{cast_money(name)} AS {name}" for name in names)


def _with_reject_reason(dataset: Dataset, orphan_cases: str = "") -> str:
    is_valid = " AND ".join(_CHECKS[dataset].values())
    dedup_window = f"PARTITION BY partition_date, {dataset.key} ORDER BY created_at"
    return f"""(
        SELECT *, CASE
            WHEN NOT {is_not_blank(dataset.key)} THEN 'null_key'
            WHEN row_number() OVER ({dedup_window}) > 1 THEN 'duplicate_key'
            WHEN NOT coalesce({is_valid}, false) THEN 'invalid_value'
            {orphan_cases}
        END AS reject_reason
        FROM bronze_{dataset.name} AS raw_{dataset.name}
    )"""


def _parent_first_seen(parent: Dataset, child_alias: str) -> str:
    return f"""(
        SELECT min(p.partition_date) FROM {_TAGGED_ROWS[parent]} p
        WHERE p.reject_reason IS NULL AND p.{parent.key} = {child_alias}.{parent.key}
    )"""


def _orphan_case(parent: Dataset) -> str:
    parent_exists = (
        f"coalesce({_parent_first_seen(parent, 'raw_orders')} <= partition_date, false)"
    )
    return f"WHEN NOT {parent_exists} THEN 'orphan_{parent.record}' "


def _kept(dataset: Dataset, *replacements: str) -> str:
    return f"""
        SELECT * EXCLUDE (reject_reason) REPLACE ({", ".join(replacements)})
        FROM {_TAGGED_ROWS[dataset]} WHERE reject_reason IS NULL
    """


_CHECKS = {
    CUSTOMERS: {
        "email": f"regexp_full_match({normalize_whitespace('email')}, '{EMAIL_PATTERN}')"
    },
    PRODUCTS: {
        name: f"{cast_money(name)} > 0" for name in ("cost_price", "selling_price")
    },
    ORDERS: {
        "quantity": "quantity > 0",
        "total_amount": f"{cast_money('total_amount')} > 0",
    },
    PAYMENTS: {"amount": f"{cast_money('amount')} > 0"},
    RETURNS: {"refund_amount": f"{cast_money('refund_amount')} > 0"},
}

_TAGGED_ROWS = {
    dataset: _with_reject_reason(dataset)
    for dataset in (CUSTOMERS, PRODUCTS, PAYMENTS, RETURNS)
}
_TAGGED_ROWS[ORDERS] = _with_reject_reason(
    ORDERS, _orphan_case(CUSTOMERS) + _orphan_case(PRODUCTS)
)

QUARANTINED_CUSTOMERS = (
    f"SELECT * FROM {_TAGGED_ROWS[CUSTOMERS]} WHERE reject_reason IS NOT NULL"
)
QUARANTINED_ORDERS = (
    f"SELECT * FROM {_TAGGED_ROWS[ORDERS]} WHERE reject_reason IS NOT NULL"
)

CLEAN_CUSTOMERS = _kept(
    CUSTOMERS,
    *(f"{title_case(name)} AS {name}" for name in ("customer_name", "city", "state")),
    f"{normalize_whitespace('email')} AS email",
)
CLEAN_PRODUCTS = _kept(
    PRODUCTS,
    _standardize_label("category"),
    _standardize_label("brand"),
    _round_amounts("cost_price", "selling_price"),
)
CLEAN_ORDERS = _kept(
    ORDERS,
    _standardize_label("order_status"),
    _round_amounts("unit_price", "total_amount"),
)
CLEAN_PAYMENTS = _kept(
    PAYMENTS,
    _standardize_label("payment_method"),
    _standardize_label("payment_status"),
    _round_amounts("amount"),
)
CLEAN_RETURNS = _kept(
    RETURNS,
    _standardize_label("return_reason"),
    _standardize_label("refund_status"),
    _round_amounts("refund_amount"),
)

_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{dataset.name}' AS dataset, {dataset.key} AS record_id, created_at, partition_date,
        reject_reason FROM {subquery}"""
    for dataset, subquery in _TAGGED_ROWS.items()
)

VALID_ROWS = (
    f"SELECT * EXCLUDE (reject_reason) FROM ({_OUTCOMES}) WHERE reject_reason IS NULL"
)

REJECTED_ROWS = f"SELECT * FROM ({_OUTCOMES}) WHERE reject_reason IS NOT NULL"

OUTCOME_COUNTS = f"""
SELECT dataset, partition_date, count(*) AS rows_before,
    count(*) FILTER (reject_reason = 'null_key') AS null_key,
    count(*) FILTER (reject_reason = 'duplicate_key') AS duplicate_key,
    count(*) FILTER (reject_reason = 'invalid_value') AS invalid_value,
    count(*) FILTER (reject_reason = 'orphan_customer') AS orphan_customer,
    count(*) FILTER (reject_reason = 'orphan_product') AS orphan_product,
    count(*) FILTER (reject_reason IS NULL) AS rows_after
FROM ({_OUTCOMES}) GROUP BY ALL
"""

LATEST_DAY_COUNTS = f"""
SELECT dataset, partition_date, rows_before, rows_after FROM ({OUTCOME_COUNTS})
QUALIFY partition_date = max(partition_date) OVER (PARTITION BY dataset)
"""

COMPLETED_DAYS = f"""
SELECT dataset, partition_date, count(*) FILTER (reject_reason IS NULL) AS rows_stored,
    min(record_id) FILTER (reject_reason IS NULL) AS first_id,
    max(record_id) FILTER (reject_reason IS NULL) AS last_id
FROM ({_OUTCOMES}) GROUP BY ALL
"""

DEDUPLICATED_ORDERS = f"""
SELECT * FROM bronze_orders WHERE {is_not_blank("order_id")}
QUALIFY row_number() OVER (PARTITION BY partition_date, order_id ORDER BY created_at) = 1
"""

FAILED_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{dataset.name}' AS dataset, {dataset.key} AS record_id, created_at, partition_date,
        '{name}' AS column_name, {name} IS NULL AS is_missing
    FROM bronze_{dataset.name} WHERE NOT coalesce({check}, false)"""
    for dataset, checks in _CHECKS.items()
    for name, check in checks.items()
)

SPELLING_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, {title_case(name)} AS standard_value,
        count(*) AS row_count
    FROM bronze_customers WHERE {name} <> {title_case(name)} GROUP BY {name}"""
    for name in ("customer_name", "city", "state")
)

HELD_ORDERS = f"""
SELECT *,
    CASE WHEN customer_known_on IS NOT NULL AND product_known_on IS NOT NULL
        THEN greatest(customer_known_on, product_known_on) END AS released_on,
    (released_on - partition_date)::INTEGER AS days_held
FROM (
    SELECT order_id, partition_date, customer_id, product_id,
        {_parent_first_seen(CUSTOMERS, "held")} AS customer_known_on,
        {_parent_first_seen(PRODUCTS, "held")} AS product_known_on
    FROM {_TAGGED_ROWS[ORDERS]} held WHERE reject_reason LIKE 'orphan%'
)
"""

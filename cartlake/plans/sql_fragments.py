"""Shared SQL fragments for the DuckDB reference queries.

Each package's `sql` module defines its expected results in simple, unoptimised SQL over views
named `bronze_<dataset>` and `vocabulary`. The tests compare the Spark results against them.
"""

from __future__ import annotations

from cartlake.datasets import (
    DATASETS,
    MONEY_TYPES,
    ORDERS,
    PAYMENTS,
    RETURNS,
    TEXT,
    Dataset,
)


def normalize_whitespace(expr: str) -> str:
    return rf"trim(regexp_replace({expr}, '[ \t\n\r\f\x0B\xA0]+', ' ', 'g'), ' ')"


def is_not_blank(expr: str) -> str:
    return f"coalesce({normalize_whitespace(expr)} <> '', false)"


def blank_to_null(expr: str) -> str:
    return f"CASE WHEN {is_not_blank(expr)} THEN {expr} END"


def normalize_text(expr: str) -> str:
    return f"nullif(lower({normalize_whitespace(expr)}), '')"


def cast_money(name: str) -> str:
    return f"try_cast({name}::VARCHAR AS {MONEY_TYPES[name].simpleString()})"


def total(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(24,2)"


def line_total(quantity: str, unit_price: str) -> str:
    return f"try_cast({quantity}::DECIMAL(20,0) * {unit_price} AS DECIMAL(14,2))"


def union_all_datasets(query_template: str) -> str:
    """Union `query_template` across all datasets, substituting `$name` and `$key` for each."""
    return "\nUNION ALL\n".join(
        f"({query_template.replace('$name', dataset.name).replace('$key', dataset.key)})"
        for dataset in DATASETS
    )


def latest_rows(dataset: Dataset, direction: str = "DESC") -> str:
    """Select the latest raw row for each id, or the earliest if `direction` is `ASC`."""
    return f"""(
        SELECT * FROM bronze_{dataset.name} WHERE {is_not_blank(dataset.key)}
        QUALIFY row_number() OVER (PARTITION BY {dataset.key} ORDER BY created_at {direction}) = 1
    )"""


def normalized_rows(dataset: Dataset, relation: str) -> str:
    """Select normalised columns from `relation`.

    Blank strings and non-positive amounts become null. Strings other than ids are lowercased and
    have their whitespace normalised.
    """

    def normalize_column(name: str) -> str:
        if name in MONEY_TYPES:
            return f"CASE WHEN {cast_money(name)} > 0 THEN {cast_money(name)} END AS {name}"
        if dataset.schema[name].dataType == TEXT:
            return f"{blank_to_null(name) if name.endswith('_id') else normalize_text(name)} AS {name}"
        return name

    return f"(SELECT {', '.join(map(normalize_column, dataset.schema.names))} FROM {relation})"


def current(dataset: Dataset) -> str:
    return normalized_rows(dataset, latest_rows(dataset))


def earliest_normalized_rows(dataset: Dataset) -> str:
    return normalized_rows(dataset, latest_rows(dataset, "ASC"))


def all_normalized_rows(dataset: Dataset) -> str:
    return normalized_rows(dataset, f"bronze_{dataset.name}")


BOOKED_ORDERS = f"(SELECT * FROM {current(ORDERS)} WHERE total_amount IS NOT NULL)"
BOOKED_PAYMENTS = f"(SELECT * FROM {current(PAYMENTS)} WHERE amount IS NOT NULL)"
BOOKED_RETURNS = f"(SELECT * FROM {current(RETURNS)} WHERE refund_amount IS NOT NULL)"
NON_CANCELLED_ORDERS = (
    f"(SELECT * FROM {BOOKED_ORDERS} WHERE order_status IS DISTINCT FROM 'cancelled')"
)
SUCCESSFUL_PAYMENTS = (
    f"(SELECT * FROM {BOOKED_PAYMENTS} WHERE payment_status = 'success')"
)

FIRST_DAY = "(SELECT min(partition_date) FROM bronze_orders)"
LAST_DAY = "(SELECT max(partition_date) FROM bronze_orders)"
DATE_SPINE = f"(SELECT unnest(generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY))::DATE AS day)"

"""Generate small feeds with frequent edge cases: blanks, ties, duplicates, late rows and extreme values.

All names, addresses and corrupted values are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from cartlake.datasets import (
    CUSTOMERS,
    MONEY_TYPES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    Dataset,
)
from cartlake.vocabulary import DEFAULT_VOCABULARY
from tests.support import Feeds, timestamp_at, day

ROW_COUNTS = {CUSTOMERS: 90, PRODUCTS: 70, ORDERS: 500, PAYMENTS: 400, RETURNS: 90}
ID_CARDINALITIES = {
    "customer_id": 35,
    "product_id": 25,
    "order_id": 300,
    "payment_id": 300,
    "return_id": 70,
}

# Day 6 is 2024-03-10, when DST starts in New York and clocks jump from 02:00 to 03:00.
DAY_OFFSETS = (0, 1, 3, 6, 7, 8, 10, 10, 10)
MINUTE_OFFSETS = (
    0,
    0,
    5,
    10,
    40,
    60,
    70,
    125,
    135,
    180,
    12 * 60,
    24 * 60 - 30,
    24 * 60 - 5,
)

BLANK_VALUES = (None, "", " ", "\t\xa0\r\n")
EDGE_CASE_AMOUNTS = (
    None,
    0.0,
    -0.0,
    -3.5,
    0.004,
    0.005,
    math.nan,
    math.inf,
    -math.inf,
    1e10,
    1e12,
    1e300,
)
VALID_AMOUNTS = (
    10.0,
    10.0,
    20.0,
    30.0,
    2.675,
    0.1 + 0.2,
    100.1,
    115.12,
    115.115,
    9999999999.994,
)
LONG_NAME = "ravi " + "kumar " * 30

TEXT_VALUES = {
    **{field: terms[:6] for field, terms in DEFAULT_VOCABULARY.terms.items()},
    "payment_status": (
        "Success",
        "Success",
        "Success",
        "Failed",
        "Failed",
        "Pending",
        "Refunded",
    ),
    "customer_name": (
        *(
            "Asha Rao",
            "Asha Ra",
            "Aasha Rao",
            "Ahsa Rao",
            "Āsha Rao",
            "éa d'ORVEK",
            "éa",
        ),
        *("कखग", "कख", "a", "b", LONG_NAME, LONG_NAME + "x", "x" + LONG_NAME),
    ),
    "email": (
        *(f"user{n}@example.com" for n in range(60)),
        "a.b+c@example.co.in",
        *("a@b", "a..b@example.com", "a b@example.com", "n/a", "é@example.com"),
    ),
    "phone": (
        *(f"+91 90000 {n:05}" for n in range(200)),
        "9000000001",
        "0000000000",
        "12345",
    ),
    "city": ("Pune", "Pune", "New Delhi"),
    "state": ("Goa", "Goa", "Tamil Nadu"),
    "country": ("India",),
    "sku": tuple(f"SKU-{n:05}" for n in range(30)),
    "transaction_id": tuple(f"TXN{n:08}" for n in range(400)),
}


def generate_edge_case_feeds(seed: int) -> Feeds:
    """Generate all five feeds. The only invariant is that rows with the same ID and `created_at` are identical."""
    rng = random.Random(seed)
    return {
        dataset: _generate_feed(rng, dataset, num_rows)
        for dataset, num_rows in ROW_COUNTS.items()
    }


def _generate_feed(rng: random.Random, dataset: Dataset, num_rows: int) -> list[dict]:
    unique_rows = {}
    for _ in range(num_rows):
        values = {
            column: _generate_value(rng, dataset, column)
            for column in dataset.schema.names[:-2]
        }
        micros = rng.choice((0, 0, 0, 1, 999_999))
        created_at = timestamp_at(
            rng.choice(DAY_OFFSETS), minutes=rng.choice(MINUTE_OFFSETS), micros=micros
        )
        arrival_date = created_at.date() + timedelta(rng.choice((0,) * 12 + (3, -1)))
        metadata = {
            "created_at": created_at,
            "partition_date": min(max(arrival_date, day(1)), day(10)),
        }
        unique_rows[values[dataset.key], created_at] = values | metadata
    rows = [
        row
        for row in unique_rows.values()
        for _ in range(rng.choice((1,) * 8 + (2, 3)))
    ]
    return rng.sample(rows, len(rows))


def _generate_value(rng: random.Random, dataset: Dataset, column: str) -> object:
    is_edge_case = rng.random() < 0.1
    if column in ID_CARDINALITIES:
        is_hot_key = rng.random() < (0.1 if column == dataset.key else 0.3)
        text = f"{column[:3]}{0 if is_hot_key else rng.randrange(ID_CARDINALITIES[column])}"
        return (
            rng.choice((*BLANK_VALUES, text.upper(), f"{text} "))
            if is_edge_case
            else text
        )
    if column in TEXT_VALUES:
        text = rng.choice(TEXT_VALUES[column])
        dirty_variants = (
            text.upper(),
            f"\x0b{text.lower()} ",
            text.replace(" ", "\f "),
        )
        variants = (text, text, text, *dirty_variants)
        return rng.choice((*BLANK_VALUES, "Other  Thing") if is_edge_case else variants)
    if column in MONEY_TYPES or column == "rating":
        return rng.choice(EDGE_CASE_AMOUNTS if is_edge_case else VALID_AMOUNTS)
    if column.endswith("_date"):
        edge_case_dates = (
            None,
            date(1970, 1, 1),
            date(2034, 1, 1),
            date.min,
            date.max,
            day(-30),
        )
        return (
            rng.choice(edge_case_dates)
            if is_edge_case
            else day(rng.choice(DAY_OFFSETS))
        )
    return rng.choice((None, 0, -2, 15, 2**63 - 1) if is_edge_case else (1, 2, 3))

"""A daily partition with no invalid rows is written to Silver without shuffling its rows."""

import pytest

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from cartlake.operators import membership
from cartlake.operators.copies import number_duplicates
from cartlake.plans.bronze.generators import Run
from cartlake.plans.bronze.jobs import append_payments
from cartlake.plans.silver.jobs import clean_days
from cartlake.plans.silver.rules import clean_prescreened
from tests.support import (
    LARGE_TEXT_LENGTH,
    assert_same_rows,
    timestamp_at,
    make_incompressible_text,
    day,
    make_df,
    append_raw_rows,
    make_row,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)


def test_cleaning_valid_partition_shuffles_only_hashes(spark, lake):
    append_raw_rows(
        lake,
        PAYMENTS,
        *(make_row(PAYMENTS, make_incompressible_text(n)) for n in range(200)),
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: clean_days(lake, PAYMENTS))
        < 5 * LARGE_TEXT_LENGTH
    )
    assert lake.silver(PAYMENTS).read().count() == 200


def test_payment_generation_shuffles_only_duplicate_orders(spark, lake):
    orders = [make_row(ORDERS, make_incompressible_text(n)) for n in range(200)]
    append_raw_rows(lake, ORDERS, *orders, orders[0], orders[0])
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: append_payments(lake, Run(day(0))))
        < 5 * LARGE_TEXT_LENGTH
    )
    payments_df = lake.bronze(PAYMENTS).read()
    assert collect_sorted_tuples(payments_df, "order_id") == collect_sorted_tuples(
        lake.bronze(ORDERS).read(), "order_id"
    )
    assert len(set(collect_sorted_tuples(payments_df, "payment_id"))) == 202


@pytest.mark.parametrize("words", [1, membership.SIEVE_WORDS])
def test_hash_collisions_are_not_numbered_as_duplicates(spark, words, monkeypatch):
    monkeypatch.setattr(membership, "SIEVE_WORDS", words)
    unique_rows = [("x", None), (None, "x"), *((f"once {n}", None) for n in range(50))]
    duplicate_rows = [(None, None), *((f"twice {n}", None) for n in range(50))]
    numbered_df = number_duplicates(
        make_df(spark, "a string, b string", unique_rows + duplicate_rows * 2), "n"
    )
    assert numbered_df.dtypes[-1] == ("n", "bigint")
    expected = [(*row, 0) for row in unique_rows + duplicate_rows] + [
        (*row, 1) for row in duplicate_rows
    ]
    assert_same_rows(numbered_df, expected)


def test_only_parent_rows_of_flagged_foreign_keys_are_shuffled_after_prescreening(
    spark, lake
):
    customer_ids = [make_incompressible_text(n) for n in range(200)]
    append_raw_rows(
        lake, CUSTOMERS, *(make_row(CUSTOMERS, key) for key in customer_ids)
    )
    append_raw_rows(
        lake,
        PRODUCTS,
        make_row(PRODUCTS, "p1"),
        make_row(PRODUCTS, "late", timestamp_at(1)),
    )
    orders = [
        make_row(ORDERS, "sound", customer_id=customer_ids[0]),
        make_row(ORDERS, "too early", customer_id=customer_ids[1], product_id="late"),
        make_row(
            ORDERS,
            "in time",
            timestamp_at(1),
            customer_id=customer_ids[1],
            product_id="late",
        ),
        make_row(ORDERS, "unknown", customer_id="nobody"),
        make_row(ORDERS, "anonymous", customer_id=None),
    ]
    parents = {parent: lake.bronze(parent).read() for parent in (CUSTOMERS, PRODUCTS)}
    valid_df = clean_prescreened(
        make_df(spark, ORDERS, orders), ORDERS, lake.vocabulary, parents
    )
    assert 0 < measure_shuffle_bytes(spark, valid_df.collect) < 50 * LARGE_TEXT_LENGTH
    assert collect_sorted_tuples(valid_df, "order_id") == [("in time",), ("sound",)]

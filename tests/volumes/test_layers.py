"""The Silver, quarantine and held-order jobs shuffle only the rows flagged by prescreening."""

import pyarrow.parquet as pq
import pytest

from cartlake.datasets import CUSTOMERS, ORDERS, PRODUCTS
from cartlake.operators import membership
from cartlake.plans.silver import rules
from cartlake.plans.silver.jobs import clean_history, read_silver_parents
from cartlake.plans.silver.orphans import hold_and_release, held_orders_table
from cartlake.plans.silver.rejects import (
    parents_from_bronze,
    quarantine_days,
    quarantine_table,
)
from cartlake.sources.lake import Lake
from tests.support import (
    LARGE_TEXT_LENGTH,
    assert_same_rows,
    timestamp_at,
    make_incompressible_text,
    day,
    append_raw_rows,
    make_row,
    measure_shuffle_bytes,
    list_part_files,
    collect_sorted_tuples,
)


def test_valid_orders_are_not_shuffled_for_any_layer(spark, lake):
    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c1"))
    append_raw_rows(lake, PRODUCTS, make_row(PRODUCTS, "p1"))
    valid_orders = [
        make_row(
            ORDERS, f"o{n}", timestamp_at(n % 2), brand=make_incompressible_text(n)
        )
        for n in range(200)
    ]
    append_raw_rows(
        lake,
        ORDERS,
        *valid_orders,
        make_row(ORDERS, "o0", timestamp_at(0, 1)),
        make_row(ORDERS, "x", customer_id=None),
    )
    partition_dates = [day(0), day(1)]

    def build_layers():
        clean_history(lake, CUSTOMERS, PRODUCTS, ORDERS)
        quarantine_days(
            lake, ORDERS, partition_dates, read_silver_parents(lake, ORDERS)
        )
        hold_and_release(lake, read_silver_parents(lake, ORDERS), partition_dates)

    assert 0 < measure_shuffle_bytes(spark, build_layers) < 50 * LARGE_TEXT_LENGTH
    assert lake.silver(ORDERS).read().count() == 200
    rejected_rows = collect_sorted_tuples(
        quarantine_table(lake, ORDERS).read(), "order_id", "reject_reason"
    )
    assert rejected_rows == [("o0", "duplicate_key"), ("x", "orphan_customer")]
    assert collect_sorted_tuples(held_orders_table(lake).read(), "order_id") == [("x",)]
    for file in list_part_files(lake.silver(ORDERS).path):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("words", [2, 1 << 20])
def test_prescreening_matches_full_cleaning_for_any_membership_filter_size(
    spark, odd_dir, words, monkeypatch
):
    monkeypatch.setattr(membership, "SIEVE_WORDS", words)
    lake = Lake.scratch(spark, odd_dir)
    args = lake.feed(ORDERS).read(), ORDERS, lake.vocabulary, parents_from_bronze(lake)
    assert_same_rows(rules.clean_prescreened(*args), rules.clean_dataset(*args))

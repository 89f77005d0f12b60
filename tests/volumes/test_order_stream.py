"""A micro-batch of orders is fully shuffled only once, for the date-partitioned write."""

from cartlake.datasets import CUSTOMERS, ORDERS, PRODUCTS
from cartlake.streaming.layers import upsert_orders_to_silver
from tests.support import (
    LARGE_TEXT_LENGTH,
    timestamp_at,
    make_incompressible_text,
    make_df,
    make_row,
    measure_shuffle_bytes,
)


def test_batch_for_new_partitions_is_shuffled_once(spark, lake):
    parent_keys = {CUSTOMERS: "c1", PRODUCTS: "p1"}
    parents = {
        parent: make_df(spark, parent, [make_row(parent, key)])
        for parent, key in parent_keys.items()
    }
    orders = [
        make_row(
            ORDERS, f"o{n}", timestamp_at(n % 2), brand=make_incompressible_text(n)
        )
        for n in range(200)
    ]
    batch_df = make_df(spark, ORDERS, orders)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: upsert_orders_to_silver(lake, batch_df, parents)
    )
    assert 0 < shuffle_bytes < 300 * LARGE_TEXT_LENGTH
    assert lake.silver(ORDERS).read().count() == 200

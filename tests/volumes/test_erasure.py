"""Customer erasure rewrites partitions without shuffling them."""

from cartlake.datasets import ORDERS
from cartlake.plans.customers.erasure import erase_customers
from tests.support import (
    LARGE_TEXT_LENGTH,
    timestamp_at,
    make_incompressible_text,
    append_raw_rows,
    make_row,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)


def test_other_customers_rows_are_not_shuffled(spark, lake):
    other_orders = [
        make_row(ORDERS, f"o{n}", timestamp_at(n % 2), city=make_incompressible_text(n))
        for n in range(200)
    ]
    target_orders = [
        make_row(ORDERS, f"s{n}", timestamp_at(n), customer_id="c2", city="Pune")
        for n in range(2)
    ]
    append_raw_rows(lake, ORDERS, *other_orders, *target_orders)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: erase_customers(lake, "c2"))
        < 50 * LARGE_TEXT_LENGTH
    )
    bronze_df = lake.bronze(ORDERS).read()
    assert bronze_df.count() == 202
    assert collect_sorted_tuples(bronze_df.where("city IS NULL"), "order_id") == [
        ("s0",),
        ("s1",),
    ]

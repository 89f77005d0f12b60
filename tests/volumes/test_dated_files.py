"""Dated files are already partitioned by date, so importing them requires no shuffle."""

from cartlake.datasets import ORDERS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    make_row,
    measure_shuffle_bytes,
)


def test_import_does_not_shuffle(spark, lake):
    table = lake.bronze(ORDERS)
    orders_df = make_df(
        spark,
        ORDERS,
        [make_row(ORDERS, f"o{n}", timestamp_at(n % 3)) for n in range(30)],
    )
    assert measure_shuffle_bytes(spark, lambda: table.dated_files.write(orders_df)) > 0
    assert (
        measure_shuffle_bytes(spark, lambda: table.dated_files.import_into(table)) == 0
    )
    assert_same_rows(table.partitions.read(), orders_df)

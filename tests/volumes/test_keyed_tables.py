"""Reading a keyed table after a small upsert does not shuffle the entire table."""

import pytest
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.sources.changes import plan_upsert
from tests.support import (
    LARGE_TEXT_LENGTH,
    timestamp_at,
    make_incompressible_text,
    make_df,
    make_row,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)


@pytest.mark.usefixtures("many_tasks")
def test_reads_shuffle_only_updated_and_requested_rows(spark, lake):
    table = lake.keyed_table(
        "orders", ORDERS.schema, "partition_date", ["order_id"], "order_id"
    )
    latest_row = F.max_by(F.struct(*ORDERS.schema.names), "created_at")
    initial_rows = [
        make_row(ORDERS, f"o{n}", brand=make_incompressible_text(n)) for n in range(200)
    ]
    update_df = make_df(
        spark, ORDERS, [make_row(ORDERS, "o7", timestamp_at(0, 1), brand="new")]
    )
    for batch_df in (make_df(spark, ORDERS, initial_rows), update_df):
        plan_upsert(table, batch_df, latest_row).apply()

    def read_and_verify():
        expected = {row["order_id"]: row["brand"] for row in initial_rows} | {
            "o7": "new"
        }
        assert sorted(
            collect_sorted_tuples(table.read(), "order_id", "brand")
        ) == sorted(expected.items())
        assert collect_sorted_tuples(
            table.rows_with("order_id", update_df), "brand"
        ) == [("new",)]

    assert 0 < measure_shuffle_bytes(spark, read_and_verify) < 50 * LARGE_TEXT_LENGTH

"""Check that a star schema load combines its lookups into a single scan per table."""

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, RETURNS
from cartlake.plans.gold.star import denormalize_facts, load_star_schema
from cartlake.plans.silver.jobs import clean_history
from cartlake.sources.lake import Lake
from tests.support import (
    timestamp_at,
    day,
    make_df,
    measure_rows_read,
    make_row,
    collect_sorted_tuples,
    write_feeds,
)

LARGE_ROW_COUNT = 2000


def test_fact_tables_share_lookups_and_scan_index_once(spark, lake):
    def append_to_silver(dataset, *rows):
        lake.silver(dataset).append(make_df(spark, dataset, rows))

    # A customer, a product and an order all have the id "x", so their index entries collide.
    foreign_keys = {"customer_id": "x", "product_id": "x"}
    append_to_silver(
        CUSTOMERS,
        make_row(CUSTOMERS, "c1"),
        make_row(CUSTOMERS, "x", timestamp_at(7), state="Goa"),
    )
    append_to_silver(PRODUCTS, make_row(PRODUCTS, "p1"))
    unchanged_orders = (make_row(ORDERS, f"o{n}") for n in range(LARGE_ROW_COUNT))
    append_to_silver(
        ORDERS,
        *unchanged_orders,
        make_row(ORDERS, "a", timestamp_at(8), **foreign_keys),
        make_row(ORDERS, "x", timestamp_at(14)),
    )
    append_to_silver(
        RETURNS,
        make_row(RETURNS, "anonymous", timestamp_at(8)),
        make_row(RETURNS, "r", timestamp_at(16), **foreign_keys),
    )
    assert (
        measure_rows_read(spark, lambda: load_star_schema(lake)) < 7 * LARGE_ROW_COUNT
    )

    append_to_silver(
        CUSTOMERS,
        make_row(
            CUSTOMERS, "x", timestamp_at(15), state="Assam", partition_date=day(21)
        ),
    )
    append_to_silver(
        PRODUCTS, make_row(PRODUCTS, "x", timestamp_at(21), category="Sports")
    )
    append_to_silver(
        ORDERS, make_row(ORDERS, "x", timestamp_at(21), order_status="Shipped")
    )
    assert (
        measure_rows_read(spark, lambda: load_star_schema(lake)) < 3 * LARGE_ROW_COUNT
    )
    recent_facts_df = denormalize_facts(lake).where("record_id NOT LIKE 'o%'")
    assert collect_sorted_tuples(
        recent_facts_df, "record_id", "first_seen", "status", "state", "category"
    ) == [
        ("a", timestamp_at(8), "Placed", "Goa", "Sports"),
        ("anonymous", timestamp_at(8), "Completed", None, None),
        ("r", timestamp_at(16), "Completed", "Assam", "Sports"),
        ("x", timestamp_at(14), "Shipped", "Maharashtra", "Books"),
    ]


def test_clean_history_counts_export_rows_once(spark, tmp_path):
    payments = [make_row(PAYMENTS, f"p{n}") for n in range(LARGE_ROW_COUNT)]
    dirty_rows = [
        payments[0],
        make_row(PAYMENTS, None, timestamp_at(1)),
        make_row(PAYMENTS, "x", partition_date=None),
    ]
    lake = Lake.scratch(spark, write_feeds(tmp_path, {PAYMENTS: payments + dirty_rows}))
    partition_counts = []
    assert (
        measure_rows_read(
            spark, lambda: partition_counts.extend(clean_history(lake, PAYMENTS))
        )
        < 6 * LARGE_ROW_COUNT
    )
    assert partition_counts == [
        ("payments", day(0), LARGE_ROW_COUNT + 1, LARGE_ROW_COUNT),
        ("payments", day(1), 1, 0),
    ]

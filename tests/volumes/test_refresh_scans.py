"""A refresh prescreens raw partitions once for all layers and counts changes as it writes them."""

from datetime import date

from cartlake.datasets import (
    CUSTOMERS,
    DATE,
    LONG,
    ORDERS,
    PRODUCTS,
    TEXT,
    build_schema,
)
from cartlake.plans import refresh as refreshing
from cartlake.plans.silver.orphans import held_orders_table, released_orders_table
from cartlake.plans.silver.rejects import quarantine_table
from cartlake.plans.silver.rules import clean_prescreened
from cartlake.sources.changes import plan_restatement
from cartlake.sources.lake import read_feed_map
from tests.support import (
    timestamp_at,
    day,
    make_df,
    append_raw_rows,
    measure_rows_read,
    make_row,
    collect_sorted_tuples,
    write_feeds,
)

VALID_ROW_COUNT = 2000


def test_refresh_prescreens_once_per_step_for_all_layers(spark, lake, monkeypatch):
    monkeypatch.setattr(refreshing, "MAINTAINED_TABLES", ())
    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c1"))
    append_raw_rows(lake, PRODUCTS, make_row(PRODUCTS, "p1"))
    valid_orders = [
        make_row(ORDERS, f"o{n}", timestamp_at(n % 2)) for n in range(VALID_ROW_COUNT)
    ]
    invalid_orders = [
        valid_orders[0],
        make_row(ORDERS, None, timestamp_at(1)),
        make_row(ORDERS, "early", customer_id="c2"),
        make_row(ORDERS, "free", total_amount=None),
        make_row(ORDERS, "vague", timestamp_at(1), product_id=None),
    ]
    append_raw_rows(lake, ORDERS, *valid_orders, *invalid_orders)
    expected_rejects = [
        ("early", "orphan_customer"),
        ("free", "invalid_value"),
        ("o0", "duplicate_key"),
        ("vague", "orphan_product"),
        (None, "null_key"),
    ]

    # Scans: three to prescreen, two to split, two to count, one to compare, one to build sketches.
    assert (
        measure_rows_read(spark, lambda: refreshing.refresh(lake, days_per_step=1))
        < 10 * VALID_ROW_COUNT
    )
    assert (
        collect_sorted_tuples(
            quarantine_table(lake, ORDERS).read(), "order_id", "reject_reason"
        )
        == expected_rejects
    )
    assert collect_sorted_tuples(held_orders_table(lake).read(), "order_id") == [
        ("early",),
        ("vague",),
    ]

    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c2"))
    changes = collect_sorted_tuples(
        refreshing.refresh(lake), "record_id", "change_type"
    )
    assert changes == [("c2", "insert"), ("early", "insert")]
    remaining_rejects = collect_sorted_tuples(
        quarantine_table(lake, ORDERS).read(), "order_id", "reject_reason"
    )
    assert remaining_rejects == expected_rejects[1:]
    assert collect_sorted_tuples(held_orders_table(lake).read(), "order_id") == [
        ("vague",)
    ]
    assert released_orders_table(lake).read().isEmpty()


def test_flagged_orders_are_scanned_once_and_require_partition_date(
    spark, lake, tmp_path, many_tasks
):
    valid_orders = [make_row(ORDERS, f"o{n}") for n in range(VALID_ROW_COUNT)]
    undated_order = make_row(ORDERS, "x", partition_date=None)
    orphan_order = make_row(ORDERS, "y", customer_id=None)
    rows_by_dataset = {
        CUSTOMERS: [make_row(CUSTOMERS, "c1")],
        PRODUCTS: [make_row(PRODUCTS, "p1")],
        ORDERS: [
            *valid_orders,
            valid_orders[0],
            undated_order,
            undated_order,
            orphan_order,
        ],
    }
    feeds = read_feed_map(spark, write_feeds(tmp_path / "exports", rows_by_dataset))
    valid_df = clean_prescreened(feeds[ORDERS], ORDERS, lake.vocabulary, feeds)
    actual = []
    assert (
        measure_rows_read(spark, lambda: actual.extend(valid_df.collect()))
        < 3 * VALID_ROW_COUNT
    )
    assert sorted(row.order_id for row in actual) == sorted(
        row["order_id"] for row in valid_orders
    )


def test_changes_are_counted_without_being_read_back(spark, lake):
    table = lake.table("things", build_schema(key=TEXT, value=LONG, day=DATE), "day")
    gregorian_gap_date = date(1582, 10, 10)
    existing_rows = [("same", 1, day(0)), (None, 1, day(1)), ("gone", None, day(2))]
    restated_rows = [
        ("same", 1, day(0)),
        (None, None, gregorian_gap_date),
        ("new", 1, None),
    ]
    existing_df, restated_df = (
        make_df(spark, table.schema.toDDL(), rows)
        for rows in (existing_rows, restated_rows)
    )

    def plan_and_verify():
        changes = plan_restatement(table, ["key"], existing_df, restated_df)
        assert (changes.counts, changes.days) == (
            (1, 1, 1),
            [gregorian_gap_date, day(1), day(2)],
        )
        for df in (existing_df, existing_df.limit(0)):
            empty_changes = plan_restatement(table, ["key"], df, df)
            assert (empty_changes.counts, empty_changes.days) == ((0, 0, 0), [])

    assert measure_rows_read(spark, plan_and_verify) == 0

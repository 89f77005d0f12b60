from decimal import Decimal
from pathlib import Path

import pytest

from cartlake.datasets import CUSTOMERS, DATASETS, ORDERS, PAYMENTS, PRODUCTS, RETURNS
from cartlake.plans.silver import orphans, rejects
from cartlake.plans.silver.backfill import (
    backfill,
    run_backfill_steps,
    summarize_completed_days,
)
from cartlake.plans.silver.jobs import (
    clean_days,
    clean_history,
    clean_latest,
    read_silver_parents,
)
from cartlake.plans.silver.rules import clean_dataset
from cartlake.plans.silver.sql import COMPLETED_DAYS
from cartlake.sources.daily import MissingPartitionError
from cartlake.sources.lake import Lake
from cartlake.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    append_raw_rows,
    make_row,
    list_part_files,
    collect_sorted_tuples,
)


def test_reject_reason_is_first_failed_rule(spark):
    parents = {
        CUSTOMERS: make_df(
            spark,
            CUSTOMERS,
            [make_row(CUSTOMERS, "c1", timestamp_at(n)) for n in (0, 1)],
        ),
        PRODUCTS: make_df(
            spark,
            PRODUCTS,
            [make_row(PRODUCTS, "p1"), make_row(PRODUCTS, "late", timestamp_at(2))],
        ),
    }
    next_day_order = make_row(
        ORDERS,
        "a",
        timestamp_at(2),
        product_id="late",
        total_amount=0.005,
        order_status="PACKED",
    )
    cases = [
        (make_row(ORDERS, " ", timestamp_at(1, 1), quantity=0), "null_key"),
        (
            make_row(
                ORDERS,
                "a",
                timestamp_at(1, 2),
                total_amount=0.004,
                customer_id="nobody",
            ),
            "invalid_value",
        ),
        (make_row(ORDERS, "a", timestamp_at(1, 3)), "duplicate_key"),
        (
            make_row(
                ORDERS, "b", timestamp_at(1, 4), customer_id=None, product_id=None
            ),
            "orphan_customer",
        ),
        (
            make_row(ORDERS, "c", timestamp_at(1, 5), product_id="late"),
            "orphan_product",
        ),
        (next_day_order, None),
    ]
    orders = make_df(spark, ORDERS, [order for order, _ in cases])
    tagged = rejects.tag_rejects(orders, ORDERS, parents).select(
        "created_at", "reject_reason"
    )
    assert_same_rows(tagged, [(order["created_at"], reason) for order, reason in cases])
    cleaned = clean_dataset(orders, ORDERS, parents=parents).select(
        "order_id", "total_amount", "order_status"
    )
    assert collect_sorted_tuples(cleaned) == [("a", Decimal("0.01"), "Packed")]


@pytest.mark.parametrize("dataset", DATASETS, ids=repr)
def test_cleaning_is_idempotent(spark, odd_dir, dataset):
    lake = Lake.scratch(spark, odd_dir)
    parents = rejects.parents_from_bronze(lake, dataset)
    cleaned = materialize(
        clean_dataset(lake.feed(dataset).read(), dataset, parents=parents)
    )
    assert cleaned.count() > 0
    assert_same_rows(clean_dataset(cleaned, dataset, parents=parents), cleaned)


def test_clean_days_defaults_to_latest_day_and_rerun_overwrites_only_that_partition(
    lake, caplog
):
    append_raw_rows(
        lake,
        PAYMENTS,
        make_row(PAYMENTS, "a", timestamp_at(0)),
        make_row(PAYMENTS, "b", timestamp_at(1, 5)),
    )
    silver = lake.silver(PAYMENTS)
    assert clean_days(lake, PAYMENTS) == [("payments", day(1), 1, 1)]
    assert clean_days(lake, PAYMENTS, [day(0)]) == [("payments", day(0), 1, 1)]
    files_before = list_part_files(silver.day_path(day(0)))

    append_raw_rows(
        lake, PAYMENTS, make_row(PAYMENTS, "b", timestamp_at(1, 4), amount=0.0)
    )
    with caplog.at_level("INFO", "cartlake"):
        assert clean_days(lake, PAYMENTS) == [("payments", day(1), 2, 0)]
    assert "2 rows before cleaning, 0 after" in caplog.text
    assert collect_sorted_tuples(silver.read(), "payment_id") == [("a",)]
    assert list_part_files(silver.day_path(day(0))) == files_before


def test_cleaning_raises_on_missing_bronze_partitions_or_silver_parents(lake):
    append_raw_rows(lake, ORDERS, make_row(ORDERS, "o1"))
    with pytest.raises(MissingPartitionError, match="Clean customers before orders"):
        clean_days(lake, ORDERS)
    with pytest.raises(
        MissingPartitionError, match="bronze/customers has no daily partition"
    ):
        clean_latest(lake)


def test_resumed_backfill_rewrites_partial_partition_and_skips_completed_ones(
    spark, odd_dir, lake
):
    lake = Lake(spark, lake.root, odd_dir)
    completed = next(run_backfill_steps(lake, days_per_step=3))
    completed_files = list_part_files(lake.path("silver"))
    partial_partition = Path(lake.silver(RETURNS).day_path(day(10)))
    partial_partition.mkdir()
    # Simulate a Parquet file truncated by an interrupted write.
    (partial_partition / "part-0.parquet").write_bytes(b"PAR1")

    assert not set(backfill(lake)) & set(completed)
    assert completed_files <= list_part_files(lake.path("silver"))
    assert backfill(lake) == []
    assert_matches_sql(summarize_completed_days(lake), odd_dir, COMPLETED_DAYS)


def test_backfill_marks_empty_days_complete_and_detects_late_arriving_rows(lake):
    append_raw_rows(
        lake,
        PAYMENTS,
        make_row(PAYMENTS, None, timestamp_at(0)),
        make_row(PAYMENTS, "a", timestamp_at(1)),
    )
    assert backfill(lake) == [("payments", day(0), 1, 0), ("payments", day(1), 1, 1)]
    append_raw_rows(lake, PAYMENTS, make_row(PAYMENTS, "b", timestamp_at(1)))
    assert backfill(lake) == [("payments", day(1), 2, 2)]


def test_quarantine_preserves_raw_rows_and_rerun_overwrites_them(spark, lake):
    invalid_row = make_row(
        RETURNS, "r1", refund_amount=-1.005, return_reason=" as  SENT "
    )
    append_raw_rows(lake, RETURNS, invalid_row, make_row(RETURNS, "r2"))
    quarantine = rejects.quarantine_table(lake, RETURNS)
    rejects.quarantine_days(lake, RETURNS)
    assert collect_sorted_tuples(quarantine.read()) == [
        (*invalid_row.values(), "invalid_value")
    ]
    lake.bronze(RETURNS).replace(
        make_df(spark, RETURNS, [make_row(RETURNS, "r1")]), [day(0)]
    )
    rejects.quarantine_days(lake, RETURNS)
    assert collect_sorted_tuples(quarantine.read()) == []


def test_orphan_is_held_until_both_parents_exist_and_released_once(lake):
    def run_and_report(days=None):
        orphans.hold_and_release(lake, read_silver_parents(lake, ORDERS), days)
        return collect_sorted_tuples(
            orphans.held_order_report(lake), "order_id", "released_on", "days_held"
        )

    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c1"))
    append_raw_rows(lake, PRODUCTS, make_row(PRODUCTS, "p1"))
    early_order = make_row(ORDERS, "early", customer_id="c2", order_status="shipped")
    append_raw_rows(
        lake,
        ORDERS,
        early_order,
        make_row(ORDERS, "fine"),
        make_row(ORDERS, "lost", product_id=None),
    )
    clean_history(lake, CUSTOMERS, PRODUCTS)
    assert run_and_report() == [("early", None, None), ("lost", None, None)]

    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c2", timestamp_at(3)))
    append_raw_rows(lake, ORDERS, make_row(ORDERS, "also fine", timestamp_at(3)))
    clean_days(lake, CUSTOMERS)
    expected = [("early", day(3), 3), ("lost", None, None)]
    assert run_and_report() == run_and_report([day(0)]) == expected
    released = orphans.released_orders_table(lake).read()
    assert collect_sorted_tuples(released, "order_status", "partition_date") == [
        ("Shipped", day(0))
    ]


def test_order_is_not_lost_when_parent_arrives_late_for_same_day(lake):
    def count_early_order_by_table():
        orphans.hold_and_release(lake, read_silver_parents(lake, ORDERS))
        tables = (
            lake.silver(ORDERS),
            orphans.held_orders_table(lake),
            orphans.released_orders_table(lake),
        )
        return [table.read().where("order_id = 'early'").count() for table in tables]

    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c1"))
    append_raw_rows(lake, PRODUCTS, make_row(PRODUCTS, "p1"))
    append_raw_rows(lake, ORDERS, make_row(ORDERS, "early", customer_id="c2"))
    backfill(lake)
    assert count_early_order_by_table() == [0, 1, 0]

    append_raw_rows(lake, ORDERS, make_row(ORDERS, "unaffected", timestamp_at(1)))
    clean_days(lake, ORDERS)
    append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c2", timestamp_at(0, 5)))
    clean_days(lake, CUSTOMERS)
    assert count_early_order_by_table() == [0, 0, 1]
    assert backfill(lake) == [("orders", day(0), 1, 1)]
    assert count_early_order_by_table() == [1, 0, 0]

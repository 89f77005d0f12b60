from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cartlake.datasets import CUSTOMERS, ORDERS
from cartlake.plans.incremental import sql
from cartlake.plans.incremental.customers import CUSTOMER_HISTORY, CUSTOMER_MASTER
from cartlake.plans.incremental.orders import CURRENT_ORDERS, DAILY_SALES
from cartlake.sources.changes import ChangeCounts
from cartlake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    append_raw_rows,
    make_row,
    run_sql,
    stopping_after_write,
    list_part_files,
    collect_sorted_tuples,
    unreadable,
)

SQL_PARITY_CASES = [
    pytest.param(CUSTOMER_MASTER, sql.CUSTOMER_MASTER, id="master"),
    pytest.param(CUSTOMER_HISTORY, sql.CUSTOMER_VERSIONS, id="history"),
    pytest.param(CURRENT_ORDERS, sql.CURRENT_ORDERS, id="orders"),
    pytest.param(DAILY_SALES, sql.DAILY_SALES, id="sales"),
]


def apply(maintained, lake, *rows):
    append_raw_rows(lake, maintained.source, *rows)
    return maintained.update(lake)


@pytest.mark.parametrize(("maintained", "statement"), SQL_PARITY_CASES)
def test_update_handles_out_of_order_replayed_and_interrupted_batches(
    spark, odd_dir, maintained, statement
):
    lake = Lake.scratch(spark, odd_dir)
    maintained.update(lake, [day(10), day(3)])
    with stopping_after_write(), pytest.raises(InterruptedError):
        maintained.update(lake)
    maintained.update(lake)
    assert maintained.update(lake, [day(3), day(7)]) == ChangeCounts()
    columns, expected = run_sql(odd_dir, statement)
    assert_same_rows(maintained.table(lake).read().select(*columns), expected)


def test_customer_master_keeps_latest_values_and_skips_processed_partitions(lake):
    apply(
        CUSTOMER_MASTER, lake, make_row(CUSTOMERS, "c1", timestamp_at(2), city="Agra")
    )
    late_row = make_row(
        CUSTOMERS,
        "c1",
        timestamp_at(0),
        partition_date=day(5),
        city="Pune",
        phone="0000000001",
    )
    with unreadable(lake.bronze(CUSTOMERS).day_path(day(2))):
        apply(
            CUSTOMER_MASTER,
            lake,
            late_row,
            make_row(CUSTOMERS, "c1", timestamp_at(5), city=" ", state="Goa"),
        )
    master_df = CUSTOMER_MASTER.table(lake).read()
    actual = collect_sorted_tuples(
        master_df, "city", "state", "phone", "first_seen", "last_seen"
    )
    assert actual == [("Agra", "Goa", "0000000001", timestamp_at(0), timestamp_at(5))]


def test_late_arriving_row_splits_scd2_version(lake):
    apply(
        CUSTOMER_HISTORY,
        lake,
        make_row(CUSTOMERS, "c1"),
        make_row(CUSTOMERS, "c1", timestamp_at(4), city=" PUNE"),
    )
    late_row = make_row(
        CUSTOMERS, "c1", timestamp_at(2), partition_date=day(6), city="Agra"
    )
    assert apply(CUSTOMER_HISTORY, lake, late_row) == ChangeCounts(
        inserted=2, updated=1
    )
    history_df = CUSTOMER_HISTORY.table(lake).read()
    assert collect_sorted_tuples(
        history_df, "version_no", "city", "valid_from", "valid_to"
    ) == [
        (1, "pune", timestamp_at(0), timestamp_at(2)),
        (2, "agra", timestamp_at(2), timestamp_at(4)),
        (3, "pune", timestamp_at(4), None),
    ]


def test_current_orders_counts_only_newer_rows_as_updates(lake):
    initial_rows = [
        make_row(ORDERS, "a", timestamp_at(1)),
        make_row(ORDERS, "b", timestamp_at(2)),
    ]
    assert apply(CURRENT_ORDERS, lake, *initial_rows) == ChangeCounts(inserted=2)
    stale_row = make_row(ORDERS, "b", timestamp_at(0), partition_date=day(3))
    newer_rows = [
        make_row(ORDERS, "a", timestamp_at(3)),
        make_row(ORDERS, "c", timestamp_at(3)),
    ]
    assert apply(CURRENT_ORDERS, lake, stale_row, *newer_rows) == ChangeCounts(
        inserted=1, updated=1
    )


def test_daily_sales_recomputes_only_affected_partitions(lake):
    apply(
        DAILY_SALES,
        lake,
        *(make_row(ORDERS, f"o{n}", order_date=day(n)) for n in range(3)),
    )
    sales_table = DAILY_SALES.table(lake)
    unaffected_files = list_part_files(sales_table.day_path(day(2)))
    cancelled_order = make_row(ORDERS, "o0", timestamp_at(5), order_status="Cancelled")
    apply(
        DAILY_SALES,
        lake,
        cancelled_order,
        make_row(ORDERS, "o1", timestamp_at(5), order_date=None),
    )
    actual = collect_sorted_tuples(sales_table.read(), "order_date", "revenue")
    assert actual == [(None, Decimal(120)), (day(2), Decimal(120))]
    assert list_part_files(sales_table.day_path(day(2))) == unaffected_files


@pytest.mark.parametrize(
    "maintained", [CUSTOMER_MASTER, CUSTOMER_HISTORY, CURRENT_ORDERS]
)
def test_rows_written_per_batch_do_not_grow_with_history_size(
    spark, tmp_path, maintained
):
    def count_rows_written(history_size: int) -> int:
        lake = Lake(spark, str(tmp_path / str(history_size)))
        source = maintained.source
        apply(
            maintained,
            lake,
            *(
                make_row(source, f"k{n}", timestamp_at(-90 * (n % 2)))
                for n in range(history_size)
            ),
        )
        table = maintained.table(lake)
        files_before = list_part_files(lake.root)
        batch = [
            make_row(source, key, timestamp_at(1), city="Agra")
            for key in ("k0", "k2", "new")
        ]
        with unreadable(table.log.day_path(table.days()[0])):
            assert apply(maintained, lake, *batch).updated == 2
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_part_files(lake.root) - files_before
        )

    assert count_rows_written(100) == count_rows_written(1000) < 30

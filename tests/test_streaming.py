"""Streaming tests that restart the query for each input batch, with edge cases in later batches."""

import math
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from cartlake.plans.silver.jobs import clean_days
from cartlake.sources.compaction import compact
from cartlake.streaming import layers, payments, sessions
from cartlake.streaming.runner import Inbox, await_stream
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    write_stream_input,
    make_df,
    append_raw_rows,
    make_row,
    stopping_after_write,
    collect_sorted_tuples,
    unreadable,
)


@pytest.fixture
def run(lake, tmp_path):
    """Write one file per dataset and drain the stream, optionally after a mid-batch failure."""

    def run_stream(start_query, rows_by_dataset, fail_first=False):
        for dataset, rows in rows_by_dataset.items():
            write_stream_input(tmp_path / "inbox", dataset, rows)
        landing_zone = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
        if fail_first:
            with stopping_after_write(), pytest.raises(StreamingQueryException):
                await_stream(start_query(lake, landing_zone))
        return await_stream(start_query(lake, landing_zone))

    return run_stream


def make_failed_payment(key, created_at, **overrides):
    return make_row(PAYMENTS, key, created_at, payment_status=" FAILED", **overrides)


def test_ingest_writes_rows_exactly_once_and_reports_batch_counts(
    spark, lake, run, tmp_path
):
    start_query = partial(layers.start_ingest, dataset=PAYMENTS)
    initial_rows = [make_row(PAYMENTS, "a", timestamp_at(3), amount=math.nan)] * 2
    late_rows = [make_row(PAYMENTS, " ", timestamp_at(0)), *initial_rows]
    assert run(start_query, {PAYMENTS: initial_rows}) == {0: 2}
    write_stream_input(tmp_path / "inbox", PAYMENTS, late_rows)
    assert run(start_query, {PAYMENTS: late_rows}) == {1: 3, 2: 3}
    assert run(start_query, {}) == {}
    assert_same_rows(
        lake.bronze(PAYMENTS).read(),
        make_df(spark, PAYMENTS, initial_rows + late_rows * 2),
    )


def test_polling_stream_processes_new_files_while_running(lake, tmp_path):
    landing_dir = tmp_path / "inbox"
    write_stream_input(landing_dir, PRODUCTS, [])
    query = layers.start_catalog(lake, Inbox(str(landing_dir), poll="100 milliseconds"))
    try:
        for stock in (5, 4):
            write_stream_input(
                landing_dir,
                PRODUCTS,
                [
                    make_row(
                        PRODUCTS, "p", timestamp_at(9 - stock), stock_quantity=stock
                    )
                ],
            )
            query.processAllAvailable()
            assert collect_sorted_tuples(
                layers.catalog_table(lake).read(), "stock_quantity"
            ) == [(stock,)]
    finally:
        query.stop()


def test_bronze_can_be_compacted_between_ingest_failure_and_restart(
    lake, run, tmp_path
):
    start_query = partial(layers.start_ingest, dataset=PAYMENTS)
    bronze = lake.bronze(PAYMENTS)
    append_raw_rows(lake, PAYMENTS, make_row(PAYMENTS, "a"))
    write_stream_input(tmp_path / "inbox", PAYMENTS, [make_row(PAYMENTS, "b")])
    with stopping_after_write(), pytest.raises(StreamingQueryException):
        run(start_query, {})
    assert compact(bronze) == [day(0)] and len(bronze.files(day(0))) == 1
    run(start_query, {PAYMENTS: [make_row(PAYMENTS, "c")]})
    assert collect_sorted_tuples(bronze.read(), "payment_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_polling_stream_accepts_order_from_customer_added_after_start(lake, tmp_path):
    for parent, key in ((CUSTOMERS, "c1"), (PRODUCTS, "p1")):
        append_raw_rows(lake, parent, make_row(parent, key))
        clean_days(lake, parent)
    write_stream_input(tmp_path / "inbox", ORDERS, [])
    query = layers.start_silver_orders(
        lake, Inbox(str(tmp_path / "inbox"), poll="1 second")
    )
    try:
        append_raw_rows(lake, CUSTOMERS, make_row(CUSTOMERS, "c2", timestamp_at(1)))
        clean_days(lake, CUSTOMERS)
        write_stream_input(
            tmp_path / "inbox",
            ORDERS,
            [make_row(ORDERS, "o1", timestamp_at(1), customer_id="c2")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(lake.silver(ORDERS).read(), "customer_id") == [("c2",)]


def test_order_deduplication_prefers_earliest_record_across_batches(spark, lake, run):
    parents = {
        CUSTOMERS: make_df(spark, CUSTOMERS, [make_row(CUSTOMERS, "c1")]),
        PRODUCTS: make_df(spark, PRODUCTS, [make_row(PRODUCTS, "p1")]),
    }
    start_query = partial(layers.start_silver_orders, parents=parents)
    quantities = {"fixed": 0, "spoiled": 1, "changed": 1, "barred": 0}
    run(
        start_query,
        {
            ORDERS: [
                make_row(ORDERS, key, timestamp_at(0, 5), quantity=n)
                for key, n in quantities.items()
            ]
        },
    )
    quantities = {"fixed": 2, "spoiled": 0, "changed": 3}
    earlier_orders = [
        make_row(ORDERS, key, timestamp_at(0, 4), quantity=n)
        for key, n in quantities.items()
    ]
    run(
        start_query,
        {ORDERS: [*earlier_orders, make_row(ORDERS, "barred", timestamp_at(0, 6))]},
        fail_first=True,
    )
    silver_df = lake.silver(ORDERS).read()
    assert collect_sorted_tuples(silver_df, "order_id", "quantity") == [
        ("changed", 3),
        ("fixed", 2),
    ]


def test_catalog_ignores_invalid_updates_and_includes_late_updates_in_price_range(
    lake, run
):
    run(
        layers.start_catalog,
        {PRODUCTS: [make_row(PRODUCTS, "p", timestamp_at(5), stock_quantity=7)]},
    )
    late_update = make_row(
        PRODUCTS, "p", timestamp_at(-40), selling_price=99.995, stock_quantity=1
    )
    invalid_update = make_row(
        PRODUCTS, "p", timestamp_at(6), selling_price=500.0, cost_price=math.nan
    )
    run(
        layers.start_catalog, {PRODUCTS: [late_update, invalid_update]}, fail_first=True
    )
    catalog_df = layers.catalog_table(lake).read()
    actual = collect_sorted_tuples(
        catalog_df, "stock_quantity", "updated_at", "lowest_price", "highest_price"
    )
    assert actual == [(7, timestamp_at(5), Decimal(100), Decimal(120))]


def test_hourly_outage_detection_counts_late_failures_and_ignores_replays(lake, run):
    failures = [
        make_failed_payment(key, timestamp_at(6, 2.5), payment_method=None)
        for key in "abc"
    ]
    run(
        payments.start_health,
        {PAYMENTS: [*failures[:2] * 2, make_row(PAYMENTS, "z", timestamp_at(30))]},
    )
    run(payments.start_health, {PAYMENTS: failures}, fail_first=True)
    expected = [
        (timestamp_at(6, 2), None, 3, 3, True),
        (timestamp_at(30), "upi", 1, 0, False),
    ]
    assert_same_rows(payments.get_health_table(lake).read().drop("day"), expected)


def test_alerts_span_midnight_and_are_retracted_when_failed_payment_is_restated(
    lake, run
):
    def read_alerts():
        return collect_sorted_tuples(
            payments.alerts_table(lake).read(), "payment_id", "recent_failures"
        )

    run(
        payments.start_alerts,
        {
            PAYMENTS: [
                make_failed_payment("b", timestamp_at(1)),
                make_failed_payment("c", timestamp_at(1, minutes=5)),
            ]
        },
    )
    assert read_alerts() == []
    run(
        payments.start_alerts,
        {PAYMENTS: [make_failed_payment("a", timestamp_at(1, minutes=-5))]},
    )
    assert read_alerts() == [("c", 3)]
    restated_payment = make_failed_payment("a", timestamp_at(0), customer_id="c2")
    run(payments.start_alerts, {PAYMENTS: [restated_payment]}, fail_first=True)
    assert read_alerts() == []


def test_matching_handles_early_arriving_payments_and_restated_orders(lake, run):
    def read_matches():
        return collect_sorted_tuples(
            payments.matches_table(lake).read(), "order_id", "payment_id", "is_paid"
        )

    initial_payments = [
        make_row(PAYMENTS, "early", timestamp_at(2, 0)),
        make_row(PAYMENTS, "in time", timestamp_at(5, -1)),
    ]
    run(
        payments.start_matching,
        {ORDERS: [make_row(ORDERS, "o2", timestamp_at(5))], PAYMENTS: initial_payments},
    )
    out_of_window_payment = make_row(
        PAYMENTS, "too late", timestamp_at(6, micros=1), order_id="o2"
    )
    run(
        payments.start_matching,
        {
            ORDERS: [make_row(ORDERS, "o1", timestamp_at(5))],
            PAYMENTS: [out_of_window_payment],
        },
    )
    assert read_matches() == [("o1", "in time", True), ("o2", None, False)]
    boundary_payment = make_row(PAYMENTS, "last moment", timestamp_at(6), order_id="o2")
    rows_by_dataset = {
        ORDERS: [make_row(ORDERS, "o1", timestamp_at(1))],
        PAYMENTS: [boundary_payment],
    }
    run(payments.start_matching, rows_by_dataset, fail_first=True)
    assert read_matches() == [("o1", "early", True), ("o2", "last moment", True)]


def test_late_order_merges_sessions_and_restating_it_splits_them(lake, run):
    def read_sessions():
        columns = ["customer_id", "session_start", "session_end", "order_count"]
        return collect_sorted_tuples(sessions.sessions_table(lake).read(), *columns)

    start, middle, end = (
        timestamp_at(2, minutes=minutes) for minutes in (-60, -30, 30)
    )
    orders = [
        make_row(ORDERS, key, created_at)
        for key, created_at in zip("abc", (start, middle, end))
    ]
    run(sessions.start_sessions, {ORDERS: orders})
    run(
        sessions.start_sessions,
        {ORDERS: [make_row(ORDERS, "bridge", timestamp_at(2))]},
        fail_first=True,
    )
    assert read_sessions() == [("c1", start, end, 4)]
    run(
        sessions.start_sessions,
        {ORDERS: [make_row(ORDERS, "bridge", timestamp_at(0), customer_id="c2")]},
    )
    assert read_sessions() == [
        ("c1", start, middle, 2),
        ("c1", end, end, 1),
        ("c2", timestamp_at(0), timestamp_at(0), 1),
    ]


def test_late_order_reads_only_partitions_of_affected_sessions(lake, run):
    long_session_orders = [
        make_row(ORDERS, f"o{n}", timestamp_at(0, 12, 30 * n)) for n in range(100)
    ]
    other_orders = [
        make_row(ORDERS, "evening", timestamp_at(2, 20)),
        make_row(ORDERS, "later", timestamp_at(9, 12)),
    ]
    run(sessions.start_sessions, {ORDERS: long_session_orders + other_orders})
    table = sessions.sessions_table(lake)
    with unreadable(
        table.log.day_path(day(9)), f"{lake.root}/state/placed_orders/day={day(9)}"
    ):
        run(
            sessions.start_sessions,
            {ORDERS: [make_row(ORDERS, "late", timestamp_at(0, 11.5))]},
        )
    actual = dict(collect_sorted_tuples(table.read(), "session_start", "order_count"))
    assert actual == {
        timestamp_at(0, 11.5): 101,
        timestamp_at(2, 20): 1,
        timestamp_at(9, 12): 1,
    }

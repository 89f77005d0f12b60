"""Erasure prescreens the data once for all layers and leaves no copy of the erased values."""

import pyarrow.parquet as pq

from cartlake import workspace
from cartlake.datasets import CUSTOMERS, ORDERS, PRODUCTS
from cartlake.plans.customers.erasure import erase_customer
from tests.support import (
    timestamp_at,
    measure_rows_read,
    make_row,
    list_part_files,
    collect_sorted_tuples,
    write_feeds,
)

VALID_ROW_COUNT = 2000


def test_erasure_prescreens_orders_once_and_leaves_no_pii_in_temp_files(
    spark, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    # This customer is synthetic test data.
    target_customer = make_row(CUSTOMERS, "me", city="Secretpur")
    target_order = make_row(
        ORDERS, "own", timestamp_at(1), customer_id="me", city="Secretpur"
    )
    edge_case_orders = [
        target_order,
        target_order,
        target_order | {"order_id": None},
        make_row(ORDERS, "x", customer_id=None, city="Agra"),
    ]
    rows_by_dataset = {
        CUSTOMERS: [make_row(CUSTOMERS, "c1"), target_customer, target_customer],
        PRODUCTS: [make_row(PRODUCTS, "p1")],
        ORDERS: [
            *(make_row(ORDERS, f"o{n}") for n in range(VALID_ROW_COUNT)),
            *edge_case_orders,
        ],
    }
    data_dir = write_feeds(tmp_path / "exports", rows_by_dataset)
    results = []

    assert (
        measure_rows_read(
            spark, lambda: results.append(erase_customer(spark, data_dir))
        )
        < 12 * VALID_ROW_COUNT
    )
    rejected_rows = collect_sorted_tuples(
        results[0].where("layer = 'quarantine'"), "record_id", "city"
    )
    assert rejected_rows == [("me", None), ("own", None), ("x", "Agra"), (None, None)]
    file_contents = [
        str(pq.ParquetFile(file).read().to_pylist())
        for file in list_part_files(shared_dir)
    ]
    assert file_contents and not any(
        "Secretpur" in content for content in file_contents
    )

"""Erasure tests that scan the lake's Parquet files for remaining PII. All PII is synthetic."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from cartlake.datasets import CUSTOMERS, ORDERS, PRODUCTS
from cartlake.plans.customers.erasure import (
    erase_customers,
    erase_reingested_customers,
    erasure_requests_table,
)
from cartlake.plans.customers.golden import (
    ACCOUNTS_TABLE,
    PEOPLE_TABLE,
    write_golden_records,
)
from cartlake.plans.gold.star import load_star_schema
from cartlake.plans.refresh import refresh
from cartlake.plans.silver.jobs import read_silver_parents
from cartlake.plans.silver.rules import clean_dataset
from cartlake.sources.daily import DailyTable
from cartlake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    append_raw_rows,
    make_row,
    stopping_after_write,
    list_part_files,
    collect_sorted_tuples,
)

PROFILE_PII = {
    "customer_name": "Secret Name",
    "city": "Secretpur",
    "state": "Secret Pradesh",
}
CONTACT_PII = {"email": "secret@example.com", "phone": "secret number"}


def find_files_with_pii(lake) -> set[Path]:
    files = (file for file in Path(lake.root).rglob("*.parquet") if file.is_file())
    contents = {file: str(pq.ParquetFile(file).read().to_pylist()) for file in files}
    return {file for file, content in contents.items() if "secret" in content.lower()}


def test_erasure_retry_removes_all_pii_and_preserves_unaffected_partitions(spark, lake):
    initial_rows = [
        make_row(CUSTOMERS, "me", **PROFILE_PII, **CONTACT_PII),
        make_row(CUSTOMERS, "c1"),
    ]
    lake.bronze(CUSTOMERS).dated_files.write(make_df(spark, CUSTOMERS, initial_rows))
    malformed_row = make_row(
        CUSTOMERS, "me", timestamp_at(1), **PROFILE_PII, email="secret@"
    )
    append_raw_rows(
        lake, CUSTOMERS, malformed_row, make_row(CUSTOMERS, "c2", timestamp_at(2))
    )
    append_raw_rows(
        lake,
        PRODUCTS,
        make_row(PRODUCTS, "p1"),
        make_row(PRODUCTS, "late", timestamp_at(2)),
    )
    product_ids = "p1", "late", "never"
    customer_orders = [
        make_row(ORDERS, key, customer_id="me", product_id=key, **PROFILE_PII)
        for key in product_ids
    ]
    append_raw_rows(
        lake, ORDERS, *customer_orders, make_row(ORDERS, "other", timestamp_at(2))
    )
    refresh(lake)
    load_star_schema(lake)
    write_golden_records(lake)
    tables_with_pii = {
        file.relative_to(lake.root).parts[:2] for file in find_files_with_pii(lake)
    }
    assert len(tables_with_pii) == 14
    unaffected_files = {
        file for file in list_part_files(lake.root) if str(day(2)) in file.parent.name
    }

    with stopping_after_write(2), pytest.raises(InterruptedError):
        erase_customers(lake, "me", "unknown")
    erase_customers(lake, "me", "unknown")
    assert not find_files_with_pii(lake) and unaffected_files < list_part_files(
        lake.root
    )
    assert erase_customers(lake, "me") == {}
    for dataset in (CUSTOMERS, ORDERS):
        expected_df = clean_dataset(
            lake.bronze(dataset).read(),
            dataset,
            parents=read_silver_parents(lake, dataset),
        )
        assert_same_rows(lake.silver(dataset).read(), expected_df)


def test_erasure_covers_imported_files_and_reports_leftover_staging_directory(
    spark, lake
):
    table = lake.bronze(CUSTOMERS)
    df = make_df(spark, CUSTOMERS, [make_row(CUSTOMERS, "me", **PROFILE_PII)])
    table.dated_files.write(df)
    table.dated_files.import_into(table)
    df.write.parquet(f"{table.path}/_rewrite-stopped/rows")
    with pytest.raises(FileExistsError, match="_rewrite-stopped"):
        erase_customers(lake, "me")
    assert find_files_with_pii(lake) <= list_part_files(
        f"{table.path}/_rewrite-stopped"
    )
    assert table.read().count() == 1


def test_reingested_rows_are_erased_only_for_customers_with_erasure_requests(lake):
    append_raw_rows(
        lake,
        CUSTOMERS,
        make_row(CUSTOMERS, "me", **PROFILE_PII),
        make_row(CUSTOMERS, "c1"),
    )
    assert erase_reingested_customers(lake) == 0
    erase_customers(lake, "me", "me", "not yet here", "never here")
    append_raw_rows(
        lake,
        CUSTOMERS,
        make_row(CUSTOMERS, "me", **PROFILE_PII),
        make_row(CUSTOMERS, "c2", timestamp_at(1), city="Pune"),
    )
    append_raw_rows(
        lake,
        ORDERS,
        make_row(
            ORDERS, "o1", timestamp_at(2), customer_id="not yet here", **PROFILE_PII
        ),
    )
    unaffected_files = list_part_files(lake.bronze(CUSTOMERS).day_path(day(1)))

    assert erase_reingested_customers(lake) == 2
    assert not find_files_with_pii(lake) and unaffected_files < list_part_files(
        lake.root
    )
    assert collect_sorted_tuples(lake.bronze(CUSTOMERS).read([day(1)]), "city") == [
        ("Pune",)
    ]
    assert (
        erase_reingested_customers(lake) == 0
        and erasure_requests_table(lake).read().count() == 3
    )


def test_bulk_erasure_of_reingested_customers_rewrites_partition_once(
    spark, lake, many_tasks
):
    customer_ids = [f"c{n}" for n in range(10_001)]
    requests_table = erasure_requests_table(lake)
    requests_table.append(
        make_df(
            spark,
            requests_table.schema.toDDL(),
            [(key, day(0)) for key in customer_ids],
        )
    )
    append_raw_rows(
        lake,
        CUSTOMERS,
        *(make_row(CUSTOMERS, key, **PROFILE_PII) for key in customer_ids),
        make_row(CUSTOMERS, None),
    )
    accounts = [(key, "c0") for key in customer_ids] + [("other", "other")]
    lake.save(
        ACCOUNTS_TABLE, make_df(spark, "customer_id string, person_id string", accounts)
    )
    people = [("c0", "Secretpur"), ("other", "Pune")]
    lake.save(PEOPLE_TABLE, make_df(spark, "person_id string, city string", people))

    with mock.patch.object(
        DailyTable, "rewrite", autospec=True, side_effect=DailyTable.rewrite
    ):
        assert erase_reingested_customers(lake) == len(customer_ids)
        assert DailyTable.rewrite.call_count == 1
    assert not find_files_with_pii(lake)
    bronze_df = lake.bronze(CUSTOMERS).read().select("customer_id", "city")
    assert_same_rows(
        bronze_df, [(None, "Pune"), *((key, None) for key in customer_ids)]
    )
    assert collect_sorted_tuples(spark.read.parquet(lake.path(PEOPLE_TABLE))) == [
        ("c0", None),
        ("other", "Pune"),
    ]


@pytest.mark.parametrize("own_feeds", [True, False])
def test_refresh_does_not_restore_erased_pii(spark, tmp_path, own_feeds):
    source_lake = Lake(spark, str(tmp_path / "source"))
    lake = (
        source_lake
        if own_feeds
        else Lake(spark, str(tmp_path / "derived"), source_lake.root)
    )
    erase_customers(lake, "me")
    append_raw_rows(
        source_lake, CUSTOMERS, make_row(CUSTOMERS, "me", **PROFILE_PII, **CONTACT_PII)
    )
    refresh(lake)
    assert collect_sorted_tuples(lake.silver(CUSTOMERS).read(), "customer_id") == [
        ("me",)
    ]
    assert (
        not find_files_with_pii(lake)
        and bool(find_files_with_pii(source_lake)) != own_feeds
    )

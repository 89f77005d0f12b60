"""Test that every derived table matches a full recomputation after late-arriving batches."""

import random

import pytest
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, DATASETS, ORDERS, PRODUCTS
from cartlake.plans.gold import star
from cartlake.plans.gold.sql import FACTS_WITH_VERSIONS
from cartlake.plans.incremental import sql as incremental_sql
from cartlake.plans.refresh import MAINTAINED_TABLES, refresh, refresh_silver
from cartlake.plans.silver import sql as silver_sql
from cartlake.plans.silver.backfill import backfill
from cartlake.plans.silver.orphans import held_order_report
from cartlake.plans.silver.rejects import quarantine_table
from cartlake.plans.sketches import summaries
from cartlake.sources.changes import ChangeCounts
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    day,
    append_raw_rows,
    make_row,
    run_sql,
    stopping_after_write,
    list_part_files,
    collect_sorted_tuples,
)

INCREMENTAL_TABLE_SQL = (
    incremental_sql.CUSTOMER_MASTER,
    incremental_sql.CUSTOMER_VERSIONS,
    incremental_sql.CURRENT_ORDERS,
    incremental_sql.DAILY_SALES,
)


def append_random_half(lake, half_index):
    """Append one of two random halves of the rows in `odd_dir`. Each half spans all days."""
    for dataset, rows in generate_edge_case_feeds(seed=1).items():
        append_raw_rows(
            lake, dataset, *random.Random(0).sample(rows, len(rows))[half_index::2]
        )


def read_facts_with_versions(lake):
    facts = star.denormalize_facts(lake)
    for dataset in star.DIMENSIONS:
        key_col, version_col = f"{dataset.record}_key", f"{dataset.record}_version"
        versions = (
            star.dimension_table(lake, dataset).read().select(key_col, "created_at")
        )
        columns = [
            F.col("created_at").alias(version_col) if name == key_col else name
            for name in facts.columns
        ]
        facts = facts.join(versions, key_col, "left").select(*columns)
    return facts


def test_refresh_after_interruption_matches_full_recomputation_and_is_idempotent(
    lake, odd_dir
):
    append_random_half(lake, 0)
    refresh(lake)
    append_random_half(lake, 1)
    with stopping_after_write(4), pytest.raises(InterruptedError):
        refresh(lake)
    refresh(lake)

    assert_matches_sql(lake.silver(ORDERS).read(), odd_dir, silver_sql.CLEAN_ORDERS)
    assert_matches_sql(held_order_report(lake), odd_dir, silver_sql.HELD_ORDERS)
    rejected = quarantine_table(lake, ORDERS).read()
    assert_matches_sql(rejected, odd_dir, silver_sql.QUARANTINED_ORDERS)
    for maintained_table, reference_sql in zip(
        MAINTAINED_TABLES, INCREMENTAL_TABLE_SQL, strict=True
    ):
        columns, expected = run_sql(odd_dir, reference_sql)
        assert_same_rows(maintained_table.table(lake).read().select(*columns), expected)
    buyers = summaries.estimate_active_buyers(summaries.buyer_sketches_table(lake))
    assert_same_rows(buyers, summaries.approx_active_buyers(lake.spark, odd_dir))

    files_before = list_part_files(lake.root)
    assert refresh(lake).isEmpty() and list_part_files(lake.root) == files_before


def test_parent_delete_cascades_to_orders_in_affected_partitions_only(lake):
    append_raw_rows(
        lake,
        CUSTOMERS,
        make_row(CUSTOMERS, "c1", timestamp_at(0, 9)),
        make_row(CUSTOMERS, "c2"),
    )
    append_raw_rows(lake, PRODUCTS, make_row(PRODUCTS, "p1"))
    append_raw_rows(
        lake,
        ORDERS,
        make_row(ORDERS, "a", timestamp_at(1)),
        make_row(ORDERS, "b", timestamp_at(2), customer_id="c2"),
    )
    backfill(lake)
    files_before = list_part_files(lake.silver(ORDERS).day_path(day(2)))
    append_raw_rows(
        lake, CUSTOMERS, make_row(CUSTOMERS, "c1", timestamp_at(0, 8), email="broken")
    )
    assert collect_sorted_tuples(refresh_silver(lake)) == [
        ("customers", day(0), "c1", "delete", timestamp_at(0, 9), None),
        ("orders", day(1), "a", "delete", timestamp_at(1), None),
    ]
    assert list_part_files(lake.silver(ORDERS).day_path(day(2))) == files_before


def test_star_schema_matches_reference_sql_on_shop_data(spark, shop_dir):
    facts = star.gold_star_schema(spark, shop_dir).drop("customer_key", "product_key")
    reference_sql = f"SELECT * EXCLUDE (customer_version, product_version) FROM ({FACTS_WITH_VERSIONS})"
    assert_matches_sql(facts, shop_dir, reference_sql)


def test_star_schema_handles_out_of_order_loads_with_stable_surrogate_keys(
    lake, odd_dir
):
    def read_surrogate_keys():
        versions = star.dimension_table(lake, CUSTOMERS).read()
        return {
            row[1:]: row[0]
            for row in collect_sorted_tuples(
                versions, "customer_key", "customer_id", "created_at"
            )
        }

    append_random_half(lake, 0)
    backfill(lake)
    star.load_star_schema(lake, [day(10), day(7), day(3)])
    initial_keys = read_surrogate_keys()
    append_random_half(lake, 1)
    backfill(lake)
    with stopping_after_write(2), pytest.raises(InterruptedError):
        star.load_star_schema(lake)
    star.load_star_schema(lake)
    assert_matches_sql(read_facts_with_versions(lake), odd_dir, FACTS_WITH_VERSIONS)
    final_keys = read_surrogate_keys()
    assert all(
        final_keys.get(version, key) == key for version, key in initial_keys.items()
    )
    assert len({*initial_keys.values(), *final_keys.values()}) == len(
        initial_keys | final_keys
    )
    assert star.load_star_schema(lake, [day(7)]) == dict.fromkeys(
        DATASETS, ChangeCounts()
    )

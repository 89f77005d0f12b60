import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartlake.datasets import CUSTOMERS, DATASETS, ORDERS, PAYMENTS, PRODUCTS, RETURNS
from cartlake.plans.bronze import generators, jobs, masking
from cartlake.plans.bronze.generators import Run
from cartlake.plans.bronze.orders import assign_random_parent, sample_exact
from cartlake.plans.day import (
    bronze_to_silver_day,
    run_daily_pipeline,
    seed_history,
    seed_lake_history,
)
from cartlake.plans.silver.rejects import cleaning_audit
from cartlake.plans.silver.sql import OUTCOME_COUNTS
from cartlake.plans.sql_fragments import LAST_DAY
from cartlake.sources.daily import MissingPartitionError
from cartlake.sources.lake import Lake, read_feed
from cartlake.vocabulary import DEFAULT_VOCABULARY, PAYMENT_STATUS_WEIGHTS
from tests.support import (
    assert_matches_distribution,
    assert_matches_sql,
    timestamp_at,
    day,
    make_df,
    collect_dicts,
    make_row,
    run_sql,
    collect_sorted_tuples,
)

RUN = Run(date(2024, 2, 29))
TERMS = DEFAULT_VOCABULARY.terms

LATEST_ORDERS = f"bronze_orders WHERE partition_date = {LAST_DAY}"


def validate_and_collect_columns(df, dataset):
    """Validate the schema, key uniqueness and run dates, then return the values by column."""
    assert df.schema.simpleString() == dataset.clean_schema.simpleString()
    columns = df.toArrow().to_pydict()
    assert len(set(columns[dataset.key])) == len(columns[dataset.key])
    assert set(columns["partition_date"]) == {RUN.run_date}
    assert {timestamp.date() for timestamp in columns["created_at"]} == {RUN.run_date}
    return columns


def span(values):
    return min(values), max(values)


def test_generates_valid_customers(spark):
    columns = validate_and_collect_columns(
        generators.new_customers(spark, 10_000, RUN), CUSTOMERS
    )
    assert not any(None in values for values in columns.values())
    assert set(columns["country"]) == {"India"}
    assert span(columns["signup_date"]) == (date(2022, 2, 28), RUN.run_date)
    assert_matches_distribution(columns["loyalty_level"], TERMS["loyalty_level"])


def test_generates_valid_products(spark):
    columns = validate_and_collect_columns(
        generators.new_products(spark, 20_000, RUN), PRODUCTS
    )
    for field in ("category", "brand", "supplier"):
        assert_matches_distribution(columns[field], TERMS[field])
    catalog = DEFAULT_VOCABULARY.products_by_category
    product_weights = {
        (category, name): 1 / len(names)
        for category, names in catalog.items()
        for name in names
    }
    assert_matches_distribution(
        zip(columns["category"], columns["product_name"]), product_weights
    )
    assert_matches_distribution(
        columns["rating"], [tenths / 10 for tenths in range(30, 51)]
    )
    assert_matches_distribution(columns["margin_percent"], range(10, 51))
    assert span(columns["stock_quantity"]) == (20, 1000)
    assert all(re.fullmatch(r"SKU-\d{5}", sku) for sku in columns["sku"])
    pricing = zip(
        columns["cost_price"], columns["margin_percent"], columns["selling_price"]
    )
    for cost, margin, price in pricing:
        assert 100 <= cost <= 10_000
        assert price == (cost * (100 + margin) / 100).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_orders_copy_raw_values_from_independently_sampled_parents(spark):
    customers = [
        make_row(CUSTOMERS, "c1", city=" pune "),
        make_row(CUSTOMERS, None),
        make_row(CUSTOMERS, None),
    ]
    prices = {"p1": 2.675, "p2": math.nan}
    products = [
        make_row(PRODUCTS, key, selling_price=price) for key, price in prices.items()
    ]
    parent_dfs = make_df(spark, CUSTOMERS, customers), make_df(
        spark, PRODUCTS, products
    )
    columns = validate_and_collect_columns(
        generators.generate_orders(*parent_dfs, 6000, RUN), ORDERS
    )
    assert len(columns["order_id"]) == 6000
    sampled_parents = zip(
        columns["customer_id"],
        columns["city"],
        columns["product_id"],
        columns["unit_price"],
    )
    customer_weights = {("c1", " pune "): 1, (None, "Pune"): 2}
    expected_products = [("p1", Decimal("2.68")), ("p2", None)]
    assert_matches_distribution(
        sampled_parents,
        {
            (*customer, *product): weight
            for customer, weight in customer_weights.items()
            for product in expected_products
        },
    )
    line_items = zip(columns["unit_price"], columns["quantity"])
    assert columns["total_amount"] == [
        price and price * quantity for price, quantity in line_items
    ]
    assert_matches_distribution(columns["quantity"], range(1, 6))
    assert_matches_distribution(columns["estimated_delivery_days"], range(1, 11))
    assert_matches_distribution(columns["order_status"], TERMS["order_status"])
    assert_matches_distribution(columns["payment_status"], TERMS["payment_status"])
    assert span(columns["order_date"]) == (date(2024, 1, 1), RUN.run_date)


def test_payments_have_unique_ids_for_duplicate_orders(spark):
    rows = [make_row(ORDERS, "o1", total_amount=-2.675)] * 5000 + [
        make_row(ORDERS, None, total_amount=1e30)
    ]
    orders_df = make_df(spark, ORDERS, rows)
    payments_df = generators.generate_payments(orders_df, RUN)
    columns = validate_and_collect_columns(payments_df, PAYMENTS)
    payment_counts = Counter(
        zip(columns["order_id"], columns["amount"], columns["payment_date"])
    )
    assert payment_counts == {
        ("o1", Decimal("-2.68"), day(0)): 5000,
        (None, None, day(0)): 1,
    }
    assert_matches_distribution(columns["payment_status"], PAYMENT_STATUS_WEIGHTS)
    assert_matches_distribution(columns["payment_method"], TERMS["payment_method"])
    assert all(
        re.fullmatch(r"TXN\d{8}", transaction_id)
        for transaction_id in columns["transaction_id"]
    )
    assert collect_sorted_tuples(payments_df) == collect_sorted_tuples(
        generators.generate_payments(orders_df.repartition(5), RUN)
    )


def test_returns_sample_exact_fraction_of_orders_with_canonical_delivered_status(spark):
    delivered_orders = [
        make_row(ORDERS, f"o{max(n, 1000)}", order_status="Delivered")
        for n in range(3001)
    ]
    ineligible_orders = [
        make_row(ORDERS, "x", order_status=status)
        for status in ("delivered", "Delivered ", None)
    ]
    orders_df = make_df(spark, ORDERS, delivered_orders + ineligible_orders * 100)
    returns_df = generators.generate_returns(orders_df, RUN, rate=0.5)
    columns = validate_and_collect_columns(returns_df, RETURNS)
    assert len(columns["return_id"]) == 1500 and "x" not in columns["order_id"]
    assert set(columns["refund_amount"]) == {Decimal(120)}
    assert span(columns["return_date"]) == (date(2024, 2, 1), RUN.run_date)
    assert_matches_distribution(columns["return_reason"], TERMS["return_reason"])
    assert_matches_distribution(columns["refund_status"], TERMS["refund_status"])
    assert collect_sorted_tuples(returns_df) == collect_sorted_tuples(
        generators.generate_returns(orders_df.repartition(5), RUN, rate=0.5)
    )


def test_return_rate_is_sampled_per_run():
    rates = {
        generators.sample_return_rate(Run(day(0), batch=batch)) for batch in range(200)
    }
    assert (
        len(rates) == 200 and 0.02 <= min(rates) < 0.025 and 0.075 < max(rates) <= 0.08
    )


def test_same_day_batches_append_with_unique_ids(lake):
    first = jobs.append_customers(lake, RUN)
    second = jobs.append_customers(lake, Run(RUN.run_date, batch=1), count=5)
    assert (first.total_rows, second.total_rows) == (1000, 1005)
    assert second.path == f"{lake.root}/bronze/customers/partition_date=2024-02-29"
    assert (
        len(set(collect_sorted_tuples(lake.bronze(CUSTOMERS).read(), "customer_id")))
        == 1005
    )


def test_derived_jobs_read_only_latest_partition_and_allow_empty_output(spark, lake):
    orders = [
        make_row(ORDERS, "old", timestamp_at(0), order_status="Delivered"),
        make_row(ORDERS, "new", timestamp_at(1)),
    ]
    lake.bronze(ORDERS).append(make_df(spark, ORDERS, orders))
    jobs.append_payments(lake, Run(day(5)))
    assert collect_sorted_tuples(
        lake.bronze(PAYMENTS).read(), "order_id", "partition_date"
    ) == [("new", day(5))]
    assert jobs.append_returns(lake, Run(day(5)), rate=1).total_rows == 0
    assert lake.bronze(RETURNS).read_latest().columns == RETURNS.schema.names


@pytest.mark.parametrize(
    "job", [jobs.append_orders, jobs.append_payments, jobs.append_returns]
)
def test_derived_jobs_raise_on_missing_input_partition(lake, job):
    with pytest.raises(MissingPartitionError):
        job(lake, RUN)


def test_job_failure_aborts_daily_pipeline(lake):
    with pytest.raises(ValueError, match="no parents"):
        run_daily_pipeline(lake, RUN, customers=0, products=3)
    assert [dataset for dataset in DATASETS if lake.bronze(dataset).days()] == [
        CUSTOMERS,
        PRODUCTS,
    ]
    assert not any(lake.silver(dataset).days() for dataset in DATASETS)


def test_generated_daily_data_passes_cleaning_without_rejects(spark, shop_dir):
    customer_count = read_feed(spark, shop_dir, CUSTOMERS).count()
    stats_by_dataset = {
        row["dataset"]: row
        for row in collect_dicts(bronze_to_silver_day(spark, shop_dir))
    }
    assert [
        stats_by_dataset[dataset.name]["rows_rejected"] for dataset in DATASETS
    ] == [0] * 5
    *counts, return_count = (
        stats_by_dataset[dataset.name]["rows_after"] for dataset in DATASETS
    )
    assert counts == [
        customer_count,
        math.ceil(customer_count / 2),
        5 * customer_count,
        5 * customer_count,
    ]
    assert abs(return_count - customer_count / 24) <= 1 + math.sqrt(customer_count) / 4


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (jobs.bronze_customers_run, "count(*) FROM bronze_customers"),
        (jobs.bronze_products_run, "count(*) FROM bronze_products"),
        (jobs.bronze_orders_run, "5 * count(*) FROM bronze_customers"),
        (jobs.bronze_payments_run, f"count(*) FROM {LATEST_ORDERS}"),
        (
            jobs.bronze_returns_run,
            f"round_even(count(*) / 20, 0) FROM {LATEST_ORDERS} AND order_status = 'Delivered'",
        ),
    ],
)
def test_batch_sizes_derive_from_feed_row_counts(spark, shop_dir, query, size):
    assert [(query(spark, shop_dir).count(),)] == run_sql(shop_dir, f"SELECT {size}")[1]


def test_sample_exact_returns_five_percent_of_orders_unchanged(spark, data_dir):
    orders = Counter(
        map(repr, collect_sorted_tuples(read_feed(spark, data_dir, ORDERS)))
    )
    sample = Counter(map(repr, collect_sorted_tuples(sample_exact(spark, data_dir))))
    assert sample.total() == round(orders.total() / 20) and sample <= orders
    assert (
        Counter(
            map(repr, collect_sorted_tuples(sample_exact(spark, data_dir, fraction=1)))
        )
        == orders
    )


def test_customer_assignment_passes_chi_square_uniformity_test(spark, shop_dir):
    def collect_nonblank_ids(dataset):
        keys = collect_sorted_tuples(read_feed(spark, shop_dir, dataset), dataset.key)
        return {key for (key,) in keys if key and key.strip()}

    customer_by_order = dict(
        collect_sorted_tuples(assign_random_parent(spark, shop_dir))
    )
    customer_ids = collect_nonblank_ids(CUSTOMERS)
    counts = Counter(customer_by_order.values())
    assert (
        set(customer_by_order) == collect_nonblank_ids(ORDERS)
        and set(counts) <= customer_ids
    )
    expected = len(customer_by_order) / len(customer_ids)
    chi_square = sum(
        (counts[customer_id] - expected) ** 2 / expected for customer_id in customer_ids
    )
    assert abs(chi_square - len(customer_ids) + 1) <= 4 * math.sqrt(
        2 * len(customer_ids)
    )


def test_masking_replaces_pii_and_preserves_other_columns(spark, data_dir):
    pii_columns = ["customer_id", "customer_name", "email", "phone"]
    # The secrets are dummy test values.
    original_df = read_feed(spark, data_dir, CUSTOMERS)
    masked_df = masking.masked_customers(spark, data_dir, secret="invented")
    for column in pii_columns:
        unmasked_values = set(collect_sorted_tuples(original_df, column)) & set(
            collect_sorted_tuples(masked_df, column)
        )
        assert not [value for (value,) in unmasked_values if value and value.strip()]
    non_pii_columns = original_df.drop(*pii_columns, "city", "state").columns
    assert collect_sorted_tuples(masked_df, *non_pii_columns) == collect_sorted_tuples(
        original_df, *non_pii_columns
    )
    assert collect_sorted_tuples(masked_df) != collect_sorted_tuples(
        masking.masked_customers(spark, data_dir, secret="made up")
    )


def test_masked_copy_preserves_data_quality_issues_and_relationships(
    spark, lake, odd_dir
):
    source_lake = Lake.scratch(spark, odd_dir)
    masking.write_masked_copy(source_lake, lake)
    assert_matches_sql(cleaning_audit(spark, lake.root), odd_dir, OUTCOME_COUNTS)
    with pytest.raises(FileExistsError):
        masking.write_masked_copy(source_lake, lake)


def test_masking_preserves_shared_contacts_and_address_changes_and_requires_secret(
    spark,
):
    # The customers, contact details and secret are synthetic test data.
    customers = [
        make_row(
            CUSTOMERS,
            "a",
            timestamp_at(0),
            email="Asha@example.com",
            phone="+91 00000 12345",
        ),
        make_row(CUSTOMERS, "a", timestamp_at(1), phone="0000012345", city="Agra"),
        make_row(CUSTOMERS, "b", timestamp_at(2), phone="00000-12345"),
    ]
    masked_df = masking.mask_pii(make_df(spark, CUSTOMERS, customers), "invented")
    columns = ["customer_id", "customer_name", "email", "phone", "city"]
    assert [
        len(set(collect_sorted_tuples(masked_df, column))) for column in columns
    ] == [2, 1, 1, 1, 2]
    with pytest.raises(ValueError, match="secret"):
        masking.mask_pii(masked_df, "")


def test_seeded_timestamps_vary_and_follow_parent_timestamps(spark, shop_dir):
    seeded_rows = collect_dicts(seed_lake_history(spark, shop_dir))
    created_at_by_id = {row["record_id"]: row["created_at"] for row in seeded_rows}
    assert len(created_at_by_id) == len(seeded_rows)
    rows_by_partition = defaultdict(list)
    for row in seeded_rows:
        parent_ids = {row[key] for key in ("customer_id", "product_id", "order_id")}
        assert all(
            created_at_by_id[key] < row["created_at"]
            for key in parent_ids - {None, row["record_id"]}
        )
        assert row["created_at"].date() == row["partition_date"]
        rows_by_partition[row["dataset"], row["partition_date"]].append(row)
    customers_per_day = -(-read_feed(spark, shop_dir, CUSTOMERS).count() // 7)
    assert len(rows_by_partition) == 5 * 7
    for (dataset, partition_date), rows in rows_by_partition.items():
        delivered_count = sum(
            row["order_status"] == "Delivered"
            for row in rows_by_partition["orders", partition_date]
        )
        expected_counts = {
            "customers": customers_per_day,
            "products": (customers_per_day + 1) // 2,
        }
        assert len(rows) == (
            expected_counts | {"returns": round(delivered_count / 20)}
        ).get(dataset, 5 * customers_per_day)
        if len(rows) >= 100:
            assert len({row["created_at"] for row in rows}) >= 0.99 * len(rows)
            assert max(
                Counter(row["created_at"].hour for row in rows).values()
            ) < 0.4 * len(rows)


def test_seeding_is_deterministic_and_requires_empty_lake(
    spark, lake, tmp_path, request
):
    seed_history(lake, day(6), day(6), 20, 10, 200)
    request.getfixturevalue("many_tasks")
    second_lake = Lake(spark, str(tmp_path / "again"))
    seed_history(second_lake, day(6), day(6), 20, 10, 200)
    for dataset in DATASETS:
        assert collect_sorted_tuples(
            lake.bronze(dataset).read()
        ) == collect_sorted_tuples(second_lake.bronze(dataset).read())
    with pytest.raises(FileExistsError):
        seed_history(lake, day(7), day(7))

"""Synthetic data for each feed. Output is deterministic per `Run`, regardless of partitioning."""

from __future__ import annotations

import random
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PRICE,
    PRODUCTS,
    RETURNS,
    Dataset,
)
from cartlake.functions.contacts import generate_contact_columns
from cartlake.functions.dates import minutes_interval
from cartlake.functions.draws import RandomColumnGenerator
from cartlake.functions.money import line_total, markup_price, cast_money
from cartlake.operators.copies import number_duplicates
from cartlake.operators.sampling import assign_random_parents, exact_sample
from cartlake.vocabulary import DEFAULT_VOCABULARY, PAYMENT_STATUS_WEIGHTS, Vocabulary

# Inclusive ranges for randomly generated values.
COST_PRICE_RANGE = (100, 10_000)
MARGIN_PERCENT_RANGE = (10, 50)
STOCK_QUANTITY_RANGE = (20, 1000)
RATING_RANGE = (3, 5)
ORDER_QUANTITY_RANGE = (1, 5)
DELIVERY_DAYS_RANGE = (1, 10)
RETURN_RATE_RANGE = (0.02, 0.08)

# Customer and product columns denormalized onto each order.
CUSTOMER_ATTRIBUTES = ("customer_name", "city", "state")
PRODUCT_ATTRIBUTES = ("product_name", "category", "brand")

# Cutoff hour for each feed's random `created_at` values, leaving time for downstream feeds.
CUTOFF_HOURS = {CUSTOMERS: 20, PRODUCTS: 20, ORDERS: 22, PAYMENTS: 24, RETURNS: 24}

ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Run:
    """Parameters for one batch. Batches on the same day need distinct `batch` numbers for unique ids.

    If `time_of_day` is None, each row gets a random `created_at` later than that of its parent rows.
    """

    run_date: date
    seed: int = 42
    batch: int = 0
    time_of_day: time | None = time.min

    def seed_for(self, dataset: Dataset) -> str:
        return f"{self.seed}|{self.run_date}|{self.batch}|{dataset.name}"

    def two_years_ago(self) -> date:
        day = self.run_date
        return date(
            day.year - 2, day.month, min(day.day, 28) if day.month == 2 else day.day
        )


def new_customers(spark: SparkSession, count: int, run: Run) -> DataFrame:
    """Generate `count` customers with synthetic contact details."""
    rng = RandomColumnGenerator(run.seed_for(CUSTOMERS), "id")
    columns = {
        "customer_id": rng.uuid("customer_id"),
        **generate_contact_columns(rng),
        "country": F.lit("India"),
        **_random_labels(rng, DEFAULT_VOCABULARY, "loyalty_level"),
        "signup_date": rng.day("signup_date", run.two_years_ago(), run.run_date),
    }
    return _add_timestamps(
        _partitioned_range(spark, count).withColumns(columns), CUSTOMERS, run, rng
    )


def new_products(
    spark: SparkSession,
    count: int,
    run: Run,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Generate `count` products with category-specific names, priced at cost plus markup."""
    rng = RandomColumnGenerator(run.seed_for(PRODUCTS), "id")
    base_columns = {
        "product_id": rng.uuid("product_id"),
        "sku": rng.code("sku", "SKU-", 5),
        **_random_labels(rng, vocabulary, "category", "brand", "supplier"),
        "cost_price": rng.decimal("cost_price", *COST_PRICE_RANGE, places=2).cast(
            PRICE
        ),
        "margin_percent": rng.integer("margin_percent", *MARGIN_PERCENT_RANGE),
        "stock_quantity": rng.integer("stock_quantity", *STOCK_QUANTITY_RANGE),
        "rating": rng.decimal("rating", *RATING_RANGE, places=1),
        "launch_date": rng.day("launch_date", run.two_years_ago(), run.run_date),
    }
    derived_columns = {
        "product_name": rng.dependent_choice(
            "name", "category", vocabulary.products_by_category
        ),
        "selling_price": markup_price("cost_price", "margin_percent"),
    }
    products = (
        _partitioned_range(spark, count)
        .withColumns(base_columns)
        .withColumns(derived_columns)
    )
    return _add_timestamps(products, PRODUCTS, run, rng)


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    count: int,
    run: Run,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Generate `count` orders, sampling a customer row and a product row independently for each."""
    rng = RandomColumnGenerator(run.seed_for(ORDERS), "id")
    customer_attrs = customers.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, *_parent_timestamp_columns(CUSTOMERS, run)
    )
    unit_price = cast_money("selling_price").alias("unit_price")
    product_attrs = products.select(
        "product_id",
        *PRODUCT_ATTRIBUTES,
        unit_price,
        *_parent_timestamp_columns(PRODUCTS, run),
    )
    # Assign customers last so a large day is clustered by customer and its payments also compress well.
    orders = assign_random_parents(
        _partitioned_range(customers.sparkSession, count),
        product_attrs,
        rng.bits("product"),
    )
    orders = assign_random_parents(orders, customer_attrs, rng.bits("customer"))
    quantity = rng.integer("quantity", *ORDER_QUANTITY_RANGE)
    columns = {
        "order_id": rng.uuid("order_id"),
        "quantity": quantity,
        "total_amount": line_total(quantity, "unit_price"),
        **_random_labels(rng, vocabulary, "order_status", "payment_status"),
        "estimated_delivery_days": rng.integer("delivery_days", *DELIVERY_DAYS_RANGE),
        "order_date": rng.day(
            "order_date", run.run_date.replace(month=1, day=1), run.run_date
        ),
    }
    return _add_timestamps(orders.withColumns(columns), ORDERS, run, rng)


def generate_payments(orders: DataFrame, run: Run) -> DataFrame:
    """Generate one payment for the full amount of each order row, regardless of order status."""
    order_attrs = orders.select(
        "order_id",
        "customer_id",
        cast_money("total_amount").alias("amount"),
        F.col("order_date").alias("payment_date"),
        *_parent_timestamp_columns(ORDERS, run),
    )
    rng = RandomColumnGenerator(run.seed_for(PAYMENTS), *order_attrs.columns, "copy_no")
    columns = {
        "payment_id": rng.uuid("payment_id"),
        "transaction_id": rng.code("transaction_id", "TXN", 8),
        **_random_labels(rng, DEFAULT_VOCABULARY, "payment_method"),
        "payment_status": rng.weighted_choice("payment_status", PAYMENT_STATUS_WEIGHTS),
    }
    return _add_timestamps(
        number_duplicates(order_attrs, "copy_no").withColumns(columns),
        PAYMENTS,
        run,
        rng,
    )


def sample_return_rate(run: Run) -> float:
    """Sample the fraction of delivered orders that are returned, for runs with no explicit rate."""
    return random.Random(run.seed_for(RETURNS)).uniform(*RETURN_RATE_RANGE)


def generate_returns(
    orders: DataFrame,
    run: Run,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    rate: float | None = None,
) -> DataFrame:
    """Generate full refunds for an exact fraction of the order rows with status exactly `Delivered`."""
    refund_amount = cast_money("total_amount").alias("refund_amount")
    delivered = orders.where(F.col("order_status") == "Delivered").select(
        "order_id",
        "customer_id",
        "product_id",
        refund_amount,
        *_parent_timestamp_columns(ORDERS, run),
    )
    seed = run.seed_for(RETURNS)
    returned = exact_sample(
        delivered, sample_return_rate(run) if rate is None else rate, seed
    )
    rng = RandomColumnGenerator(seed, *delivered.columns, "copy_no")
    columns = {
        "return_id": rng.uuid("return_id"),
        **_random_labels(rng, vocabulary, "return_reason", "refund_status"),
        "return_date": rng.day(
            "return_date", run.run_date.replace(day=1), run.run_date
        ),
    }
    return _add_timestamps(
        number_duplicates(returned, "copy_no").withColumns(columns), RETURNS, run, rng
    )


def _partitioned_range(spark: SparkSession, count: int) -> DataFrame:
    if count < 0:
        raise ValueError(f"The row count must not be negative, but is {count}")
    num_partitions = max(
        count // ROWS_PER_TASK,
        min(count // 10_000, spark.sparkContext.defaultParallelism),
    )
    return spark.range(count, numPartitions=max(num_partitions, 1))


def _random_labels(
    rng: RandomColumnGenerator, vocabulary: Vocabulary, *fields: str
) -> dict[str, Column]:
    return {
        field: rng.choice(field, vocabulary.terms.get(field, ())) for field in fields
    }


def _parent_timestamp_columns(parent: Dataset, run: Run) -> list[Column]:
    """Return the parent's `created_at` column if `_add_timestamps` must generate a later timestamp."""
    return (
        [F.col("created_at").alias(f"{parent.record}_at")]
        if run.time_of_day is None
        else []
    )


def _add_timestamps(
    df: DataFrame, dataset: Dataset, run: Run, rng: RandomColumnGenerator
) -> DataFrame:
    start = datetime.combine(run.run_date, run.time_of_day or time.min).isoformat()
    created_at = F.lit(start).cast("timestamp_ntz")
    if run.time_of_day is None:
        cutoff = created_at + minutes_interval(60 * CUTOFF_HOURS[dataset])
        lower_bound = F.array_max(
            F.array(created_at, *(n for n in df.columns if n.endswith("_at")))
        )
        range_micros = ((cutoff - lower_bound).cast("decimal(20,6)") * 10**6).cast(
            "long"
        )
        offset_micros = 1 + rng.index(
            "created_at", F.greatest(range_micros - 1, F.lit(1))
        )
        created_at = lower_bound + F.expr("INTERVAL 1 MICROSECOND") * offset_micros
    time_columns = {"created_at": created_at, "partition_date": F.lit(run.run_date)}
    return df.withColumns(time_columns).to(dataset.clean_schema)

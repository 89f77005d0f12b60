"""Order generation steps applied to existing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.datasets import CUSTOMERS, ORDERS, PRODUCTS
from cartlake.functions.draws import RandomColumnGenerator
from cartlake.functions.money import line_total, cast_money
from cartlake.operators.joins import distinct_ids, salted_lookup
from cartlake.operators.records import latest_per_key
from cartlake.operators.sampling import assign_random_parents, exact_sample
from cartlake.plans.bronze.generators import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from cartlake.plans.views import versions
from cartlake.sources.lake import read_feed, read_feeds


def with_current_attributes(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich order rows with the latest customer attributes, product attributes and price.

    Rows with no matching customer or product are dropped.
    """
    order_cols = ["order_id", "created_at", "customer_id", "product_id"]
    latest_customers = latest_per_key(
        versions(customers, CUSTOMERS, *CUSTOMER_ATTRIBUTES), ["customer_id"]
    )
    latest_products = latest_per_key(
        versions(products, PRODUCTS, *PRODUCT_ATTRIBUTES, "selling_price"),
        ["product_id"],
    ).select(
        "product_id",
        *PRODUCT_ATTRIBUTES,
        cast_money("selling_price").alias("unit_price"),
    )
    enriched = orders.select(*order_cols, "quantity")
    for join_key, dimension in (
        ("customer_id", latest_customers.drop("created_at")),
        ("product_id", latest_products),
    ):
        enriched = salted_lookup(enriched, dimension, join_key, raw=orders)
    return enriched.select(
        *order_cols,
        *CUSTOMER_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
        "quantity",
        "unit_price",
        line_total("quantity", "unit_price").alias("total_amount"),
    )


def with_random_customers(
    orders: DataFrame, customers: DataFrame, seed: int
) -> DataFrame:
    """Assign each order id a uniformly sampled customer id, e.g. to mask purchase history."""
    customer_ids = distinct_ids(customers, "customer_id").toDF("assigned_customer_id")
    random_bits = RandomColumnGenerator(seed, "order_id").bits("assigned_customer_id")
    return assign_random_parents(
        distinct_ids(orders, "order_id"), customer_ids, random_bits
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with the current customer attributes, product attributes and price."""
    return with_current_attributes(
        *read_feeds(spark, data_dir, ORDERS, CUSTOMERS, PRODUCTS)
    )


def assign_random_parent(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return each order id with a reproducibly sampled customer id."""
    return with_random_customers(*read_feeds(spark, data_dir, ORDERS, CUSTOMERS), seed)


def sample_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of exactly `fraction` of all raw order rows."""
    return exact_sample(read_feed(spark, data_dir, ORDERS), fraction, seed)

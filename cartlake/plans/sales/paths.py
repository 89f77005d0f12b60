"""Analysis of customer purchase sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.operators.graphs import page_rank
from cartlake.operators.ordered import sort_within_groups, lag_struct
from cartlake.plans.views import get_earliest_records
from cartlake.sources.lake import read_feed


def extract_purchases(orders: DataFrame) -> DataFrame:
    """Return each order's earliest record, in any status, if it has a customer and a product."""
    return get_earliest_records(orders, ORDERS, "customer_id", "product_id").dropna()


def with_previous_product(purchases: DataFrame) -> DataFrame:
    """Return each purchase's customer and product, along with the customer's `previous_product`."""
    sequences = sort_within_groups(
        purchases, ["customer_id"], ["created_at", "order_id"]
    ).measure(before=lag_struct("product_id"))
    previous_product = F.col("before.product_id").alias("previous_product")
    return sequences.rows().select("customer_id", "product_id", previous_product)


def compute_product_pagerank(orders: DataFrame) -> DataFrame:
    """Compute product PageRank on the graph of consecutive purchases, excluding self-loops."""
    transitions_df = with_previous_product(extract_purchases(orders))
    edges_df = (
        transitions_df.where(F.col("previous_product") != F.col("product_id"))
        .groupBy(
            F.col("previous_product").alias("source"),
            F.col("product_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(transitions_df.select("product_id").distinct(), edges_df)


def product_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their PageRank in customers' purchase sequences."""
    return compute_product_pagerank(read_feed(spark, data_dir, ORDERS))

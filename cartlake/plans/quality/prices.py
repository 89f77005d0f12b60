"""Checks for incorrect prices and totals that pass cleaning because they are positive."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS, PRODUCTS
from cartlake.functions.money import (
    CENT,
    compare_amounts,
    line_total,
    markup_price,
    cast_money,
)
from cartlake.operators.joins import lookup
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.records import earliest_per_key
from cartlake.operators.timelines import as_of_join
from cartlake.plans.views import normalize_column, current, versions
from cartlake.sources.lake import read_feed, read_feeds

OUTLIER_FACTOR = 5


def check_markups(products: DataFrame) -> DataFrame:
    """Compare each product row's selling price with cost plus markup, with a one-cent tolerance."""
    return (
        products.select(
            "product_id",
            "created_at",
            "margin_percent",
            cast_money("cost_price").alias("cost_price"),
            cast_money("selling_price").alias("selling_price"),
        )
        .withColumn("expected_price", markup_price("cost_price", "margin_percent"))
        .withColumn(
            "verdict",
            compare_amounts("selling_price", "expected_price", "ok", tolerance=CENT),
        )
    )


def check_line_totals(orders: DataFrame) -> DataFrame:
    """Return the order rows whose total isn't quantity times unit price, or can't be verified."""
    return (
        orders.select(
            "order_id",
            "created_at",
            "quantity",
            cast_money("unit_price").alias("unit_price"),
            cast_money("total_amount").alias("total_amount"),
        )
        .withColumn("expected_total", line_total("quantity", "unit_price"))
        .withColumn("verdict", compare_amounts("total_amount", "expected_total", "ok"))
        .where(
            F.coalesce(F.col("total_amount") != F.col("expected_total"), F.lit(True))
        )
    )


def compare_with_list_prices(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each order's unit price with the latest valid list price as of the order time."""
    placed_orders_df = earliest_per_key(
        versions(orders, ORDERS, "product_id", "unit_price"), ["order_id"]
    ).select(
        "order_id",
        "product_id",
        F.col("created_at").alias("ordered_at"),
        normalize_column(ORDERS, "unit_price"),
    )
    prices_df = versions(products, PRODUCTS, "selling_price").select(
        "product_id",
        normalize_column(PRODUCTS, "selling_price").alias("list_price"),
        F.col("created_at").alias("list_price_since"),
    )
    prices_df = prices_df.dropna().distinct()
    joined_df = as_of_join(
        placed_orders_df, prices_df, "product_id", "ordered_at", "list_price_since"
    )
    return joined_df.withColumn(
        "verdict", compare_amounts("unit_price", "list_price", "equal")
    )


def find_price_outliers(products: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return products priced more than `factor` times above or below the median for their name."""
    prices_df = current(products, PRODUCTS, "product_name", "selling_price").dropna()
    medians_df = exact_quantiles(
        prices_df,
        ["product_name"],
        "selling_price",
        {"median_price": Fraction(1, 2)},
        "peer_count",
    )
    price = F.col("selling_price")
    median = F.col("median_price")
    verdict = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(prices_df, medians_df, "product_name")
        .select(
            "product_id",
            "product_name",
            price,
            median,
            "peer_count",
            verdict.alias("verdict"),
        )
        .dropna(subset="verdict")
    )


def markup_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every product row's selling price against its cost and markup."""
    return check_markups(read_feed(spark, data_dir, PRODUCTS))


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order rows with an incorrect or unverifiable total."""
    return check_line_totals(read_feed(spark, data_dir, ORDERS))


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every order's unit price against the list price in effect when it was placed."""
    return compare_with_list_prices(*read_feeds(spark, data_dir, ORDERS, PRODUCTS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the list prices that are outliers among products with the same name."""
    return find_price_outliers(read_feed(spark, data_dir, PRODUCTS))

"""Market basket analysis. A basket is the set of distinct items per customer and order date."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.operators.joins import lookup
from cartlake.plans.views import current
from cartlake.sources.lake import read_feed
from cartlake.workspace import materialize

# Larger baskets are assumed to come from shared or bulk accounts and are excluded.
MAX_PRODUCTS_IN_BASKET = 30
MAX_NAMES_IN_BASKET = 10

MIN_PAIR_BASKETS = 2
MIN_SET_BASKETS = 3
MIN_SET_SUPPORT = Fraction(1, 1000)


def build_baskets(orders: DataFrame, item_col: str, max_size: int) -> DataFrame:
    """Return a sorted `items` array for every basket with at most `max_size` items."""
    basket_keys = ["customer_id", "order_date"]
    items_df = (
        current(orders, ORDERS, *basket_keys, item_col)
        .select(*basket_keys, item_col)
        .dropna()
        .distinct()
    )
    # Keeping `max_size + 1` items is enough to detect an oversized basket. Spark also applies this
    # limit before the shuffle, so a shared account's purchases are never collected in full.
    row_number = F.row_number().over(Window.partitionBy(*basket_keys).orderBy(item_col))
    return (
        items_df.withColumn("place", row_number)
        .where(F.col("place") <= max_size + 1)
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
        .where(F.size("items") <= max_size)
        .select("items")
    )


def find_product_pairs(orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least `MIN_PAIR_BASKETS` baskets, with their lift."""
    baskets_df = materialize(
        build_baskets(orders, "product_id", MAX_PRODUCTS_IN_BASKET)
    )
    items_df = baskets_df.select(
        "items", F.posexplode("items").alias("place", "product_a")
    )
    remaining_items = F.slice("items", F.col("place") + 2, MAX_PRODUCTS_IN_BASKET)
    pairs_df = (
        items_df.select("product_a", F.explode(remaining_items).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("pair_baskets"))
        .where(F.col("pair_baskets") >= MIN_PAIR_BASKETS)
    )
    item_counts_df = items_df.groupBy("product_a").count()
    for side in "ab":
        pairs_df = lookup(
            pairs_df,
            item_counts_df.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = (F.col("pair_baskets") * float(baskets_df.count()) / lift_denominator).alias(
        "lift"
    )
    return pairs_df.select(
        "product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b", lift
    )


def mine_frequent_itemsets(orders: DataFrame) -> DataFrame:
    """Return the itemsets of product names, of any size, that meet the minimum support."""
    baskets_df = materialize(build_baskets(orders, "product_name", MAX_NAMES_IN_BASKET))
    total_baskets = max(baskets_df.count(), MIN_SET_BASKETS)
    min_count = max(MIN_SET_BASKETS, math.ceil(MIN_SET_SUPPORT * total_baskets))
    # FP-growth rounds `minSupport * total_baskets` up, so subtract 0.5 to get exactly `min_count`.
    itemsets_df = (
        FPGrowth(minSupport=(min_count - 0.5) / total_baskets)
        .fit(baskets_df)
        .freqItemsets
    )
    return itemsets_df.where(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("product_names"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / total_baskets).alias("support"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of products that customers buy on the same day, with their lift."""
    return find_product_pairs(read_feed(spark, data_dir, ORDERS))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sets of product types that are frequently bought together, as bundle candidates."""
    return mine_frequent_itemsets(read_feed(spark, data_dir, ORDERS))

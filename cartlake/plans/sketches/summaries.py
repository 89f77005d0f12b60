"""Approximate active buyers, order value quantiles, hot keys and unknown order detection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cartlake.datasets import AMOUNT, DATE, ORDERS, PAYMENTS, build_schema
from cartlake.functions.dates import day_literal, explode_date_range
from cartlake.functions.money import CENT
from cartlake.functions.text import blank_to_null, is_not_blank
from cartlake.operators.membership import build_bloom_filter, filter_definitely_absent
from cartlake.plans.views import get_non_cancelled_orders
from cartlake.sources.daily import DailyTable
from cartlake.sources.lake import Lake, read_feed
from cartlake.sources.progress import catching_up

BUYER_WINDOW_DAYS = (1, 7, 28)

# 2^15 HyperLogLog registers: at most 32 KB per day, with a standard error of 0.6%.
BUYER_SKETCH_BITS = 15

VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HOT_KEY_MIN_SHARE = 0.01


def buyer_sketches_table(lake: Lake) -> DailyTable:
    return lake.table(
        "sketches/buyers", build_schema(sketch=BinaryType(), partition_date=DATE)
    )


def write_buyer_sketches(lake: Lake, days: Collection[date] | None = None) -> None:
    """Write an HLL sketch of customer ids for each given raw order partition (default: latest)."""
    feed = lake.feed(ORDERS)
    days = feed.require(days)
    sketch = F.hll_sketch_agg(blank_to_null("customer_id"), BUYER_SKETCH_BITS).alias(
        "sketch"
    )
    buyer_sketches_table(lake).replace(
        feed.read(days).groupBy("partition_date").agg(sketch), days
    )


def estimate_active_buyers(sketch_table: DailyTable) -> DataFrame:
    """Estimate distinct buyers over trailing 1, 7 and 28-day windows for every calendar day."""
    end_date = day_literal(sketch_table.latest_day())
    start_date = day_literal(sketch_table.days()[0])
    window_end_dates = explode_date_range(
        "partition_date", F.date_add("partition_date", max(BUYER_WINDOW_DAYS) - 1)
    )
    age_days = F.datediff("activity_date", "partition_date")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < window_days, F.col("sketch")), True)
        ).alias(f"buyers_{window_days}d")
        for window_days in BUYER_WINDOW_DAYS
    ]
    sketches_by_date = (
        sketch_table.read()
        .withColumn("activity_date", window_end_dates)
        .groupBy("activity_date")
    )
    date_spine_df = sketch_table.spark.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias("activity_date")
    )
    return date_spine_df.join(
        sketches_by_date.agg(*estimates), "activity_date", "left"
    ).fillna(0)


def update_buyer_sketches(lake: Lake) -> None:
    """Write sketches for the raw order partitions that are new or have new rows."""
    with catching_up(lake, "buyer_sketches", lake.feed(ORDERS)) as days:
        if days:
            write_buyer_sketches(lake, days)


def update_active_buyers(lake: Lake) -> DataFrame:
    """Update the sketches incrementally, then estimate active buyers from all of them."""
    update_buyer_sketches(lake)
    return estimate_active_buyers(buyer_sketches_table(lake))


def estimate_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the sale count and approximate order value quantiles per state and category."""
    cents = (F.col("total_amount") * 100).cast("long")
    percentiles = F.percentile_approx(
        cents, list(VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        (percentiles[index] * F.lit(CENT)).cast(AMOUNT).alias(name)
        for index, name in enumerate(VALUE_QUANTILES)
    ]
    grouped_orders = get_non_cancelled_orders(orders, "state", "category").groupBy(
        "state", "category"
    )
    return grouped_orders.agg(F.count("*").alias("sale_count"), *quantile_cols)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find the non-blank values that occur in at least `min_share` of the rows, per string column.

    The first pass uses 2 / `min_share` counters per column to find candidates, with no false
    negatives. The second pass counts only those, so the full table is never shuffled by key.
    """
    total_rows = df.count()
    candidates = df.freqItems(list(columns), min_share / 2).first()
    candidates_df = df.select(
        *(
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates)
        )
    )
    return (
        candidates_df.unpivot([], None, "column_name", "key_value")
        .where(is_not_blank("key_value"))
        .groupBy("column_name", "key_value")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
        .where(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )


def build_order_id_bloom_filter(lake: Lake) -> DataFrame:
    """Save a Bloom filter of all order ids to `sketches/order_ids`, using under 3 bytes per row."""
    orders = lake.feed(ORDERS).read()
    bloom_filter = build_bloom_filter(
        orders.where(is_not_blank("order_id")), "order_id", orders.count()
    )
    return lake.save("sketches/order_ids", bloom_filter)


def find_unknown_order_ids(payments: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the order ids in `payments` that are definitely absent from `bloom_filter`."""
    referenced_orders_df = (
        payments.where(is_not_blank("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_rows"),
            F.min("partition_date").alias("first_date"),
        )
    )
    return filter_definitely_absent(referenced_orders_df, "order_id", bloom_filter)


def screen_for_unknown_orders(lake: Lake) -> DataFrame:
    """Rebuild the stored order id Bloom filter and check all payments against it."""
    return find_unknown_order_ids(
        lake.feed(PAYMENTS).read(), build_order_id_bloom_filter(lake)
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1, 7 and 28-day active buyers from stored daily sketches."""
    return update_active_buyers(Lake.scratch(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value per state and category."""
    return estimate_value_quantiles(read_feed(spark, data_dir, ORDERS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and product ids that occur in at least 1% of order rows."""
    return find_hot_keys(
        read_feed(spark, data_dir, ORDERS), ["customer_id", "product_id"]
    )


def approx_reference_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments for unknown orders using a stored Bloom filter instead of the order history."""
    return screen_for_unknown_orders(Lake.scratch(spark, data_dir))

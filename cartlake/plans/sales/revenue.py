"""Revenue aggregations by date, state, category and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS, PRODUCTS, RETURNS, TOTAL
from cartlake.functions.dates import month_start
from cartlake.functions.money import INTEGER_DECIMAL_TYPE, coalesce_amount, sum_money
from cartlake.plans.views import (
    FeedDateRange,
    get_booked_returns,
    current,
    is_refunded,
    get_non_cancelled_orders,
)
from cartlake.sources.lake import read_feed, read_feeds


def build_net_revenue_cube(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Build a cube of revenue net of refunds over month, state and category.

    `rollup_level` is the grouping ID, a bitmask of the rolled-up dimensions (month = 4, state = 2,
    category = 1). It distinguishes subtotals from groups whose dimension value is null.
    """
    dimensions = ["month_start", "state", "category"]
    refunds = (
        get_booked_returns(returns, "refund_status")
        .where(is_refunded())
        .groupBy("order_id")
        .agg(F.sum("refund_amount").alias("refunds"))
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = (
        get_non_cancelled_orders(orders, "order_date", "state", "category")
        .join(refunds, "order_id", "left")
        .withColumn("month_start", month_start("order_date"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("sale_count"),
            sum_money("total_amount").alias("gross_revenue"),
            sum_money("refunds").alias("refunds"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("sale_count").alias("sale_count"),
        sum_money("gross_revenue").alias("gross_revenue"),
        sum_money("refunds").alias("refunds"),
    )
    net_revenue = (
        (F.col("gross_revenue") - F.col("refunds")).cast(TOTAL).alias("net_revenue")
    )
    return cube.select(
        "rollup_level",
        *dimensions,
        "sale_count",
        "gross_revenue",
        "refunds",
        net_revenue,
    )


def margin_by_supplier(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, cost and gross profit per supplier and category at current cost prices."""
    product_sales = (
        get_non_cancelled_orders(orders, "product_id", "quantity")
        .where(F.col("quantity") > 0)
        .withColumn("quantity", F.col("quantity").cast(INTEGER_DECIMAL_TYPE))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
    )
    product_costs = current(products, PRODUCTS, "supplier", "category", "cost_price")
    cost = F.col("units") * F.col("cost_price")
    return (
        product_sales.join(product_costs.dropna(subset="cost_price"), "product_id")
        .groupBy("supplier", "category")
        .agg(
            F.count("*").alias("products_sold"),
            F.sum("units").try_cast("long").alias("units"),
            sum_money("revenue").alias("revenue"),
            F.sum(cost).try_cast(TOTAL).alias("cost"),
        )
        .withColumn("gross_profit", (F.col("revenue") - F.col("cost")).cast(TOTAL))
        .withColumn(
            "margin_ratio", F.col("gross_profit").cast("double") / F.col("revenue")
        )
    )


def rolling_sales_by_state(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per state, with rolling sums and a week-over-week ratio."""
    date_range = FeedDateRange.of(orders)
    daily_revenue = (
        get_non_cancelled_orders(orders, "state", "order_date")
        .where(F.col("state").isNotNull() & date_range.contains("order_date"))
        .groupBy("state", F.col("order_date").alias("sales_date"))
        .agg(sum_money("total_amount").alias("revenue"))
    )
    gap_filled = date_range.fill_gaps(daily_revenue, ["state"], "sales_date")
    # Each window partition has one row per calendar day, so high-volume states cause no skew.
    state_window = Window.partitionBy("state").orderBy("sales_date")
    rolling_sums = {
        f"revenue_{num_days}d": coalesce_amount(
            F.sum("revenue").over(state_window.rowsBetween(1 - num_days, 0))
        )
        for num_days in (7, 28)
    }
    revenue_7d = F.col("revenue_7d").cast("double")
    return gap_filled.withColumns(
        {"revenue": coalesce_amount("revenue"), **rolling_sums}
    ).withColumn(
        "weekly_ratio",
        F.try_divide(revenue_7d, F.lag(revenue_7d, 7).over(state_window)),
    )


def net_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, refunds and net revenue by month, state and category with subtotals."""
    return build_net_revenue_cube(*read_feeds(spark, data_dir, ORDERS, RETURNS))


def supplier_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross profit per supplier and category."""
    return margin_by_supplier(*read_feeds(spark, data_dir, ORDERS, PRODUCTS))


def rolling_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per state, with rolling totals and week-over-week growth."""
    return rolling_sales_by_state(read_feed(spark, data_dir, ORDERS))

"""Product analytics: best sellers, ABC classification, stock cover and return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS, PRODUCTS, RETURNS, TOTAL
from cartlake.functions.dates import week_start
from cartlake.functions.money import INTEGER_DECIMAL_TYPE, positive, sum_money
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import (
    group_sum,
    sort_within_groups,
    group_row_number,
    running_sum,
)
from cartlake.plans.views import FeedDateRange, current, get_non_cancelled_orders
from cartlake.sources.lake import read_feed, read_feeds

# A product is in a class if higher-ranked products account for less than this percent of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

SALES_VELOCITY_DAYS = 28
REORDER_THRESHOLD_DAYS = 14


def weekly_best_sellers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per week and category, with their revenue share."""
    group_cols = ["week_start", "category"]
    product_sales = (
        get_non_cancelled_orders(orders, "product_id", "category", "order_date")
        .dropna(subset=["product_id", "category", "order_date"])
        .groupBy(week_start("order_date").alias("week_start"), "category", "product_id")
        .agg(
            F.count("*").alias("sale_count"), sum_money("total_amount").alias("revenue")
        )
    )
    # Spark pushes the rank limit below the shuffle, so no task receives an entire category.
    # Totals use a separate aggregation because a second window function would block that pushdown.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = product_sales.withColumn("product_rank", F.row_number().over(rank_window))
    totals = product_sales.groupBy(*group_cols).agg(
        F.sum("revenue").cast("double").alias("total")
    )
    share = (F.col("revenue") / F.col("total")).alias("revenue_share")
    return (
        ranked.where(F.col("product_rank") <= top_n)
        .join(totals, group_cols)
        .select(
            *group_cols, "product_rank", "product_id", "sale_count", "revenue", share
        )
    )


def classify_by_revenue(orders: DataFrame) -> DataFrame:
    """Rank all sold products by revenue, adding cumulative revenue and an ABC class."""
    product_revenue = (
        get_non_cancelled_orders(orders, "product_id")
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(sum_money("total_amount").alias("revenue"))
    )
    ranked = sort_within_groups(
        product_revenue, [], [F.desc("revenue"), "product_id"]
    ).measure(
        product_rank=group_row_number(),
        so_far=running_sum("revenue"),
        total=group_sum("revenue"),
    )
    cumulative_revenue = F.col("so_far").cast(TOTAL)
    total = F.col("total").cast(TOTAL)
    scaled_preceding_revenue = (cumulative_revenue - F.col("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.rows().select(
        "product_id",
        "revenue",
        "product_rank",
        cumulative_revenue.alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def estimate_stock_cover(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate each product's days of stock cover from its trailing 28-day sales velocity."""
    date_range = FeedDateRange.of(orders)
    recent_sales = (
        get_non_cancelled_orders(orders, "product_id", "quantity", "order_date")
        .where(
            F.col("order_date").between(
                date_range.days_before_end(SALES_VELOCITY_DAYS - 1), date_range.last
            )
        )
        .groupBy("product_id")
        .agg(F.sum(positive("quantity").cast(INTEGER_DECIMAL_TYPE)).alias("units_28d"))
    )
    stock = F.col("stock_quantity")
    units = F.coalesce("units_28d", F.lit(0))
    cover_days = F.when(
        (stock > 0) & (units > 0), stock * float(SALES_VELOCITY_DAYS) / units
    )
    stock_status = (
        F.when(stock.isNull(), "unknown")
        .when(stock <= 0, "out")
        .when(units == 0, "idle")
        .when(cover_days < REORDER_THRESHOLD_DAYS, "reorder")
        .otherwise("ok")
    )
    return (
        current(products, PRODUCTS, "supplier", "stock_quantity")
        .drop("created_at")
        .join(recent_sales, "product_id", "left")
        .withColumns(
            {
                "units_28d": units.try_cast("long"),
                "cover_days": cover_days,
                "verdict": stock_status,
            }
        )
    )


def compute_return_rates(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the return rate of delivered orders and the top reason per category and brand."""
    delivered = (
        current(orders, ORDERS, "order_status", "category", "brand")
        .where(F.col("order_status") == "delivered")
        .select("order_id", F.struct("category", "brand").alias("line"))
    )
    current_returns = current(returns, RETURNS, "order_id", "return_reason")
    order_counts = (
        delivered.join(current_returns.groupBy("order_id").count(), "order_id", "left")
        .groupBy("line")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.count("count").alias("returned_orders"),
        )
    )
    most_common_reason = F.min(F.struct(-F.col("count"), "return_reason"))[
        "return_reason"
    ]
    top_reasons = (
        lookup(current_returns.dropna(subset="return_reason"), delivered, "order_id")
        .groupBy("line", "return_reason")
        .count()
        .groupBy("line")
        .agg(most_common_reason.alias("top_reason"))
    )
    rate = (F.col("returned_orders") / F.col("delivered_orders")).alias("return_rate")
    return order_counts.join(top_reasons, "line", "left").select(
        "line.*", "delivered_orders", "returned_orders", rate, "top_reason"
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and week."""
    return weekly_best_sellers(read_feed(spark, data_dir, ORDERS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's rank and ABC class, based on cumulative revenue share."""
    return classify_by_revenue(read_feed(spark, data_dir, ORDERS))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of stock cover per product, flagging reorder candidates and idle inventory."""
    return estimate_stock_cover(*read_feeds(spark, data_dir, PRODUCTS, ORDERS))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and most common return reason per category and brand."""
    return compute_return_rates(*read_feeds(spark, data_dir, ORDERS, RETURNS))

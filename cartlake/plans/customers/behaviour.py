"""Customer purchase behaviour: RFM scores, cohort retention and lifetime summaries."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, ORDERS
from cartlake.functions.dates import week_start
from cartlake.functions.money import coalesce_amount, sum_money
from cartlake.operators.quantiles import exact_quantiles
from cartlake.plans.views import FeedDateRange, current, get_non_cancelled_orders
from cartlake.sources.lake import read_feed, read_feeds
from cartlake.workspace import materialize

RFM_BUCKETS = 5


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each buyer's `recency_days`, `frequency` and `monetary` as of the feed's last day."""
    as_of_date = FeedDateRange.of(orders).last
    return (
        get_non_cancelled_orders(orders, "customer_id", "order_date")
        .where(F.col("customer_id").isNotNull() & (F.col("order_date") <= as_of_date))
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_money("total_amount").alias("monetary"),
        )
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each RFM metric as 1, plus 1 for every full 20% of buyers that rank strictly lower.

    A buyer outranks k fifths of all buyers exactly when their value exceeds the k-th quintile, so
    values are compared with twelve exact quintile boundaries instead of being ranked globally.
    """
    rfm = materialize(compute_rfm_metrics(orders))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    fractions = {f"q{k}": Fraction(k, RFM_BUCKETS) for k in range(1, RFM_BUCKETS)}
    unpivoted = rfm.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = exact_quantiles(
        unpivoted, ["score"], "merit", fractions, "buyers"
    ).collect()
    bounds = {row.score: [row[name] for name in fractions] for row in quintiles}
    scores = {
        score: sum(
            ((metric > bound).cast("int") for bound in bounds.get(score, [])), F.lit(1)
        )
        for score, metric in metrics.items()
    }
    return rfm.withColumns(scores)


def build_weekly_cohorts(orders: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase week and compute weekly retention and revenue."""
    weekly_revenue = (
        get_non_cancelled_orders(orders, "customer_id", "order_date")
        .where(
            F.col("customer_id").isNotNull()
            & FeedDateRange.of(orders).contains("order_date")
        )
        .groupBy("customer_id", week_start("order_date").alias("week"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    # In both windows, each partition has at most one row per calendar week.
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = (
        weekly_revenue.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(
            F.count("*").alias("active_customers"),
            sum_money("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize spend, order cadence and favourite category for every known customer."""
    sales = get_non_cancelled_orders(
        orders, "customer_id", "product_id", "category", "order_date"
    )
    spend = sales.groupBy("customer_id").agg(
        F.count("*").alias("sale_count"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("product_id").alias("products_bought"),
    )
    # The window runs over each customer's distinct order dates, not their individual orders.
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_cadence = (
        sales.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    favourite_categories = (
        sales.dropna(subset="category")
        .groupBy("customer_id", "category")
        .agg(F.sum("total_amount").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.min(F.struct(-F.col("spent"), "category"))["category"].alias(
                "favourite_category"
            )
        )
    )
    profiles = current(customers, CUSTOMERS, "loyalty_level").drop("created_at")
    for aggregate in (spend, order_cadence, favourite_categories):
        profiles = profiles.join(aggregate, "customer_id", "left")
    profiles = profiles.fillna(0, ["sale_count", "products_bought"])
    return profiles.withColumn("revenue", coalesce_amount("revenue"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, relative to all buyers."""
    return compute_rfm_scores(read_feed(spark, data_dir, ORDERS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for customer cohorts, grouped by first purchase week."""
    return build_weekly_cohorts(read_feed(spark, data_dir, ORDERS))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per known customer, including those with no purchases."""
    return summarize_customers(*read_feeds(spark, data_dir, CUSTOMERS, ORDERS))

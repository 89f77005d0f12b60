"""A review queue of customers with unusually many returns, repeated refunds or failed payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS, PAYMENTS, RETURNS
from cartlake.functions.money import sum_money
from cartlake.operators.joins import union_all
from cartlake.operators.ordered import add_row_number
from cartlake.plans.views import current, is_failed, is_refunded
from cartlake.sources.lake import read_feeds
from cartlake.workspace import materialize

# Maps each signal to its exposure column, which its expected count is proportional to.
SIGNALS = {
    "returned_orders": "order_count",
    "repeated_refunds": "order_count",
    "over_refunds": "order_count",
    "failed_payments": "payment_count",
}

# Legitimate customers' rates vary from the mean by about this fraction. Correcting for this
# overdispersion keeps a very large account from ranking first on a slightly elevated rate.
RATE_SPREAD = 0.3


def count_signals(
    orders: DataFrame, payments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate order, payment and signal counts and `refunded_amount` per customer.

    A return is attributed to the order's customer, falling back to the customer on the return.
    """
    returns_by_order = (
        current(
            returns,
            RETURNS,
            "order_id",
            "customer_id",
            "refund_amount",
            "refund_status",
        )
        .groupBy(F.coalesce("order_id", "return_id").alias("order_id"))
        .agg(
            F.min("customer_id").alias("claimant"),
            F.count("*").alias("claims"),
            F.sum("refund_amount").alias("claimed"),
            F.sum(F.when(is_refunded(), F.col("refund_amount"))).alias(
                "refunded_amount"
            ),
        )
    )
    order_signals = (
        current(orders, ORDERS, "customer_id", "total_amount")
        .join(returns_by_order, "order_id", "full")
        .select(
            F.coalesce("customer_id", "claimant").alias("customer_id"),
            F.lit(1).alias("order_count"),
            F.col("claims").isNotNull().cast("int").alias("returned_orders"),
            (F.col("claims") - 1).alias("repeated_refunds"),
            (F.col("claimed") > F.col("total_amount"))
            .cast("int")
            .alias("over_refunds"),
            "refunded_amount",
        )
    )
    payment_signals = current(
        payments, PAYMENTS, "customer_id", "payment_status"
    ).select(
        "customer_id",
        F.lit(1).alias("payment_count"),
        is_failed().cast("int").alias("failed_payments"),
    )
    count_aggs = [
        F.sum(name).alias(name) for name in ("order_count", "payment_count", *SIGNALS)
    ]
    return (
        union_all([order_signals, payment_signals])
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*count_aggs, sum_money("refunded_amount").alias("refunded_amount"))
        .fillna(0)
    )


def _poisson_anomaly_score(observed: Column, expected: Column) -> Column:
    """Return the one-sided Poisson log-likelihood ratio, scaled down for overdispersion."""
    log_ratio = observed * F.log(observed / expected) - (observed - expected)
    return F.when(
        observed > expected, log_ratio / (1 + RATE_SPREAD**2 * expected)
    ).otherwise(0.0)


def rank_for_review(signals: DataFrame) -> DataFrame:
    """Add `abuse_score`, its top contributor `main_signal`, and `review_rank` (highest first)."""
    signals = materialize(signals)
    base_rates = signals.agg(
        *(
            F.try_divide(F.sum(name), F.sum(exposure))
            for name, exposure in SIGNALS.items()
        )
    ).first()
    signal_scores = {
        name: _poisson_anomaly_score(F.col(name), F.col(exposure) * (rate or 0.0))
        for (name, exposure), rate in zip(SIGNALS.items(), base_rates)
    }
    total_score = sum(signal_scores.values())
    top_signal = F.greatest(
        *(
            F.struct(score.alias("value"), F.lit(name).alias("name"))
            for name, score in signal_scores.items()
        )
    )
    scored = signals.withColumns(
        {
            "abuse_score": total_score,
            "main_signal": F.when(total_score > 0, top_signal["name"]),
        }
    )
    return add_row_number(scored, [F.desc("abuse_score"), "customer_id"], "review_rank")


def refund_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by how far their returns, refunds and failed payments exceed base rates."""
    return rank_for_review(
        count_signals(*read_feeds(spark, data_dir, ORDERS, PAYMENTS, RETURNS))
    )

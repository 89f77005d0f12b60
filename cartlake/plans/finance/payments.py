"""Payment reconciliation, duplicate charge detection and payment method success rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import AMOUNT, ORDERS, PAYMENTS
from cartlake.functions.dates import seconds_between, week_start
from cartlake.functions.money import coalesce_amount, sum_money
from cartlake.operators.joins import lookup
from cartlake.plans.views import (
    get_booked_orders,
    get_successful_payments,
    current,
    is_cancelled,
    is_failed,
    is_successful,
)
from cartlake.sources.lake import read_feed, read_feeds


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the order ids from either input whose amount paid differs from the amount due."""
    payment_totals = (
        get_successful_payments(payments, "order_id")
        .groupBy("order_id")
        .agg(
            sum_money("amount").alias("paid_amount"),
            F.count("*").alias("payment_count"),
        )
    )
    order_exists = F.col("total_amount").isNotNull()
    due_amount = F.when(
        order_exists & ~is_cancelled(), F.col("total_amount")
    ).otherwise(0)
    balances = (
        get_booked_orders(orders)
        .join(payment_totals, "order_id", "full")
        .withColumns(
            {
                "due_amount": due_amount.cast(AMOUNT),
                "paid_amount": coalesce_amount("paid_amount"),
            }
        )
        .fillna(0, "payment_count")
    )
    finding = (
        F.when(~order_exists, "unknown_order")
        .when(is_cancelled(), "paid_cancelled")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(F.col("paid_amount") < F.col("due_amount"), "underpaid")
        .otherwise("overpaid")
    )
    return balances.where(F.col("due_amount") != F.col("paid_amount")).select(
        "order_id",
        "due_amount",
        "paid_amount",
        "payment_count",
        finding.alias("finding"),
    )


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Return repeat charges for the same order and amount, each with the original payment id."""
    dedup_keys = ["order_id", "amount"]
    charges = get_successful_payments(payments, "order_id").dropna(subset="order_id")
    originals = (
        charges.groupBy(*dedup_keys)
        .agg(
            F.min(F.struct("created_at", "payment_id")).alias("first"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
    )
    return (
        lookup(charges, originals, dedup_keys)
        .where(F.col("payment_id") != F.col("first.payment_id"))
        .select(
            "payment_id",
            *dedup_keys,
            "created_at",
            F.col("first.payment_id").alias("original_payment_id"),
            seconds_between("first.created_at", "created_at").alias("seconds_after"),
        )
    )


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Aggregate payment outcomes by week and payment method.

    A failed payment counts as recovered if its order has a later successful payment.
    """
    attempts = current(
        payments, PAYMENTS, "order_id", "payment_method", "payment_status"
    )
    attempts = attempts.withColumn(
        "slot", F.struct(week_start("created_at").alias("week_start"), "payment_method")
    )
    outcomes = attempts.groupBy("slot").agg(
        F.count("*").alias("payment_count"),
        F.count_if(is_successful()).alias("success_count"),
        F.count_if(is_failed()).alias("failed_count"),
    )
    last_paid = (
        attempts.where(is_successful())
        .groupBy("order_id")
        .agg(F.max("created_at").alias("last_paid_at"))
    )
    recoveries = (
        lookup(attempts.where(is_failed()), last_paid, "order_id")
        .where(F.col("last_paid_at") > F.col("created_at"))
        .groupBy("slot")
        .agg(F.count("*").alias("recovered_count"))
    )
    return (
        outcomes.join(recoveries, "slot", "left")
        .fillna(0, "recovered_count")
        .select(
            "slot.*",
            "payment_count",
            "success_count",
            "failed_count",
            "recovered_count",
        )
        .withColumn("success_rate", F.col("success_count") / F.col("payment_count"))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid, underpaid and overpaid orders, plus paid orders that are unknown or cancelled."""
    return reconcile_payments(*read_feeds(spark, data_dir, ORDERS, PAYMENTS))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges repeated under a new payment id, which deduplication by id can't catch."""
    return find_duplicate_charges(read_feed(spark, data_dir, PAYMENTS))


def payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly success rate and recovered failure count for each payment method."""
    return summarize_payment_methods(read_feed(spark, data_dir, PAYMENTS))

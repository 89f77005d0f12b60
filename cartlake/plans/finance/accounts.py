"""Accounting reports: the order fact table, customer ledger and refund audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS, PAYMENTS, RETURNS, TOTAL, Dataset
from cartlake.functions.money import coalesce_amount
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import sort_within_groups, group_row_number, running_sum
from cartlake.plans.views import (
    get_booked_orders,
    get_booked_payments,
    get_booked_returns,
    get_successful_payments,
    is_refunded,
    is_successful,
    get_non_cancelled_orders,
)
from cartlake.sources.lake import Lake, read_feeds


def build_order_fact(
    orders: DataFrame, payments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return one row per booked order with its paid and refunded amounts.

    Payments and returns are aggregated per order first to avoid join fan-out.
    """
    last_payment = F.max(F.struct("created_at", "payment_id", "payment_method"))
    payment_totals = (
        get_booked_payments(payments, "order_id", "payment_method")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum(F.when(is_successful(), F.col("amount"))).alias("paid"),
            last_payment["payment_method"].alias("last_payment_method"),
        )
    )
    refund_totals = (
        get_booked_returns(returns, "refund_status")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("return_count"),
            F.sum(F.when(is_refunded(), F.col("refund_amount"))).alias("refunded"),
        )
    )
    order_cols = ["customer_id", "product_id", "order_date"]
    return (
        get_booked_orders(orders, *order_cols)
        .join(payment_totals, "order_id", "left")
        .join(refund_totals, "order_id", "left")
        .fillna(0, ["payment_count", "return_count"])
        .select(
            "order_id",
            *order_cols,
            "order_status",
            "total_amount",
            "payment_count",
            coalesce_amount("paid").alias("paid_amount"),
            "last_payment_method",
            "return_count",
            coalesce_amount("refunded").alias("refunded_amount"),
            (coalesce_amount("paid") - coalesce_amount("refunded"))
            .cast(TOTAL)
            .alias("net_amount"),
        )
    )


def write_order_fact(lake: Lake) -> DataFrame:
    """Build the order fact table and overwrite `reports/order_fact`."""
    facts = build_order_fact(
        *read_feeds(lake.spark, lake.data_dir, ORDERS, PAYMENTS, RETURNS)
    )
    return lake.save("reports/order_fact", facts)


def build_ledger(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each customer's sales (debits) and payments (credits) with a running balance."""

    def to_ledger_entries(df: DataFrame, dataset: Dataset, amount: Column) -> DataFrame:
        return df.dropna(subset="customer_id").select(
            F.lit(dataset.record).alias("entry_type"),
            F.col(dataset.key).alias("entry_id"),
            "customer_id",
            "created_at",
            amount.alias("entry_amount"),
        )

    debits = to_ledger_entries(
        get_non_cancelled_orders(orders, "customer_id"), ORDERS, F.col("total_amount")
    )
    credits = to_ledger_entries(
        get_successful_payments(payments, "customer_id"), PAYMENTS, -F.col("amount")
    )
    ledger = sort_within_groups(
        debits.unionByName(credits),
        ["customer_id"],
        ["created_at", "entry_type", "entry_id"],
    ).measure(entry_no=group_row_number(), balance=running_sum("entry_amount"))
    return ledger.rows().select(
        "entry_type",
        "entry_id",
        "customer_id",
        "created_at",
        "entry_no",
        "entry_amount",
        F.col("balance").cast(TOTAL),
    )


def audit_refunds(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Report each booked return with its order total, cumulative refunds and first failed check."""
    booked_orders = get_booked_orders(orders, "customer_id", "product_id").select(
        "order_id",
        "order_status",
        F.col("total_amount").alias("order_total"),
        F.struct("customer_id", "product_id").alias("ordered"),
    )
    refunds = sort_within_groups(
        get_booked_returns(returns, "customer_id", "product_id"),
        ["order_id"],
        ["created_at", "return_id"],
    ).measure(so_far=running_sum("refund_amount"))
    order_exists = F.col("order_total").isNotNull()
    finding = (
        F.when(~order_exists, "unknown_order")
        .when(~F.col("order_status").eqNullSafe("delivered"), "not_delivered")
        .when(F.struct("customer_id", "product_id") != F.col("ordered"), "mismatch")
        .when(F.col("so_far") > F.col("order_total"), "over_refund")
        .otherwise("ok")
    )
    return lookup(refunds.rows(), booked_orders, "order_id", "left").select(
        "return_id",
        "order_id",
        "refund_amount",
        "order_total",
        F.when(order_exists, F.col("so_far").cast(TOTAL)).alias("refunded_so_far"),
        finding.alias("finding"),
    )


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact table: one row per order with its payments and returns."""
    return write_order_fact(Lake.scratch(spark, data_dir))


def customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance of every customer, including the shared guest account."""
    return build_ledger(*read_feeds(spark, data_dir, ORDERS, PAYMENTS))


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each return matches a delivered order and that the order is not over-refunded."""
    return audit_refunds(*read_feeds(spark, data_dir, RETURNS, ORDERS))

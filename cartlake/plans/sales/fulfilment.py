"""Order fulfilment reports: status transitions and the open order backlog."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.functions.dates import truncate_to_date, seconds_between
from cartlake.functions.text import normalize_label, is_not_blank
from cartlake.operators.ordered import sort_within_groups, lag_struct
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.records import latest_per_key
from cartlake.plans.views import FeedDateRange, versions
from cartlake.sources.lake import read_feed

OPEN_STATUSES = ("placed", "confirmed", "packed", "shipped")


def summarize_status_transitions(orders: DataFrame) -> DataFrame:
    """Return the count and duration quantiles of each status transition.

    An order's consecutive rows with the same status form one interval, starting at the first row.
    """
    statuses_df = versions(orders, ORDERS, "order_status").where(
        is_not_blank("order_status")
    )
    statuses_df = statuses_df.withColumn(
        "order_status", normalize_label("order_status")
    ).distinct()
    intervals_df = (
        sort_within_groups(statuses_df, ["order_id"], ["created_at"])
        .measure(row_before=lag_struct("order_status"))
        .where(~F.col("order_status").eqNullSafe(F.col("row_before.order_status")))
        .measure(stay_before=lag_struct("order_status", "created_at"))
        .rows()
    )
    transitions_df = intervals_df.where(F.col("stay_before").isNotNull()).select(
        F.col("stay_before.order_status").alias("from_status"),
        F.col("order_status").alias("to_status"),
        seconds_between("stay_before.created_at", "created_at").alias("seconds"),
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        transitions_df,
        ["from_status", "to_status"],
        "seconds",
        quantiles,
        "transition_count",
    )


def reconstruct_backlog(orders: DataFrame) -> DataFrame:
    """Count the open and overdue orders per status at the end of every calendar day.

    To avoid one row per order per open day, each order emits +1 on the day it enters a state
    and -1 on the day it leaves. The backlog is the running total of these daily deltas.
    """
    date_range = FeedDateRange.of(orders)

    def build_delta(date_col: str, open_delta: int, overdue_delta: int) -> Column:
        delta_cols = [
            F.lit(open_delta).alias("open_step"),
            F.lit(overdue_delta).alias("overdue_step"),
        ]
        return F.struct(F.col(date_col).alias("snapshot_date"), *delta_cols)

    deltas = F.array(
        build_delta("entered", 1, 0),
        build_delta("overdue_from", 0, 1),
        build_delta("left", -1, -1),
    )
    daily_deltas_df = (
        _open_intervals(orders, date_range)
        .select("order_status", F.inline(deltas))
        .groupBy("order_status", "snapshot_date")
        .agg(
            F.sum("open_step").alias("open_step"),
            F.sum("overdue_step").alias("overdue_step"),
        )
    )
    cumulative_window = Window.partitionBy("order_status").orderBy("snapshot_date")
    backlog_df = date_range.fill_gaps(
        daily_deltas_df, ["order_status"], "snapshot_date"
    ).select(
        "snapshot_date",
        "order_status",
        F.sum("open_step").over(cumulative_window).alias("open_orders"),
        F.sum("overdue_step").over(cumulative_window).alias("overdue_orders"),
    )
    return backlog_df.where(F.col("open_orders") > 0)


def _open_intervals(orders: DataFrame, date_range: FeedDateRange) -> DataFrame:
    """Return open-status intervals from `entered` to `left`, with `overdue_from` clamped to them."""
    versions_df = versions(
        orders, ORDERS, "order_status", "order_date", "estimated_delivery_days"
    )
    versions_df = versions_df.withColumn(
        "entered", F.greatest(truncate_to_date("created_at"), date_range.first)
    )
    # Only an order's latest row per day matters, so the date range bounds its window size.
    states_df = latest_per_key(
        versions_df.where(date_range.contains("entered")), ["order_id", "entered"]
    )
    next_state_date = F.lead("entered").over(
        Window.partitionBy("order_id").orderBy("entered")
    )
    interval_days = F.datediff("left", "entered")
    days_until_overdue = (
        F.col("estimated_delivery_days") + 1.0 - F.datediff("entered", "order_date")
    )
    # `least` skips nulls, so an order without a due date is on time for the whole interval.
    on_time_days = F.greatest(
        F.least(days_until_overdue, interval_days), F.lit(0)
    ).cast("int")
    return (
        states_df.withColumn(
            "left", F.coalesce(next_state_date, F.date_add(date_range.last, 1))
        )
        .withColumn("order_status", normalize_label("order_status"))
        .where(F.col("order_status").isin(*OPEN_STATUSES))
        .withColumn("overdue_from", F.date_add("entered", on_time_days))
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions with their median and 90th percentile durations."""
    return summarize_status_transitions(read_feed(spark, data_dir, ORDERS))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of open and overdue orders at the end of every day."""
    return reconstruct_backlog(read_feed(spark, data_dir, ORDERS))

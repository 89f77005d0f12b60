"""Streams that monitor payments for outages, bursts of failures and unpaid orders."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.datasets import (
    BOOLEAN,
    DATE,
    LONG,
    ORDERS,
    PAYMENTS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from cartlake.functions.dates import (
    truncate_to_date,
    hour_start,
    is_in_dates,
    minutes_interval,
    expand_dates,
)
from cartlake.functions.text import normalize_label, is_not_blank
from cartlake.operators.joins import lookup, union_all, semi_join_parents
from cartlake.operators.timelines import with_trailing_count
from cartlake.plans.views import versions
from cartlake.sources.changes import plan_restatement, plan_upsert
from cartlake.sources.daily import DailyTable, collect_distinct_days
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake
from cartlake.streaming.runner import Inbox, start_foreach_batch
from cartlake.workspace import materialize

OUTAGE_MIN_FAILURES = 3
OUTAGE_FAILURE_RATE = Fraction(3, 10)

ALERT_MIN_FAILURES = 3
ALERT_WINDOW_MINUTES = 10

# A payment matches an order if it is recorded within this window before or after the order.
MAX_PAYMENT_LEAD_MINUTES = 60
MAX_PAYMENT_LAG_MINUTES = 24 * 60


def get_health_table(lake: Lake) -> DailyTable:
    schema = build_schema(
        hour_start=TIMESTAMP,
        payment_method=TEXT,
        event_count=LONG,
        failed_count=LONG,
        is_outage=BOOLEAN,
        day=DATE,
    )
    return lake.table("reports/payment_health", schema, "day")


def compute_hourly_health(events: DataFrame) -> DataFrame:
    """Count deduplicated `events` and failures per hour and payment method, and flag outages."""
    total, failed = F.count("*"), F.count_if("failed")
    has_high_failure_rate = (
        failed * OUTAGE_FAILURE_RATE.denominator
        >= total * OUTAGE_FAILURE_RATE.numerator
    )
    return events.groupBy(
        hour_start("created_at").alias("hour_start"), "payment_method"
    ).agg(
        total.alias("event_count"),
        failed.alias("failed_count"),
        ((failed >= OUTAGE_MIN_FAILURES) & has_high_failure_rate).alias("is_outage"),
    )


def start_health(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Maintain hourly health metrics. Replays are deduplicated; a later version is a new event."""
    payments = inbox.stream(lake.spark, PAYMENTS).where(is_not_blank("payment_id"))
    events = payments.select(
        "payment_id",
        "created_at",
        normalize_label("payment_method").alias("payment_method"),
        (normalize_label("payment_status") == "failed").alias("failed"),
        truncate_to_date("created_at").alias("day"),
    )
    return start_foreach_batch(
        events, lake, inbox, "payment_health", _process_events_batch
    )


def _process_events_batch(lake: Lake, events: DataFrame) -> None:
    # A replayed row keeps its timestamp, so deduplication only scans the batch's own day partitions.
    keys = ["payment_id", "created_at", "day"]
    state_table = lake.keyed_table("state/payment_events", events.schema, "day", keys)
    changes = plan_upsert(
        state_table, events, F.first(F.struct(*state_table.schema.names))
    )
    if not changes:
        return
    metrics_df = compute_hourly_health(changes.preview(changes.days))
    get_health_table(lake).replace(
        metrics_df.withColumn("day", truncate_to_date("hour_start")), changes.days
    )
    changes.apply()


def alerts_table(lake: Lake) -> KeyedTable:
    schema = build_schema(
        payment_id=TEXT,
        customer_id=TEXT,
        failed_at=TIMESTAMP,
        recent_failures=LONG,
        day=DATE,
    )
    return lake.keyed_table(
        "reports/failed_payment_alerts", schema, "day", ["payment_id"]
    )


def start_alerts(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Raise an alert for each failure that is at least a customer's third in ten minutes."""
    payments = inbox.stream(lake.spark, PAYMENTS)
    failures = (
        versions(payments, PAYMENTS, "customer_id", "payment_status")
        .where(
            is_not_blank("customer_id")
            & (normalize_label("payment_status") == "failed")
        )
        .select("payment_id", "customer_id", F.col("created_at").alias("failed_at"))
        .withColumn("day", truncate_to_date("failed_at"))
    )
    return start_foreach_batch(
        failures, lake, inbox, "failed_payment_alerts", _process_failures_batch
    )


def _process_failures_batch(lake: Lake, failures: DataFrame) -> None:
    key = PAYMENTS.key
    state_table = lake.keyed_table(
        "state/failed_payments", failures.schema, "day", [key], index=key
    )
    earliest_row = F.min_by(F.struct(*state_table.schema.names), "failed_at")
    changes = plan_upsert(state_table, failures, earliest_row)
    if not changes:
        return
    # A new or backdated failure affects counts into the next day; recounting needs a one-day lookback.
    changed_df = changes.old.unionByName(changes.new)
    affected_days = expand_dates(changes.days, 1)
    lookback_df = semi_join_parents(
        changes.preview(expand_dates(affected_days, -1)), changed_df, "customer_id"
    )
    counts_df = with_trailing_count(
        lookback_df,
        "customer_id",
        "failed_at",
        minutes_interval(ALERT_WINDOW_MINUTES),
        "recent_failures",
    )
    should_alert = F.col("recent_failures") >= ALERT_MIN_FAILURES
    alerts = alerts_table(lake)
    plan_restatement(
        alerts,
        alerts.keys,
        stored=semi_join_parents(alerts.read(affected_days), changed_df, "customer_id"),
        restated=counts_df.where(is_in_dates("day", affected_days) & should_alert),
    ).apply()
    changes.apply()


def matches_table(lake: Lake) -> KeyedTable:
    schema = build_schema(
        order_id=TEXT,
        placed_at=TIMESTAMP,
        payment_id=TEXT,
        paid_at=TIMESTAMP,
        is_paid=BOOLEAN,
        day=DATE,
    )
    return lake.keyed_table(
        "reports/order_payments", schema, "day", ["order_id"], "order_id"
    )


def start_matching(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Match each order to the earliest successful payment in its window, in any arrival order."""
    orders = versions(inbox.stream(lake.spark, ORDERS), ORDERS)
    payments = versions(
        inbox.stream(lake.spark, PAYMENTS), PAYMENTS, "order_id", "payment_status"
    )
    successful_df = payments.where(
        is_not_blank("order_id") & (normalize_label("payment_status") == "success")
    )
    events = union_all([orders, successful_df.drop("payment_status")])
    return start_foreach_batch(
        events, lake, inbox, "order_payments", _process_orders_and_payments_batch
    )


def _process_orders_and_payments_batch(lake: Lake, events: DataFrame) -> None:
    # Store every successful payment, since a late order row can shift the window onto any of them.
    # Only the earliest in a window is used, so duplicates from replayed rows or batches are harmless.
    has_payment = F.col("payment_id").isNotNull()
    payments_df = events.where(has_payment).withColumn(
        "day", truncate_to_date("created_at")
    )
    state_table = lake.table("state/successful_payments", payments_df.schema, "day")
    state_table.append(payments_df)

    matches = matches_table(lake)
    stored_df = materialize(matches.rows_with("order_id", events))
    incoming_orders_df = events.where(~has_payment).withColumnRenamed(
        "created_at", "placed_at"
    )
    order_versions_df = union_all([stored_df, incoming_orders_df])
    orders = (
        order_versions_df.groupBy("order_id")
        .agg(F.min("placed_at").alias("placed_at"))
        .withColumn("day", truncate_to_date("placed_at"))
    )
    is_in_window = F.col("created_at").between(
        F.col("placed_at") - minutes_interval(MAX_PAYMENT_LEAD_MINUTES),
        F.col("placed_at") + minutes_interval(MAX_PAYMENT_LAG_MINUTES),
    )
    days = expand_dates(
        collect_distinct_days(order_versions_df, truncate_to_date("placed_at")), -1, 1
    )
    candidate_payments_df = state_table.read(days).drop("day")
    first_payments_df = (
        lookup(candidate_payments_df, orders, "order_id")
        .where(is_in_window)
        .groupBy("order_id")
        .agg(
            F.min(F.struct(F.col("created_at").alias("paid_at"), "payment_id")).alias(
                "first"
            )
        )
        .select("order_id", "first.*")
    )
    restated_df = orders.join(first_payments_df, "order_id", "left").withColumn(
        "is_paid", has_payment
    )
    plan_restatement(matches, matches.keys, stored_df, restated_df).apply()

"""Streaming sessionization of each customer's orders into shopping sessions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.datasets import DATE, LONG, ORDERS, TEXT, TIMESTAMP, build_schema
from cartlake.functions.dates import (
    day_literal,
    truncate_to_date,
    explode_date_range,
    is_in_dates,
    minutes_interval,
)
from cartlake.functions.text import blank_to_null
from cartlake.operators.joins import lookup
from cartlake.operators.timelines import with_session_start
from cartlake.plans.views import versions
from cartlake.sources.changes import ChangeSet, plan_restatement, plan_upsert
from cartlake.sources.daily import collect_distinct_days
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake
from cartlake.streaming.runner import Inbox, start_foreach_batch
from cartlake.workspace import materialize

SESSION_GAP_MINUTES = 30

# Skew threshold: a customer with more orders than this is split across tasks instead of sent to one.
ORDERS_PER_WINDOW = 20_000


def _covered_days() -> Column:
    return explode_date_range(
        truncate_to_date("session_start"), truncate_to_date("session_end")
    )


def sessions_table(lake: Lake) -> KeyedTable:
    schema = build_schema(
        customer_id=TEXT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        order_count=LONG,
        product_count=LONG,
        end_day=DATE,
    )
    keys = ["customer_id", "session_start"]
    return lake.keyed_table(
        "reports/shopping_sessions", schema, "end_day", keys, _covered_days()
    )


def sessionize_orders(orders: DataFrame) -> DataFrame:
    """Aggregate deduplicated orders into one row per session."""
    orders = orders.withColumn("_account", F.xxhash64("customer_id"))
    order_counts_df = orders.groupBy("_account").count()
    hot_keys_df = materialize(order_counts_df.where(F.col("count") > ORDERS_PER_WINDOW))

    event_time = F.col("created_at")
    gap = minutes_interval(SESSION_GAP_MINUTES)
    window = Window.partitionBy("customer_id").orderBy(event_time)
    boundary = F.when(
        event_time <= F.lag(event_time).over(window) + gap, None
    ).otherwise(event_time)
    start = F.max("_opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    regular_df = orders.join(F.broadcast(hot_keys_df), "_account", "left_anti")
    sessions = _aggregate_sessions(
        regular_df.withColumn("_opening", boundary).withColumn("session_start", start)
    )
    if hot_keys_df.isEmpty():
        return sessions
    skewed_df = orders.join(F.broadcast(hot_keys_df), "_account", "left_semi")
    skewed_df = skewed_df.select("customer_id", "created_at", "product_id")
    return sessions.union(
        _aggregate_sessions(
            with_session_start(skewed_df, "customer_id", "created_at", gap)
        )
    )


def _aggregate_sessions(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id", "session_start").agg(
        F.max("created_at").alias("session_end"),
        F.count("*").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"),
    )


def start_sessions(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Maintain sessions. A late row can extend or merge sessions, or split one by backdating an order."""
    foreign_keys = ["customer_id", "product_id"]
    orders = versions(
        inbox.stream(lake.spark, ORDERS), ORDERS, *foreign_keys
    ).withColumns(
        {
            **{name: blank_to_null(name) for name in foreign_keys},
            "day": truncate_to_date("created_at"),
        }
    )
    return start_foreach_batch(
        orders, lake, inbox, "shopping_sessions", _process_orders_batch
    )


def _process_orders_batch(lake: Lake, orders: DataFrame) -> None:
    state_table = lake.keyed_table(
        "state/placed_orders", orders.schema, "day", ["order_id"], "order_id"
    )
    earliest_row = F.min_by(F.struct(*state_table.schema.names), "created_at")
    changes = plan_upsert(state_table, orders, earliest_row)
    if changes:
        _restate_sessions(sessions_table(lake), changes, state_table.days())
        changes.apply()


def _restate_sessions(
    sessions: KeyedTable, orders: ChangeSet, stored_days: Collection[date]
) -> None:
    """Recompute sessions overlapping any day within the session gap of their customer's changed orders.

    Only the day partitions those sessions cover are read, no matter how late an order arrives.
    """
    join_keys = ["customer_id", "day"]
    event_time = F.col("created_at")
    gap = minutes_interval(SESSION_GAP_MINUTES)
    changed_df = orders.old.unionByName(orders.new).dropna(subset="customer_id")
    affected_day = explode_date_range(
        truncate_to_date(event_time - gap), truncate_to_date(event_time + gap)
    ).alias("day")
    affected_keys_df = changed_df.select("customer_id", affected_day)
    end_days = sessions.days_holding(affected_keys_df.select("day"))
    reopened_df = sessions.read(end_days)
    if end_days:
        candidate_keys_df = affected_keys_df.where(
            F.col("day") <= day_literal(end_days[-1])
        ).distinct()
        overlapping_df = lookup(
            reopened_df.withColumn("day", _covered_days()),
            candidate_keys_df,
            join_keys,
            "left_semi",
        )
        reopened_df = materialize(overlapping_df.drop("day").distinct())

    # Recompute affected days in full, and other days only within the spans of reopened sessions.
    spans_df = reopened_df.withColumn("day", _covered_days()).unionByName(
        affected_keys_df.distinct(), True
    )
    spans_df = spans_df.where(is_in_dates("day", stored_days))
    days = collect_distinct_days(spans_df, "day")
    spans_df = spans_df.groupBy(*join_keys).agg(
        F.collect_list(F.struct("session_start", "session_end")).alias("spans")
    )
    is_outside_spans = F.forall(
        "spans", lambda span: ~event_time.between(span.session_start, span.session_end)
    )
    affected_orders_df = orders.new.dropna(subset=join_keys)
    if days:
        stored_df = lookup(orders.kept(days), spans_df, join_keys).where(
            ~is_outside_spans.eqNullSafe(True)
        )
        affected_orders_df = affected_orders_df.unionByName(
            materialize(stored_df.drop("spans"))
        )
    restated_df = sessionize_orders(affected_orders_df).withColumn(
        "end_day", truncate_to_date("session_end")
    )
    plan_restatement(sessions, sessions.keys, reopened_df, restated_df).apply()

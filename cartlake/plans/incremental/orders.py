"""Incremental tables for the current state of each order and the daily sales summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    DATE,
    LONG,
    ORDERS,
    TEXT,
    TOTAL,
    build_schema,
    get_column_types,
)
from cartlake.functions.money import sum_money, sum_units
from cartlake.functions.text import is_not_blank
from cartlake.plans.incremental.progress import IncrementalTable
from cartlake.plans.views import normalize_column, is_cancelled, versions
from cartlake.sources.changes import ChangeCounts, plan_upsert
from cartlake.sources.daily import DailyTable
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake

# Fallback partition for orders with a missing or out-of-range order date.
DEFAULT_ORDER_DATE = date(1970, 1, 1)

_ORDER_KEY = ORDERS.key
_SALE_COLUMNS = ("order_date", "category", "order_status", "quantity", "total_amount")
_SALE_STATE_SCHEMA = build_schema(
    **{
        name: ORDERS.clean_schema[name].dataType
        for name in ("order_id", "created_at", *_SALE_COLUMNS)
    },
    business_day=DATE,
)


def current_table(lake: Lake) -> KeyedTable:
    # Partition by first ingestion date. Orders stop changing within weeks, so a merge doesn't
    # rewrite older partitions.
    schema = build_schema(**get_column_types(ORDERS.schema), first_partition_date=DATE)
    return lake.keyed_table(
        "current/orders", schema, "first_partition_date", [_ORDER_KEY], index=_ORDER_KEY
    )


def _merge_into_current(lake: Lake, orders: DataFrame) -> ChangeCounts:
    target = current_table(lake)
    partition_col = target.day_column
    updates = orders.where(is_not_blank(_ORDER_KEY)).withColumn(
        partition_col, F.col("partition_date")
    )
    latest_record = F.max_by(F.struct(*ORDERS.schema.names), "created_at")
    return plan_upsert(
        target, updates, latest_record.withField(partition_col, F.min(partition_col))
    ).apply()


CURRENT_ORDERS = IncrementalTable(
    "current_orders", ORDERS, current_table, _merge_into_current
)


def sales_table(lake: Lake) -> DailyTable:
    schema = build_schema(
        order_date=DATE,
        category=TEXT,
        sale_count=LONG,
        units=LONG,
        revenue=TOTAL,
        business_day=DATE,
    )
    return lake.table("reports/daily_sales", schema, "business_day")


def _restate_sales(lake: Lake, orders: DataFrame) -> ChangeCounts:
    # The state table holds each order's latest record, partitioned by business day. An update thus
    # identifies both the order's old and new partitions, and only those are re-aggregated.
    state = lake.keyed_table(
        "state/sales_by_order",
        _SALE_STATE_SCHEMA,
        "business_day",
        [_ORDER_KEY],
        _ORDER_KEY,
    )
    has_valid_date = F.col("order_date").between(
        F.lit(DEFAULT_ORDER_DATE), F.lit(date.max)
    )
    updates = versions(orders, ORDERS, *_SALE_COLUMNS).withColumns(
        {
            **{name: normalize_column(ORDERS, name) for name in _SALE_COLUMNS},
            "business_day": F.when(has_valid_date, F.col("order_date")).otherwise(
                DEFAULT_ORDER_DATE
            ),
        }
    )
    latest_record = F.max_by(F.struct(*state.schema.names), "created_at")
    changes = plan_upsert(state, updates, latest_record)
    if changes:
        daily_totals = (
            changes.preview(changes.days)
            .where(F.col("total_amount").isNotNull() & ~is_cancelled())
            .groupBy("business_day", "order_date", "category")
            .agg(
                F.count("*").alias("sale_count"),
                sum_units("quantity").alias("units"),
                sum_money("total_amount").alias("revenue"),
            )
        )
        sales_table(lake).replace(daily_totals, changes.days)
    return changes.apply()


DAILY_SALES = IncrementalTable("daily_sales", ORDERS, sales_table, _restate_sales)


def merge_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, with its first ingestion date."""
    return CURRENT_ORDERS.build(spark, data_dir)


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per business day and category, after all corrections and cancellations."""
    return DAILY_SALES.build(spark, data_dir).drop("business_day")

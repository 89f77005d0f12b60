"""Hold orphan orders until their late-arriving customer or product appears, then release them.

Released orders go to a separate table, so `silver/orders` keeps referential integrity as of each
order's partition date and can be rebuilt from the raw feeds alone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import DATE, ORDERS, build_schema, get_column_types
from cartlake.functions.dates import is_in_dates
from cartlake.plans.silver.rejects import parents_from_bronze
from cartlake.plans.silver.rules import (
    CLEANING_RULES,
    Parents,
    PrescreenResult,
    deduplicate_per_day,
    has_valid_values,
    known_on,
    orphan_reason,
    prescreen,
    standardize,
    with_parent_first_seen,
)
from cartlake.sources.changes import plan_restatement
from cartlake.sources.daily import DailyTable, collect_distinct_days
from cartlake.sources.lake import Lake
from cartlake.workspace import materialize

_KEYS = ["order_id", "partition_date"]
_KNOWN_ON_COLUMNS = [known_on(parent) for parent in CLEANING_RULES[ORDERS].parents]
_SCHEMA = build_schema(
    **get_column_types(ORDERS.clean_schema), **dict.fromkeys(_KNOWN_ON_COLUMNS, DATE)
)


def held_orders_table(lake: Lake) -> DailyTable:
    return lake.table("silver/held_orders", _SCHEMA)


def released_orders_table(lake: Lake) -> DailyTable:
    return lake.table("silver/released_orders", _SCHEMA)


def _release_date() -> Column:
    customer_first_seen, product_first_seen = map(F.col, _KNOWN_ON_COLUMNS)
    return F.when(
        customer_first_seen.isNotNull() & product_first_seen.isNotNull(),
        F.greatest(customer_first_seen, product_first_seen),
    )


def hold_and_release(
    lake: Lake,
    parents: Parents,
    days: Collection[date] | None = None,
    prescreen_result: PrescreenResult | None = None,
) -> None:
    """Hold orphans from the given raw partitions (default: the latest) and release resolved ones.

    For other partitions, only held and released orders are re-evaluated, since their parents may
    have changed. An order is written to its new table before being deleted from the old one, and is
    removed from both only if it is in Silver or fails a rule. The job is therefore idempotent and
    safe to rerun after an interruption at any point.

    Pass `prescreen_result` if these Silver partitions were just written from it. Any held order
    that passed that prescreen is then already in Silver and does not need to be rechecked.
    """
    feed = lake.feed(ORDERS)
    held_table = held_orders_table(lake)
    released_table = released_orders_table(lake)
    days = feed.require(days) if days is None or days else []
    previously_held = (
        held_table.read()
        .unionByName(released_table.read())
        .drop(*_KNOWN_ON_COLUMNS)
        .dropDuplicates(_KEYS)
    )
    previously_held = previously_held.withColumn("_was_held", F.lit(True))
    prescreen_result = prescreen_result or prescreen(
        feed.read(days), ORDERS, parents, watched=previously_held
    )
    valid = deduplicate_per_day(prescreen_result.doubtful, ORDERS).where(
        has_valid_values(ORDERS)
    )
    candidates = (
        standardize(valid, ORDERS, lake.vocabulary)
        .join(previously_held.select(*_KEYS, "_was_held"), _KEYS, "left")
        .unionByName(previously_held.where(~is_in_dates("partition_date", days)))
    )
    evaluated = with_parent_first_seen(candidates, ORDERS, parents)
    evaluated = materialize(
        evaluated.where(orphan_reason(ORDERS).isNotNull() | F.col("_was_held"))
    )

    # A late parent can land on the order's own date before that Silver partition is reprocessed.
    non_orphans = evaluated.where(orphan_reason(ORDERS).isNull())
    in_silver = lake.silver(ORDERS).read(
        collect_distinct_days(non_orphans, "partition_date")
    )
    to_release = evaluated.where(_release_date().isNotNull()).join(
        in_silver, _KEYS, "left_anti"
    )
    to_hold = evaluated.where(_release_date().isNull()).drop("_was_held")
    held_table.append(to_hold.join(held_table.read(), _KEYS, "left_anti"))
    plan_restatement(released_table, _KEYS, released_table.read(), to_release).apply()
    plan_restatement(held_table, _KEYS, held_table.read(), to_hold).apply()


def held_order_report(lake: Lake) -> DataFrame:
    """Return all held and released orders with their parents' first-seen dates and days held."""
    orders = (
        released_orders_table(lake).read().unionByName(held_orders_table(lake).read())
    )
    return orders.select(
        *_KEYS,
        "customer_id",
        "product_id",
        *_KNOWN_ON_COLUMNS,
        _release_date().alias("released_on"),
        F.datediff(_release_date(), "partition_date").alias("days_held"),
    )


def release_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold and release orphan orders across all partitions, and return the held-order report."""
    lake = Lake.scratch(spark, data_dir)
    hold_and_release(lake, parents_from_bronze(lake), lake.feed(ORDERS).days())
    return held_order_report(lake)

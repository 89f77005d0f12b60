"""Jobs that clean raw daily partitions and write them to the Silver layer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    Dataset,
)
from cartlake.operators.joins import lookup, union_all
from cartlake.plans.silver.rules import (
    CLEANING_RULES,
    Parents,
    clean_prescreened,
    prescreen,
)
from cartlake.plans.silver.run_log import CleanedDay, RunLog
from cartlake.plans.silver.screenings import PrescreenCache
from cartlake.sources.daily import (
    UnpartitionedTable,
    MissingPartitionError,
    as_they_lie,
    collect_distinct_days,
)
from cartlake.sources.lake import Lake
from cartlake.workspace import run_concurrently

log = logging.getLogger(__name__)


def read_silver_parents(
    lake: Lake, dataset: Dataset, through: date = date.max
) -> Parents:
    """Read the Silver tables of a dataset's parents, up to and including the date `through`."""
    parents = {}
    for parent in CLEANING_RULES[dataset].parents:
        table = lake.silver(parent)
        days = table.days()
        if not days:
            raise MissingPartitionError(f"Clean {parent.name} before {dataset.name}")
        parents[parent] = table.read([day for day in days if day <= through])
    return parents


def clean_days(
    lake: Lake,
    dataset: Dataset,
    days: Collection[date] | None = None,
    screenings: PrescreenCache | None = None,
) -> list[CleanedDay]:
    """Clean the given raw partitions (default: the latest) and overwrite them in Silver.

    Completed order partitions that gain or lose a parent record are marked for the next backfill.
    Pass `screenings` to cache the prescreen result if the quarantine or held-orders job will run
    on the same partitions afterwards.
    """
    feed = lake.feed(dataset)
    silver = lake.silver(dataset)
    days = feed.require(days)
    parents = read_silver_parents(lake, dataset, through=days[-1])
    # Only an unpartitioned export has files that span multiple dates.
    is_partitioned = not isinstance(feed, UnpartitionedTable)
    raw = feed.read(days)
    prescreen_result = prescreen(raw, dataset, parents)
    if screenings:
        prescreen_result = screenings.keep(dataset, days, prescreen_result)
    cleaned_df = clean_prescreened(
        raw, dataset, lake.vocabulary, parents, is_partitioned, prescreen_result
    )
    if dataset in CLEANING_RULES[ORDERS].parents:
        _invalidate_order_days(lake, dataset, days, cleaned_df)
    silver.replace(cleaned_df, days, as_they_lie if is_partitioned else None)

    raw_counts = feed.counts(days)
    silver_counts = silver.counts(days)
    log_entries = [
        CleanedDay(dataset.name, day, raw_counts.get(day, 0), silver_counts.get(day, 0))
        for day in days
    ]
    for entry in log_entries:
        log.info("%s %s: %d rows before cleaning, %d after", *entry)
    RunLog(lake).record(dataset, log_entries)
    return log_entries


def _invalidate_order_days(
    lake: Lake, parent: Dataset, days: list[date], cleaned_df: DataFrame
) -> None:
    """Invalidate order partitions whose referential integrity results this write will change.

    That happens when a parent's first-seen date moves across an order's partition date.
    """
    run_log = RunLog(lake)
    silver = lake.silver(parent)
    key = parent.key
    if not (
        candidate_days := [
            day for day in run_log.cleaned_days(ORDERS) if day >= days[0]
        ]
    ):
        return
    parent_days = {
        day for day in run_log.cleaned_days(parent) if day <= candidate_days[-1]
    }
    day = F.col("partition_date")
    key_dates = [
        silver.read(parent_days - set(days)).select(
            key, day.alias("before"), day.alias("after")
        ),
        silver.read(parent_days & set(days)).select(key, day.alias("before")),
        cleaned_df.select(key, day.alias("after")),
    ]
    first_seen = (
        union_all(key_dates)
        .groupBy(key)
        .agg(*(F.min(n).alias(n) for n in ("before", "after")))
    )
    orders = lookup(
        lake.feed(ORDERS).read(candidate_days),
        first_seen.where("NOT before <=> after"),
        key,
    )
    had_parent, has_parent = (
        F.equal_null(F.col(n) <= day, F.lit(True)) for n in ("before", "after")
    )
    if affected_days := collect_distinct_days(
        orders.where(had_parent != has_parent), day
    ):
        run_log.reopen(ORDERS, affected_days)


def clean_concurrently(
    lake: Lake,
    days_by_dataset: Mapping[Dataset, Collection[date] | None],
    screenings: PrescreenCache | None = None,
) -> list[CleanedDay]:
    """Clean datasets concurrently. Dependent datasets run last, and only if the others succeed."""

    def clean_dataset(dataset: Dataset) -> list[CleanedDay]:
        return clean_days(lake, dataset, days_by_dataset[dataset], screenings)

    independent = [
        dataset for dataset in days_by_dataset if not CLEANING_RULES[dataset].parents
    ]
    dependent = [
        dataset for dataset in days_by_dataset if CLEANING_RULES[dataset].parents
    ]
    results = run_concurrently(
        lake.spark, clean_dataset, independent
    ) + run_concurrently(lake.spark, clean_dataset, dependent)
    return list(chain.from_iterable(results))


def clean_latest(lake: Lake) -> list[CleanedDay]:
    """Run the nightly job, which cleans the latest raw partition of each dataset."""
    return clean_concurrently(lake, dict.fromkeys(DATASETS))


def clean_history(
    lake: Lake, *datasets: Dataset, screenings: PrescreenCache | None = None
) -> list[CleanedDay]:
    """Clean all raw partitions of the given datasets, including those already processed."""
    days_by_dataset = {dataset: lake.feed(dataset).days() for dataset in datasets}
    return clean_concurrently(lake, days_by_dataset, screenings)


def _silver_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    lake = Lake.scratch(spark, data_dir)
    clean_history(lake, *CLEANING_RULES[dataset].parents, dataset)
    return lake.silver(dataset).read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver customers: one row per ID and day, standardized names, valid emails."""
    return _silver_table(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver products: one row per ID and day, positive prices, standardized labels."""
    return _silver_table(spark, data_dir, PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver orders: one row per ID and day, positive totals, valid foreign keys."""
    return _silver_table(spark, data_dir, ORDERS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver payments: one row per ID and day, positive amounts, standardized labels."""
    return _silver_table(spark, data_dir, PAYMENTS)


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver returns: one row per ID and day, positive refunds, standardized labels."""
    return _silver_table(spark, data_dir, RETURNS)


def silver_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier customer and product partitions, run the nightly job and return its counts."""
    lake = Lake.scratch(spark, data_dir)
    prior_days = {
        parent: lake.feed(parent).days()[:-1]
        for parent in CLEANING_RULES[ORDERS].parents
    }
    clean_concurrently(
        lake, {parent: days for parent, days in prior_days.items() if days}
    )
    clean_latest(lake)
    latest_entry = F.max(F.struct("partition_date", "rows_before", "rows_after")).alias(
        "day"
    )
    return (
        RunLog(lake)
        .read()
        .groupBy("dataset")
        .agg(latest_entry)
        .select("dataset", "day.*")
    )

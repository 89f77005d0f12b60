"""Resumable backfill of the Silver layer from the raw daily partitions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.datasets import DATASETS, Dataset
from cartlake.operators.joins import union_all
from cartlake.plans.silver.jobs import clean_concurrently
from cartlake.plans.silver.rules import CLEANING_RULES
from cartlake.plans.silver.run_log import CleanedDay, RunLog
from cartlake.sources.lake import Lake
from cartlake.workspace import run_concurrently

DAYS_PER_STEP = 60


def find_pending_days(
    lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, list[date]]:
    """Return each dataset's raw partition dates that have no complete Silver partition.

    A partition is complete if it is in the run log and its raw and Silver row counts still match
    the logged ones. It is therefore pending if it was partially written, if raw rows have since
    been appended, or if its orders have gained or lost a parent record.
    """
    log_entries = {CleanedDay(*row) for row in RunLog(lake).read().collect()}

    def find_pending(dataset: Dataset) -> list[date]:
        feed = lake.feed(dataset)
        logged_days = {
            entry.partition_date
            for entry in log_entries
            if entry.dataset == dataset.name
        }
        raw_counts = dict(feed.row_counts(logged_days).collect())
        silver_counts = dict(lake.silver(dataset).row_counts(logged_days).collect())
        return [
            day
            for day in feed.days()
            if CleanedDay(
                dataset.name, day, raw_counts.get(day, 0), silver_counts.get(day, 0)
            )
            not in log_entries
        ]

    return dict(zip(datasets, run_concurrently(lake.spark, find_pending, datasets)))


def plan_backfill_steps(
    lake: Lake, days_per_step: int
) -> Iterator[dict[Dataset, Sequence[date]]]:
    """Yield pending dates in batches, oldest first. Process each batch before requesting the next.

    Orders are planned last, after the parent datasets have invalidated any affected partitions.
    """
    for has_parents in (False, True):
        datasets = [
            dataset
            for dataset in DATASETS
            if bool(CLEANING_RULES[dataset].parents) == has_parents
        ]
        pending = find_pending_days(lake, datasets)
        batch_iters = {
            dataset: batched(days, days_per_step) for dataset, days in pending.items()
        }
        while step := {
            d: days
            for d, batches in batch_iters.items()
            if (days := next(batches, None))
        }:
            yield step


def run_backfill_steps(
    lake: Lake, days_per_step: int = DAYS_PER_STEP
) -> Iterator[list[CleanedDay]]:
    """Clean pending partitions, oldest first and parents before orders, yielding after each step.

    A step cleans multiple partitions of a dataset in one job. An interruption loses at most one
    step of work.
    """
    return (
        clean_concurrently(lake, step)
        for step in plan_backfill_steps(lake, days_per_step)
    )


def backfill(lake: Lake, days_per_step: int = DAYS_PER_STEP) -> list[CleanedDay]:
    """Clean all pending partitions and return their row counts. Complete partitions are skipped."""
    return list(chain.from_iterable(run_backfill_steps(lake, days_per_step)))


def summarize_completed_days(lake: Lake) -> DataFrame:
    """Return the Silver row count and the minimum and maximum ID of each completed partition."""
    ids = union_all(
        lake.silver(dataset)
        .read()
        .select(F.lit(dataset.name), "partition_date", dataset.key)
        .toDF("dataset", "partition_date", "id")
        for dataset in DATASETS
    )
    partition_keys = ["dataset", "partition_date"]
    partition_stats = ids.groupBy(*partition_keys).agg(
        F.count("*").alias("rows_stored"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return (
        RunLog(lake)
        .read()
        .select(*partition_keys)
        .join(partition_stats, partition_keys, "left")
        .fillna(0, "rows_stored")
    )

"""Incremental refresh of all tables derived from the raw feeds, with automatic change detection.

Each job determines its pending work from stored state: Silver from its run log, and the others from
the state of the partitions they last processed. An interrupted refresh can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.datasets import DATASETS, ORDERS, Dataset
from cartlake.functions.draws import null_safe_hash_inputs
from cartlake.operators.joins import union_all
from cartlake.plans.customers.erasure import erase_reingested_customers
from cartlake.plans.incremental.customers import CUSTOMER_HISTORY, CUSTOMER_MASTER
from cartlake.plans.incremental.orders import CURRENT_ORDERS, DAILY_SALES
from cartlake.plans.silver.backfill import DAYS_PER_STEP, plan_backfill_steps
from cartlake.plans.silver.jobs import clean_concurrently, read_silver_parents
from cartlake.plans.silver.orphans import hold_and_release
from cartlake.plans.silver.rejects import quarantine_days
from cartlake.plans.silver.run_log import RunLog
from cartlake.plans.silver.screenings import PrescreenCache
from cartlake.plans.sketches.summaries import update_buyer_sketches
from cartlake.sources.lake import Lake
from cartlake.sources.progress import catching_up
from cartlake.workspace import run_concurrently, materialize

MAINTAINED_TABLES = (CUSTOMER_MASTER, CUSTOMER_HISTORY, CURRENT_ORDERS, DAILY_SALES)

_ROW_KEYS = ["dataset", "partition_date", "record_id"]


def refresh(lake: Lake, days_per_step: int = DAYS_PER_STEP) -> DataFrame:
    """Update Silver, the quarantine, held orders, the maintained tables and the buyer sketches.

    Returns the Silver rows that changed, with their `change_type` and old and new `created_at`.
    Customer erasures are reapplied. Raw rows stored in the lake are scrubbed before the derived
    tables are updated; with external feeds, the derived tables are scrubbed afterwards.
    """

    def refresh_cleaned_layers(lake: Lake) -> DataFrame:
        jobs = [
            _refresh_held_orders,
            *(partial(_refresh_quarantine, dataset=d) for d in DATASETS),
        ]
        with PrescreenCache() as screenings:
            changes_df = refresh_silver(lake, days_per_step, screenings)
            run_concurrently(lake.spark, lambda job: job(lake, screenings), jobs)
        return changes_df

    jobs = [
        refresh_cleaned_layers,
        update_buyer_sketches,
        *(table.update for table in MAINTAINED_TABLES),
    ]
    if lake.data_dir == lake.root:
        erase_reingested_customers(lake)
    changes_df = run_concurrently(lake.spark, lambda job: job(lake), jobs)[0]
    if lake.data_dir != lake.root:
        erase_reingested_customers(lake)
    return changes_df


def refresh_silver(
    lake: Lake,
    days_per_step: int = DAYS_PER_STEP,
    screenings: PrescreenCache | None = None,
) -> DataFrame:
    """Clean the pending partitions and return a diff of their stored rows before and after."""
    empty_df = _snapshot_silver_rows(lake, {ORDERS: ()})
    change_dfs = [_diff_snapshots(empty_df, empty_df)]
    for step in plan_backfill_steps(lake, days_per_step):
        # Partial output from an interrupted run doesn't count as Silver until its day is logged.
        logged_days = {
            d: set(days) & set(RunLog(lake).cleaned_days(d)) for d, days in step.items()
        }
        before = (
            materialize(_snapshot_silver_rows(lake, logged_days))
            if any(logged_days.values())
            else empty_df
        )
        clean_concurrently(lake, step, screenings)
        change_dfs.append(
            materialize(_diff_snapshots(before, _snapshot_silver_rows(lake, step)))
        )
    return union_all(change_dfs)


def _refresh_quarantine(
    lake: Lake, screenings: PrescreenCache, dataset: Dataset
) -> None:
    with catching_up(lake, f"quarantine/{dataset.name}", lake.silver(dataset)) as days:
        if days:
            parents = read_silver_parents(lake, dataset, through=days[-1])
            quarantine_days(lake, dataset, days, parents, screenings.of(dataset, days))


def _refresh_held_orders(lake: Lake, screenings: PrescreenCache) -> None:
    if lake.silver(ORDERS).days():
        with catching_up(lake, "held_orders", lake.silver(ORDERS)) as days:
            hold_and_release(
                lake,
                read_silver_parents(lake, ORDERS),
                days,
                screenings.of(ORDERS, days),
            )


def _snapshot_silver_rows(
    lake: Lake, days_by_dataset: Mapping[Dataset, Collection[date]]
) -> DataFrame:
    def hash_rows(dataset: Dataset, days: Collection[date]) -> DataFrame:
        fingerprint = F.struct(
            "created_at", F.xxhash64(*null_safe_hash_inputs(*dataset.schema.names))
        )
        silver_df = lake.silver(dataset).read(days)
        return silver_df.select(
            F.lit(dataset.name), "partition_date", dataset.key, fingerprint
        )

    return union_all(
        hash_rows(*item).toDF(*_ROW_KEYS, "content") for item in days_by_dataset.items()
    )


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    joined_df = before.toDF(*_ROW_KEYS, "old").join(
        after.toDF(*_ROW_KEYS, "new"), _ROW_KEYS, "full"
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined_df.where("NOT old <=> new").select(
        *_ROW_KEYS,
        change_type.alias("change_type"),
        F.col("old.created_at").alias("old_created_at"),
        F.col("new.created_at").alias("new_created_at"),
    )

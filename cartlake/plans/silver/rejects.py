"""Quarantine tables and audit counts for rows rejected during cleaning."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import (
    DATASETS,
    ORDERS,
    TEXT,
    Dataset,
    build_schema,
    get_column_types,
)
from cartlake.functions.text import blank_to_null, is_not_blank
from cartlake.operators.joins import salted_lookup, union_all
from cartlake.operators.records import earliest_per_key, flag_duplicates
from cartlake.plans.silver.rules import (
    DUPLICATE_KEY,
    NO_PARENTS,
    NULL_KEY,
    REJECT_REASONS,
    CLEANING_RULES,
    Parents,
    PrescreenResult,
    validation_failure_reason,
    deduplicate_per_day,
    has_valid_values,
    prescreen,
    with_parent_first_seen,
)
from cartlake.sources.daily import DailyTable
from cartlake.sources.lake import Lake
from cartlake.workspace import run_concurrently


def tag_rejects(
    raw: DataFrame,
    dataset: Dataset,
    parents: Parents = NO_PARENTS,
    key_filter: DataFrame | None = None,
) -> DataFrame:
    """Return the raw rows with an added `reject_reason` column, which is null for valid rows."""
    flagged = flag_duplicates(raw, [dataset.key, "partition_date"], "_is_repeat")
    reason = (
        F.when(~is_not_blank(dataset.key), NULL_KEY)
        .when(F.col("_is_repeat"), DUPLICATE_KEY)
        .otherwise(validation_failure_reason(dataset))
    )
    with_parents = with_parent_first_seen(
        flagged, dataset, parents, partial(salted_lookup, raw=raw), key_filter
    )
    return with_parents.select(*raw.columns, reason.alias("reject_reason"))


def count_outcomes(
    raw: DataFrame, dataset: Dataset, parents: Parents = NO_PARENTS
) -> DataFrame:
    """Count the raw rows, rejected rows by reason, and valid rows in each partition."""
    # Count each key's rows while deduplicating. All blank keys fall into one null group per day.
    projected = _select_checked_columns(raw, dataset).withColumn(
        dataset.key, blank_to_null(dataset.key)
    )
    deduplicated = earliest_per_key(
        projected, [dataset.key, "partition_date"], size=F.count("*")
    )
    is_null_key = F.col(dataset.key).isNull()
    tagged = with_parent_first_seen(deduplicated, dataset, parents).withColumn(
        "reason",
        F.when(is_null_key, NULL_KEY).otherwise(validation_failure_reason(dataset)),
    )
    reject_counts = {
        reason: F.count_if(F.col("reason") == reason) for reason in REJECT_REASONS
    }
    reject_counts[NULL_KEY] = F.sum(F.when(is_null_key, F.col("size")).otherwise(0))
    reject_counts[DUPLICATE_KEY] = F.sum(
        F.when(is_null_key, 0).otherwise(F.col("size") - 1)
    )
    return tagged.groupBy(F.lit(dataset.name).alias("dataset"), "partition_date").agg(
        F.sum("size").alias("rows_before"),
        *(count.alias(reason) for reason, count in reject_counts.items()),
        F.count_if(F.col("reason").isNull()).alias("rows_after"),
    )


def parents_from_bronze(lake: Lake, dataset: Dataset = ORDERS) -> Parents:
    """Derive the valid, deduplicated parent rows from the raw feeds, without requiring Silver."""
    valid_parents = {}
    for parent in CLEANING_RULES[dataset].parents:
        projected = _select_checked_columns(lake.feed(parent).read(), parent)
        valid_parents[parent] = deduplicate_per_day(projected, parent).where(
            has_valid_values(parent)
        )
    return valid_parents


def _select_checked_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    return raw.select(
        dataset.key,
        "created_at",
        "partition_date",
        *CLEANING_RULES[dataset].checked_columns,
    )


def quarantine_table(lake: Lake, dataset: Dataset) -> DailyTable:
    schema = build_schema(**get_column_types(dataset.schema), reject_reason=TEXT)
    return lake.table(f"quarantine/{dataset.name}", schema)


def quarantine_days(
    lake: Lake,
    dataset: Dataset,
    days: Collection[date] | None = None,
    parents: Parents = NO_PARENTS,
    prescreen_result: PrescreenResult | None = None,
) -> None:
    """Overwrite the given quarantine partitions (default: the latest) with their rejected rows.

    Pass the Silver `parents` if they are up to date. Otherwise all raw parent rows are revalidated.
    Pass `prescreen_result` if these partitions were already prescreened against the same parents.
    """
    feed = lake.feed(dataset)
    days = feed.require(days)
    parents = parents or parents_from_bronze(lake, dataset)
    reject_candidates, _, key_filter = prescreen_result or prescreen(
        feed.read(days), dataset, parents
    )
    tagged = tag_rejects(reject_candidates, dataset, parents, key_filter)
    quarantine_table(lake, dataset).replace(tagged.dropna(subset="reject_reason"), days)


def write_audit(lake: Lake) -> DataFrame:
    """Write the outcome counts for all datasets and partitions to `reports/cleaning_audit`."""
    audit = union_all(
        count_outcomes(
            lake.feed(dataset).read(), dataset, parents_from_bronze(lake, dataset)
        )
        for dataset in DATASETS
    )
    return lake.save("reports/cleaning_audit", audit)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected rows of all feeds and partitions, and list their IDs and reasons."""
    lake = Lake.scratch(spark, data_dir)

    def quarantine_dataset(dataset: Dataset) -> DataFrame:
        if days := lake.feed(dataset).days():
            quarantine_days(lake, dataset, days)
        rejected = quarantine_table(lake, dataset).read()
        id_cols = [
            F.lit(dataset.name).alias("dataset"),
            F.col(dataset.key).alias("record_id"),
        ]
        return rejected.select(
            *id_cols, "created_at", "partition_date", "reject_reason"
        )

    return union_all(run_concurrently(spark, quarantine_dataset, DATASETS))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, output and per-reason reject counts for each dataset and partition."""
    return write_audit(Lake.scratch(spark, data_dir))
